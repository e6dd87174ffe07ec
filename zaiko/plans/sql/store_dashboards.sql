WITH {{table_comparison}},
stock(stock_preset, rule) AS (VALUES ('none', 0), ('restocked', 1), ('new', 2), ('out of stock', 3), ('1-9', 4), ('10-19', 5), ('20-29', 6), ('30-39', 7), ('40 or more', 8)),
change(change_preset, low, high) AS (
  SELECT 'none', NULL, NULL UNION ALL SELECT 'doubled', 100, 'Infinity'::DOUBLE
  UNION ALL SELECT 'decrease within ' || p, -p, 0 FROM (SELECT unnest([10, 20, 30, 40, 50, 75]) AS p)
  UNION ALL SELECT 'increase within ' || p, 0, p FROM (SELECT unnest([10, 20, 30, 40, 50, 75]) AS p)
)
SELECT store_code, stock_preset, change_preset,
       count(*) FILTER (WHERE
         CASE rule WHEN 0 THEN true WHEN 1 THEN NOT is_new AND qty_old = 0 AND qty_new >= 1 WHEN 2 THEN is_new AND qty_new >= 1
                   WHEN 3 THEN qty_new = 0 WHEN 8 THEN qty_new >= 40
                   ELSE qty_new BETWEEN greatest(1, (rule - 4) * 10) AND (rule - 4) * 10 + 9 END
         AND (low IS NULL OR coalesce(rate BETWEEN low AND high, false))) AS matches,
       count(*) AS total
FROM cmp, stock, change GROUP BY store_code, stock_preset, change_preset
