WITH {{table_comparison}},
kept AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY store_code ORDER BY position) AS INTEGER) AS report_position
  FROM cmp_ranked
  WHERE (regexp_matches(product, '(?i)茶') OR regexp_matches(shelf, '(?i)茶')) AND rate >= 0 AND rate <= 50
)
SELECT store_code, report_position AS position,
       CASE WHEN length(product) > 22 THEN substr(product, 1, 22) || '...' ELSE product END AS product_label,
       shelf, quantities, delta, rate_label,
       CASE WHEN delta > 0 THEN 'up' WHEN delta < 0 THEN 'down' ELSE 'flat' END AS direction,
       shelf = '倉庫' AS warehouse,
       list_transform(range(len(quantities)), lambda i: CASE WHEN len(quantities) = 1 THEN '在庫' WHEN i = 0 THEN '旧在庫'
                      WHEN i = len(quantities) - 1 THEN '新在庫' ELSE '中間在庫' || CAST(i AS VARCHAR) END) AS quantity_labels
FROM kept
