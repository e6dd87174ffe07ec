WITH {{table_comparison}},
codes AS (
  SELECT s.store_code, l.code, l.product, sum(l.qty) AS qty, s.slot_no = s.oldest AS is_old
  FROM cmp_seq s JOIN t_looked l ON l.upload_id = s.upload_id
  WHERE s.n_snap >= 2 AND s.slot_no IN (s.oldest, s.newest) GROUP BY ALL
),
met AS (
  SELECT coalesce(o.store_code, n.store_code) AS store_code, o.product AS old_product, n.product AS new_product, o.qty AS old_qty, n.qty AS new_qty
  FROM (FROM codes WHERE is_old) o FULL JOIN (FROM codes WHERE NOT is_old) n ON o.store_code = n.store_code AND o.code = n.code
),
causes AS (
  SELECT store_code, new_product AS product, 'recounted' AS cause, new_qty - old_qty AS qty FROM met WHERE old_product = new_product
  UNION ALL SELECT store_code, new_product, 'appeared', new_qty FROM met WHERE old_product IS NULL
  UNION ALL SELECT store_code, old_product, 'vanished', -old_qty FROM met WHERE new_product IS NULL
  UNION ALL SELECT store_code, new_product, 'renamed_in', new_qty FROM met WHERE old_product <> new_product
  UNION ALL SELECT store_code, old_product, 'renamed_out', -old_qty FROM met WHERE old_product <> new_product
)
SELECT c.store_code, c.product, any_value(c.delta) AS delta,
       CAST(coalesce(sum(x.qty) FILTER (WHERE cause = 'recounted'), 0) AS BIGINT) AS recounted,
       CAST(coalesce(sum(x.qty) FILTER (WHERE cause = 'appeared'), 0) AS BIGINT) AS appeared,
       CAST(coalesce(sum(x.qty) FILTER (WHERE cause = 'vanished'), 0) AS BIGINT) AS vanished,
       CAST(coalesce(sum(x.qty) FILTER (WHERE cause = 'renamed_in'), 0) AS BIGINT) AS renamed_in,
       CAST(coalesce(sum(x.qty) FILTER (WHERE cause = 'renamed_out'), 0) AS BIGINT) AS renamed_out
FROM cmp c LEFT JOIN causes x ON c.store_code = x.store_code AND c.product = x.product
GROUP BY c.store_code, c.product
