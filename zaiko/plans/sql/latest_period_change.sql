WITH {{table_comparison}},
seq AS (
  SELECT store_code, slot_no, upload_id, newest,
         lag(upload_id) OVER (PARTITION BY store_code ORDER BY slot_no) AS prev_upload_id
  FROM cmp_seq WHERE n_snap >= 2
),
last_two AS (SELECT * FROM seq WHERE slot_no = newest),
products AS (
  SELECT l.store_code, t.product FROM last_two l JOIN t_all_totals t ON t.upload_id = l.upload_id
  UNION
  SELECT l.store_code, t.product FROM last_two l JOIN t_all_totals t ON t.upload_id = l.prev_upload_id
)
SELECT p.store_code, p.product, coalesce(tp.qty, 0) AS prev_qty, coalesce(tc.qty, 0) AS qty,
       coalesce(tc.qty, 0) - coalesce(tp.qty, 0) AS change,
       CASE WHEN coalesce(tp.qty, 0) > 0 THEN ((coalesce(tc.qty, 0) - tp.qty) / tp.qty) * 100.0::DOUBLE END AS rate
FROM products p JOIN last_two l ON l.store_code = p.store_code
LEFT JOIN t_all_totals tc ON tc.upload_id = l.upload_id AND tc.product = p.product
LEFT JOIN t_all_totals tp ON tp.upload_id = l.prev_upload_id AND tp.product = p.product
