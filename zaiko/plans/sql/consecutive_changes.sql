WITH {{table_comparison}},
seq AS (
  SELECT store_code, slot_no, upload_id, lag(slot_no) OVER (PARTITION BY store_code ORDER BY slot_no) AS prev_slot_no,
         lag(upload_id) OVER (PARTITION BY store_code ORDER BY slot_no) AS prev_upload_id
  FROM cmp_seq WHERE n_snap >= 2
),
pairs AS (
  SELECT s.store_code, s.slot_no, s.prev_slot_no, t.product FROM seq s JOIN t_all_totals t ON t.upload_id = s.upload_id
  WHERE s.prev_slot_no IS NOT NULL
  UNION
  SELECT s.store_code, s.slot_no, s.prev_slot_no, t.product FROM seq s JOIN t_all_totals t ON t.upload_id = s.prev_upload_id
  WHERE s.prev_slot_no IS NOT NULL
)
SELECT p.store_code, p.slot_no, p.prev_slot_no, p.product,
       coalesce(tp.qty, 0) AS prev_qty, coalesce(tc.qty, 0) AS qty, coalesce(tc.qty, 0) - coalesce(tp.qty, 0) AS change
FROM pairs p JOIN seq s ON s.store_code = p.store_code AND s.slot_no = p.slot_no
LEFT JOIN t_all_totals tc ON tc.upload_id = s.upload_id AND tc.product = p.product
LEFT JOIN t_all_totals tp ON tp.upload_id = s.prev_upload_id AND tp.product = p.product
