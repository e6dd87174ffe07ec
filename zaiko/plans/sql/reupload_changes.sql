WITH {{slots}}, {{table_lines}},
with_file AS (
  SELECT *, row_number() OVER (PARTITION BY store_code, slot_no ORDER BY uploaded_at DESC NULLS LAST, upload_id DESC) AS rk
  FROM uploads WHERE source = 'table' AND file_name IS NOT NULL
),
pairs AS (
  SELECT n.store_code, n.slot_no, n.upload_id AS new_id, o.upload_id AS old_id
  FROM chosen c JOIN with_file n ON n.upload_id = c.upload_id AND n.rk = 1
  JOIN with_file o ON o.store_code = n.store_code AND o.slot_no = n.slot_no AND o.rk = 2
),
products AS (
  SELECT p.store_code, p.slot_no, p.new_id, p.old_id, t.product FROM pairs p JOIN t_all_totals t ON t.upload_id IN (p.new_id, p.old_id)
)
SELECT DISTINCT pr.store_code, pr.slot_no, pr.product, coalesce(o.qty, 0) AS old_qty, coalesce(n.qty, 0) AS new_qty,
       coalesce(n.qty, 0) - coalesce(o.qty, 0) AS diff
FROM products pr
LEFT JOIN t_all_totals n ON n.upload_id = pr.new_id AND n.product = pr.product
LEFT JOIN t_all_totals o ON o.upload_id = pr.old_id AND o.product = pr.product
WHERE coalesce(o.qty, 0) <> coalesce(n.qty, 0)
