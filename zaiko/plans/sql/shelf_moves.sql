WITH {{table_comparison}},
edges AS (
  SELECT store_code, max(upload_id) FILTER (WHERE slot_no = oldest) AS old_id, max(upload_id) FILTER (WHERE slot_no = newest) AS new_id
  FROM cmp_seq WHERE n_snap >= 2 GROUP BY store_code
)
SELECT e.store_code, o.product, o.shelf AS old_shelf, n.shelf AS new_shelf
FROM edges e JOIN t_all_totals o ON o.upload_id = e.old_id JOIN t_all_totals n ON n.upload_id = e.new_id AND n.product = o.product
WHERE o.shelf <> n.shelf
