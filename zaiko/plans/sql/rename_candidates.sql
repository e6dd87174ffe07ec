WITH {{table_comparison}},
edges AS (
  SELECT store_code, max(upload_id) FILTER (WHERE slot_no = oldest) AS old_id, max(upload_id) FILTER (WHERE slot_no = newest) AS new_id
  FROM cmp_seq WHERE n_snap >= 2 GROUP BY store_code
)
SELECT e.store_code, o.code, o.product AS old_name, n.product AS new_name
FROM edges e JOIN t_master o ON o.upload_id = e.old_id JOIN t_master n ON n.upload_id = e.new_id AND n.code = o.code
WHERE o.product <> n.product
