WITH {{slots}}, {{table_lines}}
SELECT v.store_code, m.code, list_sort(list(DISTINCT m.product)) AS names, count(DISTINCT m.upload_id) AS uploads
FROM t_master_all m JOIN t_valid v USING (upload_id)
GROUP BY v.store_code, m.code HAVING count(DISTINCT m.product) >= 2
