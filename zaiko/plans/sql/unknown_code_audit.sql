WITH {{slots}}, {{table_lines}}
SELECT v.store_code, l.code, count(DISTINCT l.upload_id) AS uploads, count(*) AS lines, CAST(sum(l.qty) AS BIGINT) AS qty
FROM t_looked l JOIN t_valid v USING (upload_id)
WHERE NOT l.registered GROUP BY v.store_code, l.code
