WITH {{slots}}, {{table_lines}}
SELECT v.store_code, v.slot_no, v.upload_id,
       (SELECT count(*) FROM t_all_totals t WHERE t.upload_id = v.upload_id) AS products,
       (SELECT count(*) FROM t_lines l WHERE l.upload_id = v.upload_id) AS lines,
       (SELECT CAST(coalesce(sum(qty), 0) AS BIGINT) FROM t_lines l WHERE l.upload_id = v.upload_id) AS total_qty,
       (SELECT CAST(coalesce(sum(qty), 0) AS BIGINT) FROM t_all_totals t
         WHERE t.upload_id = v.upload_id AND t.product = '（不明：マスター未登録）') AS unregistered_qty
FROM t_valid v
