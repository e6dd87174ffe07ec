WITH {{slots}}, {{table_lines}},
lines AS (SELECT DISTINCT upload_id, row_no, item_code, qty_raw FROM stock_counts)
SELECT f.upload_id, f.store_code,
  (SELECT count(*) FROM t_lines l WHERE l.upload_id = f.upload_id) AS stock_lines,
  (SELECT count(*) FROM lines l WHERE l.upload_id = f.upload_id AND (l.item_code IS NULL OR l.item_code = '')) AS uncoded_lines,
  (SELECT count(*) FROM t_lines l WHERE l.upload_id = f.upload_id AND NOT coalesce(regexp_full_match(l.qty_raw, '<NUMBER>'), false)) AS junk_qty_lines,
  (SELECT count(*) FROM t_master_all m WHERE m.upload_id = f.upload_id) AS master_rows,
  (SELECT count(DISTINCT code) FROM t_master_all m WHERE m.upload_id = f.upload_id) AS master_codes,
  (SELECT count(*) FROM t_looked l WHERE l.upload_id = f.upload_id AND NOT l.registered) AS unknown_code_lines
FROM uploads f WHERE f.source = 'table' AND f.file_name IS NOT NULL
