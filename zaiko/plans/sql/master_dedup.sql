WITH {{slots}}, {{table_lines}}
SELECT upload_id, code, row_no, product, shelf FROM t_master
