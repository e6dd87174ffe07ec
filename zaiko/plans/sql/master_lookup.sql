WITH {{slots}}, {{table_lines}}
SELECT upload_id, row_no, code, product, shelf, qty, registered FROM t_looked
