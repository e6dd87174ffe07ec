WITH {{slots}}, {{table_lines}}
SELECT upload_id, store_code, slot_no, product, qty, shelf FROM t_totals
