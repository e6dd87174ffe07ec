WITH {{slots}}, {{table_lines}}
SELECT store_code, slot_no, product, qty, negative_lines FROM t_totals WHERE qty < 0
