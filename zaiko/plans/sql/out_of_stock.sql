WITH {{table_comparison}}
SELECT store_code, product, shelf, qty_old, vanished FROM cmp_ranked WHERE qty_new = 0
