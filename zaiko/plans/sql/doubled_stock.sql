WITH {{table_comparison}}
SELECT store_code, product, qty_old, qty_new, rate, rate_label FROM cmp_ranked WHERE rate >= 100
