WITH {{table_comparison}}
SELECT store_code, product, shelf, qty_new FROM cmp_ranked
WHERE NOT is_new AND qty_old = 0 AND qty_new >= 1
