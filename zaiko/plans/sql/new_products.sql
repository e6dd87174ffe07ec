WITH {{table_comparison}}
SELECT store_code, product, shelf, qty_new, first_slot_no FROM cmp_ranked
WHERE is_new AND qty_new >= 1
