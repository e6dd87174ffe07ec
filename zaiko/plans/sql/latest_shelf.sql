WITH {{table_comparison}}
SELECT store_code, product, raw_shelf, from_slot_no FROM cmp_ranked
