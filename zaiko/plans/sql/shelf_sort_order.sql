WITH {{table_comparison}}
SELECT store_code, product, shelf, shelf_value, position FROM cmp_ranked
