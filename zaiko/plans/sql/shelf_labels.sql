WITH {{table_comparison}}
SELECT store_code, product, shelf FROM cmp_ranked
