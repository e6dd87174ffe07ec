WITH {{table_comparison}}
SELECT store_code, product, quantities, present_in FROM cmp_ranked
