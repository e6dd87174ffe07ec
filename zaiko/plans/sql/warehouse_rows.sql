WITH {{table_comparison}}
SELECT store_code, product, CASE WHEN raw_shelf IS NULL THEN 'no_shelf' ELSE 'no_digit' END AS reason,
       raw_shelf, qty_new
FROM cmp_ranked WHERE shelf = '倉庫'
