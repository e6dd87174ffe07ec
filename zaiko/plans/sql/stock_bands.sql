WITH {{table_comparison}}
SELECT store_code, product,
       CASE WHEN qty_new <= 9 THEN '1-9' WHEN qty_new <= 19 THEN '10-19' WHEN qty_new <= 29 THEN '20-29'
            WHEN qty_new <= 39 THEN '30-39' ELSE '40+' END AS band,
       qty_new
FROM cmp_ranked WHERE qty_new >= 1
