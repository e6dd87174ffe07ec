WITH {{table_comparison}}
SELECT store_code, shelf, count(*) AS products, CAST(sum(qty_old) AS BIGINT) AS qty_old,
       CAST(sum(qty_new) AS BIGINT) AS qty_new, shelf = '倉庫' AS warehouse
FROM cmp_ranked GROUP BY store_code, shelf
