WITH {{table_comparison}}
SELECT store_code, count(*) AS products,
       count(*) FILTER (WHERE delta > 0) AS up,
       count(*) FILTER (WHERE delta < 0) AS down,
       count(*) FILTER (WHERE contains(product, '不明：マスター未登録')) AS unregistered,
       CASE WHEN count(*) FILTER (WHERE contains(product, '不明：マスター未登録')) > 0 THEN '要確認' ELSE 'OK' END AS status
FROM cmp_ranked GROUP BY store_code
