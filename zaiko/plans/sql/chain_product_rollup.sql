WITH {{table_comparison}}
SELECT product, count(*) AS stores, CAST(sum(qty_old) AS BIGINT) AS total_old, CAST(sum(qty_new) AS BIGINT) AS total_new,
       count(*) FILTER (WHERE qty_new = 0) AS stores_out, count(*) FILTER (WHERE is_new) AS stores_new
FROM cmp_ranked GROUP BY product
