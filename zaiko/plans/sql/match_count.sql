WITH {{table_comparison}}
SELECT store_code,
       count(*) FILTER (WHERE (regexp_matches(product, '(?i)a') OR regexp_matches(shelf, '(?i)a'))
                          AND qty_new BETWEEN 10 AND 19 AND rate >= -50 AND rate <= 0) AS matched,
       count(*) AS total
FROM cmp_ranked GROUP BY store_code
