WITH {{table_comparison}}
SELECT store_code, product, shelf, qty_new, rate, position FROM cmp_ranked
WHERE (regexp_matches(product, '(?i)a') OR regexp_matches(shelf, '(?i)a'))
  AND qty_new BETWEEN 10 AND 19 AND rate >= -50 AND rate <= 0
