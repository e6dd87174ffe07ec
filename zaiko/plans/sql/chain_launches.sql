WITH {{table_comparison}}
SELECT product, count(*) AS stores, CAST(sum(qty_new) AS BIGINT) AS total_new, min(first_slot_no) AS first_slot_min
FROM cmp_ranked WHERE is_new AND qty_new >= 1 GROUP BY product HAVING count(*) >= 2
