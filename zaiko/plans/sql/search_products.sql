WITH {{table_comparison}}
SELECT store_code, product, shelf, qty_old, qty_new, delta, rate_label FROM cmp_ranked
WHERE regexp_matches(product, '(?i)tea|ｍｉｎａｍｏ|^a-') OR regexp_matches(shelf, '(?i)tea|ｍｉｎａｍｏ|^a-')
