WITH {{slots}}, {{workbooks}},
cmp_valid AS (SELECT * FROM wb_valid),
cmp_totals AS (SELECT * FROM wb_all_totals),
{{comparison}}
SELECT store_code, product, shelf, quantities, qty_old, qty_new, is_new, delta, rate, rate_label, position
FROM cmp_ranked
