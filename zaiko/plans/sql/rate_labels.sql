WITH {{table_comparison}}
SELECT DISTINCT qty_old, qty_new, rate, rate_label FROM cmp_ranked
