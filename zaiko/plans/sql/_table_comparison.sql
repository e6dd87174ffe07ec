{{slots}}, {{table_lines}},
cmp_valid AS (SELECT * FROM t_valid),
cmp_totals AS (SELECT * FROM t_all_totals),
{{comparison}}
