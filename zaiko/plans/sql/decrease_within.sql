WITH {{table_comparison}}
SELECT c.store_code, c.product, p.pct, c.rate
FROM cmp_ranked c JOIN (VALUES (10), (20), (30), (40), (50), (75)) AS p(pct)
  ON c.rate >= -p.pct AND c.rate <= 0
