WITH {{table_comparison}}
SELECT store_code, rank, product, delta, qty_old, qty_new FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY store_code ORDER BY abs(delta) DESC, product) AS INTEGER) AS rank
  FROM cmp_ranked) WHERE rank <= 10
