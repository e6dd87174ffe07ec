WITH {{table_comparison}},
holders AS (
  SELECT product, store_code, qty_new, count(*) OVER (PARTITION BY product) AS stores,
         row_number() OVER (PARTITION BY product ORDER BY qty_new DESC, store_code) AS place
  FROM cmp_ranked WHERE qty_new >= 1 AND product <> '（不明：マスター未登録）'
)
SELECT c.store_code, c.product, h.store_code AS from_store, h.qty_new AS from_qty, h.stores
FROM cmp_ranked c JOIN holders h ON h.product = c.product AND h.place = 1
WHERE c.qty_new = 0
