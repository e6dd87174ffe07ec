WITH {{history}}
SELECT h.run_seq, c.position,
       CASE WHEN length(c.product) > 22 THEN substr(c.product, 1, 22) || '...' ELSE c.product END AS product_label,
       c.shelf, c.quantities, c.delta, c.rate_label,
       CASE WHEN c.delta > 0 THEN 'up' WHEN c.delta < 0 THEN 'down' ELSE 'flat' END AS direction,
       c.shelf = '倉庫' AS warehouse,
       list_transform(range(len(c.quantities)), lambda i: CASE WHEN len(c.quantities) = 1 THEN '在庫' WHEN i = 0 THEN '旧在庫'
                      WHEN i = len(c.quantities) - 1 THEN '新在庫' ELSE '中間在庫' || CAST(i AS VARCHAR) END) AS quantity_labels
FROM h_numbered h JOIN cmp_ranked c USING (store_code)
