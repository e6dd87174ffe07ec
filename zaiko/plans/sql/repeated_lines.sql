SELECT 'stock_counts' AS source_table, upload_id, row_no, count(*) AS copies,
       count(DISTINCT (item_code, qty_raw, shelf)) = 1 AS identical
FROM stock_counts GROUP BY upload_id, row_no HAVING count(*) > 1
UNION ALL
SELECT 'product_master', upload_id, row_no, count(*), count(DISTINCT (item_code, product, shelf)) = 1
FROM product_master GROUP BY upload_id, row_no HAVING count(*) > 1
