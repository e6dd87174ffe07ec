SELECT DISTINCT item_code AS raw_code,
       CASE WHEN regexp_full_match(item_code, '<NUMERIC_CODE>') THEN regexp_extract(item_code, '^0*([0-9]+)', 1) ELSE item_code END AS code,
       regexp_full_match(item_code, '<NUMERIC_CODE>') AS numeric
FROM (SELECT item_code FROM stock_counts UNION ALL SELECT item_code FROM product_master)
WHERE item_code IS NOT NULL AND item_code <> ''
