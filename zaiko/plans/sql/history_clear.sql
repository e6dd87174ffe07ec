WITH {{history}}
SELECT CAST(1 AS BIGINT) AS list_position, store_code, '' AS saved_text, '' AS names_text, file_count, product_count
FROM h_numbered WHERE false
