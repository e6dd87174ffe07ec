WITH {{history}}
SELECT CAST(row_number() OVER (ORDER BY run_seq DESC) AS BIGINT) AS list_position, store_code,
       strftime(saved_at, '%Y-%m-%d %H:%M:%S') AS saved_text, array_to_string(file_names, ', ') AS names_text,
       file_count, product_count
FROM h_numbered
