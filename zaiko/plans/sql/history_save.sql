WITH {{history}}
SELECT store_code, file_names, run_seq, saved_at, file_count, product_count FROM h_numbered
