{{table_comparison}},
h_runs AS (
  SELECT s.store_code, list(s.file_name ORDER BY s.slot_no) AS file_names, CAST(count(*) AS INTEGER) AS file_count,
         (SELECT count(*) FROM cmp_ranked c WHERE c.store_code = s.store_code) AS product_count
  FROM cmp_seq s WHERE s.n_snap >= 2 GROUP BY s.store_code
),
h_numbered AS (
  SELECT store_code, file_names, CAST(row_number() OVER (ORDER BY store_code) AS BIGINT) AS run_seq,
         TIMESTAMP '2026-12-31 23:59:59' AS saved_at, file_count, product_count
  FROM h_runs
)
