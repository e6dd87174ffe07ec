t_lines AS (
  SELECT upload_id, row_no,
         CASE WHEN regexp_full_match(item_code, '<NUMERIC_CODE>')
              THEN regexp_extract(item_code, '^0*([0-9]+)', 1) ELSE item_code END AS code,
         CASE WHEN regexp_full_match(qty_raw, '<NUMBER>')
              THEN coalesce(TRY_CAST(trunc(TRY_CAST(trim(qty_raw, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) AS BIGINT), 0)
              ELSE 0 END AS qty,
         NULLIF(shelf, '') AS shelf, item_code, qty_raw
  FROM (SELECT DISTINCT upload_id, row_no, item_code, qty_raw, shelf FROM stock_counts)
  WHERE item_code IS NOT NULL AND item_code <> ''
),
t_master_all AS (
  SELECT upload_id, row_no,
         CASE WHEN regexp_full_match(item_code, '<NUMERIC_CODE>')
              THEN regexp_extract(item_code, '^0*([0-9]+)', 1) ELSE item_code END AS code,
         product, NULLIF(shelf, '') AS shelf
  FROM (SELECT DISTINCT upload_id, row_no, item_code, product, shelf FROM product_master)
  WHERE item_code IS NOT NULL AND item_code <> '' AND product IS NOT NULL AND product <> ''
),
t_master AS (
  SELECT upload_id, code, row_no, product, shelf
  FROM (SELECT *, row_number() OVER (PARTITION BY upload_id, code ORDER BY row_no) AS rk FROM t_master_all)
  WHERE rk = 1
),
t_looked AS (
  SELECT l.upload_id, l.row_no, l.code, l.qty,
         coalesce(m.product, '（不明：マスター未登録）') AS product,
         coalesce(l.shelf, m.shelf, '-') AS shelf,
         m.product IS NOT NULL AS registered
  FROM t_lines l LEFT JOIN t_master m ON l.upload_id = m.upload_id AND l.code = m.code
),
t_all_totals AS (
  SELECT upload_id, product, CAST(sum(qty) AS BIGINT) AS qty, arg_min(shelf, row_no) AS shelf,
         count(*) AS lines, count(*) FILTER (WHERE qty < 0) AS negative_lines
  FROM t_looked GROUP BY upload_id, product
),
t_valid AS (
  SELECT upload_id, store_code, slot_no, file_name FROM chosen
  WHERE source = 'table' AND file_name IS NOT NULL
),
t_totals AS (
  SELECT v.store_code, v.slot_no, t.* FROM t_all_totals t JOIN t_valid v USING (upload_id)
)
