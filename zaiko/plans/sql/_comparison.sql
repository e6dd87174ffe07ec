cmp_seq AS (
  SELECT v.*, min(slot_no) OVER w AS oldest, max(slot_no) OVER w AS newest, count(*) OVER w AS n_snap
  FROM cmp_valid v WINDOW w AS (PARTITION BY store_code)
),
cmp_snap AS (
  SELECT s.store_code, s.slot_no, s.oldest, s.newest, t.product, t.qty, t.shelf
  FROM cmp_seq s JOIN cmp_totals t ON t.upload_id = s.upload_id
  WHERE s.n_snap >= 2
),
cmp_products AS (SELECT DISTINCT store_code, product FROM cmp_snap),
cmp_filled AS (
  SELECT p.store_code, p.product, s.slot_no, s.oldest, s.newest, sn.qty AS raw_qty, sn.shelf
  FROM cmp_products p
  JOIN cmp_seq s ON s.store_code = p.store_code
  LEFT JOIN cmp_snap sn ON sn.store_code = p.store_code AND sn.product = p.product AND sn.slot_no = s.slot_no
),
cmp_agg AS (
  SELECT store_code, product,
         list(struct_pack(slot_no := slot_no, qty := coalesce(raw_qty, 0)) ORDER BY slot_no) AS quantities,
         list(slot_no ORDER BY slot_no) FILTER (WHERE raw_qty IS NOT NULL) AS present_in,
         coalesce(max(CASE WHEN slot_no = oldest THEN raw_qty END), 0) AS qty_old,
         coalesce(max(CASE WHEN slot_no = newest THEN raw_qty END), 0) AS qty_new,
         max(CASE WHEN slot_no = oldest THEN raw_qty END) IS NULL AS is_new,
         max(CASE WHEN slot_no = newest THEN raw_qty END) IS NULL AS vanished,
         arg_max(shelf, slot_no) FILTER (WHERE shelf IS NOT NULL AND shelf <> '-' AND lower(shelf) <> 'nan') AS raw_shelf,
         max(slot_no) FILTER (WHERE shelf IS NOT NULL AND shelf <> '-' AND lower(shelf) <> 'nan') AS from_slot_no,
         min(slot_no) FILTER (WHERE raw_qty IS NOT NULL) AS first_slot_no
  FROM cmp_filled GROUP BY store_code, product
),
cmp_stripped AS (
  SELECT *, regexp_replace(regexp_replace(coalesce(raw_shelf, '-'), '^<SPACE>+|<SPACE>+$', '', 'g'), '\.0$', '') AS stripped
  FROM cmp_agg
),
cmp_rated AS (
  SELECT store_code, product, quantities, present_in, qty_old, qty_new, is_new, vanished,
         raw_shelf, from_slot_no, first_slot_no,
         CASE WHEN regexp_matches(stripped, '<DIGIT>') THEN stripped ELSE '倉庫' END AS shelf,
         qty_new - qty_old AS delta,
         CASE WHEN qty_old > 0 THEN ((qty_new - qty_old) / qty_old) * 100.0::DOUBLE END AS rate
  FROM cmp_stripped
),
cmp AS (
  SELECT *,
         CASE WHEN qty_old <= 10 THEN '-'
              ELSE (CASE WHEN rate > 0 THEN '+' ELSE '' END) || printf('%.1f', rate) || '%' END AS rate_label,
         CASE WHEN regexp_full_match(shelf, '<NUMBER>') THEN TRY_CAST(shelf AS DOUBLE) END AS shelf_value
  FROM cmp_rated
),
cmp_ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY store_code
                                    ORDER BY shelf_value ASC NULLS LAST, product) AS INTEGER) AS position
  FROM cmp
)
