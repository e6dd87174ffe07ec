{{aliases}},
wb_files AS (SELECT * FROM uploads WHERE source = 'workbook' AND file_name IS NOT NULL),
wb_headers AS (SELECT upload_id, sheet_no, sheet_name, cells FROM sheet_rows WHERE row_no = 0),
wb_roles AS (
  SELECT f.upload_id, CAST(count(*) AS INTEGER) AS sheet_count,
         CASE WHEN any_value(f.main_sheet) IS NOT NULL
              THEN min(h.sheet_no) FILTER (WHERE h.sheet_name = f.main_sheet)
              ELSE min(h.sheet_no) END AS main_sheet_no,
         CASE WHEN any_value(f.master_sheet) IS NOT NULL
              THEN min(h.sheet_no) FILTER (WHERE h.sheet_name = f.master_sheet)
              ELSE coalesce(min(h.sheet_no) FILTER (WHERE contains(h.sheet_name, 'マスタ') OR contains(lower(h.sheet_name), 'master')),
                            CASE WHEN count(*) >= 2 THEN list_sort(list(h.sheet_no))[2] ELSE min(h.sheet_no) END)
         END AS master_sheet_no,
         any_value(f.main_sheet) AS main_override, any_value(f.master_sheet) AS master_override
  FROM wb_files f JOIN wb_headers h USING (upload_id)
  GROUP BY f.upload_id
),
wb_chosen AS (
  SELECT upload_id, 'main' AS sheet_role, main_sheet_no AS sheet_no FROM wb_roles WHERE main_sheet_no IS NOT NULL
  UNION ALL
  SELECT upload_id, 'master', master_sheet_no FROM wb_roles WHERE master_sheet_no IS NOT NULL
),
wb_cells AS (
  SELECT c.upload_id, c.sheet_role, c.sheet_no, unnest(h.cells) AS header, unnest(range(len(h.cells))) AS pos
  FROM wb_chosen c JOIN wb_headers h ON h.upload_id = c.upload_id AND h.sheet_no = c.sheet_no
),
wb_first_cells AS (
  SELECT upload_id, sheet_role, header, min(pos) AS pos FROM wb_cells WHERE header IS NOT NULL
  GROUP BY upload_id, sheet_role, header
),
wb_matches AS (
  SELECT f.upload_id, f.sheet_role, a.role, f.pos, f.header, a.priority
  FROM wb_first_cells f
  JOIN wb_aliases a ON a.sheet_role = f.sheet_role
   AND a.alias = lower(regexp_replace(f.header, '^<SPACE>+|<SPACE>+$', '', 'g'))
),
wb_bindings AS (
  SELECT upload_id, sheet_role, role, CAST(pos AS INTEGER) AS position, header
  FROM (SELECT *, row_number() OVER (PARTITION BY upload_id, sheet_role, role ORDER BY priority, pos DESC) AS rk
        FROM wb_matches)
  WHERE rk = 1
),
wb_bound AS (
  SELECT r.*,
         max(b.position) FILTER (WHERE b.sheet_role = 'main' AND b.role = 'code') AS main_code_pos,
         max(b.position) FILTER (WHERE b.sheet_role = 'main' AND b.role = 'qty') AS main_qty_pos,
         max(b.position) FILTER (WHERE b.sheet_role = 'main' AND b.role = 'shelf') AS main_shelf_pos,
         max(b.position) FILTER (WHERE b.sheet_role = 'master' AND b.role = 'code') AS master_code_pos,
         max(b.position) FILTER (WHERE b.sheet_role = 'master' AND b.role = 'product') AS master_product_pos,
         max(b.position) FILTER (WHERE b.sheet_role = 'master' AND b.role = 'shelf') AS master_shelf_pos
  FROM wb_roles r LEFT JOIN wb_bindings b USING (upload_id)
  GROUP BY ALL
),
wb_status AS (
  SELECT f.upload_id, f.store_code, f.slot_no, f.file_name, b.* EXCLUDE (upload_id),
         CASE WHEN b.sheet_count IS NULL THEN 'open'
              WHEN b.main_override IS NOT NULL AND b.main_sheet_no IS NULL THEN 'read_main'
              WHEN b.main_code_pos IS NULL THEN 'main_code'
              WHEN b.main_qty_pos IS NULL THEN 'main_qty'
              WHEN b.master_override IS NOT NULL AND b.master_sheet_no IS NULL THEN 'read_master'
              WHEN b.master_code_pos IS NULL THEN 'master_code'
              WHEN b.master_product_pos IS NULL THEN 'master_product' END AS error_code
  FROM wb_files f LEFT JOIN wb_bound b USING (upload_id)
),
wb_loaded AS (SELECT * FROM wb_status WHERE error_code IS NULL),
wb_main_cells AS (
  SELECT s.upload_id, s.row_no,
         s.cells[l.main_code_pos + 1] AS code_cell,
         s.cells[l.main_qty_pos + 1] AS qty_cell,
         CASE WHEN l.main_shelf_pos IS NULL THEN NULL ELSE s.cells[l.main_shelf_pos + 1] END AS shelf_cell
  FROM sheet_rows s JOIN wb_loaded l ON s.upload_id = l.upload_id AND s.sheet_no = l.main_sheet_no
  WHERE s.row_no >= 1
),
wb_lines AS (
  SELECT upload_id, row_no,
         CASE WHEN regexp_full_match(code_cell, '<NUMERIC_CODE>')
              THEN regexp_extract(code_cell, '^0*([0-9]+)', 1) ELSE code_cell END AS code,
         CASE WHEN regexp_full_match(qty_cell, '<NUMBER>')
              THEN coalesce(TRY_CAST(trunc(TRY_CAST(trim(qty_cell, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) AS BIGINT), 0)
              ELSE 0 END AS qty,
         CASE WHEN shelf_cell IS NULL OR shelf_cell = '' OR shelf_cell IN ('NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>')
              THEN NULL ELSE shelf_cell END AS shelf
  FROM wb_main_cells
  WHERE code_cell IS NOT NULL AND code_cell <> ''
    AND code_cell NOT IN ('NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>')
),
wb_master_cells AS (
  SELECT s.upload_id, s.row_no,
         s.cells[l.master_code_pos + 1] AS code_cell,
         s.cells[l.master_product_pos + 1] AS product,
         CASE WHEN l.master_shelf_pos IS NULL THEN NULL ELSE s.cells[l.master_shelf_pos + 1] END AS shelf_cell
  FROM sheet_rows s JOIN wb_loaded l ON s.upload_id = l.upload_id AND s.sheet_no = l.master_sheet_no
  WHERE s.row_no >= 1
),
wb_master_all AS (
  SELECT upload_id, row_no,
         CASE WHEN regexp_full_match(code_cell, '<NUMERIC_CODE>')
              THEN regexp_extract(code_cell, '^0*([0-9]+)', 1) ELSE code_cell END AS code,
         product,
         CASE WHEN shelf_cell IS NULL OR shelf_cell = '' OR shelf_cell IN ('NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>')
              THEN NULL ELSE shelf_cell END AS shelf
  FROM wb_master_cells
  WHERE code_cell IS NOT NULL AND code_cell <> ''
    AND code_cell NOT IN ('NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>')
    AND product IS NOT NULL AND product <> ''
    AND product NOT IN ('NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>')
),
wb_master AS (
  SELECT upload_id, code, row_no, product, shelf
  FROM (SELECT *, row_number() OVER (PARTITION BY upload_id, code ORDER BY row_no) AS rk FROM wb_master_all)
  WHERE rk = 1
),
wb_looked AS (
  SELECT l.upload_id, l.row_no, l.qty,
         coalesce(m.product, '（不明：マスター未登録）') AS product,
         coalesce(l.shelf, m.shelf, '-') AS shelf
  FROM wb_lines l LEFT JOIN wb_master m ON l.upload_id = m.upload_id AND l.code = m.code
),
wb_all_totals AS (
  SELECT upload_id, product, CAST(sum(qty) AS BIGINT) AS qty, arg_min(shelf, row_no) AS shelf
  FROM wb_looked GROUP BY upload_id, product
),
wb_valid AS (
  SELECT c.upload_id, c.store_code, c.slot_no, c.file_name FROM chosen c
  JOIN wb_loaded l USING (upload_id)
  WHERE c.source = 'workbook' AND c.file_name IS NOT NULL
)
