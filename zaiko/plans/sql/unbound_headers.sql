WITH {{workbooks}},
sheets AS (SELECT DISTINCT upload_id, sheet_no FROM wb_chosen),
cells AS (
  SELECT s.upload_id, s.sheet_no, unnest(h.cells) AS header, unnest(range(len(h.cells))) AS pos
  FROM sheets s JOIN wb_headers h ON h.upload_id = s.upload_id AND h.sheet_no = s.sheet_no
),
bound AS (
  SELECT DISTINCT b.upload_id, c.sheet_no, b.position AS pos
  FROM wb_bindings b JOIN wb_chosen c ON c.upload_id = b.upload_id AND c.sheet_role = b.sheet_role
)
SELECT lower(regexp_replace(c.header, '^<SPACE>+|<SPACE>+$', '', 'g')) AS header,
       count(DISTINCT c.upload_id) AS workbooks, count(*) AS cells
FROM cells c
WHERE c.header IS NOT NULL AND c.header <> ''
  AND c.header NOT IN ('NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>')
  AND NOT EXISTS (SELECT 1 FROM bound b WHERE b.upload_id = c.upload_id AND b.sheet_no = c.sheet_no AND b.pos = c.pos)
GROUP BY 1
