WITH {{slots}}, {{table_lines}}, {{workbooks}}, {{sequences}},
per_store AS (
  SELECT c.store_code, any_value(c.source) AS source,
         CAST(count(v.upload_id) AS INTEGER) AS valid_snapshots,
         CAST(count(*) FILTER (WHERE c.file_name IS NULL) AS INTEGER) AS empty_slots,
         CAST(count(*) FILTER (WHERE c.file_name IS NOT NULL AND s.error_code IS NOT NULL) AS INTEGER) AS failed_uploads,
         coalesce(list_sort(list(DISTINCT s.error_code) FILTER (WHERE s.error_code IS NOT NULL AND c.file_name IS NOT NULL)), []) AS errors
  FROM chosen c
  LEFT JOIN all_valid v ON v.upload_id = c.upload_id
  LEFT JOIN wb_status s ON s.upload_id = c.upload_id
  GROUP BY c.store_code
)
SELECT * FROM per_store WHERE valid_snapshots < 2
