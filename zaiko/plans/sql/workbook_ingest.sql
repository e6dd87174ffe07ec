WITH {{workbooks}},
line_counts AS (SELECT upload_id, count(*) AS n FROM wb_lines GROUP BY upload_id),
master_counts AS (SELECT upload_id, count(*) AS n FROM wb_master GROUP BY upload_id)
SELECT s.upload_id, s.store_code, s.slot_no, s.file_name, s.error_code,
       CASE WHEN s.error_code IS NULL THEN CAST(coalesce(lc.n, 0) AS BIGINT) END AS stock_lines,
       CASE WHEN s.error_code IS NULL THEN CAST(coalesce(mc.n, 0) AS BIGINT) END AS master_rows
FROM wb_status s LEFT JOIN line_counts lc USING (upload_id) LEFT JOIN master_counts mc USING (upload_id)
