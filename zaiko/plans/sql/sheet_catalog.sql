SELECT upload_id, sheet_no, sheet_name,
       CAST(coalesce(max(len(cells)) FILTER (WHERE row_no = 0), 0) AS INTEGER) AS header_cells,
       CAST(count(*) FILTER (WHERE row_no >= 1) AS BIGINT) AS data_rows
FROM sheet_rows GROUP BY upload_id, sheet_no, sheet_name
