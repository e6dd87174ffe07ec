WITH {{workbooks}}
SELECT upload_id, row_no, code, qty, shelf FROM wb_lines
