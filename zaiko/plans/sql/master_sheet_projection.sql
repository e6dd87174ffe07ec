WITH {{workbooks}}
SELECT upload_id, code, row_no, product, shelf FROM wb_master
