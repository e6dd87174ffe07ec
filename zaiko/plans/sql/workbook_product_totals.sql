WITH {{workbooks}}
SELECT upload_id, product, qty, shelf FROM wb_all_totals
