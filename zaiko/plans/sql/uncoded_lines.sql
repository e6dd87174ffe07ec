SELECT DISTINCT s.upload_id, s.row_no, u.store_code, u.slot_no, s.qty_raw
FROM stock_counts s JOIN uploads u USING (upload_id)
WHERE s.item_code IS NULL OR s.item_code = ''
