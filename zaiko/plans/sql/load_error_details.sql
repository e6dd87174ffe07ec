WITH {{workbooks}}
SELECT s.upload_id, s.store_code, s.file_name, s.error_code,
       CASE WHEN s.error_code = 'read_main' THEN s.main_override
            WHEN s.error_code = 'read_master' THEN s.master_override
            WHEN s.error_code IN ('main_code', 'main_qty') THEN hm.sheet_name
            WHEN s.error_code IN ('master_code', 'master_product') THEN hs.sheet_name END AS sheet_name,
       CASE WHEN s.error_code IN ('main_code', 'master_code') THEN ['JANコード', 'JAN', 'janコード', 'jan_code', 'barcode', 'バーコード', '商品コード']
            WHEN s.error_code = 'main_qty' THEN ['個数', '数量', '在庫数', '在庫', 'stock', 'quantity', 'qty']
            WHEN s.error_code = 'master_product' THEN ['商品名', '品名', '製品名', '品番', '商品', 'アイテム名', 'item', 'product']
            ELSE CAST([] AS VARCHAR[]) END AS wanted,
       CASE WHEN s.error_code IN ('main_code', 'main_qty') THEN hm.cells
            WHEN s.error_code IN ('master_code', 'master_product') THEN hs.cells
            ELSE CAST([] AS VARCHAR[]) END AS actual
FROM wb_status s
LEFT JOIN wb_headers hm ON hm.upload_id = s.upload_id AND hm.sheet_no = s.main_sheet_no
LEFT JOIN wb_headers hs ON hs.upload_id = s.upload_id AND hs.sheet_no = s.master_sheet_no
WHERE s.error_code IS NOT NULL
