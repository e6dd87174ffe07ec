wb_aliases(sheet_role, role, alias, priority) AS (
  VALUES
    ('main', 'code', 'janコード', 0), ('main', 'code', 'jan', 1), ('main', 'code', 'janコード', 2),
    ('main', 'code', 'jan_code', 3), ('main', 'code', 'barcode', 4), ('main', 'code', 'バーコード', 5),
    ('main', 'code', '商品コード', 6),
    ('master', 'code', 'janコード', 0), ('master', 'code', 'jan', 1), ('master', 'code', 'janコード', 2),
    ('master', 'code', 'jan_code', 3), ('master', 'code', 'barcode', 4), ('master', 'code', 'バーコード', 5),
    ('master', 'code', '商品コード', 6),
    ('main', 'qty', '個数', 0), ('main', 'qty', '数量', 1), ('main', 'qty', '在庫数', 2), ('main', 'qty', '在庫', 3),
    ('main', 'qty', 'stock', 4), ('main', 'qty', 'quantity', 5), ('main', 'qty', 'qty', 6),
    ('master', 'product', '商品名', 0), ('master', 'product', '品名', 1), ('master', 'product', '製品名', 2),
    ('master', 'product', '品番', 3), ('master', 'product', '商品', 4), ('master', 'product', 'アイテム名', 5),
    ('master', 'product', 'item', 6), ('master', 'product', 'product', 7),
    ('main', 'shelf', '棚番', 0), ('main', 'shelf', '棚', 1), ('main', 'shelf', 'shelf', 2),
    ('main', 'shelf', 'ロケーション', 3), ('main', 'shelf', 'location', 4), ('main', 'shelf', '配置', 5),
    ('main', 'shelf', '売り場', 6),
    ('master', 'shelf', '棚番', 0), ('master', 'shelf', '棚', 1), ('master', 'shelf', 'shelf', 2),
    ('master', 'shelf', 'ロケーション', 3), ('master', 'shelf', 'location', 4), ('master', 'shelf', '配置', 5),
    ('master', 'shelf', '売り場', 6)
)
