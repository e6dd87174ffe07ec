"""Fixed values that are part of the data: sentinels, header aliases, presets."""

# Product name given to every stock line whose barcode is not in its master
# ("unknown: not registered in the master"), with full-width parentheses.
UNREGISTERED = "（不明：マスター未登録）"
# Text that marks an unregistered row when counting; a real name containing it counts too.
UNREGISTERED_MARK = "不明：マスター未登録"
# Shelf label for a shelf with no digit in it ("warehouse").
WAREHOUSE = "倉庫"
# No shelf / no rate label.
DASH = "-"
# Dashboard status: "needs checking" when unregistered rows exist, else OK.
STATUS_CHECK = "要確認"
STATUS_OK = "OK"

# Header aliases per role, highest priority first. A header binds to a role when,
# stripped of white space and lower-cased, it equals the lower-cased alias.
CODE_ALIASES = ["JANコード", "JAN", "janコード", "jan_code", "barcode", "バーコード", "商品コード"]
PRODUCT_ALIASES = ["商品名", "品名", "製品名", "品番", "商品", "アイテム名", "item", "product"]
QTY_ALIASES = ["個数", "数量", "在庫数", "在庫", "stock", "quantity", "qty"]
SHELF_ALIASES = ["棚番", "棚", "shelf", "ロケーション", "location", "配置", "売り場"]

ROLE_ALIASES = {
    "code": CODE_ALIASES,
    "qty": QTY_ALIASES,
    "product": PRODUCT_ALIASES,
    "shelf": SHELF_ALIASES,
}
# Roles bound on each chosen sheet.
SHEET_ROLE_FIELDS = {"main": ["code", "qty", "shelf"], "master": ["code", "product", "shelf"]}

# Spreadsheet cell texts read as a missing value (besides null and the empty text).
NA_WORDS = ["NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None", "<NA>"]

# Sheet-name fragments that mark the master sheet: "マスタ" as typed, "master" in any case.
MASTER_SHEET_MARK = "マスタ"
MASTER_SHEET_MARK_LATIN = "master"

# Report headers: fixed columns, then the quantity columns by position
# (old stock, middle stock n, new stock; a lone quantity column is just "stock").
REPORT_FIXED_LABELS = ["商品名", "棚番", "増減数", "変動率(%)"]
OLD_STOCK_LABEL = "旧在庫"
NEW_STOCK_LABEL = "新在庫"
MIDDLE_STOCK_LABEL = "中間在庫"
LONE_STOCK_LABEL = "在庫"
SNAPSHOT_LABEL_INFIX = "番目("

# Stock presets on the newest quantity: name -> (low, high or None), bounds inclusive.
STOCK_BANDS = {
    "1-9": (1, 9),
    "10-19": (10, 19),
    "20-29": (20, 29),
    "30-39": (30, 39),
    "40+": (40, None),
}
# Change-rate presets, in percent, both ends closed, on the unrounded rate.
DECREASE_PRESETS = [10, 20, 30, 40, 50, 75]
INCREASE_PRESETS = [10, 20, 30, 40, 50, 75]
DOUBLED_PCT = 100

# Report: product names longer than this many characters are cut and get "...".
REPORT_NAME_WIDTH = 22
