"""Explicit schemas of the input tables; nothing is inferred on read."""

from pyspark.sql import types as T

UPLOADS = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("store_code", T.StringType()),
        T.StructField("slot_no", T.IntegerType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("file_size", T.LongType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("main_sheet", T.StringType()),
        T.StructField("master_sheet", T.StringType()),
    ]
)

SHEET_ROWS = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("sheet_no", T.IntegerType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

STOCK_COUNTS = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("item_code", T.StringType()),
        T.StructField("qty_raw", T.StringType()),
        T.StructField("shelf", T.StringType()),
    ]
)

PRODUCT_MASTER = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("item_code", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("shelf", T.StringType()),
    ]
)

REPORT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("store_code", T.StringType()),
        T.StructField("search", T.StringType()),
        T.StructField("stock_preset", T.StringType()),
        T.StructField("change_preset", T.StringType()),
    ]
)

TABLES = {
    "uploads": UPLOADS,
    "sheet_rows": SHEET_ROWS,
    "stock_counts": STOCK_COUNTS,
    "product_master": PRODUCT_MASTER,
}

QUANTITIES = T.ArrayType(
    T.StructType([T.StructField("slot_no", T.IntegerType()), T.StructField("qty", T.LongType())])
)

COMPARISON = T.StructType(
    [
        T.StructField("store_code", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("shelf", T.StringType()),
        T.StructField("quantities", QUANTITIES),
        T.StructField("qty_old", T.LongType()),
        T.StructField("qty_new", T.LongType()),
        T.StructField("is_new", T.BooleanType()),
        T.StructField("delta", T.LongType()),
        T.StructField("rate", T.DoubleType()),
        T.StructField("rate_label", T.StringType()),
        T.StructField("position", T.IntegerType()),
    ]
)

STOCKOUT_ALERTS = T.StructType(
    [
        T.StructField("store_code", T.StringType()),
        T.StructField("slot_no", T.IntegerType()),
        T.StructField("product", T.StringType()),
        T.StructField("prev_slot_no", T.IntegerType()),
        T.StructField("prev_qty", T.LongType()),
        T.StructField("_live", T.BooleanType()),
    ]
)
