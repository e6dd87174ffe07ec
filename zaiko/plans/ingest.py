"""Ingest jobs: validate, clean and decode the uploads; resolve slots and sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zaiko.functions.codes import canonical_code, is_numeric_code
from zaiko.functions.quantity import coerce_quantity, is_number
from zaiko.operators import lines as line_ops
from zaiko.operators import sheets as sheet_ops
from zaiko.operators import slots as slot_ops
from zaiko.plans.flows import TableFlow, WorkbookFlow
from zaiko.sources.bucketed import read_bucketed, write_bucketed
from zaiko.sources.tables import Inventory
from zaiko.sources.versions import VersionedFolder
from zaiko.sources.workbooks import decode_workbooks

# Files per ingested table; raise it so that a bucket stays at some hundred megabytes.
BUCKETS = 64


# ---------------------------------------------------------------- flat tables


def canonical_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw barcode text of both flat tables with its canonical key."""
    inv = Inventory.load(spark, tables_dir)
    raw = (
        inv.stock_counts.select("item_code")
        .unionByName(inv.product_master.select("item_code"))
        .where(F.col("item_code").isNotNull() & (F.col("item_code") != ""))
        .distinct()
    )
    return raw.select(
        F.col("item_code").alias("raw_code"),
        canonical_code(F.col("item_code")).alias("code"),
        is_numeric_code(F.col("item_code")).alias("numeric"),
    )


def quantity_coercion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw quantity text (null included) with its whole quantity."""
    inv = Inventory.load(spark, tables_dir)
    return (
        inv.stock_counts.select("qty_raw")
        .distinct()
        .select("qty_raw", coerce_quantity(F.col("qty_raw")).alias("qty"), is_number(F.col("qty_raw")).alias("is_number"))
    )


def master_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First complete master row per (upload_id, canonical code) of the flat masters."""
    flow = TableFlow.load(spark, tables_dir)
    return flow.master.select("upload_id", "code", "row_no", "product", "shelf")


def master_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each coded flat stock line with its product name, resolved shelf and quantity."""
    flow = TableFlow.load(spark, tables_dir)
    return line_ops.master_lookup(flow.lines, flow.master)


def uncoded_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock lines without a barcode, quarantined with their store and slot."""
    inv = Inventory.load(spark, tables_dir)
    return line_ops.uncoded_lines(inv.stock_counts).join(
        inv.uploads.select("upload_id", "store_code", "slot_no"), "upload_id"
    ).select("upload_id", "row_no", "store_code", "slot_no", "qty_raw")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines delivered more than once in the flat tables, with copy counts."""
    inv = Inventory.load(spark, tables_dir)
    return line_ops.repeated_lines(inv.stock_counts, inv.product_master)


def table_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table upload with a file: stock, uncoded, junk, master and unknown-code counts."""
    inv = Inventory.load(spark, tables_dir)
    return line_ops.table_ingest_counts(inv.uploads, inv.stock_counts, inv.product_master)


def write_lines_and_master(flow: TableFlow, folder: str, buckets: int) -> None:
    """Write clean stock lines and master rows in the same buckets of (upload_id, code).

    The number of files is the number of buckets, however many uploads there are.
    """
    keys = ["upload_id", "code"]
    write_bucketed(flow.lines.select("upload_id", "row_no", "code", "qty", "shelf"), f"{folder}/stock_lines", keys, buckets)
    write_bucketed(flow.master, f"{folder}/master_rows", keys, buckets)


def run_table_ingest(spark: SparkSession, tables_dir: str, out_dir: str, buckets: int = BUCKETS) -> None:
    """Write cleaned stock lines, the deduplicated master, the quarantine and the counts.

    Each run is a new version of the whole folder: a rerun after a stop
    duplicates nothing, and uploads that are gone from the input are gone here.
    """
    flow = TableFlow.load(spark, tables_dir)

    def write(folder: str) -> None:
        write_lines_and_master(flow, folder, buckets)
        line_ops.uncoded_lines(flow.inv.stock_counts).write.parquet(f"{folder}/uncoded_lines")
        table_ingest(spark, tables_dir).write.parquet(f"{folder}/ingest_counts")

    VersionedFolder(spark, out_dir).publish(write)


def ingested_flow(spark: SparkSession, tables_dir: str, ingest_dir: str) -> TableFlow:
    """The table stores' plans over lines and masters that an ingest wrote.

    Both are read in their buckets, so looking codes up and summing them shuffles neither.
    """
    flow, folder = TableFlow.load(spark, tables_dir), VersionedFolder(spark, ingest_dir).current()
    flow.lines = read_bucketed(spark, f"{folder}/stock_lines")
    flow.master = read_bucketed(spark, f"{folder}/master_rows")
    flow.all_totals = line_ops.product_totals_from(flow.lines, flow.master)
    return flow


# ---------------------------------------------------------------- workbooks


def sheet_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each workbook's sheets in tab order with header width and data row count."""
    return sheet_ops.sheet_catalog(Inventory.load(spark, tables_dir).sheet_rows)


def sheet_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main and master sheet of each workbook upload with sheets."""
    return WorkbookFlow.load(spark, tables_dir).roles.select("upload_id", "sheet_count", "main_sheet_no", "master_sheet_no")


def column_bindings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header cells bound to the code, quantity, product and shelf roles of the chosen sheets."""
    return WorkbookFlow.load(spark, tables_dir).bindings


def workbook_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One load outcome per workbook upload with a file, with line and master counts on success."""
    flow = WorkbookFlow.load(spark, tables_dir)
    return sheet_ops.ingest_counts(flow.status, flow.lines, flow.master)


def run_workbook_ingest(spark: SparkSession, tables_dir: str, out_dir: str, buckets: int = BUCKETS) -> None:
    """Write decoded stock lines, master rows and a load-status table with error details.

    Written like :func:`run_table_ingest`. A bad workbook only gets an error
    row; the others load.
    """
    flow = WorkbookFlow.load(spark, tables_dir)

    def write(folder: str) -> None:
        write_lines_and_master(flow, folder, buckets)
        status = sheet_ops.ingest_counts(flow.status, flow.lines, flow.master)
        details = sheet_ops.load_error_details(flow.status, flow.roles, flow.inv.sheet_rows).select(
            "upload_id", "sheet_name", "wanted", "actual"
        )
        status.join(details, "upload_id", "left").write.parquet(f"{folder}/load_status")

    VersionedFolder(spark, out_dir).publish(write)


def stock_line_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coded stock lines of each loaded workbook's main sheet."""
    return WorkbookFlow.load(spark, tables_dir).lines.select("upload_id", "row_no", "code", "qty", "shelf")


def master_sheet_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First complete master row per canonical code of each loaded workbook."""
    return WorkbookFlow.load(spark, tables_dir).master.select("upload_id", "code", "row_no", "product", "shelf")


def load_error_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed workbooks with the failing sheet, the wanted aliases and the headers found."""
    flow = WorkbookFlow.load(spark, tables_dir)
    return sheet_ops.load_error_details(flow.status, flow.roles, flow.inv.sheet_rows)


def unbound_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header texts of chosen sheets that bind to no role, to grow the alias lists."""
    flow = WorkbookFlow.load(spark, tables_dir)
    return sheet_ops.unbound_headers(flow.roles, flow.bindings, flow.inv.sheet_rows)


# ---------------------------------------------------------------- slots


def slot_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store slot resolved to the upload that replaced the others."""
    return slot_ops.slot_upsert(Inventory.load(spark, tables_dir).uploads).select(
        "store_code", "slot_no", "upload_id", "source", "file_name", "has_file", "replaced"
    )


def late_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads that arrived after an upload of a later slot of the same store."""
    return slot_ops.late_uploads(Inventory.load(spark, tables_dir).uploads)


def _both_flows(spark: SparkSession, tables_dir: str):
    inv = Inventory.load(spark, tables_dir)
    return TableFlow(inv), WorkbookFlow(inv)


def snapshot_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid snapshots of every store in order, with labels and oldest/newest marks."""
    table, workbook = _both_flows(spark, tables_dir)
    cols = ["store_code", "slot_no", "upload_id", "label", "is_oldest", "is_newest", "snapshot_count", "comparable"]
    return table.sequence.select(*cols).unionByName(workbook.sequence.select(*cols))


def stores_not_compared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores with fewer than two valid snapshots, with empty slots and load errors as reasons."""
    table, workbook = _both_flows(spark, tables_dir)
    slots = slot_ops.slot_upsert(table.inv.uploads)
    valid = table.valid.unionByName(workbook.valid)
    failed = workbook.status.where(F.col("error_code").isNotNull()).select("upload_id", "error_code")
    per_slot = slots.join(valid.select("upload_id", F.lit(True).alias("_valid")), "upload_id", "left").join(
        failed, "upload_id", "left"
    )
    per_store = per_slot.groupBy("store_code").agg(
        F.any_value("source").alias("source"),
        F.count_if(F.col("_valid").isNotNull()).cast("int").alias("valid_snapshots"),
        F.count_if(~F.col("has_file")).cast("int").alias("empty_slots"),
        F.count_if(F.col("has_file") & F.col("error_code").isNotNull()).cast("int").alias("failed_uploads"),
        F.array_sort(F.collect_set("error_code")).alias("errors"),
    )
    return per_store.where(F.col("valid_snapshots") < 2)


def reupload_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For re-uploaded table slots: products whose totals differ between the replacing and replaced file."""
    flow = TableFlow.load(spark, tables_dir)
    uploads = flow.inv.uploads.where(F.col("source") == "table")
    pairs = slot_ops.previous_upload_of_slot(uploads)
    totals = flow.all_totals.select("upload_id", "product", "qty")
    new = pairs.join(totals.withColumnRenamed("upload_id", "new_upload_id").withColumnRenamed("qty", "new_qty"), "new_upload_id")
    old = pairs.join(totals.withColumnRenamed("upload_id", "old_upload_id").withColumnRenamed("qty", "old_qty"), "old_upload_id")
    keys = ["store_code", "slot_no", "product"]
    both = new.select(*keys, "new_qty").join(old.select(*keys, "old_qty"), keys, "full")
    zero = F.lit(0).cast("bigint")
    return (
        both.select(*keys, F.coalesce("old_qty", zero).alias("old_qty"), F.coalesce("new_qty", zero).alias("new_qty"))
        .where(F.col("old_qty") != F.col("new_qty"))
        .withColumn("diff", F.col("new_qty") - F.col("old_qty"))
    )


def workbook_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sheet rows of every raw workbook file that can be read."""
    files = spark.read.parquet(f"{tables_dir}/workbook_files.parquet").select(F.col("file_id").alias("upload_id"), "content")
    return decode_workbooks(files).withColumnRenamed("upload_id", "file_id")
