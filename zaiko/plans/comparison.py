"""Comparison jobs over the flat (table) uploads and the decoded workbooks.

Every function takes (spark, tables_dir) and returns a lazy DataFrame with the
job's public columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zaiko.functions.constants import REPORT_FIXED_LABELS
from zaiko.operators.compare import COMPARISON_COLUMNS
from zaiko.operators.report import quantity_labels
from zaiko.operators.saved import SavedComparison
from zaiko.plans.flows import TableFlow, WorkbookFlow
from zaiko.plans.ingest import run_workbook_ingest, stores_not_compared
from zaiko.session import fresh_subdir
from zaiko.sources import schemas
from zaiko.sources.versions import VersionedFolder


def product_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid table upload and product name: summed stock and first-line shelf."""
    flow = TableFlow.load(spark, tables_dir)
    return flow.totals.select("upload_id", "store_code", "slot_no", "product", "qty", "shelf")


def snapshot_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each comparable store's products with one zero-filled quantity per valid snapshot."""
    flow = TableFlow.load(spark, tables_dir)
    return flow.aligned.select("store_code", "product", "quantities", "present_in")


def latest_shelf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw shelf of the latest valid snapshot with a usable one, per store and product."""
    flow = TableFlow.load(spark, tables_dir)
    return flow.aligned.select("store_code", "product", "raw_shelf", "from_slot_no")


def shelf_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display shelf label per store and product ('倉庫' when the shelf has no digit)."""
    flow = TableFlow.load(spark, tables_dir)
    return flow.derived.select("store_code", "product", "shelf")


def shelf_sort_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shelf order of each store's comparison with the numeric sort key and the position."""
    flow = TableFlow.load(spark, tables_dir)
    return flow.comparison.select("store_code", "product", "shelf", "shelf_value", "position")


def store_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: each store's products from oldest to newest valid snapshot with change and rate."""
    return TableFlow.load(spark, tables_dir).comparison.select(*COMPARISON_COLUMNS)


def workbook_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same comparison for stores that deliver workbooks, built from decoded sheets."""
    return WorkbookFlow.load(spark, tables_dir).comparison.select(*COMPARISON_COLUMNS)


def workbook_product_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded workbook upload and product name: summed stock and first-line shelf."""
    return WorkbookFlow.load(spark, tables_dir).all_totals.select("upload_id", "product", "qty", "shelf")


def report_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per comparable store (either source): quantity headers, snapshot labels and the fixed headers."""
    frames = []
    for flow in (TableFlow.load(spark, tables_dir), WorkbookFlow.load(spark, tables_dir)):
        frames.append(flow.sequence.where("comparable"))
    seq = frames[0].unionByName(frames[1])
    per_store = seq.groupBy("store_code").agg(
        F.array_sort(F.collect_list(F.struct("slot_no", "label"))).alias("_s"),
        F.count(F.lit(1)).cast("int").alias("_n"),
    )
    return per_store.select(
        "store_code",
        quantity_labels(F.col("_n")).alias("quantity_labels"),
        F.transform("_s", lambda s: s["label"]).alias("snapshot_labels"),
        F.array(*[F.lit(x) for x in REPORT_FIXED_LABELS]).alias("fixed_labels"),
    )


def read_comparison(spark: SparkSession, out_dir: str) -> DataFrame:
    """The comparison that one of the writers below left, with its explicit schema."""
    folder = VersionedFolder(spark, out_dir).current()
    return spark.read.schema(schemas.COMPARISON).parquet(f"{folder}/comparison").select(*COMPARISON_COLUMNS)


def write_comparison(cmp: DataFrame, folder: str) -> None:
    """Write comparison rows into a new folder, partitioned by store."""
    cmp.select(*COMPARISON_COLUMNS).write.partitionBy("store_code").parquet(f"{folder}/comparison")


def run_store_comparison(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the table stores' comparison (partitioned by store) and the stores left uncompared.

    Each run is a new version of the whole folder, so a store that can no
    longer be compared has no old rows there.
    """

    def write(folder: str) -> None:
        write_comparison(TableFlow.load(spark, tables_dir).comparison, folder)
        stores_not_compared(spark, tables_dir).write.parquet(f"{folder}/stores_not_compared")

    VersionedFolder(spark, out_dir).publish(write)


def run_workbook_comparison(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Decode and check the workbooks, then write their stores' comparison partitioned by store."""
    run_workbook_ingest(spark, tables_dir, f"{out_dir}/ingest")
    VersionedFolder(spark, out_dir).publish(lambda folder: write_comparison(WorkbookFlow.load(spark, tables_dir).comparison, folder))


def save_comparison(spark: SparkSession, tables_dir: str, out_dir: str) -> SavedComparison:
    """Work out the table stores' comparison once and save it for all its views."""
    saved = SavedComparison(spark, out_dir)
    saved.save(TableFlow.load(spark, tables_dir).comparison)
    return saved


def store_dashboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many products each pair of filter presets leaves per store, served from one saved comparison."""
    return save_comparison(spark, tables_dir, fresh_subdir(spark, "dashboards")).preset_counts()
