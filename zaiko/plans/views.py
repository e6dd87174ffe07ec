"""Views over the store comparison: dashboard totals, filters, presets and reports.

Each view takes a data folder, or a saved comparison, from which it is served
without working the comparison out again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zaiko.functions.constants import DECREASE_PRESETS, INCREASE_PRESETS, STOCK_BANDS
from zaiko.operators import filters as flt
from zaiko.operators import report as rpt
from zaiko.operators import requests as req
from zaiko.operators.compare import with_position
from zaiko.operators.saved import SavedComparison
from zaiko.plans.flows import WHOLE_STORE_LINES, TableFlow
from zaiko.sources import schemas, workbook_writer

# Search pattern of the product search view: tea, full-width "minamo", or shelves starting "a-".
SEARCH_PATTERN = "tea|ｍｉｎａｍｏ|^a-"
# Filter set of the combined view: search 'a', stock 10-19, change within -50%..0%.
COMBINED_FILTERS = {"search": "a", "stock": "10-19", "change": "decrease within 50"}
# Filter set of the exported report: search '茶' (tea), no stock preset, change within 0%..+50%.
REPORT_FILTERS = {"search": "茶", "stock": None, "change": "increase within 50"}


def _cmp(spark: SparkSession, source: str | SavedComparison) -> DataFrame:
    """The comparison with shelf-order positions."""
    return source.rows() if isinstance(source, SavedComparison) else TableFlow.load(spark, source).comparison


def _rows(spark: SparkSession, source: str | SavedComparison) -> DataFrame:
    """The comparison, for views that do not show shelf order: saved, or worked out from a data folder."""
    return source.rows() if isinstance(source, SavedComparison) else TableFlow.load(spark, source).derived


def _sized_rows(spark: SparkSession, source: str | SavedComparison) -> tuple[DataFrame, bool]:
    """The comparison without positions, and whether every store is small enough for one task to hold its report."""
    if isinstance(source, SavedComparison):
        return source.rows(), (source.summary().agg(F.max("products")).first()[0] or 0) <= WHOLE_STORE_LINES
    flow = TableFlow.load(spark, source)
    return flow.derived, flow.whole_stores


def comparison_summary(spark: SparkSession, source: str | SavedComparison) -> DataFrame:
    """Per store: products, up, down, unregistered rows and status over the unfiltered comparison."""
    totals = source.summary() if isinstance(source, SavedComparison) else rpt.comparison_summary(_rows(spark, source))
    return totals.select("store_code", "products", "up", "down", "unregistered", "status")


def rate_labels(spark: SparkSession, source: str | SavedComparison) -> DataFrame:
    """Rate value and label for every distinct (oldest, newest) quantity pair in the comparisons."""
    return _rows(spark, source).select("qty_old", "qty_new", "rate", "rate_label").distinct()


def warehouse_rows(spark: SparkSession, source: str | SavedComparison) -> DataFrame:
    """Rows labelled warehouse, split into no usable shelf at all and a shelf without a digit."""
    cmp = _rows(spark, source)
    return cmp.where(F.col("shelf") == "倉庫").select(
        "store_code",
        "product",
        F.when(F.col("raw_shelf").isNull(), "no_shelf").otherwise("no_digit").alias("reason"),
        "raw_shelf",
        "qty_new",
    )


def search_products(spark: SparkSession, source: str | SavedComparison) -> DataFrame:
    """Rows whose product or shelf label matches the search pattern, case-insensitively."""
    found = source.filtered(SEARCH_PATTERN) if isinstance(source, SavedComparison) else _rows(spark, source).where(flt.search_predicate(SEARCH_PATTERN))
    return found.select("store_code", "product", "shelf", "qty_old", "qty_new", "delta", "rate_label")


def restocked_products(spark: SparkSession, source: str | SavedComparison) -> DataFrame:
    """Listed at exactly zero in the oldest snapshot and in stock again in the newest."""
    return _rows(spark, source).where(flt.restocked()).select("store_code", "product", "shelf", "qty_new")


def new_products(spark: SparkSession, source: str | SavedComparison) -> DataFrame:
    """Absent from the oldest snapshot and in stock in the newest, with the first slot it appeared in."""
    return (
        _rows(spark, source)
        .where(flt.new_in_stock())
        .select("store_code", "product", "shelf", "qty_new", F.col("first_slot_no").cast("int").alias("first_slot_no"))
    )


def out_of_stock(spark: SparkSession, source: str | SavedComparison) -> DataFrame:
    """Newest quantity exactly zero; ``vanished`` when the product had no row in the newest snapshot."""
    return _rows(spark, source).where(flt.out_of_stock()).select(
        "store_code", "product", "shelf", "qty_old", "vanished"
    )


def stock_bands(spark: SparkSession, source: str | SavedComparison) -> DataFrame:
    """The stock preset band of each product in stock in the newest snapshot."""
    band = reduce(
        lambda acc, name: acc.when(flt.stock_band(name), F.lit(name)),
        list(STOCK_BANDS)[1:],
        F.when(flt.stock_band(list(STOCK_BANDS)[0]), F.lit(list(STOCK_BANDS)[0])),
    )
    return (
        _rows(spark, source)
        .where(F.col("qty_new") >= 1)
        .select("store_code", "product", band.alias("band"), "qty_new")
    )


def _rate_presets(cmp: DataFrame, presets: list[int], predicate) -> DataFrame:
    """One row per product and matching preset; the presets are a short fixed list."""
    tagged = cmp.select(
        "store_code",
        "product",
        "rate",
        F.array(*[F.when(predicate(p), F.lit(p)) for p in presets]).alias("_pcts"),
    )
    return (
        tagged.select("store_code", "product", "rate", F.explode("_pcts").alias("pct"))
        .where(F.col("pct").isNotNull())
        .select("store_code", "product", F.col("pct").cast("int").alias("pct"), "rate")
    )


def decrease_within(spark: SparkSession, source: str | SavedComparison) -> DataFrame:
    """For each decrease preset, products whose rate lies in [-pct, 0]."""
    return _rate_presets(_rows(spark, source), DECREASE_PRESETS, flt.decrease_within)


def increase_within(spark: SparkSession, source: str | SavedComparison) -> DataFrame:
    """For each increase preset, products whose rate lies in [0, pct]."""
    return _rate_presets(_rows(spark, source), INCREASE_PRESETS, flt.increase_within)


def doubled_stock(spark: SparkSession, source: str | SavedComparison) -> DataFrame:
    """Products whose stock at least doubled (rate >= 100)."""
    return (
        _rows(spark, source)
        .where(flt.increase_at_least())
        .select("store_code", "product", "qty_old", "qty_new", "rate", "rate_label")
    )


def combined_filters(spark: SparkSession, source: str | SavedComparison) -> DataFrame:
    """Search, stock preset and change preset applied together to every store's comparison."""
    return flt.apply_filters(_cmp(spark, source), **COMBINED_FILTERS).select(
        "store_code", "product", "shelf", "qty_new", "rate", "position"
    )


def match_count(spark: SparkSession, source: str | SavedComparison) -> DataFrame:
    """Per store: rows kept by the combined filter set next to all rows."""
    return flt.match_count(_rows(spark, source), **COMBINED_FILTERS)


def filtered_report(rows: DataFrame, search=None, stock=None, change=None, whole_stores: bool = False) -> DataFrame:
    """Report rows of the comparison rows matching a filter set, numbered in shelf order.

    ``rows`` is the comparison without positions; only the matching rows are
    numbered, so positions run 1..n within each store's report. ``whole_stores``
    is that of :func:`with_position`.
    """
    kept = with_position(flt.apply_filters(rows, search, stock, change), whole_stores=whole_stores)
    return rpt.report_rows(kept, reposition=False)


def filtered_report_export(spark: SparkSession, source: str | SavedComparison) -> DataFrame:
    """The report table of rows matching the report filter set, per store, in shelf order."""
    rows, whole_stores = _sized_rows(spark, source)
    return filtered_report(rows, **REPORT_FILTERS, whole_stores=whole_stores)


def export_filtered_report(spark: SparkSession, tables_dir: str, out_dir: str, fmt: str = "parquet") -> None:
    """Write the filtered report partitioned by store; stores without matches write nothing."""
    rpt.write_report(filtered_report_export(spark, tables_dir), out_dir, fmt)


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(schemas.REPORT_REQUESTS).parquet(f"{tables_dir}/report_requests.parquet")


def requested_reports(spark: SparkSession, tables_dir: str, saved: SavedComparison | None = None) -> DataFrame:
    """Every user's report request answered with that user's own filters, headers first, in shelf order."""
    return _report_lines(spark, tables_dir, *_sized_rows(spark, saved or tables_dir))


def _report_lines(spark: SparkSession, tables_dir: str, rows: DataFrame, whole_reports: bool) -> DataFrame:
    answers = req.answer_requests(_requests(spark, tables_dir), rows, whole_reports)
    return rpt.report_lines(answers.withColumn("product_label", rpt.truncate_name(F.col("product"))), "request_id")


def write_requested_reports(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write one CSV report per answered request, and the requests refused for a broken search."""
    rpt.write_report_files(requested_reports(spark, tables_dir), f"{out_dir}/reports", "request_id")
    req.refused_requests(_requests(spark, tables_dir)).write.mode("errorifexists").parquet(f"{out_dir}/refused")


def report_workbooks(spark: SparkSession, tables_dir: str, saved: SavedComparison | None = None) -> DataFrame:
    """Every answered report request as a coloured workbook file."""
    rows, whole_reports = _sized_rows(spark, saved or tables_dir)
    return workbook_writer.report_workbooks(_report_lines(spark, tables_dir, rows, whole_reports), "request_id", whole_reports)


def write_report_workbooks(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write one .xlsx file per answered request into a folder that all executors have mounted."""
    workbook_writer.write_workbook_files(report_workbooks(spark, tables_dir), "request_id", out_dir)
