"""History jobs: save comparisons durably, list, replay, clear and export them again.

Each job works in a fresh history folder below the session's shared folder
(``spark.checkpoint.dir``), starting from an empty history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zaiko.functions.rates import change_direction
from zaiko.functions.shelves import is_warehouse
from zaiko.operators import report as rpt
from zaiko.operators.history import SAVED_ROW_COLUMNS, HistoryStore
from zaiko.operators.ranking import number_rows
from zaiko.plans.flows import TableFlow
from zaiko.session import fresh_subdir

# Save time used by the history jobs, so that their output is reproducible.
SAVED_AT = "2026-12-31 23:59:59"

RUN_COLUMNS = ["store_code", "file_names", "run_seq", "saved_at", "file_count", "product_count"]


def saved_history(spark: SparkSession, tables_dir: str) -> HistoryStore:
    """A new history holding one save of every comparable store."""
    flow = TableFlow.load(spark, tables_dir)
    store = HistoryStore(spark, fresh_subdir(spark, "history"))
    store.save(flow.comparison, flow.sequence, SAVED_AT)
    return store


def history_save(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save each store's comparison once per ordered file list; the saved runs."""
    return saved_history(spark, tables_dir).runs().select(*RUN_COLUMNS)


def history_save_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A save stopped after part of the stores, then rerun to completion, equals one full save.

    The stop is reproduced as it happens: the first half of the stores (in
    store_code order) are saved and committed, the next store's rows are
    written but its run is never committed, and then the full save runs again.
    """
    flow = TableFlow.load(spark, tables_dir)
    store = HistoryStore(spark, fresh_subdir(spark, "history"))
    # Worked out once, as it is saved in several steps.
    cmp, seq = flow.comparison.select(*SAVED_ROW_COLUMNS).checkpoint(), flow.sequence
    stores = number_rows(seq.where("comparable").select("store_code").distinct(), [F.col("store_code")], "n").checkpoint()
    half = stores.agg(F.ceil(F.count(F.lit(1)) / 2)).first()[0] or 0
    first_part = stores.where(F.col("n") <= half).select("store_code")
    store.save(cmp.join(first_part, "store_code", "left_semi"), seq.join(first_part, "store_code", "left_semi"), SAVED_AT)
    interrupted = stores.where(F.col("n") == half + 1).select("store_code")
    pending = store.pending_runs(
        cmp.join(interrupted, "store_code", "left_semi"), seq.join(interrupted, "store_code", "left_semi"), SAVED_AT
    )
    store.write_rows(cmp, pending, "interrupted")
    store.save(cmp, seq, SAVED_AT)
    return store.runs().select(*RUN_COLUMNS)


def history_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved runs, last saved first, with display texts."""
    return saved_history(spark, tables_dir).listing()


def history_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved comparison rows of every run, tagged with run_seq."""
    return saved_history(spark, tables_dir).replay()


def history_clear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing after saving and then clearing: empty, with the listing's columns."""
    store = saved_history(spark, tables_dir)
    store.clear()
    return store.listing()


def history_report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved run exported again in the report shape, without recomputing from the uploads."""
    return history_report_rows(saved_history(spark, tables_dir).replay())


def export_history_reports(spark: SparkSession, history_dir: str, out_dir: str, fmt: str = "parquet") -> None:
    """Write one report table per saved run (partitioned by run_seq)."""
    replayed = HistoryStore(spark, history_dir).replay()
    rpt.write_report(history_report_rows(replayed), out_dir, fmt, by="run_seq")


def history_report_rows(replayed: DataFrame) -> DataFrame:
    """Report rows of replayed runs, keeping each row's saved position."""
    return replayed.select(
        "run_seq",
        "position",
        rpt.truncate_name(F.col("product")).alias("product_label"),
        "shelf",
        "quantities",
        "delta",
        "rate_label",
        change_direction(F.col("delta")).alias("direction"),
        is_warehouse(F.col("shelf")).alias("warehouse"),
        rpt.quantity_labels(F.size("quantities")).alias("quantity_labels"),
    )
