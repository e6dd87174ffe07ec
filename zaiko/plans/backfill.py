"""Backfilled history: the runs that saving after every upload would have left, and their differences."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zaiko.operators import backfill
from zaiko.operators.compare import with_position
from zaiko.operators.history import HistoryStore
from zaiko.operators.joins import join_small
from zaiko.plans.flows import TableFlow
from zaiko.session import shared_dir

RUN_COLUMNS = ["store_code", "run_no", "upload_id", "file_names", "saved_at", "file_count", "product_count"]


def _runs_and_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The runs (checkpointed, as they are read several times) and their comparison rows."""
    shared_dir(spark)
    flow = TableFlow.load(spark, tables_dir)
    runs = backfill.runs_by_arrival(flow.inv.uploads.where(F.col("source") == flow.source)).checkpoint()
    return runs, backfill.run_rows(runs, flow.all_totals)


def _counted(runs: DataFrame, rows: DataFrame) -> DataFrame:
    counts = rows.groupBy(F.col("store_code").alias("upload_id")).agg(F.count(F.lit(1)).alias("product_count"))
    return runs.join(counts, "upload_id", "left").withColumn(
        "product_count", F.coalesce("product_count", F.lit(0).cast("bigint"))
    )


def history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per run that daily use would have saved, in saving order within each store."""
    return _counted(*_runs_and_rows(spark, tables_dir)).select(*RUN_COLUMNS)


def save_backfill(spark: SparkSession, tables_dir: str, history_dir: str) -> None:
    """Write the runs and their comparison rows into a history folder.

    Runs that the history already holds are skipped. A save that stopped
    partway left no visible run, so calling this again completes it.
    """
    store = HistoryStore(spark, history_dir)
    runs, rows = _runs_and_rows(spark, tables_dir)
    pending = _counted(runs, rows).join(store.runs().select("run_key"), "run_key", "left_anti").checkpoint()
    keyed = (
        with_position(rows)
        .withColumnRenamed("store_code", "upload_id")
        .join(pending.select("upload_id", "store_code", "run_key"), "upload_id")
    )
    batch = uuid.uuid4().hex
    store.write_keyed_rows(keyed, batch)
    store.commit_runs(pending, batch, [F.col("saved_at").asc_nulls_first(), F.col("upload_id").asc()])


def comparison_history_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that differ between each saved run of a store and the run before it."""
    runs, rows = _runs_and_rows(spark, tables_dir)
    numbered = runs.select("store_code", "run_no", F.col("upload_id").alias("run"))
    earlier = numbered.select("store_code", (F.col("run_no") + 1).alias("run_no"), F.col("run").alias("prev_run"))
    pairs = numbered.join(earlier, ["store_code", "run_no"])
    values = rows.select(
        "home_store", F.col("store_code").alias("run"), "product", "shelf", F.col("qty_new").alias("qty"), "delta", "rate_label"
    )
    return join_small(backfill.run_differences(values, pairs, within=("home_store",)), pairs, "run").select(
        "store_code", "run_no", "product", "change", "prev_shelf", "shelf", "prev_qty", "qty",
        "prev_delta", "delta", "prev_rate_label", "rate_label",
    )


def compare_saved_runs(store: HistoryStore, run_seq: int, prev_run_seq: int) -> DataFrame:
    """What changed between any two runs of a saved history (not only neighbours)."""
    rows = store.replay().where(F.col("run_seq").isin(run_seq, prev_run_seq)).select(
        F.col("run_seq").alias("run"), "product", "shelf", F.element_at("quantities", -1)["qty"].alias("qty"), "delta", "rate_label"
    )
    pair = store.spark.range(1).select(F.lit(run_seq).alias("run"), F.lit(prev_run_seq).alias("prev_run"))
    return backfill.run_differences(rows, pair).drop("run")
