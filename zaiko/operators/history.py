"""Durable history of saved comparisons on plain Parquet.

The history folder holds versions (see :mod:`zaiko.sources.versions`); the current
one has these tables:

- ``runs``: one row per saved run (store_code, file_names, run_key, run_seq,
  saved_at, file_count, product_count, batch).
- ``commits``: one row per save batch, appended last. Runs of a batch without
  its row are invisible, so a save counts whole or not at all.
- ``run_rows/batch=<id>``: the saved comparison rows of the runs of one save
  batch, written first. A save that stopped partway can simply be retried.

Clearing publishes a new version in which all tables are empty. No file is deleted.

A run's key is (store_code, ordered list of file names); the first save of a
key wins and later saves of it are skipped. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zaiko.operators.joins import join_small
from zaiko.operators.ranking import number_rows
from zaiko.sources.schemas import QUANTITIES
from zaiko.sources.versions import VersionedFolder, read_or_empty

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("store_code", T.StringType()),
        T.StructField("file_names", T.ArrayType(T.StringType())),
        T.StructField("run_key", T.StringType()),
        T.StructField("run_seq", T.LongType()),
        T.StructField("saved_at", T.TimestampType()),
        T.StructField("file_count", T.IntegerType()),
        T.StructField("product_count", T.LongType()),
        T.StructField("batch", T.StringType()),
    ]
)
ROWS_SCHEMA = T.StructType(
    [
        T.StructField("run_key", T.StringType()),
        T.StructField("store_code", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("shelf", T.StringType()),
        T.StructField("quantities", QUANTITIES),
        T.StructField("delta", T.LongType()),
        T.StructField("rate_label", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("batch", T.StringType()),
    ]
)
COMMITS_SCHEMA = T.StructType([T.StructField("batch", T.StringType())])
SAVED_ROW_COLUMNS = ["store_code", "product", "shelf", "quantities", "delta", "rate_label", "position"]


def run_key(store_code, file_names):
    """Stable key of a run: hash of the store and its ordered file names."""
    return F.sha2(F.to_json(F.struct(store_code.alias("s"), file_names.alias("f"))), 256)


def with_product_count(runs: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """The runs with how many comparison rows each has; ``key`` says which rows are a run's."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_products"))
    return runs.join(counts, key, "left").withColumn("product_count", F.coalesce("_products", F.lit(0).cast("bigint"))).drop("_products")


class HistoryStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = VersionedFolder(spark, root)

    # -- reading -----------------------------------------------------------

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        folder = self.versions.current()
        return read_or_empty(self.spark, f"{folder}/{name}", schema) if folder else self.spark.createDataFrame([], schema)

    def runs(self) -> DataFrame:
        """Committed runs."""
        committed = self._read("runs", RUNS_SCHEMA).join(self._read("commits", COMMITS_SCHEMA), "batch", "left_semi")
        return committed.select(*RUNS_SCHEMA.names)

    def run_rows(self) -> DataFrame:
        """The saved rows of all runs, those of a save that stopped partway included."""
        return self._read("run_rows", ROWS_SCHEMA)

    def replay(self, run_seq: int | None = None) -> DataFrame:
        """Saved comparison rows of every current run (or of one run), tagged with its run_seq.

        ``run_rows`` is partitioned by save batch and joined on it, so replaying
        one run lets Spark prune the other batches' partitions.
        """
        runs = self.runs().select("run_key", "batch", "run_seq")
        if run_seq is not None:
            runs = runs.where(F.col("run_seq") == run_seq)
        return self.run_rows().join(runs, ["run_key", "batch"]).select("run_seq", *SAVED_ROW_COLUMNS)

    def listing(self) -> DataFrame:
        """Runs last saved first, with display texts."""
        runs = self.runs()
        numbered = number_rows(runs, [F.col("run_seq").desc()], "list_position")
        return numbered.select(
            "list_position",
            "store_code",
            F.date_format("saved_at", "yyyy-MM-dd HH:mm:ss").alias("saved_text"),
            F.array_join("file_names", ", ").alias("names_text"),
            "file_count",
            "product_count",
        )

    # -- writing -----------------------------------------------------------

    def _folder(self) -> str:
        """Where to add rows: the current version, or a first empty one."""
        return self.versions.current() or self.clear()

    def new_runs(self, sequence: DataFrame, saved_at) -> DataFrame:
        """Runs of the comparable stores whose key is not saved yet, without their product_count."""
        per_store = (
            sequence.where("comparable")
            .groupBy("store_code")
            .agg(F.array_sort(F.collect_list(F.struct("slot_no", "file_name"))).alias("_files"))
            .select("store_code", F.transform("_files", lambda f: f["file_name"]).alias("file_names"))
        )
        candidates = per_store.select(
            "store_code",
            "file_names",
            run_key(F.col("store_code"), F.col("file_names")).alias("run_key"),
            F.size("file_names").cast("int").alias("file_count"),
            F.lit(saved_at).cast("timestamp").alias("saved_at"),
        )
        return candidates.join(self.runs().select("run_key"), "run_key", "left_anti")

    def pending_runs(self, comparison: DataFrame, sequence: DataFrame, saved_at) -> DataFrame:
        """Runs of the given comparison whose key is not saved yet."""
        return with_product_count(self.new_runs(sequence, saved_at), comparison, "store_code")

    def write_rows(self, comparison: DataFrame, pending: DataFrame, batch: str) -> None:
        """Write the saved rows of the pending runs as one batch (invisible until committed)."""
        rows = join_small(comparison.select(*SAVED_ROW_COLUMNS), pending.select("store_code", "run_key"), "store_code")
        self.write_keyed_rows(rows, batch)

    def write_keyed_rows(self, rows: DataFrame, batch: str) -> None:
        """Write comparison rows that carry their run's ``run_key`` as one batch."""
        rows.select("run_key", *SAVED_ROW_COLUMNS).write.mode("errorifexists").parquet(
            f"{self._folder()}/run_rows/batch={batch}"
        )

    def commit_runs(self, pending: DataFrame, batch: str, order: list | None = None) -> None:
        """Number the pending runs after the saved ones, by default in store_code order, and publish them.

        The runs may be appended as several files; the single row added to
        ``commits`` afterwards makes them all visible at once.
        """
        folder = self._folder()
        last = self.runs().agg(F.max("run_seq")).first()[0] or 0
        numbered = number_rows(pending, order or [F.col("store_code").asc()], "run_seq", start=last + 1)
        numbered.select(
            "store_code",
            "file_names",
            "run_key",
            "run_seq",
            "saved_at",
            "file_count",
            "product_count",
            F.lit(batch).alias("batch"),
        ).write.mode("append").parquet(f"{folder}/runs")
        self.spark.range(0, 1, 1, 1).select(F.lit(batch).alias("batch")).write.mode("append").parquet(f"{folder}/commits")

    def save(self, comparison: DataFrame, sequence: DataFrame, saved_at) -> str:
        """Save every store's comparison whose run key is new; returns the batch id.

        The new runs are checkpointed so that the rows written and the runs
        committed describe the same set even if the inputs change meanwhile. The
        comparison is read once: its rows are counted where they were written.
        """
        new = self.new_runs(sequence, saved_at).checkpoint()
        batch = uuid.uuid4().hex
        self.write_rows(comparison, new, batch)
        written = self.run_rows().where(F.col("batch") == batch)
        self.commit_runs(with_product_count(new, written, "run_key"), batch)
        return batch

    def clear(self) -> str:
        """Empty the history: its tables stay readable, and the next save starts at run_seq 1."""

        def write(folder: str) -> None:
            for name, schema in (("runs", RUNS_SCHEMA), ("commits", COMMITS_SCHEMA)):
                self.spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}")
            rows = self.spark.createDataFrame([], ROWS_SCHEMA).drop("batch")
            rows.write.parquet(f"{folder}/run_rows/batch=none")

        return self.versions.publish(write)
