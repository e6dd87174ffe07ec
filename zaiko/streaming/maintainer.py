"""Keep store comparisons and stock-out alerts current while uploads stream in.

Uploads, stock lines and master rows arrive as three streams (for example
Parquet files landing in three folders). They are unioned into one stream of
tagged rows, so one micro-batch sees whatever arrived together, and each
micro-batch is handled by ``foreachBatch``:

1. the batch's rows are appended to state tables under ``state/<table>/batch=<id>``,
   in a fixed number of buckets by upload; a replayed batch (after a restart)
   overwrites its own folder, so nothing is stored twice;
2. the product totals of the uploads that got lines or master rows are worked out
   from those uploads' own rows and kept as state too;
3. the stores touched by the batch are found, and their slots are resolved again
   from every upload received so far (a re-upload replaces its slot, a late file takes
   its own slot position). Their comparison and stock-out alerts follow from the kept
   totals of the files in their slots, with the same operators as the batch jobs; no
   earlier stock line is read again;
4. results are written partitioned by store with dynamic partition overwrite,
   so a store's partition always holds its latest state and an alert that is
   no longer true disappears;
5. every so many batches the state is merged into few files, without the lines of
   replaced uploads. A pointer to the merged state is added when it is complete, and
   the folders before it are not read any more.

The streaming checkpoint records which files each batch consumed; together
with the idempotent writes above, a restart neither loses nor repeats an upload.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from zaiko.operators.compare import COMPARISON_COLUMNS
from zaiko.operators.joins import checked_small, join_small
from zaiko.operators.slots import slot_upsert
from zaiko.plans.analysis import stockout_alerts
from zaiko.plans.flows import TableFlow
from zaiko.sources import schemas
from zaiko.sources.tables import Inventory
from zaiko.sources.versions import read_or_empty

_KINDS = {"uploads": schemas.UPLOADS, "stock_counts": schemas.STOCK_COUNTS, "product_master": schemas.PRODUCT_MASTER}

# Buckets of uploads that each batch's state is stored in. Existing state keeps its number.
BUCKETS = 128
# Batches after which the state is merged.
MERGE_EVERY = 50

_TOTALS = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("qty", T.LongType()),
        T.StructField("lines", T.LongType()),
        T.StructField("negative_lines", T.LongType()),
        T.StructField("shelf", T.StringType()),
        T.StructField("as_of", T.LongType()),  # the batch that worked the upload's totals out
    ]
)
_STATE = _KINDS | {"totals": _TOTALS}
_MERGED = T.StructType().add("upto", "long").add("folder", "string")


def _bucket() -> Column:
    return F.pmod(F.xxhash64("upload_id"), F.lit(BUCKETS)).cast("int")


def _envelope(df: DataFrame, kind: str) -> DataFrame:
    """Tag a stream's rows with their table and pack them into that table's struct column; the others are null."""
    packed = [(F.struct(*df.columns) if name == kind else F.lit(None).cast(schema)).alias(name) for name, schema in _KINDS.items()]
    return df.select(F.lit(kind).alias("kind"), "upload_id", *packed)


def read_arrivals(spark: SparkSession, folders: dict[str, str], files_per_trigger: int | None = None) -> DataFrame:
    """One stream of tagged rows from the uploads, stock_counts and product_master folders."""
    streams = []
    for kind, schema in _KINDS.items():
        reader = spark.readStream.schema(schema)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        streams.append(_envelope(reader.parquet(folders[kind]), kind))
    return streams[0].unionByName(streams[1]).unionByName(streams[2])


class ComparisonMaintainer:
    """foreachBatch handler that maintains per-store comparison and alert tables."""

    def __init__(self, spark: SparkSession, state_dir: str, output_dir: str, merge_every: int = MERGE_EVERY):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.output_dir = output_dir.rstrip("/")
        self.merge_every = merge_every

    def _merged(self) -> tuple[int, str | None]:
        """The last batch in the merged state, and its folder."""
        pointers = read_or_empty(self.spark, f"{self.state_dir}/merged", _MERGED)
        latest = pointers.agg(F.max(F.struct("upto", "folder")).alias("latest")).first().latest
        return (latest.upto, f"{self.state_dir}/{latest.folder}") if latest else (-1, None)

    def _state(self, kind: str, upto_batch: int, buckets: list[int] | None = None) -> DataFrame:
        """Rows received up to a batch, read from the given buckets only (all if None)."""
        schema = T.StructType([*_STATE[kind].fields, T.StructField("bucket", T.IntegerType())])
        merged, folder = self._merged()
        parts = [self.spark.read.schema(schema).parquet(f"{folder}/{kind}")] if folder else []
        if merged < upto_batch:
            # Batches are numbered without gaps, and each has written all tables.
            since = [f"{self.state_dir}/{kind}/batch={number}" for number in range(merged + 1, upto_batch + 1)]
            reader = self.spark.read.schema(schema.add("batch", "long")).option("basePath", f"{self.state_dir}/{kind}")
            parts.append(reader.parquet(*since).drop("batch"))
        rows = reduce(DataFrame.unionByName, parts)
        if buckets is not None:
            rows = rows.where(F.col("bucket").isin(buckets))
        return rows.drop("bucket")

    def _write(self, rows: DataFrame, path: str) -> None:
        """Write rows in buckets: one file each, or several where an upload is very large."""
        bucketed = rows.withColumn("bucket", _bucket()).hint("rebalance", "bucket")
        bucketed.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(path)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        for kind in _KINDS:
            self._write(batch.where(F.col("kind") == kind).select(f"{kind}.*"), f"{self.state_dir}/{kind}/batch={batch_id}")
        # From here on the batch is read from the state, of which a few columns are enough.
        arrived = {kind: self._arrived(kind, batch_id) for kind in _KINDS}
        with_lines = checked_small(arrived["stock_counts"].union(arrived["product_master"]).distinct())
        self._total(with_lines, batch_id)
        touched = with_lines.union(arrived["uploads"]).distinct()
        stores = self._state("uploads", batch_id).join(touched, "upload_id", "left_semi").select("store_code").distinct()
        self._refresh(checked_small(stores), batch_id)
        if (batch_id + 1) % self.merge_every == 0:
            self._merge(batch_id)

    def _arrived(self, kind: str, batch_id: int) -> DataFrame:
        """(upload_id): the uploads that a batch brought rows of."""
        return self.spark.read.schema(_KINDS[kind]).parquet(f"{self.state_dir}/{kind}/batch={batch_id}").select("upload_id").distinct()

    def _buckets_of(self, ids: DataFrame) -> list[int]:
        return [row[0] for row in ids.select(_bucket()).distinct().collect()]  # at most BUCKETS numbers

    def _inventory(self, uploads: DataFrame, **lines: DataFrame) -> Inventory:
        empty = {name: self.spark.createDataFrame([], schema) for name, schema in schemas.TABLES.items()}
        return Inventory(**{**empty, "uploads": uploads, **lines})

    def _total(self, ids: DataFrame, batch_id: int) -> None:
        """Keep the product totals of uploads that got lines or master rows, from these uploads' rows alone."""
        buckets = self._buckets_of(ids)
        lines = {
            kind: self._state(kind, batch_id, buckets).join(ids, "upload_id", "left_semi") for kind in ("stock_counts", "product_master")
        }
        totals = TableFlow(self._inventory(self._state("uploads", batch_id), **lines)).all_totals
        self._write(totals.withColumn("as_of", F.lit(batch_id).cast("bigint")), f"{self.state_dir}/totals/batch={batch_id}")

    def _totals(self, ids: DataFrame, batch_id: int, buckets: list[int] | None = None) -> DataFrame:
        """The latest totals of the given uploads."""
        rows = self._state("totals", batch_id, buckets).join(ids, "upload_id", "left_semi")
        latest = rows.groupBy("upload_id").agg(F.max("as_of").alias("as_of"))
        return join_small(rows, latest, ["upload_id", "as_of"], "left_semi")

    def _refresh(self, stores: DataFrame, batch_id: int) -> None:
        uploads = self._state("uploads", batch_id).join(stores, "store_code", "left_semi")
        ids = checked_small(slot_upsert(uploads).where("has_file").select("upload_id"))
        flow = TableFlow(self._inventory(uploads))
        flow.sequence = checked_small(flow.sequence)
        flow.all_totals = self._totals(ids, batch_id, self._buckets_of(ids)).drop("as_of")
        # Touched stores are rewritten whole. Each gets a marker row, so that the old rows of
        # a store that has no comparison or no alert any more are replaced too.
        marked = stores.select("store_code", F.lit(False).alias("_live"))
        rows = flow.comparison.select(*COMPARISON_COLUMNS, F.lit(True).alias("_live"))
        self._replace(rows.unionByName(marked, allowMissingColumns=True), "comparison")
        alerts = stockout_alerts(flow).withColumn("_live", F.lit(True))
        self._replace(alerts.unionByName(marked, allowMissingColumns=True), "alerts")

    def _merge(self, batch_id: int) -> None:
        """Write all state up to a batch as one set of buckets, and point to it.

        A replaced upload never fills its slot again, so its lines are left out.
        Those whose upload row has not arrived yet stay.
        """
        uploads, name = self._state("uploads", batch_id), f"merged-{uuid.uuid4().hex}"
        gone = uploads.join(slot_upsert(uploads).select("upload_id"), "upload_id", "left_anti").select("upload_id")
        self._write(uploads, f"{self.state_dir}/{name}/uploads")
        for kind in ("stock_counts", "product_master"):
            self._write(self._state(kind, batch_id).join(gone, "upload_id", "left_anti"), f"{self.state_dir}/{name}/{kind}")
        held = self._state("totals", batch_id).select("upload_id").distinct().join(gone, "upload_id", "left_anti")
        self._write(self._totals(held, batch_id), f"{self.state_dir}/{name}/totals")
        pointer = self.spark.range(0, 1, 1, 1).select(F.lit(batch_id).cast("bigint").alias("upto"), F.lit(name).alias("folder"))
        pointer.write.mode("append").parquet(f"{self.state_dir}/merged")

    def _replace(self, rows: DataFrame, name: str) -> None:
        """Overwrite the partitions of the stores in ``rows``, and no others.

        A store's rows are brought together first. Otherwise every task would write a
        file for every store.
        """
        writer = rows.hint("rebalance", "store_code").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("store_code").parquet(f"{self.output_dir}/{name}")

    def comparison(self) -> DataFrame:
        schema = T.StructType([*schemas.COMPARISON.fields, T.StructField("_live", T.BooleanType())])
        rows = self.spark.read.schema(schema).parquet(f"{self.output_dir}/comparison")
        return rows.where("_live").select(*COMPARISON_COLUMNS)

    def alerts(self) -> DataFrame:
        return (
            self.spark.read.schema(schemas.STOCKOUT_ALERTS).parquet(f"{self.output_dir}/alerts")
            .where("_live")
            .select("store_code", "slot_no", "product", "prev_slot_no", "prev_qty")
        )


def start(
    spark: SparkSession,
    folders: dict[str, str],
    checkpoint_dir: str,
    state_dir: str,
    output_dir: str,
    files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> tuple[StreamingQuery, ComparisonMaintainer]:
    """Start maintaining comparisons and alerts from the three arrival folders."""
    maintainer = ComparisonMaintainer(spark, state_dir, output_dir)
    writer = (
        read_arrivals(spark, folders, files_per_trigger)
        .writeStream.foreachBatch(maintainer.handle)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(), maintainer
