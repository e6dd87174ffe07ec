"""Upload slots: re-uploads, late arrivals and the valid snapshots of each store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zaiko.functions.constants import SNAPSHOT_LABEL_INFIX

def _earliest() -> Column:
    return F.lit("0001-01-01 00:00:00").cast("timestamp")


def arrival_order() -> Column:
    """Later arrival wins; a missing arrival time ranks lowest; ties go to the greater id."""
    return F.struct(F.coalesce(F.col("uploaded_at"), _earliest()).alias("at"), F.col("upload_id").alias("id"))


def slot_upsert(uploads: DataFrame) -> DataFrame:
    """One row per (store_code, slot_no): the upload that replaced all others in the slot.

    ``replaced`` counts the other uploads of the slot; ``has_file`` tells whether
    the chosen upload carries a file. The latest upload is a ``max_by`` over the
    slot, so map-side partial aggregation keeps even a slot with very many
    re-uploads from landing whole in one task.
    """
    chosen = F.max_by(
        F.struct("upload_id", "source", "file_name", "main_sheet", "master_sheet", "uploaded_at"),
        arrival_order(),
    )
    return (
        uploads.groupBy("store_code", "slot_no")
        .agg(chosen.alias("c"), (F.count(F.lit(1)) - 1).cast("int").alias("replaced"))
        .select(
            "store_code",
            "slot_no",
            F.col("c.upload_id").alias("upload_id"),
            F.col("c.source").alias("source"),
            F.col("c.file_name").alias("file_name"),
            F.col("c.file_name").isNotNull().alias("has_file"),
            "replaced",
            F.col("c.main_sheet").alias("main_sheet"),
            F.col("c.master_sheet").alias("master_sheet"),
            F.col("c.uploaded_at").alias("uploaded_at"),
        )
    )


def previous_upload_of_slot(uploads: DataFrame) -> DataFrame:
    """For slots with two or more uploads carrying a file: the chosen upload and the one just before it.

    Both are ordered as in :func:`slot_upsert`. Columns: store_code, slot_no,
    new_upload_id, old_upload_id.
    """
    with_file = uploads.where(F.col("file_name").isNotNull())
    w = Window.partitionBy("store_code", "slot_no").orderBy(
        F.coalesce("uploaded_at", _earliest()).desc(), F.col("upload_id").desc()
    )
    ranked = with_file.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= 2)
    chosen = slot_upsert(uploads).where("has_file").select("store_code", "slot_no", F.col("upload_id").alias("new_upload_id"))
    pairs = ranked.groupBy("store_code", "slot_no").agg(
        F.max(F.when(F.col("_rank") == 1, F.col("upload_id"))).alias("_first"),
        F.max(F.when(F.col("_rank") == 2, F.col("upload_id"))).alias("old_upload_id"),
    )
    return (
        chosen.join(pairs, ["store_code", "slot_no"])
        .where(F.col("_first") == F.col("new_upload_id"))
        .where(F.col("old_upload_id").isNotNull())
        .select("store_code", "slot_no", "new_upload_id", "old_upload_id")
    )


def late_uploads(uploads: DataFrame) -> DataFrame:
    """Uploads that arrived after an upload of a later slot of the same store.

    For an upload u in slot s arriving at t, its overtakers are the uploads of
    the same store with a slot above s that arrived strictly before t. Rather
    than pairing uploads with each other, every upload v is copied once into
    each lower slot of its store (a store has a bounded number of slots), and
    the copies and the uploads of each (store, slot) are ordered by arrival
    time: a running count and maximum over the copies seen so far give each
    upload's overtakers. Everything is linear in uploads times slots.
    """
    timed = uploads.where(F.col("uploaded_at").isNotNull()).select("upload_id", "store_code", "slot_no", "uploaded_at")
    slots = timed.select("store_code", F.col("slot_no").alias("probe_slot")).distinct()
    copies = timed.join(slots, "store_code").where(F.col("probe_slot") < F.col("slot_no")).select(
        "store_code",
        "probe_slot",
        "uploaded_at",
        F.lit(None).cast("bigint").alias("upload_id"),
        F.col("slot_no").alias("overtaker_slot"),
        F.lit(1).alias("kind"),
    )
    probes = timed.select(
        "store_code",
        F.col("slot_no").alias("probe_slot"),
        "uploaded_at",
        "upload_id",
        F.lit(None).cast("int").alias("overtaker_slot"),
        F.lit(0).alias("kind"),
    )
    # At equal arrival times an upload comes before the copies: only strictly earlier ones count.
    w = Window.partitionBy("store_code", "probe_slot").orderBy("uploaded_at", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = probes.unionByName(copies).select(
        "*",
        F.sum("kind").over(w).alias("overtaken_by"),
        F.max("overtaker_slot").over(w).alias("latest_overtaker_slot"),
    )
    return running.where((F.col("kind") == 0) & (F.col("overtaken_by") > 0)).select(
        "upload_id",
        "store_code",
        F.col("probe_slot").alias("slot_no"),
        "uploaded_at",
        F.col("overtaken_by").cast("bigint").alias("overtaken_by"),
        F.col("latest_overtaker_slot").cast("int").alias("latest_overtaker_slot"),
    )


def snapshot_label(slot_no: Column, file_name: Column) -> Column:
    """Display label of a snapshot, e.g. '3番目(feb.xlsx)'."""
    return F.concat(slot_no.cast("string"), F.lit(SNAPSHOT_LABEL_INFIX), file_name, F.lit(")"))


def snapshot_sequence(valid: DataFrame) -> DataFrame:
    """Order a store's valid snapshots and mark oldest, newest and comparability.

    ``valid`` has one row per valid snapshot: store_code, slot_no, upload_id,
    file_name. Per-store figures are window aggregates over the store; a store
    has one row per slot here, so each window is as small as its slot list.
    Also carried: the store's valid slots ascending (``slots``), ``oldest_slot``
    and ``newest_slot``.
    """
    store = Window.partitionBy("store_code")
    seq = valid.select(
        "*",
        F.min("slot_no").over(store).alias("oldest_slot"),
        F.max("slot_no").over(store).alias("newest_slot"),
        F.count(F.lit(1)).over(store).cast("int").alias("snapshot_count"),
        F.array_sort(F.collect_list("slot_no").over(store)).alias("slots"),
    )
    return seq.select(
        "store_code",
        "slot_no",
        "upload_id",
        snapshot_label(F.col("slot_no"), F.col("file_name")).alias("label"),
        (F.col("slot_no") == F.col("oldest_slot")).alias("is_oldest"),
        (F.col("slot_no") == F.col("newest_slot")).alias("is_newest"),
        "snapshot_count",
        (F.col("snapshot_count") >= 2).alias("comparable"),
        "file_name",
        "slots",
        "oldest_slot",
        "newest_slot",
    )
