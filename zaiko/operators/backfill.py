"""The comparison history that daily use would have left, derived from the arrival of uploads.

Uploads arrive one by one. After each arrival a store's slots are in some state;
every state with two or more snapshots whose list of file names was not seen
before is one saved run. The states are built for all stores at once, from one
running ``last`` per (store, slot), so no arrival is replayed in a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zaiko.functions.shelves import is_usable_shelf
from zaiko.operators import compare as cmp_ops
from zaiko.operators.history import run_key
from zaiko.operators.joins import join_small
from zaiko.operators.slots import arrival_order

CHANGE_FIELDS = ["shelf", "qty", "delta", "rate_label"]


def runs_by_arrival(uploads: DataFrame) -> DataFrame:
    """One row per saved run, keyed by the upload whose arrival led to it.

    Columns: store_code, run_no, upload_id, file_names, run_key, saved_at,
    file_count, snapshots (slot_no, upload_id and file_name of each). Work is
    proportional to a store's uploads times its slots.
    """
    arrivals = uploads.select(
        "store_code", "slot_no", "upload_id", "file_name", "uploaded_at", arrival_order().alias("arrival")
    )
    slots = arrivals.select("store_code", F.col("slot_no").alias("state_slot")).distinct()
    so_far = Window.partitionBy("store_code", "state_slot").orderBy("arrival").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    own = F.when(
        F.col("slot_no") == F.col("state_slot"),
        F.struct(F.col("state_slot").alias("slot_no"), "upload_id", "file_name"),
    )
    states = (
        arrivals.join(slots, "store_code")
        .withColumn("held", F.last(own, ignorenulls=True).over(so_far))
        .where(F.col("held.file_name").isNotNull())
        .groupBy("store_code", "upload_id")
        .agg(
            F.any_value("arrival").alias("arrival"),
            F.any_value("uploaded_at").alias("saved_at"),
            F.array_sort(F.collect_list("held")).alias("snapshots"),
        )
        .where(F.size("snapshots") >= 2)
        .withColumn("file_names", F.transform("snapshots", lambda s: s["file_name"]))
    )
    first = F.min_by(F.struct("upload_id", "saved_at", "snapshots", "arrival"), "arrival")
    saved = states.groupBy("store_code", "file_names").agg(first.alias("run"))
    return saved.select(
        "store_code",
        F.row_number().over(Window.partitionBy("store_code").orderBy("run.arrival")).alias("run_no"),
        "run.upload_id",
        "file_names",
        run_key(F.col("store_code"), F.col("file_names")).alias("run_key"),
        "run.saved_at",
        F.size("file_names").alias("file_count"),
        "run.snapshots",
    )


def run_rows(runs: DataFrame, totals: DataFrame) -> DataFrame:
    """Comparison rows of every run, without positions; ``store_code`` holds the run's upload_id.

    A run is compared just like a store: its snapshots are the store's snapshots at that
    time. A product's totals in all uploads of its store (``home_store``) are gathered once,
    and every run picks its own from them, so totals don't travel once per run.
    """
    uploads = runs.select("store_code", F.explode("snapshots").alias("s")).select("store_code", "s.upload_id").distinct()
    shelf = F.when(is_usable_shelf(F.col("shelf")), F.col("shelf")).alias("shelf")
    found = (
        join_small(totals.select("upload_id", "product", "qty", shelf), uploads, "upload_id")
        .repartition("store_code", "product")
        .groupBy("store_code", "product")
        .agg(F.map_from_entries(F.collect_list(F.struct("upload_id", F.struct("qty", "shelf")))).alias("found"))
        .withColumnRenamed("store_code", "home_store")
    )
    members = runs.select(F.col("store_code").alias("home_store"), F.col("upload_id").alias("store_code"), "snapshots")
    held = F.transform(
        "snapshots",
        lambda s: F.struct(s["slot_no"].alias("slot_no"), F.try_element_at("found", s["upload_id"]).alias("total")),
    )
    own = join_small(found, members, "home_store").select("home_store", "store_code", "product", held.alias("held"))
    gathered = own.where(F.exists("held", lambda h: h["total"].isNotNull())).select(
        "store_code",
        "product",
        F.transform("held", lambda h: h["slot_no"]).alias("slots"),
        F.transform("held", lambda h: h["total"]["qty"]).alias("counts"),
        F.try_element_at(F.filter("held", lambda h: h["total"]["shelf"].isNotNull()), F.lit(-1)).alias("shelved"),
        "home_store",
    )
    placed = gathered.withColumns({"raw_shelf": F.col("shelved.total.shelf"), "from_slot_no": F.col("shelved.slot_no")})
    return cmp_ops.derive(cmp_ops.spread_snapshots(placed.drop("shelved")))


def run_differences(rows: DataFrame, pairs: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """What changed between two runs, for every given pair of runs.

    ``rows``: run, product, shelf, qty, delta, rate_label. ``pairs``: run and
    prev_run, any two runs, each run at most once as ``run``. Each row takes its side in
    the pairs of its run, and one aggregate on (run, product) meets them. Rows that are
    equal in both runs are left out. ``within`` names columns of ``rows`` that both runs of
    a pair share; rows that are dealt by them and the product already stay where they are.
    """
    sides = pairs.select(F.col("run").alias("_of"), "run", F.lit(True).alias("_is_now")).unionByName(
        pairs.select(F.col("prev_run").alias("_of"), "run", F.lit(False).alias("_is_now"))
    )
    values = F.struct(*CHANGE_FIELDS)
    met = (
        join_small(rows.withColumnRenamed("run", "_of"), sides, "_of")
        .groupBy(*within, "run", "product")
        .agg(F.max(F.when(~F.col("_is_now"), values)).alias("before"), F.max(F.when(F.col("_is_now"), values)).alias("now"))
        .where(~F.col("before").eqNullSafe(F.col("now")))
    )
    change = F.when(F.col("before").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed")
    sides = [F.col(f"{side}.{field}").alias(prefix + field) for field in CHANGE_FIELDS for side, prefix in (("before", "prev_"), ("now", ""))]
    return met.select("run", "product", change.alias("change"), *sides)
