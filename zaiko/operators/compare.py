"""Line up a store's valid snapshots and derive each product's change.

All snapshots live in one long table keyed by (store_code, slot_no), so the plan
has the same shape for two snapshots or twenty: one aggregate per
(store_code, product) replaces an N-way outer join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zaiko.functions.rates import change_label, change_rate
from zaiko.functions.shelves import is_usable_shelf, shelf_label, shelf_sort_value
from zaiko.operators.lines import hash_first
from zaiko.operators.ranking import number_within


def snapshot_totals(totals: DataFrame, sequence: DataFrame) -> DataFrame:
    """Product totals of the comparable stores' valid snapshots, tagged with store and slot.

    The join is on upload_id against one row per valid snapshot, which also
    carries the store's slot list, oldest and newest slot; adaptive execution
    broadcasts that side when its measured size allows. Carrying per-store data
    at snapshot grain keeps a large store from skewing a join on store_code. Totals that
    have their store_code already stay where they are.
    """
    snaps = sequence.where("comparable").select(
        "upload_id", "store_code", "slot_no", "slots", "oldest_slot", "newest_slot"
    )
    if "store_code" not in totals.columns:
        return totals.join(snaps, "upload_id")
    snaps = snaps.withColumnsRenamed({"upload_id": "_upload", "store_code": "_store"})
    same = (F.col("upload_id") == F.col("_upload")) & F.col("store_code").eqNullSafe(F.col("_store"))
    return totals.join(snaps, same).drop("_upload", "_store")


GATHERED_COLUMNS = ["store_code", "product", "slots", "counts", "raw_shelf", "from_slot_no"]


def gather_snapshots(tagged_totals: DataFrame, whole_stores: bool = False) -> DataFrame:
    """One compact row per (store_code, product): what :func:`spread_snapshots` makes the aligned row of.

    Columns: store_code, product, slots (the store's valid slots, ascending), counts (the
    quantity at each of them, null where absent), raw_shelf, from_slot_no. A product has one
    total per snapshot, so aggregating before the shuffle would save nothing: narrow rows
    are dealt first and gathered once. With ``whole_stores`` all totals of a store are in
    one task already, and are gathered there.
    """
    shelf = F.when(is_usable_shelf(F.col("shelf")), F.col("shelf")).alias("shelf")
    rows = tagged_totals.select("store_code", "product", "slot_no", "qty", shelf, "slots")
    if not whole_stores:
        rows = rows.repartition("store_code", "product")
    grouped = rows.groupBy(*hash_first("product", "store_code")).agg(
        F.collect_list(F.struct("slot_no", "qty", "shelf")).alias("_found"),
        F.first("slots").alias("slots"),
    )
    by_slot = F.map_from_entries(F.transform("_found", lambda f: F.struct(f["slot_no"], f["qty"])))
    shelved = F.array_max(F.filter("_found", lambda f: f["shelf"].isNotNull()))
    return grouped.select("store_code", "product", "slots", by_slot.alias("_by_slot"), shelved.alias("_shelved")).select(
        "store_code",
        "product",
        "slots",
        F.transform("slots", lambda s: F.try_element_at("_by_slot", s)).alias("counts"),
        F.col("_shelved.shelf").alias("raw_shelf"),
        F.col("_shelved.slot_no").alias("from_slot_no"),
    )


def spread_snapshots(gathered: DataFrame) -> DataFrame:
    """The aligned rows of gathered ones; further columns are kept."""
    quantities = F.zip_with(
        "slots", "counts", lambda s, c: F.struct(s.alias("slot_no"), F.coalesce(c, F.lit(0).cast("bigint")).alias("qty"))
    )
    present = F.filter("slots", lambda s, i: F.get(F.col("counts"), i).isNotNull())
    return gathered.select(
        "store_code",
        "product",
        quantities.alias("quantities"),
        present.alias("present_in"),
        F.element_at("counts", 1).alias("qty_old"),
        F.element_at("counts", -1).alias("qty_new"),
        "raw_shelf",
        "from_slot_no",
        F.get(present, F.lit(0)).alias("first_slot_no"),
        *(name for name in gathered.columns if name not in GATHERED_COLUMNS),
    )


def align_snapshots(tagged_totals: DataFrame) -> DataFrame:
    """One row per (store_code, product) over the store's valid snapshots.

    Columns: store_code, product, quantities (one zero-filled entry per valid
    slot, ascending), present_in, qty_old, qty_new (null when absent), raw_shelf,
    from_slot_no, first_slot_no.
    """
    return spread_snapshots(gather_snapshots(tagged_totals))


def shelf_order() -> list:
    """Shelf order within a store: numeric shelves by value, the rest last, then by name."""
    return [F.col("shelf_value").asc_nulls_last(), F.col("product").asc()]


def with_position(rows: DataFrame, name: str = "position", whole_stores: bool = False) -> DataFrame:
    """Number each store's rows in shelf order, spreading large stores over many tasks.

    With ``whole_stores`` each store is numbered in one task: where its rows are, if they
    are together already. No store may then be too large for a task.
    """
    if whole_stores:
        return rows.withColumn(name, F.row_number().over(Window.partitionBy("store_code").orderBy(*shelf_order())))
    return number_within(rows, ["store_code"], shelf_order(), name).withColumn(name, F.col(name).cast("int"))


def derive(aligned: DataFrame) -> DataFrame:
    """Derive shelf label, new flag, delta, rate and rate label (everything but the position).

    A ``position`` and the ``home_store`` of a run are kept.
    ``is_new`` is taken before zero-filling.
    """
    old_raw = F.col("qty_old")
    old = F.coalesce(old_raw, F.lit(0).cast("bigint"))
    new = F.coalesce(F.col("qty_new"), F.lit(0).cast("bigint"))
    derived = aligned.select(
        "store_code",
        "product",
        shelf_label(F.col("raw_shelf")).alias("shelf"),
        "quantities",
        old.alias("qty_old"),
        new.alias("qty_new"),
        old_raw.isNull().alias("is_new"),
        (new - old).alias("delta"),
        change_rate(old, new).alias("rate"),
        change_label(old, new).alias("rate_label"),
        "present_in",
        F.col("qty_new").isNull().alias("vanished"),
        "raw_shelf",
        "first_slot_no",
        *(name for name in aligned.columns if name in ("position", "home_store")),
    ).withColumn("shelf_value", shelf_sort_value(F.col("shelf")))
    return derived


def compare(gathered: DataFrame, whole_stores: bool = False) -> DataFrame:
    """The derived comparison with its shelf-order ``position`` within each store.

    Gathered rows are numbered before anything else is derived, so that the rows
    which travel into shelf order are small. With ``whole_stores`` all rows of a store are
    in one task and are numbered there; no store may then be too large for a task.
    """
    placed = gathered.withColumn("shelf_value", shelf_sort_value(shelf_label(F.col("raw_shelf"))))
    return derive(spread_snapshots(with_position(placed, whole_stores=whole_stores).drop("shelf_value")))


COMPARISON_COLUMNS = [
    "store_code",
    "product",
    "shelf",
    "quantities",
    "qty_old",
    "qty_new",
    "is_new",
    "delta",
    "rate",
    "rate_label",
    "position",
]


def comparison_table(totals: DataFrame, sequence: DataFrame) -> DataFrame:
    """The full comparison with helper columns (present_in, vanished, raw_shelf, first_slot_no, shelf_value)."""
    return compare(gather_snapshots(snapshot_totals(totals, sequence)))
