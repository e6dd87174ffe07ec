"""Analyses over the valid table snapshots and the comparison: audits, periods, rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zaiko.functions.constants import UNREGISTERED, WAREHOUSE
from zaiko.functions.rates import change_rate
from zaiko.operators import filters as flt
from zaiko.operators import lines as line_ops
from zaiko.plans.flows import TableFlow


def _zero():
    return F.lit(0).cast("bigint")


def unknown_code_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, barcodes counted in valid uploads but missing from the same upload's master."""
    flow = TableFlow.load(spark, tables_dir)
    per_code = line_ops.code_totals(flow.lines)
    unknown = per_code.join(flow.master.select("upload_id", "code"), ["upload_id", "code"], "left_anti")
    return (
        unknown.join(flow.valid.select("upload_id", "store_code"), "upload_id")
        .groupBy("store_code", "code")
        .agg(
            F.count(F.lit(1)).alias("uploads"),
            F.sum("lines").alias("lines"),
            F.sum("qty").alias("qty"),
        )
    )


def unknown_code_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each barcode missing from a store's master, the name most uploads of the chain give it.

    Names are counted per (code, name) first, so a barcode that every master
    lists collapses before it is reduced to its best name. Ties go to the
    smallest name; a code that no master names keeps a null product.
    """
    flow = TableFlow.load(spark, tables_dir)
    named = flow.master.join(flow.valid.select("upload_id"), "upload_id", "left_semi")
    per_name = named.groupBy("code", "product").agg(F.count(F.lit(1)).alias("uploads"))
    best = per_name.groupBy("code").agg(
        F.min(F.struct((-F.col("uploads")).alias("rank"), "product")).alias("best"), F.count(F.lit(1)).alias("names")
    )
    unknown = unknown_code_audit(spark, tables_dir).select("store_code", "code")
    return unknown.join(best, "code", "left").select(
        "store_code",
        "code",
        F.col("best.product").alias("product"),
        F.coalesce(-F.col("best.rank"), _zero()).alias("uploads"),
        F.coalesce(F.col("names") - 1, _zero()).alias("other_names"),
    )


def master_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Barcodes with two or more product texts across a store's valid masters or repeated rows."""
    flow = TableFlow.load(spark, tables_dir)
    rows = line_ops.complete_master_rows(flow.inv.product_master).select("upload_id", "code", "product").distinct()
    per_code = rows.join(flow.valid.select("upload_id", "store_code"), "upload_id").groupBy("store_code", "code").agg(
        F.array_sort(F.collect_set("product")).alias("names"),
        F.countDistinct("upload_id").alias("uploads"),
    )
    return per_code.where(F.size("names") >= 2)


def _edge_snapshots(flow: TableFlow) -> DataFrame:
    """Comparable stores' oldest and newest valid upload: store_code, old_upload_id, new_upload_id."""
    seq = flow.sequence.where("comparable")
    return seq.groupBy("store_code").agg(
        F.max(F.when(F.col("is_oldest"), F.col("upload_id"))).alias("old_upload_id"),
        F.max(F.when(F.col("is_newest"), F.col("upload_id"))).alias("new_upload_id"),
    )


def rename_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes whose master name differs between a store's oldest and newest valid master."""
    flow = TableFlow.load(spark, tables_dir)
    edges = _edge_snapshots(flow)
    m = flow.master.select("upload_id", "code", "product")
    old = edges.join(m.withColumnRenamed("upload_id", "old_upload_id").withColumnRenamed("product", "old_name"), "old_upload_id")
    new = edges.join(m.withColumnRenamed("upload_id", "new_upload_id").withColumnRenamed("product", "new_name"), "new_upload_id")
    return (
        old.select("store_code", "code", "old_name")
        .join(new.select("store_code", "code", "new_name"), ["store_code", "code"])
        .where(F.col("old_name") != F.col("new_name"))
    )


def shelf_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose first-line shelf text differs between the oldest and newest valid snapshot."""
    flow = TableFlow.load(spark, tables_dir)
    edges = _edge_snapshots(flow)
    t = flow.all_totals.select("upload_id", "product", "shelf")
    old = edges.join(t.withColumnRenamed("upload_id", "old_upload_id").withColumnRenamed("shelf", "old_shelf"), "old_upload_id")
    new = edges.join(t.withColumnRenamed("upload_id", "new_upload_id").withColumnRenamed("shelf", "new_shelf"), "new_upload_id")
    return (
        old.select("store_code", "product", "old_shelf")
        .join(new.select("store_code", "product", "new_shelf"), ["store_code", "product"])
        .where(F.col("old_shelf") != F.col("new_shelf"))
    )


def neighbour_changes(flow: TableFlow) -> DataFrame:
    """Change per product between each pair of neighbouring valid snapshots of comparable stores.

    Each totals row is emitted twice: as ``qty`` for its own snapshot and as
    ``prev_qty`` for the next valid snapshot of its store; one aggregate then
    pairs them. No self-join, and a product absent on one side counts as 0.
    """
    w = Window.partitionBy("store_code").orderBy("slot_no")
    seq = flow.sequence.where("comparable").select(
        "upload_id",
        "store_code",
        "slot_no",
        F.lead("slot_no").over(w).alias("next_slot_no"),
        F.lag("slot_no").over(w).alias("prev_slot_no"),
        "is_newest",
    )
    tagged = flow.all_totals.select("upload_id", "product", "qty").join(seq, "upload_id")
    own = tagged.where(F.col("prev_slot_no").isNotNull()).select(
        "store_code", "slot_no", "product", F.col("qty").alias("cur"), _zero().alias("prev")
    )
    carried = tagged.where(F.col("next_slot_no").isNotNull()).select(
        "store_code", F.col("next_slot_no").alias("slot_no"), "product", _zero().alias("cur"), F.col("qty").alias("prev")
    )
    slots = seq.where(F.col("prev_slot_no").isNotNull()).select("store_code", "slot_no", "prev_slot_no", "is_newest")
    pairs = own.unionByName(carried).groupBy("store_code", "slot_no", "product").agg(
        F.sum("prev").alias("prev_qty"), F.sum("cur").alias("qty")
    )
    return pairs.join(slots, ["store_code", "slot_no"]).select(
        "store_code",
        "slot_no",
        F.col("prev_slot_no").cast("int").alias("prev_slot_no"),
        "product",
        "prev_qty",
        "qty",
        (F.col("qty") - F.col("prev_qty")).alias("change"),
        "is_newest",
    )


def stockout_alerts(flow: TableFlow) -> DataFrame:
    """Products in stock (>= 1) at a store's previous valid snapshot and at exactly 0 or absent now."""
    pairs = neighbour_changes(flow)
    return pairs.where((F.col("prev_qty") >= 1) & (F.col("qty") == 0)).select(
        "store_code", "slot_no", "product", "prev_slot_no", "prev_qty"
    )


def consecutive_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock change of each product between each pair of neighbouring valid snapshots."""
    return neighbour_changes(TableFlow.load(spark, tables_dir)).drop("is_newest")


def latest_period_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, each product's change between the last two valid snapshots, with its rate."""
    changes = neighbour_changes(TableFlow.load(spark, tables_dir)).where("is_newest")
    return changes.select(
        "store_code", "product", "prev_qty", "qty", "change", change_rate(F.col("prev_qty"), F.col("qty")).alias("rate")
    )


def store_stock_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and valid snapshot: products, coded lines, total stock and unregistered stock."""
    flow = TableFlow.load(spark, tables_dir)
    per_upload = flow.all_totals.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("lines").alias("lines"),
        F.sum("qty").alias("total_qty"),
        F.sum(F.when(F.col("product") == UNREGISTERED, F.col("qty")).otherwise(0)).alias("unregistered_qty"),
    )
    return flow.valid.join(per_upload, "upload_id", "left").select(
        "store_code",
        "slot_no",
        "upload_id",
        F.coalesce("products", _zero()).alias("products"),
        F.coalesce("lines", _zero()).alias("lines"),
        F.coalesce("total_qty", _zero()).alias("total_qty"),
        F.coalesce("unregistered_qty", _zero()).alias("unregistered_qty"),
    )


def negative_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product totals below zero in any valid snapshot, with their negative line count."""
    flow = TableFlow.load(spark, tables_dir)
    return flow.totals.where(F.col("qty") < 0).select("store_code", "slot_no", "product", "qty", "negative_lines")


def top_movers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per store, the k products with the largest absolute change (ties by name).

    ``row_number() <= k`` lets Spark keep only k rows per store in each task
    before the shuffle.
    """
    cmp = TableFlow.load(spark, tables_dir).derived
    w = Window.partitionBy("store_code").orderBy(F.abs("delta").desc(), F.col("product").asc())
    return (
        cmp.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("store_code", "rank", "product", "delta", "qty_old", "qty_new")
    )


def chain_product_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Across all compared stores, each product's oldest and newest stock and store counts."""
    cmp = TableFlow.load(spark, tables_dir).derived
    return cmp.groupBy("product").agg(
        F.count(F.lit(1)).alias("stores"),
        F.sum("qty_old").alias("total_old"),
        F.sum("qty_new").alias("total_new"),
        F.count_if(F.col("qty_new") == 0).alias("stores_out"),
        F.count_if("is_new").alias("stores_new"),
    )


def shelf_stock_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and shelf label: products and their oldest and newest stock."""
    cmp = TableFlow.load(spark, tables_dir).derived
    return cmp.groupBy("store_code", "shelf").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("qty_old").alias("qty_old"),
        F.sum("qty_new").alias("qty_new"),
    ).withColumn("warehouse", F.col("shelf") == WAREHOUSE)


def stockout_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each product was out of stock: runs of zero quantity right after a count of 1 or more.

    A spell lies between two neighbouring non-zero counts of the product, so it
    is read off the aligned quantities of one row; the end of the list closes a
    spell that lasts until the newest snapshot. No shuffle beyond the alignment.
    """
    aligned = TableFlow.load(spark, tables_dir).aligned.select("store_code", "product", "quantities")
    counts = F.transform("quantities", lambda q, i: F.struct(i.alias("at"), q["qty"].alias("qty")))
    end = F.struct(F.size("quantities").alias("at"), F.lit(None).cast("bigint").alias("qty"))
    stocked = aligned.withColumn("_c", F.concat(F.filter(counts, lambda c: c["qty"] != 0), F.array(end)))
    gaps = F.transform("_c", lambda c, i: F.struct(c.alias("before"), F.get("_c", i + 1).alias("after")))

    def is_spell(gap):
        return (gap["before"]["qty"] >= 1) & (gap["after"]["at"] - gap["before"]["at"] >= 2)

    spells = stocked.select("store_code", "product", "quantities", F.explode(F.filter(gaps, is_spell)).alias("g"))
    first, last = F.col("g.before.at") + 1, F.col("g.after.at") - 1
    return spells.select(
        "store_code",
        "product",
        F.get("quantities", first)["slot_no"].alias("from_slot_no"),
        F.get("quantities", last)["slot_no"].alias("to_slot_no"),
        (last - first + 1).cast("int").alias("snapshots"),
        F.col("g.before.qty").alias("qty_before"),
        F.col("g.after.qty").alias("qty_after"),
    )


def transfer_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product a store is out of, the store of the chain holding the most of it.

    One aggregate per product names the store (ties: smallest store code), and
    one join brings it to the stores that are out. Unknown barcodes are not one
    product and are left out.
    """
    cmp = TableFlow.load(spark, tables_dir).derived.select("store_code", "product", "qty_new")
    cmp = cmp.where(F.col("product") != UNREGISTERED)
    holders = cmp.where(F.col("qty_new") >= 1).groupBy("product").agg(
        F.min(F.struct((-F.col("qty_new")).alias("rank"), "store_code")).alias("most"), F.count(F.lit(1)).alias("stores")
    )
    return cmp.where(flt.out_of_stock()).join(holders, "product").select(
        "store_code",
        "product",
        F.col("most.store_code").alias("from_store"),
        (-F.col("most.rank")).alias("from_qty"),
        "stores",
    )


def chain_launches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products newly in stock in two or more stores."""
    cmp = TableFlow.load(spark, tables_dir).derived.where(flt.new_in_stock())
    return (
        cmp.groupBy("product")
        .agg(
            F.count(F.lit(1)).alias("stores"),
            F.sum("qty_new").alias("total_new"),
            F.min("first_slot_no").cast("int").alias("first_slot_min"),
        )
        .where(F.col("stores") >= 2)
    )
