"""Jobs that follow barcodes and product names through the masters and counts of a store."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from zaiko.functions.constants import UNREGISTERED
from zaiko.operators.lines import code_totals
from zaiko.plans.flows import TableFlow

CAUSES = ["recounted", "appeared", "vanished", "renamed_in", "renamed_out"]


def change_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's stock change, split into real recounts and barcodes that came, went or changed their name.

    Every barcode is followed from a store's oldest to its newest count, and its
    quantities go to the product it had there. So the causes add up to the change.
    """
    flow = TableFlow.load(spark, tables_dir)
    names = flow.master.select("upload_id", "code", "product")
    counted = code_totals(flow.lines).select("upload_id", "code", "qty").join(names, ["upload_id", "code"], "left")
    snapshots = flow.sequence.where("comparable").select("upload_id", "store_code", "is_oldest", "is_newest")
    own = F.struct(F.coalesce("product", F.lit(UNREGISTERED)).alias("product"), "qty")
    codes = (
        counted.join(snapshots, "upload_id")
        .groupBy("store_code", "code")
        .agg(
            F.max(F.when(F.col("is_oldest"), own)).alias("old"),
            F.max(F.when(F.col("is_newest"), own)).alias("new"),
            F.collect_set(own["product"]).alias("products"),  # also those of the counts in between
        )
    )
    old, new, same = F.col("old"), F.col("new"), F.col("old.product") == F.col("new.product")
    product = F.col("product")
    gained, lost = F.when(product == new["product"], new["qty"]), F.when(product == old["product"], -old["qty"])
    amounts = {
        "recounted": F.when(same, gained + lost),
        "appeared": F.when(old.isNull(), gained),
        "vanished": F.when(new.isNull(), lost),
        "renamed_in": F.when(~same, gained),
        "renamed_out": F.when(~same, lost),
    }
    zero = F.lit(0).cast("bigint")
    causes = (
        codes.select("store_code", "old", "new", F.explode("products").alias("product"))
        .groupBy("store_code", "product")
        .agg(*(F.sum(F.coalesce(amounts[name], zero)).alias(name) for name in CAUSES))
    )
    return causes.select("store_code", "product", sum((F.col(name) for name in CAUSES[1:]), F.col(CAUSES[0])).alias("delta"), *CAUSES)


def master_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From which count to which a store's masters gave each barcode the same name and shelf.

    Counts are numbered within their store first, so that empty slots don't end a
    period and a master without the barcode does.
    """
    flow = TableFlow.load(spark, tables_dir)
    counts = flow.sequence.select(
        "upload_id", "store_code", "slot_no", "is_newest", F.array_position("slots", F.col("slot_no")).alias("count_no")
    )
    by_count = Window.partitionBy("store_code", "code").orderBy("count_no")
    values = F.struct("product", "shelf")
    goes_on = (F.lag("count_no").over(by_count) == F.col("count_no") - 1) & F.lag(values).over(by_count).eqNullSafe(values)
    return (
        flow.master.join(counts, "upload_id")
        .withColumn("starts", F.when(goes_on, 0).otherwise(1))
        .withColumn("period", F.sum("starts").over(by_count))
        .groupBy("store_code", "code", "period")
        .agg(
            F.min("slot_no").alias("from_slot_no"),
            F.max("slot_no").alias("to_slot_no"),
            F.any_value(values).alias("values"),
            F.max("is_newest").alias("current"),
        )
        .select("store_code", "code", "from_slot_no", "to_slot_no", "values.product", "values.shelf", "current")
    )


def uncounted_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a store's newest master lists and nobody counted there, with the last count that had it."""
    flow = TableFlow.load(spark, tables_dir)
    counts = flow.sequence.select("upload_id", "store_code", "slot_no", "is_newest")
    counted = (
        code_totals(flow.lines)
        .join(counts, "upload_id")
        .groupBy("store_code", "code")
        .agg(F.max("is_newest").alias("counted"), F.max(F.struct("slot_no", "qty")).alias("last"))
    )
    listed = flow.master.join(counts.where("is_newest").select("upload_id", "store_code"), "upload_id")
    return (
        listed.join(counted, ["store_code", "code"], "left")
        .where(~F.coalesce("counted", F.lit(False)))
        .select("store_code", "code", "product", "shelf", F.col("last.slot_no").alias("last_slot_no"), F.col("last.qty").alias("last_qty"))
    )


@F.pandas_udf(StringType())
def plain_spelling(text: pd.Series) -> pd.Series:
    """The text without differences of case, character width and white space."""
    return text.map(lambda t: "".join(unicodedata.normalize("NFKC", t).lower().split()))


def name_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product names that differ only in case, width or white space, each with the spelling most uploads use.

    Spark has no Unicode normalisation, so each distinct name is normalised once in Python.
    """
    flow = TableFlow.load(spark, tables_dir)
    used = flow.master.join(flow.valid.select("upload_id"), "upload_id", "left_semi").select("upload_id", "product").distinct()
    names = used.groupBy("product").agg(F.count(F.lit(1)).alias("uploads")).withColumn("plain", plain_spelling("product"))
    best = F.min(F.struct((-F.col("uploads")).alias("rank"), "product"))["product"]
    alike = names.groupBy("plain").agg(best.alias("spelling"), F.count(F.lit(1)).alias("spellings")).where("spellings > 1")
    return names.join(alike, "plain").select("product", "spelling", "uploads")
