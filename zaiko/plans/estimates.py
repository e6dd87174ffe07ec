"""Estimates, samples, similarity, product identity and scores over the table uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zaiko.functions.constants import UNREGISTERED
from zaiko.operators import models
from zaiko.operators.forecast import forecast_stock
from zaiko.operators.graph import name_components
from zaiko.operators.joins import join_small
from zaiko.operators.sampling import sample_per_group
from zaiko.operators.similarity import similar_pairs
from zaiko.plans.flows import TableFlow
from zaiko.session import shared_dir

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000
# A code is a heavy hitter from this share of all coded lines.
HEAVY_SHARE = 0.01
# Share of each upload's coded lines drawn for a recount (at least one line).
RECOUNT_SHARE = 0.01
RECOUNT_SEED = 20260101
# Store pairs are reported from this Jaccard similarity of newest assortments.
SIMILARITY_THRESHOLD = 0.5


def approx_distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per comparable store, an estimate of its distinct product names over the valid snapshots."""
    tagged = TableFlow.load(spark, tables_dir).tagged_totals
    return tagged.groupBy("store_code").agg(
        F.approx_count_distinct("product", DISTINCT_RSD).cast("double").alias("approx_products")
    )


def approx_stock_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, approximate median and 90th percentile of the newest product quantities."""
    cmp = TableFlow.load(spark, tables_dir).derived
    q = F.percentile_approx("qty_new", [0.5, 0.9], QUANTILE_ACCURACY)
    return cmp.groupBy("store_code").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "store_code", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def heavy_hitter_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Barcodes holding at least 1% of all distinct coded stock lines chain-wide.

    Counts are exact: a grouped count with map-side partial aggregation is as
    cheap as a sketch here, and the total is a scalar subquery.
    """
    lines = TableFlow.load(spark, tables_dir).lines.select("code")
    total = lines.select(F.count(F.lit(1))).scalar()
    counts = lines.groupBy("code").agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= F.lit(HEAVY_SHARE) * total).select(
        "code", F.col("_n").cast("double").alias("approx_lines"), (F.col("_n") / total).alias("share")
    )


def recount_sample(spark: SparkSession, tables_dir: str, seed: int = RECOUNT_SEED) -> DataFrame:
    """Per valid table upload, max(1, ceil(1%)) of its distinct coded lines, drawn uniformly with a seed."""
    flow = TableFlow.load(spark, tables_dir)
    lines = flow.lines.join(flow.valid.select("upload_id"), "upload_id", "left_semi").select(
        "upload_id", "row_no", "item_code", "qty_raw", F.col("shelf_raw").alias("shelf")
    )
    shared_dir(spark)
    size = F.greatest(F.lit(1), F.ceil(F.lit(RECOUNT_SHARE) * F.col("n")))
    return sample_per_group(lines.checkpoint(), "upload_id", "row_no", size, seed)


def similar_assortments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store pairs whose newest assortments (product names, unregistered excluded) overlap strongly."""
    tagged = TableFlow.load(spark, tables_dir).tagged_totals
    newest = tagged.where((F.col("slot_no") == F.col("newest_slot")) & (F.col("product") != UNREGISTERED)).select(
        "store_code", "product"
    )
    return similar_pairs(newest, "store_code", "product", SIMILARITY_THRESHOLD).select(
        F.col("a").alias("store_a"), F.col("b").alias("store_b"), "jaccard"
    )


def product_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product names linked through shared barcodes in the valid masters, as clusters."""
    flow = TableFlow.load(spark, tables_dir)
    shared_dir(spark)
    edges = (
        flow.master.join(flow.valid.select("upload_id"), "upload_id", "left_semi")
        .select(F.col("product").alias("name"), "code")
        .distinct()
        .checkpoint()
    )
    labels = name_components(edges)
    sizes = edges.join(labels, "name").groupBy("label").agg(
        F.countDistinct("name").alias("names"), F.countDistinct("code").alias("codes")
    )
    return join_small(labels, sizes, "label").select(
        F.col("name").alias("product"), F.col("label").alias("cluster"), "names", "codes"
    )


def _series(spark: SparkSession, tables_dir: str) -> DataFrame:
    flow = TableFlow.load(spark, tables_dir)
    return models.product_series(flow.tagged_totals, flow.sequence, flow.whole_stores)


def stockout_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk that each product in stock at a store's newest count is out at the next count.

    A logistic regression is fit on all past count-to-count transitions of the
    compared stores and applied to the newest counts.
    """
    shared_dir(spark)
    series = _series(spark, tables_dir).drop("expected", "mad").checkpoint()
    model = models.fit_stockout_model(models.stockout_examples(series))
    return models.score_stockout(model, models.current_rows(series))


def count_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust anomaly score of each product total against its history and its store's changes."""
    shared_dir(spark)
    return models.anomaly_scores(_series(spark, tables_dir).checkpoint())


def stock_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's expected quantity at the store's next count, and what the same method said of the newest one."""
    return forecast_stock(TableFlow.load(spark, tables_dir).aligned)
