"""Learned and statistical scores over product totals.

Stock-out risk: for each product in stock at one valid count, will it be at
zero (or gone) at the store's next valid count? Features describe the product
at that count and the count before it; a logistic regression (Spark ML) is
fit on all past transitions and scores each product of the newest count.

Count anomalies: a product total far from the product's own history (robust z
from median and MAD over the store's valid counts) or a change far from the
store's other changes at that count (robust z over the store's products) looks
like a miscount.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zaiko.operators.compare import gather_snapshots
from zaiko.operators.joins import checked_small, join_small

FEATURES = ["qty", "log_qty", "prev_qty", "change", "rel_change", "was_out", "slot_rank"]
# Robust z-score above which a count is flagged.
ANOMALY_Z = 3.5
# MAD to standard deviation for normal data.
MAD_SCALE = 1.4826


def middle(values: Column) -> Column:
    """Median of an array's numbers; null for an empty one."""
    ordered = F.sort_array(values)
    low, high = (F.get(ordered, F.shiftright(F.size(values) - odd, 1)) for odd in (1, 0))
    return low * 0.5 + high * 0.5


def usual_quantities(gathered: DataFrame) -> DataFrame:
    """Add what a product's counts usually are: their median ``expected``, and ``mad``, the median distance from it."""
    found = gathered.withColumn("_found", F.filter("counts", lambda c: c.isNotNull()))
    centred = found.withColumn("expected", middle(F.col("_found")))
    distances = F.transform("_found", lambda c: F.abs(c - F.col("expected")))
    return centred.withColumn("_distances", distances).withColumn("mad", middle(F.col("_distances"))).drop("_found", "_distances")


def product_series(tagged_totals: DataFrame, sequence: DataFrame, whole_stores: bool = False) -> DataFrame:
    """(store_code, slot_no, slot_rank, next_slot_no, product, qty, prev_qty, next_qty, seen, expected, mad).

    ``tagged_totals`` has store_code, slot_no, product, qty for valid snapshots;
    ``sequence`` lists each store's valid snapshots, for totals that don't carry their
    store's ``slots``. A product has a row for each count that it was found at, and for
    the counts just before and after these; absent quantities are 0. ``expected`` is the
    median of the product's counts and ``mad`` their median distance from it.
    ``whole_stores`` is as in :func:`zaiko.operators.compare.gather_snapshots`.
    """
    totals = tagged_totals
    if "slots" not in totals.columns:
        slots = sequence.where("comparable").groupBy("store_code").agg(F.array_sort(F.collect_list("slot_no")).alias("slots"))
        totals = join_small(totals, slots, "store_code")
    gathered = gather_snapshots(totals.withColumn("shelf", F.lit(None).cast("string")), whole_stores)

    def count_at(i: Column) -> Column:
        return F.get(F.col("counts"), i)

    def entry(slot_no: Column, i: Column) -> Column:
        return F.struct(
            slot_no.alias("slot_no"),
            (i + 1).alias("slot_rank"),
            F.get(F.col("slots"), i + 1).alias("next_slot_no"),
            count_at(i).alias("qty"),
            count_at(i - 1).alias("prev_qty"),
            count_at(i + 1).alias("next_qty"),
        )

    quantities = ["qty", "prev_qty", "next_qty"]
    rows = usual_quantities(gathered).select("store_code", "product", "expected", "mad", F.inline(F.transform("slots", entry)))
    return rows.where(F.coalesce(*quantities).isNotNull()).select(
        "store_code",
        "slot_no",
        "slot_rank",
        "next_slot_no",
        "product",
        *(F.coalesce(name, F.lit(0).cast("bigint")).alias(name) for name in quantities),
        F.col("qty").isNotNull().alias("seen"),
        "expected",
        "mad",
    )


def with_features(series: DataFrame) -> DataFrame:
    qty = F.col("qty").cast("double")
    prev = F.col("prev_qty").cast("double")
    return series.select(
        "*",
        F.log1p(F.greatest(qty, F.lit(0.0))).alias("log_qty"),
        (qty - prev).alias("change"),
        F.when(prev > 0, (qty - prev) / prev).otherwise(F.lit(0.0)).alias("rel_change"),
        (prev <= 0).cast("double").alias("was_out"),
    )


def stockout_examples(series: DataFrame) -> DataFrame:
    """Past transitions: in stock at a count that has a next count; label = zero or gone next."""
    rows = with_features(series).where((F.col("qty") >= 1) & F.col("next_slot_no").isNotNull())
    return rows.withColumn("label", (F.col("next_qty") <= 0).cast("double"))


def current_rows(series: DataFrame) -> DataFrame:
    """Products in stock at each store's newest valid count: the rows to score."""
    return with_features(series).where((F.col("qty") >= 1) & F.col("next_slot_no").isNull())


def fit_stockout_model(examples: DataFrame):
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, lr]).fit(examples)


def score_stockout(model, rows: DataFrame) -> DataFrame:
    """Risk (probability of being out at the next count) for each scored product."""
    scored = model.transform(rows)
    return scored.select(
        "store_code",
        "product",
        F.col("qty").alias("qty_new"),
        vector_to_array("probability")[1].alias("risk"),
        (F.col("prediction") == 1.0).alias("predicted_out"),
    )


def anomaly_scores(series: DataFrame) -> DataFrame:
    """Robust z-scores of each product total against its own history and the store's changes."""
    change = F.col("qty") - F.col("prev_qty")
    later = series.where(F.col("slot_rank") > 1)
    at_slot = checked_small(
        later.groupBy("store_code", "slot_no").agg(F.percentile_approx(change, 0.5, 1000).alias("store_change_median"))
    )
    spread = (
        later.join(at_slot, ["store_code", "slot_no"])
        .groupBy("store_code", "slot_no")
        .agg(F.percentile_approx(F.abs(change - F.col("store_change_median")), 0.5, 1000).alias("store_change_mad"))
    )
    changes = at_slot.join(spread, ["store_code", "slot_no"])
    out = join_small(series.where("seen"), changes, ["store_code", "slot_no"], "left")
    own_z = F.abs(F.col("qty") - F.col("expected")) / (F.lit(MAD_SCALE) * F.col("mad") + F.lit(1.0))
    store_z = F.when(
        F.col("slot_rank") > 1,
        F.abs(change - F.col("store_change_median")) / (F.lit(MAD_SCALE) * F.col("store_change_mad") + F.lit(1.0)),
    )
    scored = out.select(
        "store_code",
        "slot_no",
        "product",
        "qty",
        "expected",
        own_z.alias("product_z"),
        store_z.alias("store_z"),
    )
    score = F.greatest(F.col("product_z"), F.coalesce(F.col("store_z"), F.lit(0.0)))
    return scored.withColumn("score", score).withColumn("flagged", F.col("score") > ANOMALY_Z)
