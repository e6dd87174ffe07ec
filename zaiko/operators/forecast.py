"""Forecasts of a store's next count from its past ones.

Counts jump around a product's usual level, and some products are missed or sold out for a
while. So the forecast lies between the last quantity and the mean since the product
first appeared, a little below or above. How far it leans to either side is learned:
every product's latest known count is forecast from the ones before it with each of a few
weights, and the weights with the smallest total error win. Products with nothing at the
last count have weights of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zaiko.session import shared_dir

# Share of the last quantity in the forecast, and a factor on the whole.
WEIGHTS = [(last / 4, scale / 10) for last in range(5) for scale in range(7, 12)]
DEFAULT_WEIGHTS = (0.25, 1.0)
# Hundredths below which errors are added up as long numbers: four thousand million of them fit.
SMALL_ERROR = 2**31


def past(skipped: int) -> Column:
    """(last, mean) of a product's quantities without the newest ``skipped`` counts; null before it appeared."""
    known = F.slice("quantities", 1, F.greatest(F.size("quantities") - skipped, F.lit(0)))
    own = F.transform(F.filter(known, lambda q: q["slot_no"] >= F.col("first_slot_no")), lambda q: q["qty"].cast("double"))
    mean = F.aggregate(own, F.lit(0.0), lambda total, q: total + q) / F.size(own)
    return F.when(F.size(own) > 0, F.struct(F.element_at(own, -1).alias("last"), mean.alias("mean")))


def blend(known: Column, last_share: Column | float, scale: Column | float) -> Column:
    return (known["last"] * last_share + known["mean"] * (1 - last_share)) * scale


def learned_weights(rows: DataFrame, known: Column, actual: Column) -> dict[bool, tuple[float, float]]:
    """The best weights, for products that were out at the last count and for the others.

    Errors are added up as whole hundredths, so that reruns choose alike. Nearly all
    are small and add up quickly as long numbers; only huge ones need decimals.
    """
    errors = []
    for i, pair in enumerate(WEIGHTS):
        error = F.round(F.abs(blend(known, *pair) - actual) * 100)
        errors.append(F.sum(F.when(error < SMALL_ERROR, error.cast("bigint"))).alias(f"small{i}"))
        errors.append(F.sum(F.when(error >= SMALL_ERROR, error.cast("decimal(38,0)"))).alias(f"large{i}"))
    sums = rows.where(known.isNotNull()).groupBy((known["last"] == 0).alias("was_out")).agg(*errors).collect()
    best = {row.was_out: WEIGHTS[min(range(len(WEIGHTS)), key=lambda i: (row[f"small{i}"] or 0) + int(row[f"large{i}"] or 0))] for row in sums}
    return {was_out: best.get(was_out, DEFAULT_WEIGHTS) for was_out in (True, False)}


def expected(known: Column, weights: dict[bool, tuple[float, float]]) -> Column:
    return F.when(known["last"] == 0, blend(known, *weights[True])).otherwise(blend(known, *weights[False]))


def forecast_stock(aligned: DataFrame) -> DataFrame:
    """(store_code, product, prev_qty, qty, backtest, forecast) for stores with three or more counts.

    ``backtest`` is what would have been forecast for the newest count: neither
    its history nor its weights know any store's newest count. It is null for
    products that only the newest count has.
    """
    shared_dir(aligned.sparkSession)
    quantity = {back: F.element_at("quantities", -back)["qty"] for back in (1, 2)}
    rows = (
        aligned.where(F.size("quantities") >= 3)
        .select("store_code", "product", quantity[2].alias("prev_qty"), quantity[1].alias("qty"), *(past(n).alias(f"past{n}") for n in range(3)))
        .checkpoint()
    )
    for_newest = learned_weights(rows, F.col("past2"), F.col("prev_qty"))
    for_next = learned_weights(rows, F.col("past1"), F.col("qty"))
    return rows.select(
        "store_code",
        "product",
        "prev_qty",
        "qty",
        expected(F.col("past1"), for_newest).alias("backtest"),
        expected(F.col("past0"), for_next).alias("forecast"),
    )
