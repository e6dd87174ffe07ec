"""Filters over a comparison: search, stock presets and change-rate presets.

All are plain predicates on the comparison's columns, so they compose with
``where`` and are pushed as far down as Catalyst can take them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zaiko.functions.constants import DECREASE_PRESETS, DOUBLED_PCT, INCREASE_PRESETS, STOCK_BANDS


def _check_pattern(pattern: str) -> None:
    """Let Spark itself try the pattern, as its dialect is the one that counts."""
    spark = SparkSession.active()
    try:
        spark.range(1).select(F.lit("").rlike(pattern)).collect()
    except Exception as exc:
        raise ValueError(f"invalid search pattern {pattern!r}") from exc


def text_matches(text: Column, pattern: str) -> Column:
    """Whether a case-insensitive (all Unicode letters), unanchored regex is found in the text."""
    _check_pattern(pattern)
    return F.coalesce(text.rlike("(?iu)" + pattern), F.lit(False))


def search_predicate(pattern: str | None) -> Column:
    """The pattern is found in the product or the shelf label; an empty or missing one selects every row."""
    if not pattern:
        return F.lit(True)
    return text_matches(F.col("product"), pattern) | text_matches(F.col("shelf"), pattern)


def restocked() -> Column:
    """Listed with exactly zero in the oldest snapshot and in stock again in the newest."""
    return ~F.col("is_new") & (F.col("qty_old") == 0) & (F.col("qty_new") >= 1)


def new_in_stock() -> Column:
    """Absent from the oldest snapshot and in stock in the newest."""
    return F.col("is_new") & (F.col("qty_new") >= 1)


def out_of_stock() -> Column:
    return F.col("qty_new") == 0


def stock_band(name: str) -> Column:
    low, high = STOCK_BANDS[name]
    q = F.col("qty_new")
    return (q >= low) if high is None else q.between(low, high)


def decrease_within(pct: int) -> Column:
    """-pct <= rate <= 0 on the unrounded rate; a null rate matches nothing."""
    return F.coalesce(F.col("rate").between(-float(pct), 0.0), F.lit(False))


def increase_within(pct: int) -> Column:
    return F.coalesce(F.col("rate").between(0.0, float(pct)), F.lit(False))


def increase_at_least(pct: int = DOUBLED_PCT) -> Column:
    return F.coalesce(F.col("rate") >= float(pct), F.lit(False))


# Stock-condition presets by name.
STOCK_PRESETS = {
    "restocked": restocked,
    "new": new_in_stock,
    "out_of_stock": out_of_stock,
    **{band: (lambda b=band: stock_band(b)) for band in STOCK_BANDS},
}
# Change-rate presets by name.
CHANGE_PRESETS = {
    **{f"decrease within {p}": (lambda p=p: decrease_within(p)) for p in DECREASE_PRESETS},
    **{f"increase within {p}": (lambda p=p: increase_within(p)) for p in INCREASE_PRESETS},
    f"increase {DOUBLED_PCT} or more": increase_at_least,
}


def filter_predicate(search: str | None = None, stock: str | None = None, change: str | None = None) -> Column:
    """AND of an optional search, one optional stock preset and one optional change preset."""
    pred = search_predicate(search)
    if stock:
        pred = pred & STOCK_PRESETS[stock]()
    if change:
        pred = pred & CHANGE_PRESETS[change]()
    return pred


def apply_filters(cmp: DataFrame, search: str | None = None, stock: str | None = None, change: str | None = None) -> DataFrame:
    return cmp.where(filter_predicate(search, stock, change))


def match_count(cmp: DataFrame, search: str | None = None, stock: str | None = None, change: str | None = None) -> DataFrame:
    """Per store: rows matching the filter set next to all rows (stores with no match included)."""
    pred = filter_predicate(search, stock, change)
    return cmp.groupBy("store_code").agg(
        F.count_if(pred).alias("matched"), F.count(F.lit(1)).alias("total")
    )
