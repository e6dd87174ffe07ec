"""Report requests: each user's own search, stock and change filters over the comparison.

Unlike the fixed views, the filters are data here: one row per request. The
presets become one condition on the request's preset text. The search text is
a regular expression typed by a user, so it may be broken; it is compiled in
Python, where a broken one can be told apart without failing the job.
"""

from __future__ import annotations

import re
from functools import lru_cache, reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from zaiko.operators import filters as flt
from zaiko.operators.compare import shelf_order
from zaiko.operators.joins import join_small
from zaiko.operators.ranking import number_within

# Preset texts of a request and the filter each one stands for.
REQUEST_STOCK_PRESETS = {
    "restocked": flt.restocked,
    "new": flt.new_in_stock,
    "out of stock": flt.out_of_stock,
    "1-9": lambda: flt.stock_band("1-9"),
    "10-19": lambda: flt.stock_band("10-19"),
    "20-29": lambda: flt.stock_band("20-29"),
    "30-39": lambda: flt.stock_band("30-39"),
    "40 or more": lambda: flt.stock_band("40+"),
}
REQUEST_CHANGE_PRESETS = {name: rule for name, rule in flt.CHANGE_PRESETS.items() if " within " in name} | {
    "doubled": flt.increase_at_least
}


# Spark's patterns mean ASCII characters by these letters, Python's mean those of all scripts.
ASCII_CLASSES = {"d": "0-9", "w": "a-zA-Z0-9_", "s": r" \t\n\x0b\f\r"}


def in_spark_dialect(pattern: str) -> str:
    r"""The pattern with ``\d``, ``\w`` and ``\s`` spelt out, so that it finds here what it finds in Spark."""
    inside = False  # a bracketed set

    def spelt(match: re.Match) -> str:
        nonlocal inside
        text = match[0]
        if text in "[]":
            inside = text == "["
        elif (members := ASCII_CLASSES.get(text[1:].lower())) and not (inside and text[1].isupper()):
            return members if inside else f"[{'^' if text[1].isupper() else ''}{members}]"
        return text

    return re.sub(r"\\.|[\[\]]", spelt, pattern, flags=re.DOTALL)


@lru_cache(maxsize=4096)
def _compiled(pattern: str) -> re.Pattern | None:
    try:
        return re.compile(in_spark_dialect(pattern), re.IGNORECASE)
    except (re.error, OverflowError, RecursionError):
        return None


@F.pandas_udf(BooleanType())
def is_valid_search(search: pd.Series) -> pd.Series:
    """Whether each search text is empty, missing or a regular expression that compiles."""
    return search.map(lambda s: not s or _compiled(s) is not None).astype(bool)


@F.pandas_udf(BooleanType())
def search_finds(search: pd.Series, product: pd.Series, shelf: pd.Series) -> pd.Series:
    """Whether the search is found in the product name or the shelf label, ignoring case; no search finds all."""

    def found(pattern, *texts) -> bool:
        if not pattern:
            return True
        rule = _compiled(pattern)
        return rule is not None and any(t is not None and rule.search(t) is not None for t in texts)

    return pd.Series([found(*row) for row in zip(search, product, shelf)], dtype=bool)


def _passes(preset: Column, rules: dict) -> Column:
    """The condition that the preset text names; a missing or unknown text filters nothing."""
    return reduce(lambda chain, name: chain.when(preset == name, rules[name]()), rules, F.when(preset.isNull(), True)).otherwise(True)


def refused_requests(requests: DataFrame) -> DataFrame:
    """Requests whose search is not a valid regular expression: request_id, store_code, search."""
    return requests.where(~is_valid_search("search")).select("request_id", "store_code", "search")


def answer_requests(requests: DataFrame, comparison: DataFrame, whole_reports: bool = False) -> DataFrame:
    """Each valid request's comparison rows, numbered 1, 2, ... in shelf order as ``position``.

    With ``whole_reports`` each answer is put together in one task, and its rows stay there;
    no store may then be too large for a task.

    ``comparison`` needs no positions. A request for an unknown store, one
    without matching rows and one with a broken search have no rows. The preset
    filters run before the search, so Python sees only rows that pass them.
    """
    asked = requests.where(is_valid_search("search")).select(
        "request_id", "store_code", "search", "stock_preset", "change_preset"
    )
    rows = comparison.select(
        "store_code", "product", "shelf", "shelf_value", "quantities", "qty_old", "qty_new", "is_new", "delta", "rate", "rate_label"
    )
    candidates = join_small(rows, asked, "store_code").where(
        _passes(F.col("stock_preset"), REQUEST_STOCK_PRESETS) & _passes(F.col("change_preset"), REQUEST_CHANGE_PRESETS)
    )
    matched = candidates.where(search_finds("search", "product", "shelf")).select(
        "request_id", "product", "shelf", "shelf_value", "quantities", "delta", "rate_label"
    )
    if whole_reports:
        return matched.withColumn("position", F.row_number().over(Window.partitionBy("request_id").orderBy(*shelf_order())))
    return number_within(matched, ["request_id"], shelf_order(), "position")
