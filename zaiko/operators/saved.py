"""A comparison worked out once and saved, from which every view of it is served.

A saved version holds these tables:

- ``pages``: all comparison rows, store by store in order of shelf position, cut into
  files of neighbouring rows. ``page_index`` names the first and last position of
  each store in each file, so a page of a store opens one or two files.
- ``choices``: the same rows clustered by what filters ask for, newest quantity and change
  rate together. Parquet keeps the smallest and largest value of each row group, so a
  filter preset skips the groups that can't match.
- ``summary``: the dashboard totals per store.
- ``texts`` and ``trigrams``: all distinct product names and shelf labels, and an index
  over them. A search tries its pattern on names, not on rows, and on few of them.

A new save replaces the whole version (see :mod:`zaiko.sources.versions`), so stores
that can no longer be compared are gone from every view.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zaiko.functions.constants import DECREASE_PRESETS, DOUBLED_PCT, INCREASE_PRESETS, STOCK_BANDS
from zaiko.operators import report as rpt
from zaiko.operators import search_index
from zaiko.operators.filters import filter_predicate, text_matches
from zaiko.operators.joins import join_small
from zaiko.operators.requests import REQUEST_CHANGE_PRESETS, REQUEST_STOCK_PRESETS
from zaiko.session import shared_dir
from zaiko.sources import schemas
from zaiko.sources.versions import VersionedFolder

NO_PRESET = "none"
# Rows of a comparison that one file of ``pages`` or ``choices`` holds at most.
FILE_ROWS = 1_000_000
# Small row groups let filters skip more; a page of a report is small too.
ROW_GROUP_BYTES = 4 << 20
ROWS_SCHEMA = T.StructType(
    [
        *schemas.COMPARISON.fields,
        T.StructField("vanished", T.BooleanType()),
        T.StructField("raw_shelf", T.StringType()),
        T.StructField("first_slot_no", T.IntegerType()),
        T.StructField("shelf_value", T.DoubleType()),
    ]
)


def steps(value: Column, bounds: list[float]) -> Column:
    """How many of the ascending bounds the value has reached; -1 for null."""
    reached = reduce(lambda total, bound: total + F.when(value >= bound, 1).otherwise(0), bounds, F.lit(0))
    return F.when(value.isNull(), -1).otherwise(reached)


def choice_order() -> list[Column]:
    """Rows that the same filter presets keep stand together."""
    stock = [low for low, _ in STOCK_BANDS.values()]
    change = sorted([*(-pct for pct in DECREASE_PRESETS), 0, *INCREASE_PRESETS, DOUBLED_PCT])
    quantity = F.when(F.col("qty_new") < 0, -1).otherwise(steps(F.col("qty_new"), stock))
    return [quantity, steps(F.col("rate"), change), F.col("store_code"), F.col("product")]


def preset_counts(rows: DataFrame) -> DataFrame:
    """(store_code, stock_preset, change_preset, matches, total) for every pair of presets of every store.

    ``none`` stands for no preset. Each row adds to the counters of its store in
    one pass; the pairs are spread into rows only after counting.
    """
    stock = {NO_PRESET: F.lit(True)} | {name: rule() for name, rule in REQUEST_STOCK_PRESETS.items()}
    change = {NO_PRESET: F.lit(True)} | {name: rule() for name, rule in REQUEST_CHANGE_PRESETS.items()}
    pairs = [(one, other) for one in stock for other in change]
    # Rows are first counted by the set of presets they pass; few different sets exist.
    passed = [F.coalesce(rule, F.lit(False)) for rules in (stock, change) for rule in rules.values()]
    sets = rows.groupBy("store_code", F.array(*passed).alias("passed")).agg(F.count(F.lit(1)).alias("rows"))
    offset = len(stock)
    counts = [
        F.sum(F.when(F.col("passed")[i] & F.col("passed")[offset + j], F.col("rows")).otherwise(0)).alias(f"n{i}_{j}")
        for i in range(len(stock))
        for j in range(len(change))
    ]
    per_store = sets.groupBy("store_code").agg(*counts, F.sum("rows").alias("total"))
    names = [f"n{i}_{j}" for i in range(len(stock)) for j in range(len(change))]
    each = F.array(*(F.struct(F.lit(a).alias("stock_preset"), F.lit(b).alias("change_preset"), F.col(n).alias("matches")) for (a, b), n in zip(pairs, names)))
    return per_store.select("store_code", F.explode(each).alias("pair"), "total").select("store_code", "pair.*", "total")


class SavedComparison:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = VersionedFolder(spark, root)

    def save(self, comparison: DataFrame, file_rows: int = FILE_ROWS, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
        """Save a comparison with its helper columns and positions as the version that counts.

        A comparison comes store by store in shelf order, so ``pages`` takes its rows as
        they come. All else is made from ``pages``, and the comparison is worked out once.
        """
        shared_dir(self.spark)

        def write(folder: str) -> None:
            compared = comparison.select(*(F.col(field.name).cast(field.dataType) for field in ROWS_SCHEMA))
            small_groups = {"parquet.block.size": row_group_bytes}
            compared.write.options(maxRecordsPerFile=file_rows, **small_groups).parquet(f"{folder}/pages")
            rows = self.spark.read.schema(ROWS_SCHEMA).parquet(f"{folder}/pages")
            clustered = rows.repartitionByRange(rows.count() // file_rows + 1, *choice_order()).sortWithinPartitions(*choice_order())
            clustered.write.options(**small_groups).parquet(f"{folder}/choices")
            index = rows.groupBy("store_code", F.col("_metadata.file_name").alias("file")).agg(
                F.min("position").alias("first"), F.max("position").alias("last")
            )
            index.coalesce(1).sortWithinPartitions("store_code", "first").write.parquet(f"{folder}/page_index")
            rpt.comparison_summary(rows).write.parquet(f"{folder}/summary")
            texts = rows.select(F.explode(F.array("product", "shelf")).alias("text")).where("text IS NOT NULL").distinct()
            texts.write.parquet(f"{folder}/texts")
            trigrams = search_index.trigram_table(self.spark.read.parquet(f"{folder}/texts"))
            in_order = trigrams.repartitionByRange("trigram", "text").sortWithinPartitions("trigram", "text")
            in_order.write.option("parquet.block.size", row_group_bytes).parquet(f"{folder}/trigrams")

        self.versions.publish(write)

    def _path(self, name: str) -> str:
        folder = self.versions.current()
        if folder is None:
            raise FileNotFoundError(f"no comparison was saved in {self.versions.root}")
        return f"{folder}/{name}"

    def rows(self) -> DataFrame:
        """All saved comparison rows with their helper columns, clustered for filters."""
        return self.spark.read.schema(ROWS_SCHEMA).parquet(self._path("choices"))

    def filtered(self, search: str | None = None, stock: str | None = None, change: str | None = None) -> DataFrame:
        """The rows that pass a filter set; row groups without any are skipped."""
        kept = self.rows().where(filter_predicate(None, stock, change))
        if not search:
            return kept
        found = self.matching_texts(search).checkpoint()
        for column in ("product", "shelf"):
            kept = join_small(kept, found.select(F.col("text").alias(column), F.lit(True).alias(f"_{column}")), column, "left")
        return kept.where("_product OR _shelf").select(*ROWS_SCHEMA.names)

    def matching_texts(self, search: str) -> DataFrame:
        """(text): the product names and shelf labels in which the search is found."""
        shared_dir(self.spark)
        some = search_index.candidates(self.spark.read.parquet(self._path("trigrams")), search)
        texts = self.spark.read.parquet(self._path("texts")) if some is None else some
        return texts.where(text_matches(F.col("text"), search))

    def summary(self) -> DataFrame:
        return self.spark.read.parquet(self._path("summary"))

    def preset_counts(self) -> DataFrame:
        """How many rows each pair of filter presets would keep in each store."""
        return preset_counts(self.rows())

    def page(self, store_code: str, first: int, last: int) -> DataFrame:
        """A store's rows at positions ``first`` to ``last`` in shelf order, read from the files that hold them."""
        index = self.spark.read.parquet(self._path("page_index"))
        inside = (F.col("store_code") == store_code) & (F.col("first") <= last) & (F.col("last") >= first)
        files = [f"{self._path('pages')}/{row.file}" for row in index.where(inside).select("file").collect()]
        wanted = (F.col("store_code") == store_code) & F.col("position").between(first, last)
        rows = self.spark.read.schema(ROWS_SCHEMA)
        return rows.parquet(*files).where(wanted) if files else self.spark.createDataFrame([], ROWS_SCHEMA)
