"""Mixing sources to target weights, with DataFrame operations only.

Each source gets a budget of words by its weight, at most a few times its own
size. A budget becomes whole copies of the source plus a part of it, and the part
is all documents whose hash is below the source's threshold. Thresholds are
nested: with a larger budget the same documents stay and others join them.

The threshold comes from histograms: words are summed by source and by the
hash's leading bits, and running sums show the bucket where the budget ends. Only
that bucket is summed again by the next bits, and so on. No documents are sorted,
and a source with most of the corpus is as easy as any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zaiko.llm.texts import documents
from zaiko.operators.joins import join_small
from zaiko.operators.ranking import number_rows
from zaiko.session import shared_dir

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
# Hash bits per histogram, and the number of histograms.
BITS, LEVELS = 12, 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def with_budget_keys(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Add _source (never null), _size in words and _hash, a fixed draw per document."""
    return docs.withColumns(
        {
            "_source": F.coalesce(F.concat(F.lit("="), docs[source_col].cast("string")), F.lit("")),
            "_size": word_count(docs[text_col]),
            "_hash": F.shiftrightunsigned(F.xxhash64(docs[id_col], docs[text_col]), 64 - BITS * LEVELS),
        }
    )


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_copies: int) -> DataFrame:
    """Add each source's target. ``sizes``: (_source, source_size).

    All words are shared out by weight; what exceeds a source's limit is shared
    out again among the others, until no source is above its limit.
    """
    place = F.pmod("_place", F.lit(len(weights))).cast("int")
    # The empty key of the null source comes last.
    ordered = number_rows(sizes, [F.col("_source") == "", "_source"], "_place", start=0)
    ranked = ordered.withColumn("_weight", F.array(*map(F.lit, weights))[place]).drop("_place").checkpoint()
    limit = F.col("source_size") * max_copies
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        above = limit <= F.col("_weight") * F.lit(level)
        spent, shares, count = ranked.agg(
            F.coalesce(F.sum(F.when(above, limit)), F.lit(0)), F.sum(F.when(~above, F.col("_weight"))), F.count_if(above)
        ).first()
        if count == full or not shares:
            break
        level, full = (total - spent) / shares, count
    return ranked.withColumn("target", F.least(limit.cast("double"), F.col("_weight") * F.lit(float(level)))).drop("_weight")


def hash_thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """(_source, _below): documents with a hash under ``_below`` hold about ``_rest`` words of the source.

    ``sized``: (_source, _size, _hash); ``budgets``: (_source, _rest), less than the source has.
    """
    running = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    border = budgets.select("_source", "_rest", F.lit(0).cast("bigint").alias("_border"))
    for level in range(1, LEVELS + 1):
        unseen = BITS * (LEVELS - level)
        within = join_small(sized, border, "_source").where(F.shiftright("_hash", unseen + BITS) == F.col("_border"))
        sums = within.groupBy("_source", "_rest", F.shiftright("_hash", unseen).alias("_bucket")).agg(F.sum("_size").alias("_words"))
        reached = sums.withColumn("_sum", F.sum("_words").over(running)).where(F.col("_sum") > F.col("_rest"))
        border = reached.groupBy("_source").agg(F.min_by(F.struct("_bucket", "_rest", "_sum", "_words"), "_bucket").alias("b"))
        before = F.col("b._sum") - F.col("b._words")
        border = border.select(
            "_source", (F.col("b._rest") - before).alias("_rest"), F.col("b._bucket").alias("_border"), F.col("b._words").alias("_words")
        )
    # The last bucket is one document as a rule; it is taken if that comes nearer to the budget.
    return border.select("_source", (F.col("_border") + (2 * F.col("_rest") >= F.col("_words")).cast("bigint")).alias("_below"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    max_copies: int = MAX_COPIES,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """All rows and columns of ``docs`` with source_size and target in ``_mix``, _size and _copies.

    ``_copies`` is how often the mix takes the document. ``weights`` go to the
    sources in code point order, null last, and repeat. A null text has no
    words. Repeated rows have one fate; rows without words are taken as often as
    their hash says. An empty table gives an empty mix.
    """
    shared_dir(docs.sparkSession)
    keyed = with_budget_keys(docs, id_col, text_col, source_col)
    sized = keyed.select("_source", "_size", "_hash").checkpoint()
    targets = source_targets(sized.groupBy("_source").agg(F.sum("_size").alias("source_size")), weights, max_copies)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    planned = targets.withColumn("_whole", whole)
    planned = planned.withColumn("_rest", F.col("target") - F.col("_whole") * F.col("source_size")).checkpoint()
    thresholds = hash_thresholds(sized, planned.select("_source", "_rest"))
    plan = planned.join(thresholds, "_source", "left").select(
        "_source", F.struct("source_size", "target").alias("_mix"), "_whole", F.coalesce("_below", F.lit(0)).alias("_below")
    )
    copies = F.col("_whole") + (F.col("_hash") < F.col("_below")).cast("int")
    return join_small(keyed, plan, "_source").withColumn("_copies", copies).drop("_source", "_hash", "_whole", "_below")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix of all documents takes of each: (doc_id, size, source_size, target, taken)."""
    mixed = mix_sources(documents(spark, tables_dir).select("doc_id", "text", "source"))
    taken = (F.col("_copies") * F.col("_size")).alias("taken")
    return mixed.select("doc_id", F.col("_size").alias("size"), "_mix.source_size", "_mix.target", taken)
