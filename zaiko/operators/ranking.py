"""Numbering rows in order, overall or within groups, without funnelling a group into one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY k)`` sends every row of a
group to one task, so one very large group (a store with a third of all rows)
becomes one very long task; with no partition at all, everything goes to one
task. Here rows are range-partitioned on (group, order keys) instead: sampling
places the partition bounds, so a large group is spread over many partitions.
Inside each partition rows are sorted and given increasing ids; a small table
with one row per (partition, group) holds each piece's size, from which every
piece's offset within its group follows. That table has at most
partitions + groups rows, and the final join is on (partition, group), so no
join key is hot either.

The range-partitioned, numbered frame is checkpointed to the shared folder:
range bounds come from sampling, so reading the frame twice (once for the
sizes, once for the rows) must not partition it twice. The input is checkpointed
too, because the sampling reads it once more than the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zaiko.operators.joins import join_small
from zaiko.session import shared_dir


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_within(df: DataFrame, groups: list[str], order: list, name: str, start: int = 1) -> DataFrame:
    """Add ``name`` = position of each row within its group in ``order`` (from ``start``).

    ``groups`` are column names (may be empty for one overall numbering);
    ``order`` are column names or sort expressions. The order should be total
    within a group, otherwise ties are numbered in an arbitrary order.
    """
    shared_dir(df.sparkSession)
    keys = [F.col(g).asc_nulls_first() for g in groups] + [_as_col(o) for o in order]
    indexed = (
        df.checkpoint()
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = indexed.groupBy("_pid", *groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_base"))
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", *groups, "_base", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    numbered = join_small(indexed, offsets, ["_pid", *groups])
    value = F.col("_idx") - F.col("_base") + F.col("_off") + F.lit(start)
    return numbered.withColumn(name, value.cast("bigint")).drop("_pid", "_idx", "_base", "_off")


def number_rows(df: DataFrame, order: list, name: str, start: int = 1) -> DataFrame:
    """Overall numbering: ``name`` = position of each row in ``order`` (from ``start``).

    With no groups the per-partition size table has one row per partition,
    which is what gets broadcast.
    """
    return number_within(df, [], order, name, start)
