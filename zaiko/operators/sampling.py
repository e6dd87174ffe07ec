"""Exact-size uniform samples per group without sorting whole groups.

Each row gets a seeded pseudo-random priority u in [0, 1). A group's sample is
its k rows with the smallest u, which is a uniform sample without replacement.
Instead of ranking all rows of a group in one task, a per-group band
[lo, hi) around the expected k-th priority is chosen: rows below ``lo`` are
certainly in, rows at or above ``hi`` certainly out, and only the few rows of
the band (a few times sqrt(k)) are ranked. A group whose band misses the k-th
row (very rare) falls back to ranking all its rows, so the size is always exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zaiko.operators.joins import join_small

_TWO_63 = float(2**63)
_TWO_64 = float(2**64)
# Band half-width in standard deviations of the count below a threshold.
_SIGMAS = 6.0


def priority(seed: int, *cols: str) -> Column:
    """Seeded pseudo-random number in [0, 1) from the given columns."""
    return (F.xxhash64(F.lit(seed), *cols).cast("double") + F.lit(_TWO_63)) / F.lit(_TWO_64)


def sample_per_group(df: DataFrame, group: str, tiebreak: str, size: Column, seed: int) -> DataFrame:
    """Exactly ``size`` rows per group (``size`` is an expression of the group's row count ``n``).

    ``tiebreak`` must make rows unique within a group.
    """
    u = df.withColumn("_u", priority(seed, group, tiebreak))
    sizes = u.groupBy(group).agg(F.count(F.lit(1)).alias("n")).withColumn("_k", size.cast("bigint"))
    spread = F.lit(_SIGMAS) * F.sqrt(F.col("_k").cast("double")) + F.lit(1.0)
    bounds = sizes.select(
        group,
        "_k",
        F.greatest(F.lit(0.0), (F.col("_k") - spread) / F.col("n")).alias("_lo"),
        F.least(F.lit(1.0), (F.col("_k") + spread) / F.col("n")).alias("_hi"),
    )
    counted = (
        join_small(u, bounds, group)
        .groupBy(group)
        .agg(
            F.count_if(F.col("_u") < F.col("_lo")).alias("_below"),
            F.count_if(F.col("_u") < F.col("_hi")).alias("_upto"),
            F.any_value("_k").alias("_k"),
            F.any_value("_lo").alias("_lo"),
            F.any_value("_hi").alias("_hi"),
        )
    )
    covered = (F.col("_below") <= F.col("_k")) & (F.col("_upto") >= F.col("_k"))
    final_bounds = counted.select(
        group,
        "_k",
        F.when(covered, F.col("_lo")).otherwise(F.lit(0.0)).alias("_lo"),
        F.when(covered, F.col("_hi")).otherwise(F.lit(2.0)).alias("_hi"),
        F.when(covered, F.col("_below")).otherwise(F.lit(0)).alias("_below"),
    )
    tagged = join_small(u, final_bounds, group)
    certain = tagged.where(F.col("_u") < F.col("_lo"))
    band = tagged.where((F.col("_u") >= F.col("_lo")) & (F.col("_u") < F.col("_hi")))
    w = Window.partitionBy(group).orderBy("_u", tiebreak)
    chosen = band.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= F.col("_k") - F.col("_below"))
    cols = df.columns
    return certain.select(*cols).unionByName(chosen.select(*cols))
