"""Pairs of sets with a high Jaccard similarity, by MinHash banding plus exact verification.

Signatures use one-permutation hashing: each item is hashed once, the hash
picks one of ``num_hashes`` bins, and a set's signature holds the smallest
hash per bin. That is a grouped ``min`` over (set, bin) with map-side partial
aggregation, one row per item (no set is collected, no item is repeated per
hash function). Empty bins are filled from the next non-empty bin (rotation),
tagged with the distance, so small sets still compare bin by bin.
Signatures are cut into bands; sets sharing a band value become candidate
pairs. Bands of four hashes keep sets with little in common apart: with 144 bands a
pair at Jaccard 0.55 is missed with probability of the order of 1e-6, and one at 0.15
becomes a candidate in 7 % of cases. Of the candidates, those go whose sizes or
signatures rule the threshold out. Only the others are compared member by member, so
reported values are exact and only recall is probabilistic.

Sets of one kind may all lie just below the threshold, and then nearly every pair of
them is compared. So nothing large travels per pair, only the pair itself.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zaiko.operators.joins import checked_small, join_small
from zaiko.session import shared_dir

# Members of the sets that one shard holds, and the least number of shards, which keeps all cores busy.
SHARD_ITEMS = 2_000_000
MIN_SHARDS = 4


def minhash_signatures(members: DataFrame, set_col: str, item_col: str, num_hashes: int) -> DataFrame:
    """(set, hash_no, value): one-permutation MinHash signature with rotation densification."""
    h = F.xxhash64(F.lit(0x5EED), F.col(item_col))
    binned = members.select(
        set_col, F.pmod(h, F.lit(num_hashes)).cast("int").alias("bin"), F.xxhash64(F.lit(0x0B1), h).alias("h")
    )
    sparse = binned.groupBy(set_col, "bin").agg(F.min("h").alias("h"))
    per_set = sparse.groupBy(set_col).agg(F.map_from_entries(F.collect_list(F.struct("bin", "h"))).alias("_m"))

    bins = F.sequence(F.lit(0), F.lit(num_hashes - 1))
    cells = per_set.select(set_col, F.explode(F.transform(bins, lambda i: F.struct(i.alias("hash_no"), F.try_element_at("_m", i).alias("h")))).alias("c"))
    cells = cells.select(set_col, "c.*")
    own = F.when(F.col("h").isNotNull(), F.struct("hash_no", "h"))
    # Going down, the last filled bin so far is the next one; after the last comes the first.
    downwards = Window.partitionBy(set_col).orderBy(F.col("hash_no").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    following, first = F.last(own, ignorenulls=True).over(downwards), F.min(own).over(Window.partitionBy(set_col))
    wrapped = F.struct((first["hash_no"] + num_hashes).alias("hash_no"), first["h"].alias("h"))
    dense = cells.select(set_col, "hash_no", F.coalesce(following, wrapped).alias("from"))
    return dense.select(set_col, "hash_no", F.xxhash64(F.col("from.hash_no") - F.col("hash_no"), F.col("from.h")).alias("value"))


def candidate_pairs(signatures: DataFrame, set_col: str, rows_per_band: int) -> DataFrame:
    """Distinct (a, b), a < b, of sets that agree on every hash of at least one band."""
    banded = signatures.withColumn("band", (F.col("hash_no") / rows_per_band).cast("int"))
    keys = banded.groupBy(set_col, "band").agg(
        F.xxhash64(F.array_sort(F.collect_list(F.struct("hash_no", "value")))).alias("band_key")
    )
    left = keys.select(F.col(set_col).alias("a"), "band", "band_key")
    right = keys.select(F.col(set_col).alias("b"), "band", "band_key")
    return left.join(right, ["band", "band_key"]).where(F.col("a") < F.col("b")).select("a", "b").distinct()


def likely_pairs(pairs: DataFrame, signatures: DataFrame, members: DataFrame, set_col: str, threshold: float, num_hashes: int) -> DataFrame:
    """Candidates without those whose sizes exclude the threshold or whose signatures agree far too little.

    One bit of each hash is enough to tell, so a set travels as a few numbers however many
    pairs it is in. Bits of equal hashes agree and half of the others do too; six standard
    errors below what the threshold gives are still let through.
    """
    sizes = members.groupBy(set_col).agg(F.count(F.lit(1)).alias("size"))
    words = range((num_hashes + 63) // 64)
    bit = F.expr("shiftleft(value & 1L, hash_no % 64)")
    bits = signatures.groupBy(set_col).agg(*(F.bit_or(F.when(F.floor(F.col("hash_no") / 64) == w, bit)).alias(f"w{w}") for w in words))
    sets = checked_small(bits.join(sizes, set_col))
    for side in ("a", "b"):
        own = [F.col(f"w{w}").alias(f"{side}{w}") for w in words]
        pairs = pairs.join(sets.select(F.col(set_col).alias(side), F.col("size").alias(f"size_{side}"), *own), side)
    differing = reduce(add, (F.bit_count(F.col(f"a{w}").bitwiseXOR(F.col(f"b{w}"))) for w in words))
    # A set smaller than the signature fills several bins with one member, so it gives fewer independent hashes.
    independent = F.least("size_a", "size_b", F.lit(num_hashes))
    agreeing = (1 + threshold) / 2
    least = F.lit(agreeing) - F.sqrt(F.lit(agreeing * (1 - agreeing)) / independent) * 6
    fits = F.least("size_a", "size_b") >= F.greatest("size_a", "size_b") * threshold
    return pairs.where(fits & (F.lit(num_hashes) - differing >= least * num_hashes)).select("a", "b")


def _jaccard_in_cell(sets: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
    """The similarity of each pair (a, b), whose sets (_s, items) are all given."""
    values = np.zeros(len(pairs))
    if len(pairs):
        _, codes = np.unique(np.concatenate(sets["items"].to_numpy()), return_inverse=True)
        own = dict(zip(sets["_s"], np.split(codes, np.cumsum(sets["items"].map(len))[:-1])))
        marked = np.zeros(codes.max() + 1, dtype=bool)
        for a, rows in pairs.groupby("a").indices.items():
            marked[own[a]] = True
            others = [own[b] for b in pairs["b"].to_numpy()[rows]]
            shared = np.array([np.count_nonzero(marked[other]) for other in others])
            values[rows] = shared / (len(own[a]) + np.array([len(other) for other in others]) - shared)
            marked[own[a]] = False
    return pd.DataFrame({"a": pairs["a"], "b": pairs["b"], "jaccard": values})


def exact_jaccard(pairs: DataFrame, members: DataFrame, set_col: str, item_col: str, shard_items: int = SHARD_ITEMS) -> DataFrame:
    """Jaccard similarity of the given pairs: |A ∩ B| / |A ∪ B|, with 64-bit hashes for the members.

    Sets are dealt into shards, and the pairs between two shards are compared in one
    place. So a set travels once per shard and not once per pair, of which there may be
    very many, and no task holds more than two shards.
    """
    paired = pairs.select(F.explode(F.array("a", "b")).alias("_s")).distinct()
    wanted = join_small(members.select(F.col(set_col).alias("_s"), F.xxhash64(item_col).alias("_item")), paired, "_s", "left_semi")
    sets = wanted.groupBy("_s").agg(F.collect_set("_item").alias("items")).checkpoint()
    shards = max(MIN_SHARDS, (sets.agg(F.sum(F.size("items"))).first()[0] or 0) // shard_items + 1)

    def cell(one, other) -> list:
        return [F.least(one, other).alias("low"), F.greatest(one, other).alias("high")]

    def shard(name: str):
        return F.pmod(F.xxhash64(name), F.lit(shards))

    dealt = sets.withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).select(*cell(shard("_s"), F.col("_other")), "_s", "items")
    asked = pairs.select(*cell(shard("a"), shard("b")), "a", "b")
    kinds = {field.name: field.dataType.simpleString() for field in pairs.schema}
    return (
        dealt.groupBy("low", "high")
        .cogroup(asked.groupBy("low", "high"))
        .applyInPandas(_jaccard_in_cell, f"a {kinds['a']}, b {kinds['b']}, jaccard double")
    )


def similar_pairs(
    members: DataFrame,
    set_col: str,
    item_col: str,
    threshold: float,
    rows_per_band: int = 4,
    bands: int = 144,
) -> DataFrame:
    """Pairs (a < b) of sets whose exact Jaccard similarity is at least ``threshold``.

    The distinct members are checkpointed once, since both the signatures and
    the exact verification read them.
    """
    shared_dir(members.sparkSession)
    members = members.select(set_col, item_col).distinct().checkpoint()
    sigs = minhash_signatures(members, set_col, item_col, rows_per_band * bands).checkpoint()
    pairs = likely_pairs(candidate_pairs(sigs, set_col, rows_per_band), sigs, members, set_col, threshold, rows_per_band * bands)
    return exact_jaccard(pairs.checkpoint(), members, set_col, item_col).where(F.col("jaccard") >= threshold)
