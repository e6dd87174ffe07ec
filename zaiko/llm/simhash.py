"""Near-duplicate documents by SimHash fingerprints.

Each text gets 64 bits: a bit is set if it is set in over half the hashes of the
text's word shingles. Texts whose fingerprints differ in few bits are linked,
and linked texts form groups.

Distinct fingerprints are cut into six blocks of bits. Two that differ in at most
four bits agree on two blocks at least, so it is enough to compare fingerprints
with equal values in a pair of blocks. Within such a bucket the sorted
fingerprints are a binary trie, which is joined with itself: pairs of nodes are
walked down together, bit by bit, adding up the bits in which they differ, and
dropped once these exceed the limit. Links join groups as they are found, and node
pairs that lie in one group already are not walked any further, so many close
fingerprints cost neither the memory nor the time of all their pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from zaiko.llm.texts import documents, id_and_body, per_document
from zaiko.operators.graph import name_components
from zaiko.session import shared_dir

WORDS = 4
MAX_BITS = 4
SEED = 42
# Most node pairs that are walked at once; more are walked in parts.
FRONTIER = 1 << 16
# Fingerprints of whole buckets that are joined at once, unless one bucket has more.
JOINED_ROWS = 200_000


def fingerprint(text: bytes, words: int = WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 without any word."""
    own = text.lower().split()
    if not own:
        return 0
    shingles = map(b" ".join, zip(*(own[i:] for i in range(words)))) if len(own) >= words else [b" ".join(own)]
    hashes = np.array([xxh64_intdigest(shingle, SEED) for shingle in shingles], np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 100_000):
        ones += np.unpackbits(hashes[start : start + 100_000].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def block_masks(max_bits: int) -> list[int]:
    """Bit masks of all pairs of blocks; there are two blocks more than bits may differ."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def trie_pairs(prints: np.ndarray, buckets: np.ndarray, max_bits: int, groups: np.ndarray | None = None):
    """Index pairs of fingerprints of one bucket that differ in at most ``max_bits`` bits.

    Both arrays are sorted together, by bucket and fingerprint, without
    repeats. A node is a range of rows that agree on all bits so far. With
    ``groups``, a group number per row that the caller may lower between two
    results, pairs within a group may be left out.
    """
    starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
    ends = np.r_[starts[1:], len(prints)]
    many = ends - starts > 1
    starts, ends = starts[many], ends[many]
    waiting = [(63, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while waiting:
        bit, nodes = waiting.pop()
        if nodes.shape[1] > FRONTIER:
            waiting += [(bit, half) for half in np.array_split(nodes, 2, axis=1)]
            continue
        if groups is not None:
            nodes = nodes[:, ~in_one_group(groups, nodes)]
        a, a_end, b, b_end, differ = nodes
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            left, right = a[single], b[single]
            near = (left < right) & (np.bitwise_count(prints[left] ^ prints[right]) <= max_bits)
            yield left[near], right[near]
            a, a_end, b, b_end, differ = nodes[:, ~single]
        if not len(a):
            continue
        a_mid, b_mid = split(prints, a, a_end, bit), split(prints, b, b_end, bit)
        same = a == b
        children = [
            (a, a_mid, b, b_mid, differ),
            (a_mid, a_end, b_mid, b_end, differ),
            (a, a_mid, b_mid, b_end, differ + 1),
            tuple(x[~same] for x in (a_mid, a_end, b, b_mid, differ + 1)),
        ]
        nodes = np.concatenate([np.stack(child) for child in children], axis=1)
        a, a_end, b, b_end, differ = nodes
        waiting.append((bit - 1, nodes[:, (a < a_end) & (b < b_end) & (differ <= max_bits)]))


def in_one_group(groups: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """For each pair of nodes, whether all rows of both have the same group."""
    a, a_end, b, b_end, _ = nodes
    changes = np.cumsum(np.r_[False, groups[1:] != groups[:-1]])
    return (groups[a] == groups[b]) & (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1])


def split(prints: np.ndarray, start: np.ndarray, end: np.ndarray, bit: int) -> np.ndarray:
    """In each sorted range whose rows agree above ``bit``, where that bit becomes 1: a binary search."""
    low, high = start.copy(), end.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        one = (prints[np.minimum(middle, len(prints) - 1)] >> np.uint64(bit)) & np.uint64(1) == 1
        high = np.where(open_ & one, middle, high)
        low = np.where(open_ & ~one, middle + 1, low)
    return low


def spanning(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` rows the smallest row that the links connect it with."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], least)
        np.minimum.at(new, root[right], least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def near_groups(prints: np.ndarray, buckets: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the first one of its bucket that links lead to. Arrays as for ``trie_pairs``."""
    near = (buckets[1:] == buckets[:-1]) & (np.bitwise_count(prints[1:] ^ prints[:-1]) <= max_bits)
    neighbours = np.flatnonzero(near)
    groups = spanning(neighbours, neighbours + 1, len(prints))
    for left, right in trie_pairs(prints, buckets, max_bits, groups):
        if len(left):
            groups[:] = spanning(groups[left], groups[right], len(prints))[groups]
    return groups


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): links that connect what ``max_bits`` or fewer differing bits connect. ``prints``: distinct (fingerprint).

    Each bucket gives a spanning tree of its links instead of all pairs.
    """
    masks = F.array(*(F.lit(mask - (1 << 64) if mask >> 63 else mask) for mask in block_masks(max_bits)))
    dealt = (
        prints.select("fingerprint", F.posexplode(masks).alias("pair", "mask"))
        .select("fingerprint", F.xxhash64("pair", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("bucket"))
        .repartition("bucket")
        .sortWithinPartitions("bucket", "fingerprint")
    )

    def join(rows: np.ndarray):
        """Links within whole buckets; columns are bucket and fingerprint."""
        prints = rows[1].view(np.uint64)
        order = np.lexsort((prints, rows[0]))  # unsigned within the bucket
        prints = prints[order]
        root = near_groups(prints, rows[0][order], max_bits)
        linked = np.flatnonzero(root != np.arange(len(prints)))
        arrays = [pa.array(prints[x].view(np.int64)) for x in (root[linked], linked)]
        return pa.RecordBatch.from_arrays(arrays, names=["a", "b"])

    def run(batches):
        held, size, enough = [], 0, JOINED_ROWS
        for batch in batches:
            rows = np.stack([batch.column(name).to_numpy() for name in ("bucket", "fingerprint")])
            held.append(rows)
            size += rows.shape[1]
            if size > enough:
                rows = np.concatenate(held, axis=1)
                last = np.searchsorted(rows[0], rows[0, -1])  # the last bucket may go on
                if last:
                    yield join(rows[:, :last])
                held, size = [rows[:, last:]], rows.shape[1] - last
                enough = max(JOINED_ROWS, 2 * size)  # a large bucket is copied seldom
        if held:
            yield join(np.concatenate(held, axis=1))

    return dealt.select("bucket", "fingerprint").mapInArrow(run, "a bigint, b bigint").distinct()


def group_near_duplicates(
    docs: DataFrame, words: int = WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs``.

    ``component_id`` is the smallest id that links lead to, the row's own
    included; a null id is never the smallest unless it has no other. A null or
    empty text has fingerprint 0 and is linked like any other; repeated rows
    each get their row.
    """
    return group_rows(id_and_body(docs, id_col, text_col), words, max_bits).select("doc_id", "fingerprint", "component_id")


def group_rows(rows: DataFrame, words: int = WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``rows`` of (doc_id, body, ...) without body, with fingerprint, component and component_id.

    ``component`` differs between groups even where they share their smallest id or have none.
    """
    shared_dir(rows.sparkSession)

    def make():
        return lambda texts: ([fingerprint(text, words) for text in texts],)

    printed = per_document(rows, make, [("fingerprint", pa.int64())]).checkpoint()
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    links = near_links(distinct.select("fingerprint"), max_bits)
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = both.unionByName(links.select("a", F.col("a").alias("b"))).unionByName(links.select(F.col("b").alias("a"), "b"))
    groups = name_components(edges.select(F.col("a").alias("name"), F.col("b").alias("code")))
    named = distinct.join(groups, distinct["fingerprint"] == groups["name"], "left").select(
        "fingerprint", "first", F.coalesce("label", "fingerprint").alias("label")
    )
    least = named.groupBy("label").agg(F.min("first").alias("component_id"))
    ids = named.join(least, "label").select("fingerprint", F.col("label").alias("component"), "component_id")
    return printed.join(ids, "fingerprint")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as 16 hexadecimal digits."""
    groups = group_near_duplicates(documents(spark, tables_dir))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")
