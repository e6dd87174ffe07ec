"""Removing lines that many documents share, such as menus, notices and licence texts.

Lines are compared by key: stripped, and with A-Z in lower case. A key found in
enough documents stays only in the document with the largest id that has it.

The keys of all documents are counted by 128-bit hash. All distinct ones are cut
into shards of bounded size, and each shard becomes a minimal perfect hash table: a
few bit arrays give every key its own place in compact arrays of fingerprints,
counts and keeping documents. The documents' line hashes then stream past their
shard's table, whose counts decide; line texts are neither joined nor shuffled. A
shard has the more readers the more often its lines occur, so a line that every
document has is looked up by many tasks. One join at the end brings each document
its keys to drop.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from zaiko.llm.texts import documents, id_and_body, slices
from zaiko.operators.joins import join_small
from zaiko.session import shared_dir

MIN_LETTERS = 20
MIN_DOCUMENTS = 3
# Most distinct lines of a shard, about, and the lines that one reader looks up in it.
SHARD_LINES = 20_000
READER_LINES = 400_000
NO_ID = -(1 << 63)  # stands for a null id, below all others


def line_key(line: bytes) -> bytes | None:
    """The hash by which a line is compared; none for a short line."""
    key = line.strip().lower()
    if len(key) < MIN_LETTERS or len(key) < 4 * MIN_LETTERS and len(key.decode("utf-8", "replace")) < MIN_LETTERS:
        return None
    return xxh3_128_digest(key)


def halves(hashes: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(b"".join(hashes), np.uint64).reshape(-1, 2)
    return both[:, 0], both[:, 1]


def place(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (first + second * np.uint64(2 * level + 1)) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)


def short(hashes: np.ndarray) -> np.ndarray:
    """The fingerprints that tables hold."""
    return (hashes >> np.uint64(32)).astype(np.uint32)


@dataclass
class LineTable:
    """A minimal perfect hash over a set of keys, with an entry per key in each array.

    At each level, keys that have a place of the level's bit array to
    themselves get it; the others go on to the next level. The number of bits
    set before its own is a key's index.
    """

    sizes: bytes
    bits: bytes
    fingerprints: bytes
    counts: bytes
    keepers: bytes

    @classmethod
    def build(cls, hashes: list[bytes], counts: np.ndarray, keepers: np.ndarray) -> LineTable:
        first, second = halves(hashes)
        left, sizes, levels, order = np.arange(len(hashes)), [], [], []
        while len(left):
            size = 2 * len(left) + 1
            at = place(first[left], second[left], len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            own = alone[at]
            order.append(left[own][np.argsort(at[own])])
            left = left[~own]
            sizes.append(size)
            levels.append(alone)
        index = np.concatenate(order)
        bits = np.packbits(np.concatenate(levels))
        most = np.iinfo(np.uint32).max
        arrays = np.array(sizes), bits, short(second[index]), np.minimum(counts[index], most).astype(np.uint32), keepers[index]
        return cls(*(array.tobytes() for array in arrays))

    def reader(self):
        """A function from hashes to (number of documents, 0 for an unknown key; document that keeps the line)."""
        sizes = np.frombuffer(self.sizes, np.int64)
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).astype(bool)
        before = np.cumsum(bits) - 1
        fingerprints, counts = np.frombuffer(self.fingerprints, np.uint32), np.frombuffer(self.counts, np.uint32)
        keepers = np.frombuffer(self.keepers, np.int64)

        def look_up(hashes: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            first, second = halves(hashes)
            index, left, start = np.full(len(hashes), -1), np.arange(len(hashes)), 0
            for level, size in enumerate(sizes):
                at = start + place(first[left], second[left], level, size)
                index[left[bits[at]]] = before[at[bits[at]]]
                left, start = left[~bits[at]], start + size
            return np.where((index >= 0) & (fingerprints[index] == short(second)), counts[index], 0), keepers[index]

        return look_up


def line_hashes(bodies: DataFrame) -> DataFrame:
    """(doc_id, line): each document's distinct line keys."""

    def run(batches):
        for batch in slices(batches):
            ids, lines = [], []
            for doc_id, body in zip(batch.column("doc_id").to_pylist(), batch.column("body").to_pylist(), strict=True):
                own = {key for key in map(line_key, body.split(b"\n")) if key}
                ids += [NO_ID if doc_id is None else doc_id] * len(own)
                lines += own
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(lines, pa.binary())], names=["doc_id", "line"])

    return bodies.mapInArrow(run, "doc_id bigint, line binary")


def shard_tables(counted: DataFrame) -> DataFrame:
    """(shard, table): the lookup table of each shard of (shard, line, documents, keeper)."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        table = LineTable.build(list(rows["line"]), rows["documents"].to_numpy(np.int64), rows["keeper"].to_numpy(np.int64))
        return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "table": [list(astuple(table))]})

    return counted.groupBy("shard").applyInPandas(build, "shard int, table array<binary>")


def probe(lines: DataFrame, tables: DataFrame, min_documents: int) -> DataFrame:
    """(doc_id, line) of the lines that a document loses. ``lines``: (doc_id, line, shard)."""
    readers = F.ceil(F.count(F.lit(1)) / READER_LINES).cast("int")
    busy = lines.groupBy("shard").agg(readers.alias("readers")).where("readers > 1")
    readers = F.coalesce("readers", F.lit(1))
    asked = join_small(lines, busy, "shard", "left").select(
        "shard",
        F.pmod(F.xxhash64("doc_id"), readers).cast("int").alias("reader"),
        "doc_id",
        "line",
        F.lit(None).cast("array<binary>").alias("table"),
    )
    offered = join_small(tables, busy, "shard", "left").select(
        "shard",
        F.explode(F.sequence(F.lit(0), readers - 1)).alias("reader"),
        F.lit(None).cast("bigint").alias("doc_id"),
        F.lit(None).cast("binary").alias("line"),
        "table",
    )

    def run(batches):
        shard_now, look_up = None, None
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            stops = [0, *(np.flatnonzero(np.diff(shards)) + 1), len(shards)] if len(shards) else []
            for start, stop in zip(stops, stops[1:]):
                part = batch.slice(start, stop - start)
                for table in part.column("table").drop_null().to_pylist()[:1]:
                    shard_now, look_up = shards[start], LineTable(*table).reader()
                part = part.filter(part.column("line").is_valid())
                if shard_now != shards[start] or not part.num_rows:
                    continue
                counts, keepers = look_up(part.column("line").to_pylist())
                lost = (counts >= min_documents) & (keepers != part.column("doc_id").to_numpy())
                yield part.select(["doc_id", "line"]).filter(pa.array(lost))

    # Within a shard the tables come first, as they have no document.
    dealt = offered.unionByName(asked).repartition("shard", "reader").sortWithinPartitions("shard", F.col("doc_id").asc_nulls_first())
    return dealt.mapInArrow(run, "doc_id bigint, line binary")


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, carry: tuple[str, ...] = (), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped) and the columns ``carry`` for each row of ``docs``.

    Each row counts as a document of its own. Among rows with one id all keep
    the lines of which that id is the largest. A null or empty text is one empty
    line. The other lines stay in order, joined by line feeds.
    """
    shared_dir(docs.sparkSession)
    bodies = id_and_body(docs, id_col, text_col)
    lines = line_hashes(bodies).checkpoint()
    counted = lines.groupBy("line").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
    shard = F.pmod(F.xxhash64("line"), F.lit(lines.count() // SHARD_LINES + 1)).cast("int").alias("shard")
    dropped = probe(lines.select("*", shard), shard_tables(counted.select("*", shard)), min_documents)
    by_document = dropped.groupBy(F.col("doc_id").alias("_of")).agg(F.collect_set("line").alias("_drops"))

    def run(batches):
        for batch in slices(batches):
            texts, totals, losses = [], [], []
            for body, drops in zip(batch.column("body").to_pylist(), batch.column("_drops").to_pylist(), strict=True):
                own = body.split(b"\n")
                kept = [line for line in own if line_key(line) not in drops] if drops and (drops := set(drops)) else own
                texts.append(b"\n".join(kept).decode("utf-8", "replace"))
                totals.append(len(own))
                losses.append(len(own) - len(kept))
            made = [pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(losses, pa.int64())]
            own = [batch.column("doc_id"), *made, *(batch.column(f"_carry{i}") for i in range(len(carry)))]
            yield pa.RecordBatch.from_arrays(own, names=["doc_id", "text", "n_lines", "n_dropped", *carry])

    source = docs.select(
        docs[id_col].cast("bigint").alias("doc_id"),
        F.coalesce(docs[text_col].cast("binary"), F.lit(b"")).alias("body"),
        *(docs[name].alias(f"_carry{i}") for i, name in enumerate(carry)),
    )
    schema = source.select("doc_id").schema.add("text", "string").add("n_lines", "long").add("n_dropped", "long")
    for name in carry:
        schema = schema.add(name, docs.schema[name].dataType)
    matched = source.join(by_document, F.coalesce("doc_id", F.lit(NO_ID)) == F.col("_of"), "left")
    return matched.drop("_of").mapInArrow(run, schema)


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without their repeated lines, the remaining text as its digest."""
    kept = drop_repeated_lines(documents(spark, tables_dir))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
