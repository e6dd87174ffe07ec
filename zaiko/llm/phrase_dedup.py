"""Removing passages of 20 words or more that already stand earlier in a corpus.

A window is 20 consecutive words. Windows that can't repeat are sorted out first:
every window contains a rarest-looking run of eight words, the one with the smallest
hash, so equal windows share it. Each task counts these runs in a count-min sketch of
its own partition, kept as a list of the cells it hits, and the merged sketches never
give less than the true count. Only windows whose run may occur twice go on. They
meet by hash, in order of document and place, and all but the first of equal windows are
repeats. The documents then lose the words that such windows cover.

The sketch has a fixed size. In corpora far above its number of cells it lets more windows
pass; the result is the same.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from zaiko.llm.texts import documents, id_and_body, slices, written

LENGTH = 20
RUN = 8
# The sketch: rows of cells, shuffled in blocks. A merged cell takes one bit.
ROWS = 2
ROW_BITS = 28
BLOCK_BITS = 20
NO_ID = -(1 << 63)  # stands for a null id, before all others
PLACE = ["doc_id", "digest", "start"]


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ hashes >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ hashes >> np.uint64(31)


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of word runs from those of their two halves."""
    return mixed(left * np.uint64(0x9E3779B97F4A7C15) + right)


def windows(body: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of a text: its hash, its rarest run's hash and where that run starts."""
    words = body.split()  # at ASCII white space
    count = len(words) - LENGTH + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64)
    runs = {1: np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))}
    for size in (1, 2, 4, 8):
        runs[2 * size] = joined(runs[size][:-size], runs[size][size:])
    whole = joined(runs[16][:count], runs[4][16 : 16 + count])
    # Upper half: hash of the run; lower half: the later of equal ones wins.
    low = np.uint64(0xFFFFFFFF)
    least = runs[RUN] & ~low | low - np.arange(len(runs[RUN]), dtype=np.uint64)
    span, size = LENGTH - RUN + 1, 1
    while 2 * size <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:count], least[span - size : span - size + count])
    at = (low - (least & low)).astype(np.int64)
    return whole, runs[RUN][at], at


def cells(hashes: np.ndarray, row_bits: int) -> np.ndarray:
    """The cell of each hash in each row of the sketch (row, hash)."""
    return np.stack([(mixed(hashes + np.uint64(row)) >> np.uint64(64 - row_bits)) + np.uint64(row << row_bits) for row in range(ROWS)])


def merged_sketch(bodies: DataFrame, row_bits: int) -> np.ndarray:
    """One bit per cell of the sketch over all texts: whether it was hit twice or more."""
    block_bits = min(BLOCK_BITS, row_bits)

    def count(batches):
        for batch in slices(batches):
            hits = []
            for body in batch.column("body").to_pylist():
                _, runs, at = windows(body)
                hits.append(runs[np.flatnonzero(np.diff(at, prepend=-1))])
            hit = np.sort(cells(np.concatenate(hits), row_bits).ravel()).astype(np.int64)
            blocks = hit >> block_bits
            cuts = np.flatnonzero(np.diff(blocks, prepend=-1))
            inside = (hit & (1 << block_bits) - 1).astype(np.uint32)
            parts = [part.tobytes() for part in np.split(inside, cuts[1:])] if len(cuts) else []
            yield pa.RecordBatch.from_arrays([pa.array(blocks[cuts], pa.int32()), pa.array(parts, pa.binary())], names=["block", "cells"])

    def merge(batches):
        block, counts = None, None

        def flags():
            return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([np.packbits(counts > 1).tobytes()])], names=["block", "cells"])

        for batch in batches:
            for of, part in zip(batch.column("block").to_pylist(), batch.column("cells").to_pylist(), strict=True):
                if of != block:
                    if block is not None:
                        yield flags()
                    block, counts = of, np.zeros(1 << block_bits, np.uint8)
                hit, times = np.unique(np.frombuffer(part, np.uint32), return_counts=True)
                counts[hit] = np.minimum(counts[hit] + np.minimum(times, 2), 2)
        if block is not None:
            yield flags()

    sketches = bodies.mapInArrow(count, "block int, cells binary")
    merged = sketches.repartition("block").sortWithinPartitions("block").mapInArrow(merge, "block int, cells binary")
    bits = np.zeros(ROWS << row_bits >> 3, np.uint8)
    size = 1 << block_bits >> 3
    for row in merged.collect():
        bits[row.block * size : (row.block + 1) * size] = np.frombuffer(row.cells, np.uint8)
    return bits


def may_repeat(hashes: np.ndarray, bits: np.ndarray, row_bits: int) -> np.ndarray:
    at = cells(hashes, row_bits).astype(np.int64)
    return (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).all(axis=0)


def first_of_each(keys: tuple[np.ndarray, ...]) -> np.ndarray:
    """Per row, the first row with equal keys."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    first = np.empty(len(order), np.int64)
    first[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    return first


def candidate_rows(bits, row_bits: int):
    """Windows that may repeat, as runs of neighbours in one document that share their anchor.

    Within a slice of the corpus only the first of equal windows needs to meet
    the rest; the others are repeats already and come without an anchor.
    """

    def run(batches):
        for batch in slices(batches):
            by_place = batch.select(["doc_id", "digest"]).to_pandas().drop_duplicates().sort_values(["doc_id", "digest"])
            bodies = batch.column("body")
            found = []
            for index, doc_id, digest in by_place.itertuples():
                whole, anchors, at = windows(bodies[index].as_py())
                if len(whole):
                    start = np.flatnonzero(may_repeat(anchors, bits.value, row_bits))
                    same = np.full(len(start), doc_id), np.full(len(start), digest)
                    found.append((*same, start, anchors[start].view(np.int64), at[start], whole[start].view(np.int64)))
            if not found:
                continue
            doc, digest, start, anchor, at, whole = (np.concatenate(column) for column in zip(*found))
            repeat = first_of_each((anchor, whole)) != np.arange(len(whole))
            at[repeat] = -1
            cut = np.ones(len(start), bool)
            cut[1:] = (np.diff(start) != 1) | (np.diff(at) != 0) | (doc[1:] != doc[:-1]) | (digest[1:] != digest[:-1])
            cuts = np.flatnonzero(cut)
            stops = [*cuts[1:].tolist(), len(start)]
            raw = whole.tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(doc[cuts]),
                    pa.array(digest[cuts]),
                    pa.array(start[cuts], pa.int32()),
                    pa.array(np.diff([*cuts, len(start)]).astype(np.int32)),
                    pa.array(anchor[cuts], mask=repeat[cuts]),
                    pa.array([None if again else raw[8 * a : 8 * b] for a, b, again in zip(cuts.tolist(), stops, repeat[cuts].tolist())], pa.binary()),
                ],
                names=[*PLACE, "number", "anchor", "windows"],
            )

    return run


def later_windows(batches):
    """Windows that stand earlier too. Rows come sorted by anchor and place."""
    last, held = None, {}  # the first place of each window of the last anchor, which may go on in the next batch
    for batch in batches:
        if not batch.num_rows:
            continue
        number = batch.column("number").to_numpy()
        again = np.repeat(np.arange(len(number)), number)
        inside = np.arange(len(again)) - np.repeat(np.cumsum(number) - number, number)
        anchor, doc, digest, start = (batch.column(name).to_numpy()[again] for name in ("anchor", "doc_id", "digest", "start"))
        start = start + inside
        whole = np.frombuffer(b"".join(batch.column("windows").to_pylist()), np.int64)
        first = first_of_each((anchor, whole))
        later = (doc[first] != doc) | (digest[first] != digest) | (start[first] != start)
        for i in np.flatnonzero(anchor == last).tolist():
            place = doc[i], digest[i], start[i]
            later[i] = held.setdefault(whole[i], place) != place
        if anchor[-1] != last:
            last, held = anchor[-1], {}
            for i in np.flatnonzero((anchor == last) & (first == np.arange(len(first)))).tolist():
                held[whole[i]] = doc[i], digest[i], start[i]
        marks = [pa.array(column[later]) for column in (doc, digest, start.astype(np.int32))]
        yield pa.RecordBatch.from_arrays([*marks, pa.array(np.ones(int(later.sum()), np.int32))], names=[*PLACE, "number"])


def kept_words(body: bytes, marks: list[dict] | None) -> tuple[bytes, int, int]:
    """The remaining words joined by spaces, and the numbers of all words and of removed ones."""
    words = body.split()
    if not marks:
        return b" ".join(words), len(words), 0
    change = np.zeros(len(words) + 1, np.int64)
    start = np.array([mark["start"] for mark in marks])
    np.add.at(change, start, 1)
    np.add.at(change, start + [mark["number"] + LENGTH - 1 for mark in marks], -1)
    covered = np.cumsum(change[:-1]) > 0
    return b" ".join([word for word, gone in zip(words, covered.tolist()) if not gone]), len(words), int(covered.sum())


def remove_repeated_phrases(docs: DataFrame, row_bits: int = ROW_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for each row of ``docs``.

    Of equal windows the one in the smallest id stays, then the earliest; windows
    are judged on the texts as given. A null id comes before all others. Rows with
    equal id and text are one document, so they don't repeat each other. Different texts with
    one id are ordered by digest. A null, empty or short text loses nothing.
    """
    bodies = id_and_body(docs, id_col, text_col).select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.xxhash64("body").alias("digest"), "body")
    bits = docs.sparkSession.sparkContext.broadcast(merged_sketch(bodies, row_bits))
    place = "doc_id bigint, digest bigint, start int, number int"
    found = written(bodies.mapInArrow(candidate_rows(bits, row_bits), f"{place}, anchor bigint, windows binary"), "windows")
    meeting = found.where("anchor IS NOT NULL").repartition("anchor").sortWithinPartitions("anchor", *PLACE)
    repeats = meeting.mapInArrow(later_windows, place).unionByName(found.where("anchor IS NULL").select(*PLACE, "number"))
    marks = repeats.groupBy("doc_id", "digest").agg(F.collect_list(F.struct("start", "number")).alias("marks"))

    def run(batches):
        for batch in slices(batches):
            rest = [kept_words(*row) for row in zip(batch.column("body").to_pylist(), batch.column("marks").to_pylist(), strict=True)]
            kept, total, removed = (pa.array([row[i] for row in rest], kind) for i, kind in enumerate((pa.binary(), pa.int64(), pa.int64())))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), total, removed, kept], names=["doc_id", "n_words", "n_removed", "kept"])

    matched = bodies.join(marks, ["doc_id", "digest"], "left").select("doc_id", "body", "marks")
    rest = matched.mapInArrow(run, "doc_id bigint, n_words bigint, n_removed bigint, kept binary")
    return rest.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))


def repeated_phrase_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without words that repeat an earlier passage, the rest as its digest."""
    rest = remove_repeated_phrases(documents(spark, tables_dir))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
