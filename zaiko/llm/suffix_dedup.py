"""Removing every passage of 200 bytes or more that occurs elsewhere in a corpus.

Suffixes are sorted in many small arrays instead of one. Each window of 200
bytes belongs to the smallest hash among the 32-byte strings in it, so equal
windows always belong to the same hash, wherever they stand. Neighbouring windows
of one hash form a segment of under 400 bytes. Only segments whose hash occurs
twice or more can hold repeats; of equal segments two copies are enough.

Their texts meet by hash, and a suffix array over them is built in two stages:
only suffixes smaller than their successor are sorted directly, and the others
follow from one scan over the buckets. Windows whose common prefix with a
neighbour in the array covers them are repeats. The documents then lose the bytes
that such windows cover.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from zaiko.llm.texts import documents, id_and_body, slices, written

LENGTH = 200
GRAM = 32
# Bytes of segments that one suffix array covers, unless one hash has more.
ARRAY_BYTES = 1 << 20
NO_ID = -(1 << 63)
LOW = np.uint64(0xFFFFFFFF)


def segments(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows and hash of each segment of a text of LENGTH bytes or more."""
    windows = len(text) - LENGTH + 1
    hashes = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
    factor, size = 0x9E3779B97F4A7C15, 1
    while size < GRAM:  # hashes of strings twice as long
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        factor, size = factor * factor % (1 << 64), 2 * size
    hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    # The smallest upper half in each window, the rightmost if several are equal.
    least = hashes & ~LOW | LOW - np.arange(len(hashes), dtype=np.uint64)
    span, size = LENGTH - GRAM + 1, 1
    while 2 * size <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:windows], least[span - size : span - size + windows])
    owner = (LOW - (least & LOW)).astype(np.int64)
    starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    return starts, np.diff(np.r_[starts, windows]), hashes[owner[starts]]


def pack(start, windows, body: bytes):
    """A segment's place in one number, with a checksum of the text it is in."""
    return start | windows << 31 | (crc32(body) >> 8) << 39


def unpack(places: np.ndarray, body: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which places are of this text, with starts and numbers of windows."""
    return places >> 39 == crc32(body) >> 8, places & 0x7FFFFFFF, places >> 31 & 0xFF


def read_segments(batches):
    for batch in slices(batches):
        ids, found = [], ([], [], [])
        for doc_id, body in zip(batch.column("doc_id").to_pylist(), batch.column("body").to_pylist(), strict=True):
            if len(body) >= LENGTH:
                starts, windows, hashes = segments(body)
                stops = (starts + windows + LENGTH - 1).tolist()
                texts = np.array([xxh3_64_intdigest(body[a:b]) for a, b in zip(starts.tolist(), stops)], np.uint64)
                ids.append(np.full(len(starts), doc_id))
                for column, values in zip(found, (hashes.view(np.int64), texts.view(np.int64), pack(starts, windows, body))):
                    column.append(values)
        if ids:
            columns = [pa.array(np.concatenate(column)) for column in (*found, ids)]
            yield pa.RecordBatch.from_arrays(columns, names=["anchor", "segment", "place", "doc_id"])


def suffix_order(text: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The wanted suffixes of a text in order of their first LENGTH symbols.

    0 ends a segment and is below all symbols. With each suffix that is larger
    than its successor the successor must be wanted too.
    """
    n = len(text)
    rises = np.zeros(n, np.int8)
    rises[:-1] = np.sign(text[1:].astype(np.int16) - text[:-1])
    rises[-1] = -1
    # Equal neighbours are as the next unequal ones.
    following = np.minimum.accumulate(np.where(rises != 0, np.arange(n), n)[::-1])[::-1]
    small = wanted & (rises[following] > 0)
    large = wanted & ~small

    windows = np.lib.stride_tricks.sliding_window_view(np.r_[text, np.zeros(LENGTH, np.uint8)], LENGTH)
    direct = np.flatnonzero(small)
    direct = direct[np.argsort(np.ascontiguousarray(windows[direct]).view(f"S{LENGTH}").ravel(), kind="stable")]
    firsts = text[direct]
    queues: list[list[np.ndarray]] = [[] for _ in range(257)]
    ends = np.flatnonzero(large & (np.r_[text[1:], 0] == 0))  # before a segment's end
    for symbol in np.unique(text[ends]):
        queues[symbol].append(ends[text[ends] == symbol])

    order = []
    for symbol in np.unique(text[wanted]):
        induced, last = [], np.concatenate([*queues[symbol], np.empty(0, np.int64)])
        while len(last):  # runs of one symbol follow from themselves
            induced.append(last)
            before = last[last > 0] - 1
            last = before[large[before] & (text[before] == symbol)]
        bucket = np.concatenate([*induced, direct[firsts == symbol]])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[large[before] & (text[before] > symbol)]
        symbols = text[before]
        by_symbol = np.argsort(symbols, kind="stable")
        before, symbols = before[by_symbol], symbols[by_symbol]
        cuts = np.flatnonzero(np.diff(symbols)) + 1
        for part in np.split(before, cuts) if len(before) else ():
            queues[text[part[0]]].append(part)
    return np.concatenate(order) if order else np.empty(0, np.int64)


def repeated_windows(texts: list[bytes], windows: np.ndarray) -> np.ndarray:
    """For each window of each text in turn, whether it occurs again among them."""
    joined = np.frombuffer(b"\xff".join([*texts, b""]), np.uint8) + np.uint8(1)  # the ends become 0
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    starts = np.cumsum(lengths) - lengths
    own = np.zeros(len(joined) + 1, np.int64)
    np.add.at(own, starts, 1)
    np.add.at(own, starts + windows, -1)
    own = np.cumsum(own[:-1]) > 0
    # A larger suffix follows from its successor, so all up to the next smaller one are needed.
    wanted = own.copy()
    edge = starts + windows
    while len(edge):
        edge = edge[joined[edge] != 0]
        wanted[edge] = True
        edge = edge[joined[edge] >= joined[edge + 1]] + 1

    order = suffix_order(joined, wanted)
    order = order[own[order]]
    view = np.lib.stride_tricks.sliding_window_view(joined, LENGTH)
    repeated = np.zeros(len(joined), bool)
    for start in range(0, len(order) - 1, 50_000):
        part = order[start : start + 50_001]
        rows = np.ascontiguousarray(view[part]).view(np.uint64)
        same = (rows[1:] == rows[:-1]).all(axis=1)  # the common prefix is the whole window
        repeated[part[1:][same]] = repeated[part[:-1][same]] = True
    return repeated[own]


def find_repeats(batches):
    """Per segment, bits of its windows that occur elsewhere. Rows come sorted by anchor."""

    def judged(rows: pa.Table):
        texts, windows = rows.column("text").to_pylist(), rows.column("windows").to_numpy().astype(np.int64)
        # A segment that occurs several times stands in the array twice.
        copies = np.flatnonzero(rows.column("again").to_numpy())
        texts += [texts[i] for i in copies]
        windows = np.r_[windows, windows[copies]]
        parts = np.split(repeated_windows(texts, windows), np.cumsum(windows)[:-1])[: rows.num_rows]
        hit = np.array([part.any() for part in parts])
        bits = pa.array([np.packbits(part).tobytes() for part in parts if part.any()], pa.binary())
        kept = rows.select(["anchor", "segment"]).filter(pa.array(hit)).append_column("repeats", bits)
        return kept.combine_chunks().to_batches()

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.column("text").nbytes
        if size < ARRAY_BYTES:
            continue
        rows = pa.Table.from_batches(held)
        anchors = rows.column("anchor").to_numpy()
        cuts = np.flatnonzero(np.diff(anchors)) + 1  # between anchors
        sizes = np.cumsum(rows.column("windows").to_numpy().astype(np.int64) + LENGTH)
        start = 0
        for cut in cuts:
            if sizes[cut - 1] - (sizes[start - 1] if start else 0) >= ARRAY_BYTES or cut == cuts[-1]:
                yield from judged(rows.slice(start, cut - start))
                start = cut
        held = rows.slice(start).to_batches()
        size = sum(batch.column("text").nbytes for batch in held)
    if held:
        yield from judged(pa.Table.from_batches(held))


def cut_segments(batches):
    """The texts of the segments that each document is asked for."""
    for batch in slices(batches):
        rows = []
        for body, asked in zip(batch.column("body").to_pylist(), batch.column("asked").to_pylist(), strict=True):
            places = np.array([one["place"] for one in asked], np.int64)
            for one, own, start, windows in zip(asked, *(x.tolist() for x in unpack(places, body)), strict=True):
                if own:
                    rows.append((one["anchor"], one["segment"], windows, one["again"], body[start : start + windows + LENGTH - 1]))
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary())
        columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays(columns, names=["anchor", "segment", "windows", "again", "text"])


def remove_spans(body: bytes, marks: list[dict]) -> tuple[bytes, int, int]:
    """The rest of a text, and the number of bytes and of runs of bytes removed."""
    if not marks:
        return body, 0, 0
    change = np.zeros(len(body) + 1, np.int64)
    own, starts, windows = unpack(np.array([mark["place"] for mark in marks], np.int64), body)
    for mark, mine, start, count in zip(marks, own.tolist(), starts.tolist(), windows.tolist(), strict=True):
        if mine:
            found = start + np.flatnonzero(np.unpackbits(np.frombuffer(mark["repeats"], np.uint8), count=count))
            change[found] += 1
            change[found + LENGTH] -= 1
    covered = np.cumsum(change[:-1]) > 0
    runs = np.count_nonzero(covered[1:] & ~covered[:-1]) + int(covered[:1].sum())
    return np.frombuffer(body, np.uint8)[~covered].tobytes(), int(covered.sum()), runs


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row of ``docs``.

    ``kept`` holds the remaining bytes, which may begin or end inside a
    character. Repeats are judged on the texts as given: all copies go. Repeated
    rows are copies of each other. A null, empty or short text loses nothing
    and holds no passage that others could lose.
    """
    bodies = id_and_body(docs, id_col, text_col).withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    found = written(bodies.mapInArrow(read_segments, "anchor bigint, segment bigint, place bigint, doc_id bigint"), "segments")
    several = found.groupBy("anchor").count().where("count > 1").select("anchor")
    found = written(found.join(several, "anchor", "left_semi"), "shared-segments")

    distinct = found.groupBy("anchor", "segment").agg(F.min(F.struct("doc_id", "place")).alias("at"), F.count(F.lit(1)).alias("n"))
    one = F.struct("anchor", "segment", "at.place", (F.col("n") > 1).alias("again"))
    asked = distinct.groupBy(F.col("at.doc_id").alias("doc_id")).agg(F.collect_list(one).alias("asked"))
    texts = bodies.join(asked, "doc_id").select("body", "asked")
    cut = texts.mapInArrow(cut_segments, "anchor bigint, segment bigint, windows int, again boolean, text binary")
    sorted_cut = cut.repartition("anchor").sortWithinPartitions("anchor")
    repeats = sorted_cut.mapInArrow(find_repeats, "anchor bigint, segment bigint, repeats binary")
    # Copies of a segment have the same repeats.
    repeats = repeats.groupBy("anchor", "segment").agg(F.max("repeats").alias("repeats"))
    marks = found.join(repeats, ["anchor", "segment"]).groupBy("doc_id").agg(F.collect_list(F.struct("place", "repeats")).alias("marks"))

    def run(batches):
        for batch in slices(batches):
            bodies = batch.column("body").to_pylist()
            rest = [remove_spans(*row) for row in zip(bodies, batch.column("marks").to_pylist(), strict=True)]
            sizes = pa.array(list(map(len, bodies)), pa.int64())
            kept, removed, runs = (pa.array([r[i] for r in rest], kind) for i, kind in enumerate((pa.binary(), pa.int64(), pa.int64())))
            columns = [batch.column("doc_id"), sizes, removed, runs, kept]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    rest = bodies.join(marks, "doc_id", "left").select("doc_id", "body", "marks").mapInArrow(run, schema)
    return rest.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without passages that occur elsewhere, the rest as its digest."""
    rest = remove_repeated_passages(documents(spark, tables_dir))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
