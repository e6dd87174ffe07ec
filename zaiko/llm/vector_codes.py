"""Compressing embedding vectors to short codes.

Vectors are cut into equal parts, and each part is replaced by the number of the
nearest entry in the codebook of its position (product quantisation). All
arithmetic is on whole numbers, so reruns and other machines give equal codes.

The nearest entry is found by walking lists: every entry has a list of all entries,
nearest first. A search follows the list of the best entry so far and moves to
another's list as soon as that one is nearer. Entries seen before are skipped. Once
the list is beyond twice the present distance, no later entry can be nearer.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zaiko.llm.texts import written
from zaiko.llm.vectors import embeddings, matrix, summed, whole_vectors
from zaiko.operators.joins import join_small

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
# Parts that are searched for together.
BLOCK = 65_536


def cut(vectors: np.ndarray, parts: int) -> np.ndarray:
    """(vector, part, position within the part), filled up with zeros to equal parts."""
    missing = -vectors.shape[1] % parts
    return np.pad(vectors, ((0, 0), (0, missing))).reshape(len(vectors), parts, -1)


class NeighbourLists:
    """Exact nearest entries in the codebooks (part, entry, position)."""

    def __init__(self, codebooks: np.ndarray):
        self.codebooks = codebooks
        gaps = ((codebooks[:, :, None] - codebooks[:, None]) ** 2).sum(-1)
        self.order = np.argsort(gaps, axis=-1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.order, -1)

    def nearest(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each part's nearest entry, the lowest of several, and the squared distance."""
        count, parts, width = wanted.shape
        step = max(1, BLOCK // parts)
        found = [self._walk(wanted[i : i + step].reshape(-1, width)) for i in range(0, count, step)]
        return tuple(np.concatenate(column).reshape(count, parts) for column in zip(*found))

    def _walk(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All searches take their next step together; those that ended drop out."""
        parts, entries, _ = self.codebooks.shape
        part = np.arange(len(wanted)) % parts
        best = np.zeros(len(wanted), np.int64)
        distance = ((wanted - self.codebooks[part, 0]) ** 2).sum(-1)
        at = np.zeros(len(wanted), np.int64)  # position in the list of the best entry
        seen = np.zeros((len(wanted), entries), bool)
        seen[:, 0] = True
        going = np.arange(len(wanted))
        while len(going):
            # Distances are squared here, so twice as far is four times as much.
            going = going[self.gaps[part[going], best[going], at[going]] <= 4 * distance[going]]
            entry = self.order[part[going], best[going], at[going]]
            at[going] += 1
            new = ~seen[going, entry]
            tried, entry = going[new], entry[new]
            seen[tried, entry] = True
            gap = ((wanted[tried] - self.codebooks[part[tried], entry]) ** 2).sum(-1)
            nearer = (gap < distance[tried]) | (gap == distance[tried]) & (entry < best[tried])
            moved = tried[nearer]
            best[moved], distance[moved], at[moved] = entry[nearer], gap[nearer], 0
            going = going[at[going] < entries]
        return best, distance


def fit_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks (part, entry, position) of a table of whole vectors (vec_id, x)."""
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "x").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    start = np.array([np.frombuffer(row.x, np.int32) for row in first], np.int64)
    codebooks = np.ascontiguousarray(cut(start, parts).transpose(1, 0, 2))
    for _ in range(rounds):
        lists = NeighbourLists(codebooks)

        def totals(x: np.ndarray, lists=lists) -> np.ndarray:
            """Per part and entry, the sum of the parts nearest to it and their number."""
            pieces = cut(x, parts)
            size = lists.codebooks.shape[1]
            place = (lists.nearest(pieces)[0] + size * np.arange(parts)).ravel()
            columns = [*pieces.reshape(-1, pieces.shape[-1]).T, np.ones(place.size)]
            sums = [np.bincount(place, weights=column, minlength=parts * size) for column in columns]
            return np.stack(sums, -1).astype(np.int64).reshape(parts, size, -1)

        sums = summed(vectors, totals, np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64))
        number = sums[..., -1:]
        codebooks = np.where(number > 0, sums[..., :-1] // np.maximum(number, 1), codebooks)
    return codebooks


def compress_vectors(
    rows: DataFrame,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) per usable vector, and the codebooks.

    ``code`` holds one byte per part; ``entries`` is 256 at most. Codebooks start
    as the vectors with the smallest ids and become the means of what is nearest
    to them, over all vectors, ``rounds`` times. Components count as
    floor(scale * component). Unusable vectors, such as null ones, are left out;
    null ids come last, repeated rows all count, and no vectors give no rows.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte per part, so a codebook has 1 to 256 entries")
    vectors = whole_vectors(rows, scale, vector_col, vec_id=id_col, label=label_col)
    codebooks = fit_codebooks(vectors, parts, entries, rounds)
    lists = NeighbourLists(codebooks)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                nearest, distance = lists.nearest(cut(matrix(batch), parts))
                codes = pa.array([code.tobytes() for code in nearest.astype(np.uint8)], pa.binary())
                columns = [batch.column("vec_id"), batch.column("label"), codes, pa.array(distance.sum(-1))]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "code", "error"])

    return vectors.mapInArrow(run, vectors.drop("x").schema.add("code", "binary").add("error", "long")), codebooks


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every usable vector with its error, and the error of all vectors of its label."""
    coded, codebooks = compress_vectors(embeddings(spark, tables_dir))
    coded = written(coded, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return join_small(coded, by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
