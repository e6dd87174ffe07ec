"""Embedding vectors as rows of whole numbers, for exact arithmetic on them.

Left out are rows whose vector is null, empty or holds null or non-finite
components, and vectors of another length than most of the others have.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zaiko.llm.texts import written

# Components are held within this size after scaling, so that their squares add up exactly.
LARGEST = 1 << 24


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/embeddings.parquet")


def whole_rows(column: pa.Array, scale: int) -> tuple[np.ndarray, list[bytes]]:
    """Which vectors are usable, and floor(scale * component) of these as 32-bit numbers."""
    column = column.cast(pa.list_(pa.float64()))
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy().astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False)
    stops = np.cumsum(lengths)
    bad = np.r_[0, np.cumsum(~np.isfinite(values))]
    usable = (lengths > 0) & (bad[stops] == bad[stops - lengths])
    values = np.where(np.isfinite(values), values, 0) * scale
    packed = np.clip(np.floor(values), -LARGEST, LARGEST).astype(np.int32).tobytes()
    return usable, [packed[4 * (stop - n) : 4 * stop] for stop, n in zip(stops[usable].tolist(), lengths[usable].tolist())]


def whole_vectors(rows: DataFrame, scale: int, vector_col: str, **kept: str) -> DataFrame:
    """A written table of the usable vectors: the columns ``kept`` (new name=old name) and ``x``."""

    def run(batches):
        for batch in batches:
            usable, packed = whole_rows(batch.column("x"), scale)
            own = batch.filter(pa.array(usable))
            yield pa.RecordBatch.from_arrays([*(own.column(name) for name in kept), pa.array(packed, pa.binary())], names=[*kept, "x"])

    source = rows.select(*(rows[old].alias(new) for new, old in kept.items()), rows[vector_col].alias("x"))
    table = written(source.mapInArrow(run, source.drop("x").schema.add("x", "binary")), "vectors")
    size = F.octet_length("x")
    usual = table.groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return table.where(size == (usual.size if usual else 0))


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch (one row at least) as a matrix of whole numbers."""
    return np.frombuffer(b"".join(batch.column("x").to_pylist()), np.int32).reshape(batch.num_rows, -1).astype(np.int64)


def summed(rows: DataFrame, work: Callable[[np.ndarray], np.ndarray], like: np.ndarray) -> np.ndarray:
    """The sum of ``work(matrix)`` over all vectors; every result has the shape and type of ``like``.

    Each task adds up its own results, and a few tasks add up theirs, so the
    driver gets a fixed number of arrays whatever the number of vectors.
    """
    kind, shape = like.dtype, like.shape

    def add(batches):
        total = np.zeros(shape, kind)
        for batch in batches:
            if batch.num_rows:
                total += work(matrix(batch))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["part"])

    def merge(batches):
        parts = [np.frombuffer(part, kind) for batch in batches for part in batch.column("part").to_pylist()]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([np.sum(parts, axis=0, dtype=kind).tobytes()], pa.binary())], names=["part"])

    parts = rows.select("x").mapInArrow(add, "part binary").repartition(8).mapInArrow(merge, "part binary").collect()
    return sum((np.frombuffer(row.part, kind) for row in parts), np.zeros(like.size, kind)).reshape(shape)
