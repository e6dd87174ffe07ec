"""Reading documents as Arrow batches of ids and UTF-8 bytes.

Common rules of all operators here: a null text is an empty one, a null id is
an id of its own that sorts before all others, and only the id and text columns
are read, so other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from zaiko.session import fresh_subdir

# Texts are handed to Python functions in runs of about this many bytes.
SLICE_BYTES = 2_000_000


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def id_and_body(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, body): the text as bytes, empty where it is null."""
    return docs.select(
        docs[id_col].cast("bigint").alias("doc_id"), F.coalesce(docs[text_col].cast("binary"), F.lit(b"")).alias("body")
    )


def written(rows: DataFrame, name: str) -> DataFrame:
    """The rows read back from a Parquet table in the shared folder, which is smaller than a checkpoint."""
    path = fresh_subdir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], column: str = "body") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded text size (one row at least)."""
    for batch in batches:
        if batch.num_rows:
            sizes = max(1, batch.column(column).nbytes // SLICE_BYTES + 1)
            step = -(-batch.num_rows // sizes)
            for start in range(0, batch.num_rows, step):
                yield batch.slice(start, step)
        del batch
        pa.default_memory_pool().release_unused()  # workers live on after their task


def per_document(rows: DataFrame, make: Callable, fields: list[tuple[str, pa.DataType]]) -> DataFrame:
    """Add columns computed from each text; other columns of ``rows`` than ``body`` pass through.

    ``make()`` runs once per task and returns a function from a list of texts
    (bytes) to one list or array of values per field. Rows stay where they are.
    """
    kept = [name for name in rows.columns if name != "body"]
    names = [*kept, *(name for name, _ in fields)]

    def run(batches):
        work = make()
        for batch in slices(batches):
            made = work(batch.column("body").to_pylist())
            arrays = [pa.array(values, kind) for values, (_, kind) in zip(made, fields, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), *arrays], names=names)

    schema = rows.drop("body").schema
    for field in from_arrow_schema(pa.schema(fields)):
        schema = schema.add(field)
    return rows.mapInArrow(run, schema)
