"""Parquet tables stored in hash buckets, so that later jobs need no shuffle on the same keys."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession


def _name(path: str) -> str:
    """The session's name for the table in a folder; Spark knows buckets only of named tables."""
    return f"zaiko_{sha256(path.encode()).hexdigest()[:24]}"


def write_bucketed(rows: DataFrame, path: str, keys: list[str], buckets: int) -> None:
    """Write rows into a new folder, one sorted file per bucket of the keys."""
    dealt = rows.repartition(buckets, *keys)
    dealt.write.bucketBy(buckets, *keys).sortBy(*keys).format("parquet").option("path", path).saveAsTable(_name(path))
    layout = rows.sparkSession.range(0, 1, 1, 1).selectExpr(f"{buckets} AS buckets", f"'{','.join(keys)}' AS keys")
    layout.write.parquet(f"{path}-layout")


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """The rows, which Spark knows to be dealt by their keys, in any session."""
    name = _name(path)
    if not spark.catalog.tableExists(name):
        layout = spark.read.parquet(f"{path}-layout").first()
        schema = spark.read.parquet(path).schema
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
        dealt = f"CLUSTERED BY ({layout.keys}) SORTED BY ({layout.keys}) INTO {layout.buckets} BUCKETS"
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {dealt} LOCATION '{path}'")
    return spark.table(name)
