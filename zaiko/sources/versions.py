"""Folders whose content is replaced as a whole, without deleting or overwriting files.

Every version has a folder of its own. A small table of pointers, one row per
version, says which one counts; its row is added once the version is complete. So
readers see the old content or the new, a writer that stops halfway changes nothing,
and what a new version leaves out is gone for every reader. One writer at a time
is assumed. Old versions stay on disk until someone removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

POINTERS = StructType().add("version", "long").add("folder", "string")


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at a path, or no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


class VersionedFolder:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _latest(self):
        pointers = read_or_empty(self.spark, f"{self.root}/versions", POINTERS)
        return pointers.agg(F.max(F.struct("version", "folder")).alias("latest")).first().latest

    def current(self) -> str | None:
        """The folder of the version that counts; none before the first one."""
        latest = self._latest()
        return latest and f"{self.root}/{latest.folder}"

    def publish(self, write: Callable[[str], None]) -> str:
        """Let ``write`` fill a new folder, then make it the current version; returns the folder."""
        name = f"version-{uuid.uuid4().hex}"
        write(f"{self.root}/{name}")
        latest = self._latest()
        number = latest.version + 1 if latest else 1
        pointer = self.spark.range(0, 1, 1, 1).select(F.lit(number).cast("bigint").alias("version"), F.lit(name).alias("folder"))
        pointer.write.mode("append").parquet(f"{self.root}/versions")
        return f"{self.root}/{name}"
