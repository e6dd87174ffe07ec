"""Readers for the inventory tables kept as Parquet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from zaiko.sources import schemas


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its explicit schema (no inference, no listing of extras)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Inventory:
    """The four input tables of one data folder, read lazily."""

    uploads: DataFrame
    sheet_rows: DataFrame
    stock_counts: DataFrame
    product_master: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "Inventory":
        return cls(**{name: read_table(spark, tables_dir, name) for name in schemas.TABLES})
