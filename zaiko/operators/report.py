"""Dashboard totals and report tables over a comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zaiko.functions.constants import (
    LONE_STOCK_LABEL,
    MIDDLE_STOCK_LABEL,
    NEW_STOCK_LABEL,
    OLD_STOCK_LABEL,
    REPORT_FIXED_LABELS,
    REPORT_NAME_WIDTH,
    STATUS_CHECK,
    STATUS_OK,
    UNREGISTERED_MARK,
)
from zaiko.functions.rates import change_direction
from zaiko.functions.shelves import is_warehouse
from zaiko.operators.ranking import number_within
from zaiko.sources.schemas import QUANTITIES


def comparison_summary(cmp: DataFrame) -> DataFrame:
    """Per store: products, up, down, unregistered rows and the status."""
    unregistered = F.count_if(F.col("product").contains(UNREGISTERED_MARK))
    return (
        cmp.groupBy("store_code")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.count_if(F.col("delta") > 0).alias("up"),
            F.count_if(F.col("delta") < 0).alias("down"),
            unregistered.alias("unregistered"),
        )
        .withColumn("status", F.when(F.col("unregistered") > 0, STATUS_CHECK).otherwise(STATUS_OK))
    )


def truncate_name(product: Column, width: int = REPORT_NAME_WIDTH) -> Column:
    """Names longer than ``width`` characters become their first ``width`` plus '...'."""
    return F.when(F.length(product) > width, F.concat(F.substring(product, 1, width), F.lit("..."))).otherwise(product)


def quantity_labels(slot_count: Column) -> Column:
    """Report headers of the quantity columns by position: old, middle 1..n, new; a lone one is 'stock'."""

    def label(i: Column) -> Column:
        return (
            F.when(slot_count == 1, F.lit(LONE_STOCK_LABEL))
            .when(i == 0, F.lit(OLD_STOCK_LABEL))
            .when(i == slot_count - 1, F.lit(NEW_STOCK_LABEL))
            .otherwise(F.concat(F.lit(MIDDLE_STOCK_LABEL), i.cast("string")))
        )

    return F.transform(F.sequence(F.lit(0), slot_count - 1), label)


def report_rows(rows: DataFrame, reposition: bool = True) -> DataFrame:
    """Shape comparison rows as report rows.

    With ``reposition`` the rows are renumbered in shelf order within each store
    (for a filtered subset); otherwise the saved position is kept. Helper
    columns stay out of the report.
    """
    if reposition:
        rows = number_within(rows, ["store_code"], [F.col("position")], "_report_position").withColumn(
            "position", F.col("_report_position").cast("int")
        )
    return rows.select(
        "store_code",
        "position",
        truncate_name(F.col("product")).alias("product_label"),
        "shelf",
        "quantities",
        "delta",
        "rate_label",
        change_direction(F.col("delta")).alias("direction"),
        is_warehouse(F.col("shelf")).alias("warehouse"),
        quantity_labels(F.size("quantities")).alias("quantity_labels"),
    )


def report_lines(report: DataFrame, by: str) -> DataFrame:
    """Reports as lines of cell texts: ``by``, line_no, cells.

    ``report`` has rows numbered from 1 in ``position`` within each report.
    Line 0 holds the headers; it comes from the report's first row, so a report
    without rows has no lines at all.
    """
    name, shelf, change, rate = (F.lit(label) for label in REPORT_FIXED_LABELS)
    headers = F.concat(F.array(name, shelf), quantity_labels(F.size("quantities")), F.array(change, rate))
    cells = F.concat(
        F.array("product_label", "shelf"),
        F.transform("quantities", lambda q: q["qty"].cast("string")),
        F.array(F.col("delta").cast("string"), F.col("rate_label")),
    )
    own = F.struct(F.col("position").cast("int").alias("line_no"), cells.alias("cells"))
    first = F.struct(F.lit(0).alias("line_no"), headers.alias("cells"))
    lines = F.when(F.col("position") == 1, F.array(first, own)).otherwise(F.array(own))
    return report.select(by, F.explode(lines).alias("line")).select(by, "line.line_no", "line.cells")


def write_report_files(lines: DataFrame, path: str, by: str) -> None:
    """Write report lines as one CSV text file per report, in a folder named by ``by``."""
    quoted = F.transform("cells", lambda c: F.concat(F.lit('"'), F.replace(F.coalesce(c, F.lit("")), F.lit('"'), F.lit('""')), F.lit('"')))
    ordered = lines.repartition(by).sortWithinPartitions(by, "line_no")
    ordered.select(by, F.array_join(quoted, ",").alias("value")).write.mode("errorifexists").partitionBy(by).text(path)


def write_report(report: DataFrame, path: str, fmt: str = "parquet", by: str = "store_code") -> None:
    """Write the report table partitioned by store (or run); a store with no rows writes nothing.

    As ``csv`` each report is one file to open in a spreadsheet: its headers,
    then its rows in order, with one column per count.
    """
    if fmt == "csv":
        write_report_files(report_lines(report, by), path, by)
    else:
        report.write.mode("errorifexists").partitionBy(by).parquet(path)


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("store_code", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("product_label", T.StringType()),
        T.StructField("shelf", T.StringType()),
        T.StructField("quantities", QUANTITIES),
        T.StructField("delta", T.LongType()),
        T.StructField("rate_label", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("warehouse", T.BooleanType()),
        T.StructField("quantity_labels", T.ArrayType(T.StringType())),
    ]
)


def read_report(spark, path: str) -> DataFrame:
    """A written Parquet report, read back with its explicit schema."""
    return spark.read.schema(REPORT_SCHEMA).parquet(path).select(*REPORT_SCHEMA.fieldNames())
