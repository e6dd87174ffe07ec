"""Stock lines and product masters of the flat (table) uploads, and per-product totals.

The largest input is the stock lines. Their product totals (:func:`delivered_totals`)
need one shuffle: the lines and master rows of an upload are dealt together by upload.
Copies are dropped, codes summed, named by their master row and summed per product all
in that one place. An upload is one count of one store, so no task gets much more than others.
Where stores are compared they are dealt by store, and the comparison needs no other shuffle.

Other jobs need the clean lines or master rows themselves:

1. one shuffle makes lines distinct on (upload_id, row_no) (copies are identical rows);
2. a partial + final aggregate gives one row per (upload_id, code). Map-side partial
   aggregation absorbs hot barcodes such as the in-store code for weighed goods;
3. a join with the deduplicated master on (upload_id, code) adds no shuffle, as both sides
   come out of aggregates hash-partitioned on those keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zaiko.functions.codes import canonical_code
from zaiko.functions.constants import UNREGISTERED
from zaiko.functions.quantity import coerce_quantity, is_number
from zaiko.functions.shelves import resolve_line_shelf
from zaiko.functions.text import blank_to_null, is_blank


# Rows that one task gets when whole tables are dealt, so that its memory doesn't grow with them.
TASK_ROWS = 400_000


def dealt(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """``count`` rows dealt by their keys to as many tasks as they need; few rows still keep several cores busy."""
    return rows.repartition(max(count // TASK_ROWS, min(count // 50_000, 16)) + 1, *keys)


def hash_first(*keys: str) -> list:
    """Keys to group by, led by a hash of them.

    Grouping by sorting compares the first key as a number, so that texts and ids
    are read only where rows belong together.
    """
    return [F.xxhash64(*keys).alias("_hash"), *keys]


def distinct_lines(table: DataFrame) -> DataFrame:
    """One row per (upload_id, row_no): lines delivered twice are identical rows, kept once.

    Rows are hash-partitioned on (upload_id, row_no) first; that key is unique
    apart from the copies, so no partition is skewed, and the de-duplication
    then runs after the shuffle with no wasted map-side aggregation (copies are
    rare). ``distinct`` over whole rows is a hash aggregate with no buffer.
    """
    return table.repartition("upload_id", "row_no").distinct()


def coded_stock_lines(stock_counts: DataFrame) -> DataFrame:
    """Distinct stock lines with a canonical code, whole quantity and non-empty shelf.

    Lines without a code (null or '') are left out; see :func:`uncoded_lines`.
    """
    return (
        distinct_lines(stock_counts.where(~is_blank(F.col("item_code"))))
        .withColumn("code", canonical_code(F.col("item_code")))
        .select(
            "upload_id",
            "row_no",
            "code",
            coerce_quantity(F.col("qty_raw")).alias("qty"),
            blank_to_null(F.col("shelf")).alias("shelf"),
            "item_code",
            "qty_raw",
            F.col("shelf").alias("shelf_raw"),
        )
    )


def uncoded_lines(stock_counts: DataFrame) -> DataFrame:
    """Distinct stock lines whose barcode is null or '': quarantined, never totalled."""
    return distinct_lines(stock_counts.where(is_blank(F.col("item_code")))).select(
        "upload_id", "row_no", "item_code", "qty_raw", "shelf"
    )


def complete_master_rows(product_master: DataFrame, distinct: bool = True) -> DataFrame:
    """Master rows with a code and a product (null and '' are missing), code canonical.

    With ``distinct`` exact copies are kept once; aggregates that are immune to
    copies (first row per code) skip that shuffle.
    """
    complete = product_master.where(~is_blank(F.col("item_code")) & ~is_blank(F.col("product")))
    if distinct:
        complete = distinct_lines(complete)
    return complete.select(
        "upload_id",
        "row_no",
        canonical_code(F.col("item_code")).alias("code"),
        "product",
        blank_to_null(F.col("shelf")).alias("shelf"),
    )


def dedup_master(master_rows: DataFrame) -> DataFrame:
    """First complete master row per (upload_id, code): lowest row_no wins, later names are ignored.

    ``master_rows`` must already be complete (code and product present), so an
    incomplete first row never hides a complete later one. A code repeats only a
    few times in a master, so map-side partial aggregation would gain little:
    the rows are shuffled on the key first and reduced once after the shuffle.
    """
    first = F.min(F.struct("row_no", "product", "shelf"))
    return (
        master_rows.repartition("upload_id", "code")
        .groupBy("upload_id", "code")
        .agg(first.alias("m"))
        .select("upload_id", "code", "m.row_no", "m.product", "m.shelf")
    )


def master_lookup(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Attach product name and resolved shelf to each coded line through its own upload's master.

    ``lines``: upload_id, row_no, code, qty, shelf. ``master``: deduplicated rows
    (upload_id, code, product, shelf). Unknown codes get the unregistered name.
    """
    m = master.select(
        "upload_id", "code", F.col("product").alias("_m_product"), F.col("shelf").alias("_m_shelf")
    )
    return lines.join(m, ["upload_id", "code"], "left").select(
        "upload_id",
        "row_no",
        "code",
        F.coalesce("_m_product", F.lit(UNREGISTERED)).alias("product"),
        resolve_line_shelf(F.col("shelf"), F.col("_m_shelf")).alias("shelf"),
        "qty",
        F.col("_m_product").isNotNull().alias("registered"),
    )


def code_totals(lines: DataFrame) -> DataFrame:
    """Per (upload_id, code): summed quantity, line count and the first line's own shelf.

    Hot codes collapse in the map-side partial aggregate before the shuffle.
    """
    first = F.min(F.struct(F.col("row_no"), F.col("shelf")))
    return lines.groupBy("upload_id", "code").agg(
        F.sum("qty").alias("qty"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("qty") < 0, 1).otherwise(0)).alias("negative_lines"),
        first.alias("_first"),
    ).select(
        "upload_id",
        "code",
        "qty",
        "lines",
        "negative_lines",
        F.col("_first.row_no").alias("first_row_no"),
        F.col("_first.shelf").alias("first_shelf"),
    )


def product_totals_from(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Per (upload_id, product): summed stock and the resolved shelf of the lowest-numbered line.

    Quantities are already truncated per line. Codes sharing a name are summed;
    all unknown codes of an upload form the one unregistered product.
    """
    per_code = code_totals(lines)
    m = master.select(
        "upload_id", "code", F.col("product").alias("_m_product"), F.col("shelf").alias("_m_shelf")
    )
    return _named_totals(per_code.join(m, ["upload_id", "code"], "left"))


def _named_totals(per_code: DataFrame, *store: str) -> DataFrame:
    """Sum code totals, which carry their master row's product and shelf, per (upload_id, product).

    A ``store`` column is kept.
    """
    resolved = per_code.select(
        *store,
        "upload_id",
        F.coalesce("_m_product", F.lit(UNREGISTERED)).alias("product"),
        "qty",
        "lines",
        "negative_lines",
        "first_row_no",
        resolve_line_shelf(F.col("first_shelf"), F.col("_m_shelf")).alias("shelf"),
    )
    # Totals of one product and store come out together, ready to be lined up.
    keys = [*hash_first("product", *store), "upload_id"] if store else hash_first("product", "upload_id")
    totals = resolved.groupBy(*keys).agg(
        F.sum("qty").alias("qty"),
        F.sum("lines").alias("lines"),
        F.sum("negative_lines").alias("negative_lines"),
        F.min(F.struct("first_row_no", "shelf")).getField("shelf").alias("shelf"),
    )
    return totals.select(*store, "upload_id", "product", "qty", "lines", "negative_lines", "shelf")


def delivered_totals(stock_counts: DataFrame, product_master: DataFrame, stores: DataFrame | None = None) -> DataFrame:
    """The totals of :func:`product_totals_from`, straight from the delivered tables and with one shuffle.

    Stock lines and complete master rows travel together. Only master rows have a product.
    With ``stores`` (upload_id, store_code) only its uploads are totalled, and all
    totals of a store come out in one task, tagged with their store_code.
    """
    store = ["store_code"] if stores is not None else []
    counted = stock_counts.where(~is_blank(F.col("item_code"))).select("upload_id", "row_no", "item_code", "shelf", "qty_raw")
    named = product_master.where(~is_blank(F.col("item_code")) & ~is_blank(F.col("product"))).select(
        "upload_id", "row_no", "item_code", "shelf", "product"
    )
    is_line = F.col("product").isNull()
    both = counted.unionByName(named, allowMissingColumns=True)
    if stores is not None:
        both = both.join(stores, "upload_id")
    rows = (
        dealt(both, stock_counts.count() + product_master.count(), *(store or ["upload_id"]))
        .distinct()
        .select(
            *store,
            "upload_id",
            "row_no",
            canonical_code(F.col("item_code")).alias("code"),
            blank_to_null(F.col("shelf")).alias("shelf"),
            F.when(is_line, coerce_quantity(F.col("qty_raw"))).alias("qty"),
            "product",
        )
    )
    per_code = rows.groupBy(*hash_first("code", "upload_id"), *store).agg(
        F.sum("qty").alias("qty"),
        F.count(F.when(is_line, 1)).alias("lines"),
        F.sum(F.when(F.col("qty") < 0, 1).otherwise(0)).alias("negative_lines"),
        F.min(F.when(is_line, F.struct("row_no", "shelf"))).alias("_first"),
        F.min(F.when(~is_line, F.struct("row_no", "product", "shelf"))).alias("_master"),
    )
    return _named_totals(
        per_code.where(F.col("lines") > 0).select(
            *store,
            "upload_id",
            "qty",
            "lines",
            "negative_lines",
            F.col("_first.row_no").alias("first_row_no"),
            F.col("_first.shelf").alias("first_shelf"),
            F.col("_master.product").alias("_m_product"),
            F.col("_master.shelf").alias("_m_shelf"),
        ),
        *store,
    )


def table_ingest_counts(
    uploads: DataFrame, stock_counts: DataFrame, product_master: DataFrame
) -> DataFrame:
    """Per table upload with a file: line, junk, master and unknown-code counts."""
    files = uploads.where((F.col("source") == "table") & F.col("file_name").isNotNull()).select(
        "upload_id", "store_code"
    )
    lines = distinct_lines(stock_counts).select(
        "upload_id",
        canonical_code(F.col("item_code")).alias("code"),
        is_number(F.col("qty_raw")).alias("is_number"),
    )
    per_code = lines.groupBy("upload_id", "code").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(~F.col("is_number"), 1).otherwise(0)).alias("junk"),
    )
    master = complete_master_rows(product_master)
    master_codes = master.groupBy("upload_id", "code").agg(F.count(F.lit(1)).alias("rows"))
    joined = per_code.join(master_codes, ["upload_id", "code"], "full")
    coded = F.col("code").isNotNull() & F.col("n").isNotNull()
    counts = joined.groupBy("upload_id").agg(
        F.sum(F.when(coded, F.col("n")).otherwise(0)).alias("stock_lines"),
        F.sum(F.when(F.col("code").isNull(), F.col("n")).otherwise(0)).alias("uncoded_lines"),
        F.sum(F.when(coded, F.col("junk")).otherwise(0)).alias("junk_qty_lines"),
        F.sum(F.coalesce("rows", F.lit(0))).alias("master_rows"),
        F.count("rows").alias("master_codes"),
        F.sum(F.when(coded & F.col("rows").isNull(), F.col("n")).otherwise(0)).alias("unknown_code_lines"),
    )
    zero = F.lit(0).cast("bigint")
    return files.join(counts, "upload_id", "left").select(
        "upload_id",
        "store_code",
        *[
            F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
            for c in [
                "stock_lines",
                "uncoded_lines",
                "junk_qty_lines",
                "master_rows",
                "master_codes",
                "unknown_code_lines",
            ]
        ],
    )


def repeated_lines(stock_counts: DataFrame, product_master: DataFrame) -> DataFrame:
    """(upload_id, row_no) pairs delivered more than once, with copy counts and an identity check.

    Copies are rare, so counting them before the shuffle would fill memory with nearly
    all rows. They are dealt by key first, and then grouped by content and by key in place.
    """

    def audit(table: DataFrame, name: str) -> DataFrame:
        rows = dealt(table, table.count(), "upload_id", "row_no")
        variants = rows.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_n"))
        return (
            variants.groupBy("upload_id", "row_no")
            .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("_variants"))
            .where(F.col("copies") > 1)
            .select(
                F.lit(name).alias("source_table"),
                "upload_id",
                "row_no",
                "copies",
                (F.col("_variants") == 1).alias("identical"),
            )
        )

    return audit(stock_counts, "stock_counts").unionByName(audit(product_master, "product_master"))
