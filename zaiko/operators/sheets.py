"""Workbook decoding: choose sheets, bind header columns, check and project rows.

Input is ``sheet_rows`` (upload_id, sheet_no, sheet_name, row_no, cells): one
row per sheet row, row 0 being the header. Per-upload decisions (which sheet,
which column) are small tables with one row per upload; the data rows are
projected by a join on (upload_id, sheet_no) against them, which adaptive
execution plans as a broadcast when they are small enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zaiko.functions import constants as K
from zaiko.functions.codes import canonical_code
from zaiko.functions.quantity import coerce_quantity
from zaiko.functions.text import normalise_header

ERROR_ORDER = ["open", "read_main", "main_code", "main_qty", "read_master", "master_code", "master_product"]


def is_missing_cell(cell: Column) -> Column:
    """Null, empty, or one of the spreadsheet NA words."""
    return cell.isNull() | (cell == "") | cell.isin(K.NA_WORDS)


def cell_or_null(cell: Column) -> Column:
    return F.when(~is_missing_cell(cell), cell)


def sheet_headers(sheet_rows: DataFrame) -> DataFrame:
    """Row 0 of every sheet: upload_id, sheet_no, sheet_name, cells."""
    return sheet_rows.where(F.col("row_no") == 0).select("upload_id", "sheet_no", "sheet_name", "cells")


def sheet_catalog(sheet_rows: DataFrame) -> DataFrame:
    """Each workbook's sheets in tab order with header width and number of data rows."""
    return sheet_rows.groupBy("upload_id", "sheet_no", "sheet_name").agg(
        F.coalesce(F.max(F.when(F.col("row_no") == 0, F.size("cells"))), F.lit(0)).cast("int").alias("header_cells"),
        F.count_if(F.col("row_no") >= 1).alias("data_rows"),
    )


def _contains_master_mark(name: Column) -> Column:
    return name.contains(K.MASTER_SHEET_MARK) | F.lower(name).contains(K.MASTER_SHEET_MARK_LATIN)


def sheet_roles(files: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Main and master sheet per workbook upload that has at least one sheet.

    Main: the sheet named exactly by the main override, else the first tab.
    Master: the sheet named exactly by the master override; else the first tab
    whose name contains 'マスタ' or, in any case, 'master'; else the second tab;
    else the first. An override that names no sheet gives null.
    """
    headers = sheet_headers(sheet_rows).join(
        files.select("upload_id", "main_sheet", "master_sheet"), "upload_id"
    )
    per_upload = headers.groupBy("upload_id").agg(
        F.count(F.lit(1)).cast("int").alias("sheet_count"),
        F.array_sort(F.collect_list("sheet_no")).alias("_tabs"),
        F.min(F.when(F.col("sheet_name") == F.col("main_sheet"), F.col("sheet_no"))).alias("_main_named"),
        F.min(F.when(F.col("sheet_name") == F.col("master_sheet"), F.col("sheet_no"))).alias("_master_named"),
        F.min(F.when(_contains_master_mark(F.col("sheet_name")), F.col("sheet_no"))).alias("_master_marked"),
        F.any_value("main_sheet").alias("main_override"),
        F.any_value("master_sheet").alias("master_override"),
    )
    first_tab = F.get(F.col("_tabs"), 0)
    second_tab = F.get(F.col("_tabs"), 1)
    main = F.when(F.col("main_override").isNotNull(), F.col("_main_named")).otherwise(first_tab)
    master = F.when(F.col("master_override").isNotNull(), F.col("_master_named")).otherwise(
        F.coalesce(F.col("_master_marked"), second_tab, first_tab)
    )
    return per_upload.select(
        "upload_id",
        "sheet_count",
        main.alias("main_sheet_no"),
        master.alias("master_sheet_no"),
        "main_override",
        "master_override",
    )


def alias_table(spark) -> DataFrame:
    """(sheet_role, role, alias, priority) for every role bound on each chosen sheet; 40-odd rows."""
    rows = []
    for sheet_role, roles in K.SHEET_ROLE_FIELDS.items():
        for role in roles:
            for priority, alias in enumerate(K.ROLE_ALIASES[role]):
                rows.append((sheet_role, role, alias.lower(), priority))
    return spark.createDataFrame(rows, "sheet_role string, role string, alias string, priority int")


def chosen_sheet_headers(roles: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Header cells of each upload's chosen sheets: upload_id, sheet_role, sheet_no, sheet_name, cells."""
    chosen = roles.select(
        "upload_id",
        F.explode(
            F.array(
                F.struct(F.lit("main").alias("sheet_role"), F.col("main_sheet_no").alias("sheet_no")),
                F.struct(F.lit("master").alias("sheet_role"), F.col("master_sheet_no").alias("sheet_no")),
            )
        ).alias("s"),
    ).select("upload_id", "s.sheet_role", "s.sheet_no").where(F.col("sheet_no").isNotNull())
    return chosen.join(sheet_headers(sheet_rows), ["upload_id", "sheet_no"])


def column_bindings(roles: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Bind roles to header cells by alias: one row per (upload_id, sheet_role, role) that binds.

    Only the first of exactly repeated raw headers takes part. The alias with
    the highest priority that matches any header wins; among several headers
    matching it the last one wins.
    """
    headers = chosen_sheet_headers(roles, sheet_rows)
    cells = headers.select("upload_id", "sheet_role", F.posexplode("cells").alias("pos", "header")).where(
        F.col("header").isNotNull()
    )
    firsts = cells.groupBy("upload_id", "sheet_role", "header").agg(F.min("pos").alias("pos"))
    aliases = F.broadcast(alias_table(roles.sparkSession))
    matched = firsts.withColumn("alias", normalise_header(F.col("header"))).join(
        aliases, ["sheet_role", "alias"]
    )
    best = F.min_by(F.struct("pos", "header"), F.struct(F.col("priority"), -F.col("pos")))
    return (
        matched.groupBy("upload_id", "sheet_role", "role")
        .agg(best.alias("b"))
        .select("upload_id", "sheet_role", "role", F.col("b.pos").cast("int").alias("position"), F.col("b.header").alias("header"))
    )


def _pos(sheet_role: str, role: str) -> Column:
    hit = (F.col("sheet_role") == sheet_role) & (F.col("role") == role)
    return F.max(F.when(hit, F.col("position"))).alias(f"{sheet_role}_{role}_pos")


def bound_sheets(roles: DataFrame, bindings: DataFrame) -> DataFrame:
    """One row per upload with sheets: chosen sheet numbers and the bound column positions."""
    positions = bindings.groupBy("upload_id").agg(
        *[_pos(sr, r) for sr, rs in K.SHEET_ROLE_FIELDS.items() for r in rs]
    )
    return roles.join(positions, "upload_id", "left")


def load_status(files: DataFrame, bound: DataFrame) -> DataFrame:
    """First load failure per workbook upload with a file, in the fixed check order; null when it loads."""
    b = files.select("upload_id", "store_code", "slot_no", "file_name").join(bound, "upload_id", "left")
    error = (
        F.when(F.col("sheet_count").isNull(), "open")
        .when(F.col("main_override").isNotNull() & F.col("main_sheet_no").isNull(), "read_main")
        .when(F.col("main_code_pos").isNull(), "main_code")
        .when(F.col("main_qty_pos").isNull(), "main_qty")
        .when(F.col("master_override").isNotNull() & F.col("master_sheet_no").isNull(), "read_master")
        .when(F.col("master_code_pos").isNull(), "master_code")
        .when(F.col("master_product_pos").isNull(), "master_product")
    )
    return b.withColumn("error_code", error)


def _data_rows(sheet_rows: DataFrame, loaded: DataFrame, sheet_col: str, keep: list[str]) -> DataFrame:
    picked = loaded.select("upload_id", F.col(sheet_col).alias("sheet_no"), *keep)
    return sheet_rows.where(F.col("row_no") >= 1).join(picked, ["upload_id", "sheet_no"])


def project_stock(sheet_rows: DataFrame, loaded: DataFrame) -> DataFrame:
    """Main-sheet data rows with a code: upload_id, row_no, code, qty, shelf (null when missing or unbound)."""
    rows = _data_rows(sheet_rows, loaded, "main_sheet_no", ["main_code_pos", "main_qty_pos", "main_shelf_pos"])
    code_cell = F.get(F.col("cells"), F.col("main_code_pos"))
    qty_cell = F.get(F.col("cells"), F.col("main_qty_pos"))
    shelf_cell = F.get(F.col("cells"), F.col("main_shelf_pos"))
    return rows.where(~is_missing_cell(code_cell)).select(
        "upload_id",
        "row_no",
        canonical_code(code_cell).alias("code"),
        coerce_quantity(cell_or_null(qty_cell)).alias("qty"),
        cell_or_null(shelf_cell).alias("shelf"),
    )


def project_master(sheet_rows: DataFrame, loaded: DataFrame) -> DataFrame:
    """Master-sheet data rows with code and product present: upload_id, row_no, code, product, shelf."""
    rows = _data_rows(
        sheet_rows, loaded, "master_sheet_no", ["master_code_pos", "master_product_pos", "master_shelf_pos"]
    )
    code_cell = F.get(F.col("cells"), F.col("master_code_pos"))
    product_cell = F.get(F.col("cells"), F.col("master_product_pos"))
    shelf_cell = F.get(F.col("cells"), F.col("master_shelf_pos"))
    return rows.where(~is_missing_cell(code_cell) & ~is_missing_cell(product_cell)).select(
        "upload_id",
        "row_no",
        canonical_code(code_cell).alias("code"),
        product_cell.alias("product"),
        cell_or_null(shelf_cell).alias("shelf"),
    )


def load_error_details(status: DataFrame, roles: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Failed uploads with the failing sheet, the wanted aliases and the headers actually found."""
    failed = status.where(F.col("error_code").isNotNull())
    names = sheet_headers(sheet_rows)
    main_h = names.select(
        "upload_id", F.col("sheet_no").alias("main_sheet_no"), F.col("sheet_name").alias("_main_name"), F.col("cells").alias("_main_cells")
    )
    master_h = names.select(
        "upload_id", F.col("sheet_no").alias("master_sheet_no"), F.col("sheet_name").alias("_master_name"), F.col("cells").alias("_master_cells")
    )
    d = failed.join(main_h, ["upload_id", "main_sheet_no"], "left").join(master_h, ["upload_id", "master_sheet_no"], "left")
    code = F.col("error_code")
    on_main = code.isin("main_code", "main_qty")
    on_master = code.isin("master_code", "master_product")
    sheet_name = (
        F.when(code == "read_main", F.col("main_override"))
        .when(code == "read_master", F.col("master_override"))
        .when(on_main, F.col("_main_name"))
        .when(on_master, F.col("_master_name"))
    )
    empty = F.array().cast("array<string>")

    def wanted_for(role: str) -> Column:
        return F.array(*[F.lit(a) for a in K.ROLE_ALIASES[role]])

    wanted = (
        F.when(code.isin("main_code", "master_code"), wanted_for("code"))
        .when(code == "main_qty", wanted_for("qty"))
        .when(code == "master_product", wanted_for("product"))
        .otherwise(empty)
    )
    actual = F.when(on_main, F.col("_main_cells")).when(on_master, F.col("_master_cells")).otherwise(empty)
    return d.select(
        "upload_id", "store_code", "file_name", "error_code", sheet_name.alias("sheet_name"), wanted.alias("wanted"), actual.alias("actual")
    )


def unbound_headers(roles: DataFrame, bindings: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Header texts of the chosen sheets that bind to no role, counted over workbooks and cells."""
    headers = chosen_sheet_headers(roles, sheet_rows)
    # Each chosen sheet once, even when main and master are the same sheet.
    sheets = headers.select("upload_id", "sheet_no", "cells").dropDuplicates(["upload_id", "sheet_no"])
    cells = sheets.select("upload_id", "sheet_no", F.posexplode("cells").alias("pos", "header")).where(
        ~is_missing_cell(F.col("header"))
    )
    sheet_of_role = roles.select(
        "upload_id",
        F.explode(
            F.array(
                F.struct(F.lit("main").alias("sheet_role"), F.col("main_sheet_no").alias("sheet_no")),
                F.struct(F.lit("master").alias("sheet_role"), F.col("master_sheet_no").alias("sheet_no")),
            )
        ).alias("s"),
    ).select("upload_id", "s.sheet_role", "s.sheet_no")
    bound_cells = (
        bindings.join(sheet_of_role, ["upload_id", "sheet_role"])
        .select("upload_id", "sheet_no", F.col("position").alias("pos"))
        .distinct()
    )
    free = cells.join(bound_cells, ["upload_id", "sheet_no", "pos"], "left_anti")
    return free.groupBy(normalise_header(F.col("header")).alias("header")).agg(
        F.countDistinct("upload_id").alias("workbooks"), F.count(F.lit(1)).alias("cells")
    )


def ingest_counts(status: DataFrame, lines: DataFrame, master: DataFrame) -> DataFrame:
    """Load outcome per workbook upload with stock-line and master-row counts on success."""
    line_counts = lines.groupBy("upload_id").agg(F.count(F.lit(1)).alias("_lines"))
    master_counts = master.groupBy("upload_id").agg(F.count(F.lit(1)).alias("_masters"))
    ok = F.col("error_code").isNull()
    zero = F.lit(0).cast("bigint")
    return (
        status.join(line_counts, "upload_id", "left")
        .join(master_counts, "upload_id", "left")
        .select(
            "upload_id",
            "store_code",
            "slot_no",
            "file_name",
            "error_code",
            F.when(ok, F.coalesce("_lines", zero)).alias("stock_lines"),
            F.when(ok, F.coalesce("_masters", zero)).alias("master_rows"),
        )
    )
