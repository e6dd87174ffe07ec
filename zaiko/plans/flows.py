"""Composed plans over one data folder: the table path and the workbook path.

Each property builds a lazy DataFrame; nothing runs until a caller writes or
collects. Both paths end in the same comparison operators.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zaiko.operators import compare as cmp_ops
from zaiko.operators import lines as line_ops
from zaiko.operators import sheets as sheet_ops
from zaiko.operators import slots as slot_ops
from zaiko.operators.joins import MAX_BROADCAST_ROWS
from zaiko.session import shared_dir
from zaiko.sources.tables import Inventory


# A store with more lines than this, over all its uploads, is spread over several tasks.
WHOLE_STORE_LINES = 2_000_000


class TableFlow:
    """Stores whose counts arrive as flat stock and master tables."""

    source = "table"

    def __init__(self, inventory: Inventory):
        self.inv = inventory

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "TableFlow":
        return cls(Inventory.load(spark, tables_dir))

    @cached_property
    def slots(self) -> DataFrame:
        """Resolved slots of this source's stores."""
        return slot_ops.slot_upsert(self.inv.uploads).where(F.col("source") == self.source)

    @cached_property
    def valid(self) -> DataFrame:
        """One row per valid snapshot: store_code, slot_no, upload_id, file_name."""
        return self.slots.where("has_file").select("store_code", "slot_no", "upload_id", "file_name")

    @cached_property
    def sequence(self) -> DataFrame:
        return slot_ops.snapshot_sequence(self.valid)

    @cached_property
    def lines(self) -> DataFrame:
        """Coded stock lines of every upload: upload_id, row_no, code, qty, shelf."""
        return line_ops.coded_stock_lines(self.inv.stock_counts)

    @cached_property
    def master(self) -> DataFrame:
        """First complete master row per (upload_id, code)."""
        return line_ops.dedup_master(line_ops.complete_master_rows(self.inv.product_master, distinct=False))

    @cached_property
    def all_totals(self) -> DataFrame:
        """Product totals of every upload, valid or replaced."""
        return line_ops.delivered_totals(self.inv.stock_counts, self.inv.product_master)

    @cached_property
    def totals(self) -> DataFrame:
        """Product totals of the valid snapshots, with store_code and slot_no."""
        return self.all_totals.join(self.valid.select("upload_id", "store_code", "slot_no"), "upload_id")

    @cached_property
    def tagged_totals(self) -> DataFrame:
        """Totals of comparable stores, tagged with the store's slot list, oldest and newest.

        All totals of a store are in one task, unless some store is too large for that.
        """
        if not self.whole_stores:
            return cmp_ops.snapshot_totals(self.all_totals, self.sequence)
        return self.store_totals()

    def store_totals(self) -> DataFrame:
        """The tagged totals, each store's in one task."""
        if "all_totals" in vars(self):  # kept totals were given, or others were asked for before
            return cmp_ops.snapshot_totals(self.all_totals, self.sequence).repartition("store_code")
        snapshots = self.sequence.where("comparable")  # at most one row per upload
        few = self.inv.uploads.count() <= MAX_BROADCAST_ROWS
        snapshots = F.broadcast(snapshots) if few else snapshots.hint("merge")
        totals = line_ops.delivered_totals(self.inv.stock_counts, self.inv.product_master, snapshots.select("upload_id", "store_code"))
        return cmp_ops.snapshot_totals(totals, snapshots)

    @cached_property
    def gathered(self) -> DataFrame:
        """Each product's quantities in compact form; the comparison is numbered on these rows."""
        return cmp_ops.gather_snapshots(self.tagged_totals, self.whole_stores)

    @cached_property
    def aligned(self) -> DataFrame:
        return cmp_ops.spread_snapshots(self.gathered)

    @cached_property
    def derived(self) -> DataFrame:
        """The comparison without positions, for jobs that do not need shelf order."""
        return cmp_ops.derive(self.aligned)

    @cached_property
    def comparison(self) -> DataFrame:
        """Full comparison with helper columns; see :data:`COMPARISON_COLUMNS` for the public ones."""
        return cmp_ops.compare(self.gathered, self.whole_stores)

    @property
    def delivered(self) -> DataFrame:
        """The rows that hold this source's counts, with their upload_id."""
        return self.inv.stock_counts

    @cached_property
    def whole_stores(self) -> bool:
        """Whether every store is small enough to be worked on in one task."""
        return self.largest_store <= WHOLE_STORE_LINES

    @cached_property
    def largest_store(self) -> int:
        """Most lines delivered for one store; a store has no more products than lines."""
        per_upload = self.delivered.groupBy("upload_id").agg(F.count(F.lit(1)).alias("lines"))
        per_store = per_upload.join(self.inv.uploads.select("upload_id", "store_code"), "upload_id").groupBy("store_code").agg(F.sum("lines").alias("lines"))
        return per_store.agg(F.max("lines")).first()[0] or 0


class WorkbookFlow(TableFlow):
    """Stores whose counts arrive as spreadsheet workbooks, decoded into sheet rows."""

    source = "workbook"

    @property
    def delivered(self) -> DataFrame:
        return self.inv.sheet_rows

    @cached_property
    def files(self) -> DataFrame:
        """Every workbook upload row with a file (chosen or replaced): what ingest decodes."""
        u = self.inv.uploads
        return u.where((F.col("source") == "workbook") & F.col("file_name").isNotNull())

    @cached_property
    def roles(self) -> DataFrame:
        return sheet_ops.sheet_roles(self.files, self.inv.sheet_rows)

    @cached_property
    def bindings(self) -> DataFrame:
        return sheet_ops.column_bindings(self.roles, self.inv.sheet_rows)

    @cached_property
    def bound(self) -> DataFrame:
        """One row per upload with sheets: chosen sheets and bound positions."""
        return sheet_ops.bound_sheets(self.roles, self.bindings)

    @cached_property
    def status(self) -> DataFrame:
        """Load outcome per workbook upload with a file (error_code null when it loads).

        One row per upload, carrying the chosen sheets and bound column positions.
        It feeds the projections, the valid snapshots and the ingest counts, so it
        is checkpointed once instead of re-deriving sheets and bindings for each.
        """
        shared_dir(self.inv.uploads.sparkSession)
        return sheet_ops.load_status(self.files, self.bound).checkpoint()

    @cached_property
    def loaded(self) -> DataFrame:
        """Chosen sheets and bound positions of the uploads that load."""
        return self.status.where(F.col("error_code").isNull())

    @cached_property
    def lines(self) -> DataFrame:
        return sheet_ops.project_stock(self.inv.sheet_rows, self.loaded)

    @cached_property
    def master(self) -> DataFrame:
        return line_ops.dedup_master(sheet_ops.project_master(self.inv.sheet_rows, self.loaded))

    @cached_property
    def all_totals(self) -> DataFrame:
        return line_ops.product_totals_from(self.lines, self.master)

    def store_totals(self) -> DataFrame:
        return cmp_ops.snapshot_totals(self.all_totals, self.sequence).repartition("store_code")

    @cached_property
    def valid(self) -> DataFrame:
        ok = self.loaded.select("upload_id")
        return (
            self.slots.where("has_file")
            .join(ok, "upload_id", "left_semi")
            .select("store_code", "slot_no", "upload_id", "file_name")
        )
