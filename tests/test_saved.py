"""A saved comparison serves every view, skips what filters rule out and drops stores that are gone."""

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import golden
from support import spark_rows
from zaiko import __main__ as command
from zaiko.operators import filters as flt
from zaiko.operators.compare import compare
from zaiko.operators.saved import SavedComparison
from zaiko.plans import comparison, views
from zaiko.plans.flows import TableFlow

SAVED_VIEWS = [
    "comparison_summary", "rate_labels", "warehouse_rows", "search_products", "restocked_products", "new_products", "out_of_stock",
    "stock_bands", "decrease_within", "increase_within", "doubled_stock", "combined_filters", "match_count", "filtered_report_export",
]


@pytest.fixture(scope="module")
def saved(spark, sf_small, tmp_path_factory):
    return comparison.save_comparison(spark, sf_small, str(tmp_path_factory.mktemp("saved")))


@pytest.mark.parametrize("name", SAVED_VIEWS)
def test_views_are_served_from_the_saved_rows(spark, sf_small, saved, name):
    served = getattr(views, name)(spark, saved)
    assert not any("stock_counts" in path for path in served.inputFiles())
    assert spark_rows(served) == spark_rows(getattr(views, name)(spark, sf_small))


def wide_comparison(spark, rows):
    """A made-up comparison of three stores with all kinds of quantities and rates."""
    n = F.col("id")
    old, new = F.xxhash64(n, F.lit(1)) % 60, F.xxhash64(n, F.lit(2)) % 60
    gathered = spark.range(rows).select(
        F.concat(F.lit("S"), (n % 3).cast("string")).alias("store_code"),
        F.format_string("product %06d", n).alias("product"),
        F.array(F.lit(1), F.lit(2)).alias("slots"),
        F.array(F.when(old > -50, F.abs(old)), F.abs(new)).alias("counts"),
        (n % 40).cast("string").alias("raw_shelf"),
        F.lit(2).alias("from_slot_no"),
    )
    return compare(gathered)


def test_presets_read_few_row_groups_and_pages_few_files(spark, scratch):
    rows = wide_comparison(spark, 30_000).checkpoint()
    saved = SavedComparison(spark, scratch)
    saved.save(rows, file_rows=2_000, row_group_bytes=16_384)
    groups = []
    for path in glob.glob(f"{saved.versions.current()}/choices/*.parquet"):
        file = pq.ParquetFile(path)
        for group in map(file.metadata.row_group, range(file.metadata.num_row_groups)):
            columns = {column.path_in_schema: column.statistics for column in map(group.column, range(group.num_columns))}
            groups.append([(s.min, s.max) if s.has_min_max else None for s in (columns["qty_new"], columns["rate"])])
    assert len(groups) >= 15
    for low, high in ((0, 0), (1, 9), (20, 29)):
        assert sum(q[0] <= high and q[1] >= low for q, _ in groups) <= len(groups) / 2
    both = sum(q[0] <= 19 and q[1] >= 10 and r is not None and r[0] <= 0 and r[1] >= -50 for q, r in groups)
    assert both <= len(groups) / 4
    for stock in ("out_of_stock", "restocked", "10-19"):
        for change in (None, "decrease within 50"):
            expected = rows.where(flt.filter_predicate(None, stock, change)).select("store_code", "product")
            assert spark_rows(saved.filtered(None, stock, change).select("store_code", "product")) == spark_rows(expected)

    page = saved.page("S1", 2501, 2550)
    assert len(page.inputFiles()) <= 2
    expected = rows.where("store_code = 'S1' AND position BETWEEN 2501 AND 2550").select("position", "product")
    assert spark_rows(page.select("position", "product")) == spark_rows(expected)
    assert saved.page("S9", 1, 10).count() == 0


def test_a_save_leaves_no_copies_beside_its_tables(spark, scratch, monkeypatch):
    rows, copies = wide_comparison(spark, 60).checkpoint(), []
    monkeypatch.setattr(type(rows), "checkpoint", lambda self, *args: copies.append(self) or self)
    SavedComparison(spark, scratch).save(rows)
    assert not copies


def test_a_store_that_is_gone_leaves_every_view(spark, scratch):
    rows = wide_comparison(spark, 60).checkpoint()
    saved = SavedComparison(spark, scratch)
    with pytest.raises(FileNotFoundError):
        saved.rows()
    saved.save(rows)
    saved.save(rows.where("store_code <> 'S2'"))
    assert {r.store_code for r in saved.summary().collect()} == {"S0", "S1"} == {r.store_code for r in saved.preset_counts().collect()}
    saved.save(rows.limit(0))
    assert saved.preset_counts().count() == saved.page("S0", 1, 5).count() == 0


def test_preset_counts_worked_out_by_hand(spark):
    from zaiko.operators.saved import preset_counts

    counts = {(r.stock_preset, r.change_preset): r.matches for r in preset_counts(TableFlow(golden.table_inventory(spark)).comparison).collect()}
    assert len(counts) == 126 and counts["none", "none"] == 10
    # Candy (35) and Flour (0) are new; Honey and Flour are out; Apple has 17, Candy 35.
    assert (counts["new", "none"], counts["out of stock", "none"], counts["10-19", "none"], counts["30-39", "none"]) == (1, 2, 2, 1)
    # Rates: Apple 6.25, Ice cream -0.01, Egg 0, Donut 100, unregistered -28.6.
    assert (counts["none", "increase within 10"], counts["none", "decrease within 10"], counts["none", "doubled"]) == (2, 2, 1)


def test_command_line_writes_and_serves(spark, sf_small, scratch, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda master: spark)
    command.main(["write-saved-comparison", sf_small, f"{scratch}/saved"])
    command.main(["out_of_stock", sf_small, f"{scratch}/out", "--saved", f"{scratch}/saved"])
    assert spark_rows(spark.read.parquet(f"{scratch}/out")) == spark_rows(views.out_of_stock(spark, sf_small))
    with pytest.raises(SystemExit):
        command.main(["table_ingest", sf_small, f"{scratch}/no", "--saved", f"{scratch}/saved"])
