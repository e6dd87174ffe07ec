"""Users' report requests, and the history rebuilt from the arrival of uploads, over hand-made tables."""

import pytest

from test_jobs_small import t, write_tables
from zaiko.operators import lines as line_ops
from zaiko.operators.history import HistoryStore
from zaiko.plans import analysis, backfill, comparison, flows, ingest, views
from zaiko.sources import schemas

HEADERS = ["商品名", "棚番", "旧在庫", "新在庫", "増減数", "変動率(%)"]


def upload(upload_id, slot, day, name=None, store="T1"):
    at = None if day is None else t(day)
    return (upload_id, store, slot, name or f"{upload_id}.csv", "table", 1, at, None, None)


def lines(upload_id, **quantities):
    """Stock lines and master rows of one upload; each product's name is its barcode."""
    stock = [(upload_id, i, code, str(qty), None) for i, (code, qty) in enumerate(quantities.items(), 1)]
    master = [(upload_id, i, code, code, None) for i, code in enumerate(quantities, 1)]
    return stock, master


def tables(spark, folder, uploads, *contents):
    stock = [row for own, _ in contents for row in own]
    master = [row for _, own in contents for row in own]
    return write_tables(spark, folder, uploads, stock=stock, master=master)


@pytest.fixture
def folder(scratch):
    return f"{scratch}/tables"


def test_each_request_gets_its_own_filters(spark, folder, scratch):
    tables(
        spark, folder, [upload(1, 1, 1), upload(2, 2, 2)],
        lines(1, tea=20, Soap=20, rice=0), lines(2, tea=10, Soap=50, rice=5),
    )
    # Made-up requests; the search of request 3 is deliberately broken.
    asked = [
        (1, "T1", None, None, None), (2, "T1", "TEA|soap", "40 or more", None), (3, "T1", "tea(", None, None),
        (4, "T1", "", "restocked", "no such preset"), (5, "T1", None, None, "decrease within 50"),
        (6, "nowhere", None, None, None), (7, "T1", "coffee", None, None), (8, "T1", None, None, "doubled"),
    ]
    spark.createDataFrame(asked, schemas.REPORT_REQUESTS).write.parquet(f"{folder}/report_requests.parquet")
    got = {(r["request_id"], r["line_no"]): r["cells"] for r in views.requested_reports(spark, folder).collect()}
    soap, rice, tea = (
        ["Soap", "倉庫", "20", "50", "30", "+150.0%"], ["rice", "倉庫", "0", "5", "5", "-"], ["tea", "倉庫", "20", "10", "-10", "-50.0%"]
    )
    want = {1: [soap, rice, tea], 2: [soap], 4: [rice], 5: [tea], 8: [soap]}
    assert got == {(k, i): cells for k, rows in want.items() for i, cells in enumerate([HEADERS, *rows])}
    views.write_requested_reports(spark, folder, f"{scratch}/out")
    assert [r["request_id"] for r in spark.read.parquet(f"{scratch}/out/refused").collect()] == [3]
    written = spark.read.text(f"{scratch}/out/reports").where("request_id = 5").collect()
    assert [r["value"].count(",") for r in written] == [5, 5]


def test_backfill_saves_after_every_arrival_and_diffs_neighbours(spark, folder, scratch):
    uploads = [
        upload(1, 1, 1, "a"), upload(2, 3, 2, "c"),
        upload(3, 2, 3, "b"),  # late: it lands between the other two
        upload(4, 3, 4, "c"),  # the same name with other content: first save wins
        upload(5, 3, 5, "d"),  # replaces slot 3
        upload(9, 1, 1, "z", store="T2"),  # a single snapshot is never compared
    ]
    tables(
        spark, folder, uploads,
        lines(1, x=1, y=2), lines(2, x=3, y=2), lines(3, x=1, y=2), lines(4, x=9), lines(5, x=3, w=1),
    )
    runs = sorted(backfill.history_backfill(spark, folder).collect(), key=lambda r: r["run_no"])
    assert [(r["run_no"], r["upload_id"], r["file_names"], r["file_count"], r["product_count"]) for r in runs] == [
        (1, 2, ["a", "c"], 2, 2), (2, 3, ["a", "b", "c"], 3, 2), (3, 5, ["a", "b", "d"], 3, 3)
    ]
    assert [r["saved_at"] for r in runs] == [t(2), t(3), t(5)]
    diff = {(r["run_no"], r["product"]): (r["change"], r["prev_qty"], r["qty"]) for r in backfill.comparison_history_diff(spark, folder).collect()}
    assert diff == {(3, "w"): ("added", None, 1), (3, "y"): ("changed", 2, 0)}

    backfill.save_backfill(spark, folder, f"{scratch}/history")
    backfill.save_backfill(spark, folder, f"{scratch}/history")  # again: nothing is repeated
    store = HistoryStore(spark, f"{scratch}/history")
    assert sorted((r["run_seq"], r["product_count"]) for r in store.runs().collect()) == [(1, 2), (2, 2), (3, 3)]
    assert store.replay().count() == 7
    any_two = {r["product"]: r["change"] for r in backfill.compare_saved_runs(store, 3, 1).collect()}
    assert any_two == {"w": "added", "y": "changed"}


def test_totals_do_not_travel_once_per_run(spark, folder):
    tables(spark, folder, [upload(i, i, i, str(i)) for i in (1, 2, 3)], lines(1, x=1), lines(2, x=2), lines(3, x=3))
    diff = backfill.comparison_history_diff(spark, folder)
    plan = diff._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(home_store" not in plan and "hashpartitioning(run" not in plan
    assert [(r["run_no"], r["prev_qty"], r["qty"]) for r in diff.collect()] == [(2, 2, 3)]


def test_a_store_too_large_for_one_task_is_compared_alike(spark, folder, monkeypatch):
    uploads = [upload(10 * s + i, i, i, store=f"S{s}") for s in (1, 2) for i in (1, 2)]
    tables(spark, folder, uploads, lines(11, b=1, a=2), lines(12, c=1), lines(21, a=1), lines(22, a=3, z=1))
    whole = comparison.store_comparison(spark, folder)
    assert "ExistingRDD" not in whole._jdf.queryExecution().executedPlan().toString()  # numbered without a detour over disk
    monkeypatch.setattr(flows, "WHOLE_STORE_LINES", 1)
    spread = comparison.store_comparison(spark, folder)
    assert "ExistingRDD" in spread._jdf.queryExecution().executedPlan().toString()
    assert sorted(whole.collect()) == sorted(spread.collect()) and whole.count() == 5


def test_tasks_do_not_grow_with_the_tables(spark, folder):
    assert line_ops.dealt(spark.range(9), 50 * line_ops.TASK_ROWS, "id").rdd.getNumPartitions() == 51
    tables(spark, folder, [upload(1, 1, 1)], lines(1, x=1, y=2))
    repeated = ingest.repeated_lines(spark, folder)
    plan = repeated._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 2  # each table is dealt once, before anything is counted


def test_runs_without_their_commit_are_invisible(spark, folder, scratch):
    tables(spark, folder, [upload(1, 1, 1), upload(2, 2, 2)], lines(1, x=1), lines(2, x=2))
    backfill.save_backfill(spark, folder, f"{scratch}/history")
    store = HistoryStore(spark, f"{scratch}/history")
    saved = store.runs().collect()
    runs = f"{store.versions.current()}/runs"
    spark.read.schema(store.runs().schema).parquet(runs).selectExpr(
        "store_code", "file_names", "'other' AS run_key", "run_seq + 1 AS run_seq", "saved_at", "file_count",
        "product_count", "'stopped' AS batch",
    ).write.mode("append").parquet(runs)
    assert store.runs().collect() == saved


def test_spells_lie_between_counts_in_stock(spark, folder):
    uploads = [upload(i, i * 2, i) for i in range(1, 7)]
    counts = {"a": [0, 1, 0, 0, 2, 0], "b": [1, -1, 0, 3, 0, -2], "c": [1, 1, 1, 1, 1, 1]}
    tables(spark, folder, uploads, *(lines(i, **{k: v[i - 1] for k, v in counts.items()}) for i in range(1, 7)))
    got = sorted(tuple(r)[1:] for r in analysis.stockout_spells(spark, folder).collect())
    assert got == [("a", 6, 8, 2, 1, 2), ("a", 12, 12, 1, 2, None), ("b", 10, 10, 1, 3, -2)]


def test_transfers_come_from_the_fullest_store(spark, folder):
    uploads = [upload(10 * s + i, i, i, store=f"S{s}") for s in (1, 2, 3) for i in (1, 2)]
    tables(
        spark, folder, uploads,
        lines(11, tea=1, rice=1), lines(12, tea=0, rice=0), lines(21, tea=1), lines(22, tea=7), lines(31, tea=1), lines(32, tea=7),
    )
    assert [tuple(r) for r in analysis.transfer_sources(spark, folder).collect()] == [("S1", "tea", "S2", 7, 2)]
