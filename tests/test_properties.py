"""Properties on random dirty inventories, checked against a small Python model of the rules."""

import datetime
import math
import re
from collections import defaultdict

import hypothesis.strategies as st
import pytest
from hypothesis import HealthCheck, given, settings
from pyspark.sql import functions as F

from support import spark_rows
from zaiko.operators.compare import COMPARISON_COLUMNS
from zaiko.operators.history import HistoryStore
from zaiko.operators.lines import product_totals_from
from zaiko.plans import flows, views
from zaiko.plans.flows import TableFlow
from zaiko.sources import schemas
from zaiko.sources.tables import Inventory

UNREGISTERED = "（不明：マスター未登録）"
NUMBER = re.compile(r"[ \t\n\x0b\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0b\f\r]*")
CODE = re.compile(r"0*([0-9]+)(\.0+)?")

# Made-up dirty values drawn by the strategies below.
codes = st.sampled_from(["101", "0101", "101.0", "102", "103", "0103", "104", "905", "", None])
qtys = st.sampled_from(["1", "2.9", "-3.5", "10", "12", "abc", "", None, " 7 ", "1e1", "１２", "0"])
shelves = st.sampled_from([None, "", "3", "5.0", "A-1", "-", "nan", " 12　", "倉庫", "1F"])
names = st.sampled_from(["Apple", "Bread", "Candy", "apple", "", None, "Donut"])


def canonical(code):
    if code is None or code == "":
        return None
    m = CODE.fullmatch(code)
    return str(int(m.group(1))) if m else code


def quantity(raw):
    if raw is None or not NUMBER.fullmatch(raw):
        return 0
    return int(float(raw.strip(" \t\n\x0b\f\r")))


def label_of(raw):
    s = ("-" if raw is None else raw).strip()
    if s.endswith(".0"):
        s = s[:-2]
    return s if any(ch.isdigit() for ch in s) else "倉庫"


def shelf_value(label):
    return float(label) if NUMBER.fullmatch(label) else None


def model(uploads, stock, master):
    """The comparison by the rules, row by row."""
    chosen = {}
    for u in uploads:
        key = (u[1], u[2])
        rank = (u[6] or datetime.datetime.min, u[0])
        if key not in chosen or rank > chosen[key][0]:
            chosen[key] = (rank, u)
    valid = defaultdict(list)
    for (store, slot), (_, u) in chosen.items():
        if u[3] is not None:
            valid[store].append((slot, u[0]))
    first_master = {}
    for uid, row_no, code, product, shelf in sorted(set(master), key=lambda r: (r[0], r[1])):
        c = canonical(code)
        if c is None or not product:
            continue
        first_master.setdefault((uid, c), (product, shelf or None))
    totals = defaultdict(dict)
    for uid, row_no, code, qty, shelf in sorted(set(stock), key=lambda r: (r[0], r[1])):
        c = canonical(code)
        if c is None:
            continue
        product, mshelf = first_master.get((uid, c), (UNREGISTERED, None))
        line_shelf = shelf if shelf else (mshelf if mshelf else "-")
        t = totals[uid].setdefault(product, [0, line_shelf])
        t[0] += quantity(qty)
    out = {}
    for store, snaps in valid.items():
        if len(snaps) < 2:
            continue
        snaps.sort()
        products = {p for _, uid in snaps for p in totals[uid]}
        rows = []
        for p in products:
            present = [(slot, totals[uid][p]) for slot, uid in snaps if p in totals[uid]]
            raw = None
            for slot, (q, sh) in present:
                if sh != "-" and sh.lower() != "nan":
                    raw = sh
            qmap = {slot: q for slot, (q, _) in present}
            old, new = qmap.get(snaps[0][0], 0), qmap.get(snaps[-1][0], 0)
            rate = ((new - old) / old) * 100.0 if old > 0 else None
            if old <= 10:
                text = "-"
            else:
                text = (f"+{rate:.1f}%" if rate > 0 else f"{rate:.1f}%")
            rows.append([store, p, label_of(raw), tuple((s, qmap.get(s, 0)) for s, _ in snaps), old, new,
                         snaps[0][0] not in qmap, new - old, rate, text])
        rows.sort(key=lambda r: (shelf_value(r[2]) is None, shelf_value(r[2]) or 0.0, r[1].encode("utf-8")))
        for pos, r in enumerate(rows, start=1):
            out[(store, r[1])] = tuple(r[2:]) + (pos,)
    return out


@st.composite
def inventories(draw):
    uploads, stock, master = [], [], []
    uid = 100
    for store in ("S1", "S2"):
        for slot in range(1, draw(st.integers(2, 4)) + 1):
            for attempt in range(draw(st.integers(1, 2))):
                uid += 1
                has_file = draw(st.booleans()) or slot <= 2
                at = datetime.datetime(2026, 1, 1) + datetime.timedelta(hours=draw(st.integers(0, 50))) if has_file else None
                uploads.append((uid, store, slot, f"f{uid}.csv" if has_file else None, "table", 1, at, None, None))
                for row_no in range(1, draw(st.integers(0, 6)) + 1):
                    stock.append((uid, row_no, draw(codes), draw(qtys), draw(shelves)))
                    if draw(st.booleans()):
                        stock.append(stock[-1])
                for row_no in range(1, draw(st.integers(0, 5)) + 1):
                    master.append((uid, row_no, draw(codes), draw(names), draw(shelves)))
    return uploads, stock, master


def to_inventory(spark, uploads, stock, master):
    return Inventory(
        uploads=spark.createDataFrame(uploads, schemas.UPLOADS),
        sheet_rows=spark.createDataFrame([], schemas.SHEET_ROWS),
        stock_counts=spark.createDataFrame(stock, schemas.STOCK_COUNTS),
        product_master=spark.createDataFrame(master, schemas.PRODUCT_MASTER),
    )


def comparable(got, want):
    if set(got) != set(want):
        return False
    for k in got:
        g, w = got[k], want[k]
        if g[:6] != w[:6] or g[7] != w[7] or g[8] != w[8]:
            return False
        if (g[6] is None) != (w[6] is None) or (g[6] is not None and not math.isclose(g[6], w[6])):
            return False
    return True


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(inventories())
def test_comparison_matches_model(spark, inv):
    uploads, stock, master = inv
    flow = TableFlow(to_inventory(spark, uploads, stock, master))
    got = {}
    for r in flow.comparison.select(*COMPARISON_COLUMNS).collect():
        got[(r["store_code"], r["product"])] = (
            r["shelf"], tuple((q["slot_no"], q["qty"]) for q in r["quantities"]), r["qty_old"], r["qty_new"],
            r["is_new"], r["delta"], r["rate"], r["rate_label"], r["position"],
        )
    want = model(uploads, stock, master)
    assert comparable(got, want), (got, want)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(inventories())
def test_totals_sum_lines_and_summary_adds_up(spark, inv):
    flow = TableFlow(to_inventory(spark, *inv))
    cmp = flow.comparison
    per_slot = defaultdict(int)
    for r in cmp.select("store_code", F.explode("quantities").alias("q")).collect():
        per_slot[(r["store_code"], r["q"]["slot_no"])] += r["q"]["qty"]
    lines = flow.lines.join(flow.sequence.where("comparable"), "upload_id")
    want = defaultdict(int)
    for r in lines.select("store_code", "slot_no", "qty").collect():
        want[(r["store_code"], r["slot_no"])] += r["qty"]
    assert {k: v for k, v in per_slot.items() if v} == {k: v for k, v in want.items() if v}
    for r in cmp.groupBy("store_code").agg(
        F.count("*").alias("n"), F.count_if(F.col("delta") > 0).alias("up"),
        F.count_if(F.col("delta") < 0).alias("down"), F.count_if(F.col("delta") == 0).alias("flat"),
    ).collect():
        assert r["up"] + r["down"] + r["flat"] == r["n"]


def test_repartitioning_changes_nothing(spark, sf_small):
    flow = TableFlow.load(spark, sf_small)
    inv = flow.inv
    shuffled = Inventory(
        inv.uploads.repartition(3), inv.sheet_rows, inv.stock_counts.repartition(11, "shelf"), inv.product_master.repartition(5)
    )
    assert spark_rows(flow.comparison.select(*COMPARISON_COLUMNS)) == spark_rows(
        TableFlow(shuffled).comparison.select(*COMPARISON_COLUMNS)
    )


def test_reversing_snapshots_negates_delta(spark, sf_small):
    flow = TableFlow.load(spark, sf_small)
    reversed_uploads = flow.inv.uploads.withColumn("slot_no", F.lit(100) - F.col("slot_no"))
    rev = TableFlow(Inventory(reversed_uploads, flow.inv.sheet_rows, flow.inv.stock_counts, flow.inv.product_master))
    a = {(r["store_code"], r["product"]): r["delta"] for r in flow.derived.select("store_code", "product", "delta").collect()}
    b = {(r["store_code"], r["product"]): r["delta"] for r in rev.derived.select("store_code", "product", "delta").collect()}
    assert a.keys() == b.keys()
    assert all(a[k] == -b[k] for k in a)


def test_saving_twice_equals_once(spark, sf_small, scratch):
    flow = TableFlow.load(spark, sf_small)
    store = HistoryStore(spark, scratch)
    store.save(flow.comparison, flow.sequence, "2026-12-31 23:59:59")
    once = spark_rows(store.listing())
    store.save(flow.comparison, flow.sequence, "2026-12-31 23:59:59")
    assert spark_rows(store.listing()) == once


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_the_comparison_plan(spark, sf_small):
    plan = _plan(TableFlow.load(spark, sf_small).derived)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInArrow" not in plan


def test_plan_shape_does_not_grow_with_snapshots(spark, sf_small, sf_medium):
    def exchanges(folder):
        return _plan(TableFlow.load(spark, folder).derived).count("Exchange")

    assert exchanges(sf_small) == exchanges(sf_medium)


def test_totals_of_delivered_tables_need_one_shuffle(spark, sf_small):
    assert _plan(TableFlow.load(spark, sf_small).all_totals).count("Exchange") == 1


def test_totals_of_delivered_tables_equal_those_of_clean_lines(spark, sf_small):
    flow = TableFlow.load(spark, sf_small)
    assert spark_rows(flow.all_totals) == spark_rows(product_totals_from(flow.lines, flow.master))


def _shuffles(df):
    return re.findall(r"(?<!Broadcast)Exchange .*", _plan(df))


def test_a_comparison_shuffles_the_delivered_rows_once_and_nothing_else(spark, sf_small):
    flow = TableFlow.load(spark, sf_small)
    flow.sequence = flow.sequence.checkpoint()  # leaves the small shuffles of the upload list out of the plan
    assert len(_shuffles(flow.comparison)) == 1


def test_a_comparison_does_not_depend_on_whether_stores_stay_whole(spark, sf_small):
    whole, spread = TableFlow.load(spark, sf_small), TableFlow.load(spark, sf_small)
    spread.whole_stores = False
    assert spark_rows(whole.comparison) == spark_rows(spread.comparison)


def test_saved_rows_get_their_run_without_a_shuffle(spark, sf_small, scratch, monkeypatch):
    flow, store, plans = TableFlow.load(spark, sf_small), HistoryStore(spark, scratch), []
    comparison = flow.comparison.checkpoint()
    pending = store.pending_runs(comparison, flow.sequence, "2026-12-31 23:59:59").checkpoint()
    monkeypatch.setattr(store, "write_keyed_rows", lambda rows, batch: plans.append(_shuffles(rows)))
    store.write_rows(comparison, pending, "one")
    assert plans == [[]]


def test_reports_are_numbered_without_copies_on_disk(spark, sf_small):
    for report in (views.filtered_report_export, views.requested_reports):
        plan = _plan(report(spark, sf_small))
        assert "stock_counts.parquet" in plan and "rangepartitioning" not in plan


def test_workbooks_are_written_where_their_reports_are_put_together(spark, sf_small):
    plan = _plan(views.report_workbooks(spark, sf_small))
    assert "stock_counts.parquet" in plan and plan.count("hashpartitioning(request_id") == 1


@pytest.mark.parametrize("name", ["filtered_report_export", "requested_reports"])
def test_reports_do_not_depend_on_whether_stores_stay_whole(spark, sf_small, monkeypatch, name):
    whole = spark_rows(getattr(views, name)(spark, sf_small))
    monkeypatch.setattr(flows, "WHOLE_STORE_LINES", 0)
    assert whole and spark_rows(getattr(views, name)(spark, sf_small)) == whole
