import math

import pytest
from pyspark.sql import functions as F

import golden
from zaiko.operators import filters as flt
from zaiko.operators import report as rpt
from zaiko.operators.compare import COMPARISON_COLUMNS
from zaiko.plans.flows import TableFlow, WorkbookFlow


@pytest.fixture(scope="module", params=["workbook", "table"])
def flow(request, spark):
    if request.param == "workbook":
        return WorkbookFlow(golden.workbook_inventory(spark))
    return TableFlow(golden.table_inventory(spark))


@pytest.fixture(scope="module")
def rows(flow):
    return {r["product"]: r for r in flow.comparison.select(*COMPARISON_COLUMNS, "first_slot_no").collect()}


def test_comparison_matches_hand_worked_table(rows):
    assert set(rows) == set(golden.EXPECTED)
    for product, (shelf, qtys, is_new, delta, label, rate) in golden.EXPECTED.items():
        r = rows[product]
        assert r["shelf"] == shelf, product
        assert [q["slot_no"] for q in r["quantities"]] == [1, 3, 5]
        assert [q["qty"] for q in r["quantities"]] == qtys, product
        assert (r["qty_old"], r["qty_new"]) == (qtys[0], qtys[-1])
        assert r["is_new"] is is_new, product
        assert r["delta"] == delta, product
        assert r["rate_label"] == label, product
        if rate is None:
            assert r["rate"] is None, product
        else:
            assert math.isclose(r["rate"], rate, rel_tol=1e-12), product


def test_shelf_order(rows):
    ordered = sorted(rows.values(), key=lambda r: r["position"])
    assert [r["product"] for r in ordered] == golden.EXPECTED_ORDER


def test_broken_and_empty_slots_keep_numbers(flow):
    labels = [r["label"] for r in flow.sequence.orderBy("slot_no").collect()]
    assert labels == ["1番目(jan.xlsx)", "3番目(feb.xlsx)", "5番目(mar.xlsx)"]


def test_summary(flow):
    s = rpt.comparison_summary(flow.comparison).collect()[0]
    assert (s["products"], s["up"], s["down"], s["unregistered"], s["status"]) == (10, 4, 4, 1, "要確認")


@pytest.mark.parametrize(
    "stock,change,search,expected",
    [
        ("restocked", None, None, {"Bread"}),
        ("new", None, None, {"Candy"}),
        ("out_of_stock", None, None, {"Honey", "Flour"}),
        ("1-9", None, None, {golden.UNREGISTERED}),
        ("10-19", None, None, {"Apple", "Egg"}),
        ("20-29", None, None, {"Bread", "Donut"}),
        ("30-39", None, None, {"Candy"}),
        ("40+", None, None, {"Ice cream family pack 2L"}),
        (None, "decrease within 10", None, {"Ice cream family pack 2L", "Egg"}),
        (None, "decrease within 20", None, {"Ice cream family pack 2L", "Egg"}),
        (None, "decrease within 30", None, {"Ice cream family pack 2L", "Egg", golden.UNREGISTERED}),
        (None, "decrease within 75", None, {"Ice cream family pack 2L", "Egg", golden.UNREGISTERED}),
        (None, "increase within 10", None, {"Apple", "Egg"}),
        (None, "increase within 75", None, {"Apple", "Egg"}),
        (None, "increase 100 or more", None, {"Donut"}),
        (None, None, "^a", {"Apple", "Candy"}),
        (None, None, "倉庫", {"Donut", "Grape", golden.UNREGISTERED}),
        (None, None, "", set(golden.EXPECTED)),
    ],
)
def test_filter_presets(flow, stock, change, search, expected):
    got = flt.apply_filters(flow.comparison, search=search, stock=stock, change=change)
    assert {r["product"] for r in got.select("product").collect()} == expected


def test_bad_search_pattern_is_a_clear_error(flow):
    with pytest.raises(ValueError):
        flt.apply_filters(flow.comparison, search="(unclosed")


def test_report_rows(flow):
    report = rpt.report_rows(flow.comparison, reposition=True).orderBy("position").collect()
    ice = [r for r in report if r["product_label"].startswith("Ice")][0]
    assert ice["product_label"] == "Ice cream family pack ..."
    assert ice["quantity_labels"] == ["旧在庫", "中間在庫1", "新在庫"]
    assert ice["direction"] == "down"
    grape = [r for r in report if r["product_label"] == "Grape"][0]
    assert grape["warehouse"] is True
    egg = [r for r in report if r["product_label"] == "Egg"][0]
    assert egg["direction"] == "flat"
    assert [r["position"] for r in report] == list(range(1, 11))


def test_first_slot_of_new_products(rows):
    assert rows["Candy"]["first_slot_no"] == 3
    assert rows["Flour"]["first_slot_no"] == 3


def test_unregistered_product_sums_unknown_codes(flow):
    totals = flow.totals.where(F.col("product") == golden.UNREGISTERED).orderBy("slot_no").collect()
    assert [(t["slot_no"], t["qty"]) for t in totals] == [(1, 7), (5, 5)]
