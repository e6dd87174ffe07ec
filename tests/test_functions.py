"""Column functions on hand-made values, including odd texts."""

import math

import pytest
from pyspark.sql import functions as F

from zaiko.functions import (
    canonical_code,
    change_label,
    change_rate,
    coerce_quantity,
    is_number,
    shelf_label,
    shelf_sort_value,
)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw,qty,num",
    [
        ("3.9", 3, True), ("-2.7", -2, True), ("1e2", 100, True), ("1,200", 0, False), ("１２", 0, False),
        ("nan", 0, False), ("N/A", 0, False), (" 7 ", 7, True), ("", 0, False), (None, 0, False),
        ("1e400", 0, True), ("99999999999999999999", 0, True), (".5", 0, True), ("5.", 5, True),
        ("+3", 3, True), ("-0.5", 0, True), ("未計数", 0, False), ("3個", 0, False), ("\t8\n", 8, True),
    ],
)
def test_quantity(spark, raw, qty, num):
    assert one(spark, coerce_quantity, raw) == qty
    assert one(spark, is_number, raw) is num


@pytest.mark.parametrize(
    "raw,code",
    [
        ("101", "101"), ("0101", "101"), ("101.0", "101"), ("000", "0"), ("4901234567894.0", "4901234567894"),
        ("02000000000015", "2000000000015"), ("101.00", "101"), (" 101", " 101"), ("１０１", "１０１"),
        ("101\n", "101\n"), ("A-1", "A-1"), ("", None), (None, None), ("101.5", "101.5"),
    ],
)
def test_canonical_code(spark, raw, code):
    assert one(spark, canonical_code, raw) == code


@pytest.mark.parametrize(
    "raw,label",
    [
        ("5.0", "5"), (" 12　", "12"), ("backroom", "倉庫"), ("-", "倉庫"), ("", "倉庫"), (None, "倉庫"),
        ("A-1", "A-1"), ("1F", "1F"), ("①", "①"), ("一", "倉庫"), ("½", "倉庫"), ("²", "²"),
        ("\x1c3\x1f", "3"), ("12.0.0", "12.0"), ("１２", "１２"),
    ],
)
def test_shelf_label(spark, raw, label):
    assert one(spark, shelf_label, raw) == label


@pytest.mark.parametrize("label,value", [("12", 12.0), ("1e1", 10.0), ("A-1", None), ("1F", None), ("①", None), ("１２", None), ("倉庫", None)])
def test_shelf_sort_value(spark, label, value):
    assert one(spark, shelf_sort_value, label) == value


@pytest.mark.parametrize(
    "old,new,rate,label",
    [
        (16, 17, 6.25, "+6.2%"), (20, 0, -100.0, "-100.0%"), (10000, 9999, -0.01, "-0.0%"), (10, 20, 100.0, "-"),
        (11, 11, 0.0, "0.0%"), (100, -2, -102.0, "-102.0%"), (0, 5, None, "-"), (-3, 5, None, "-"),
        (16, 1, -93.75, "-93.8%"), (80, 1000000, 1249900.0, "+1249900.0%"),
    ],
)
def test_rates(spark, old, new, rate, label):
    df = spark.createDataFrame([(old, new)], "o long, n long")
    r = df.select(change_rate(F.col("o"), F.col("n")).alias("r"), change_label(F.col("o"), F.col("n")).alias("l")).first()
    assert r["l"] == label
    if rate is None:
        assert r["r"] is None
    else:
        assert math.isclose(r["r"], rate, rel_tol=1e-12)


def test_rate_label_matches_python_formatting(spark):
    pairs = [(o, n) for o in range(11, 400, 7) for n in range(-50, 900, 13)]
    df = spark.createDataFrame(pairs, "o long, n long")
    got = {(r["o"], r["n"]): r["l"] for r in df.select("o", "n", change_label(F.col("o"), F.col("n")).alias("l")).collect()}
    for o, n in pairs:
        rate = ((n - o) / o) * 100
        want = f"+{rate:.1f}%" if rate > 0 else f"{rate:.1f}%"
        assert got[(o, n)] == want, (o, n)


def test_many_decimals_truncate_toward_zero(spark):
    texts = ["0.9999999999999999999", "-7.99999999999999999999", " .5 ", "+12.", "1e2", "99999999999999999999", "-0.2"]
    texts += ["0.9999999999999999999e0", "-12345678.9e-7", "5e-1", "1e19", ".00000000000000000000001e23"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(coerce_quantity(F.col("t"))).collect()
    assert [r[0] for r in rows] == [0, -7, 0, 12, 100, 0, 0, 0, -1, 0, 0, 1]
