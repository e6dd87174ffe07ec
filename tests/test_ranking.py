"""Numbering within groups when one group holds most rows, and the checked join's fallback."""

from pyspark.sql import functions as F

from zaiko.operators.joins import join_small
from zaiko.operators.ranking import number_rows, number_within


def test_hot_group_is_numbered_exactly(spark):
    # Made-up rows: group 'hot' has 20000 rows, the others a handful.
    rows = [("hot", i, f"p{i:05d}") for i in range(20000)] + [(f"g{g}", i, f"q{i}") for g in range(5) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, v long, p string").repartition(13)
    out = number_within(df, ["g"], [F.col("v").desc(), F.col("p")], "n").collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r["g"], []).append((r["n"], r["v"]))
    for g, items in by_group.items():
        items.sort()
        assert [n for n, _ in items] == list(range(1, len(items) + 1)), g
        assert [v for _, v in items] == sorted((v for _, v in items), reverse=True), g


def test_overall_numbering(spark):
    df = spark.createDataFrame([(i,) for i in range(1000)], "v long").repartition(7)
    out = sorted((r["n"], r["v"]) for r in number_rows(df, [F.col("v")], "n", start=11).collect())
    assert out == [(i + 11, i) for i in range(1000)]


def test_checked_join_falls_back_to_merge(spark):
    big = spark.createDataFrame([(i % 50, i) for i in range(5000)], "k long, v long")
    small = spark.createDataFrame([(k, f"name{k}") for k in range(50)], "k long, name string")
    a = sorted(join_small(big, small, "k", max_rows=0).collect())
    b = sorted(join_small(big, small, "k").collect())
    assert a == b and len(a) == 5000


def test_the_rows_to_number_are_worked_out_once(spark):
    worked_out = spark.sparkContext.accumulator(0)

    def seen(value: int) -> int:
        worked_out.add(1)
        return value

    rows = spark.range(100).select((F.col("id") % 3).alias("g"), F.udf(seen, "bigint")("id").alias("v"))
    assert number_within(rows, ["g"], ["v"], "n").where("n = v div 3 + 1").count() == 100
    assert worked_out.value == 100
