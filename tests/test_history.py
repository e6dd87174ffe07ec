"""Durable history: first save wins, restart after a stop, clear, replay and listing."""

import datetime

import pytest
from pyspark.sql import functions as F

import golden
from support import spark_rows
from zaiko.operators.history import ROWS_SCHEMA, RUNS_SCHEMA, HistoryStore
from zaiko.plans import history
from zaiko.plans.flows import TableFlow

SAVED_AT = datetime.datetime(2026, 12, 31, 23, 59, 59)


@pytest.fixture(scope="module")
def flow(spark, sf_small):
    return TableFlow.load(spark, sf_small)


def runs_of(store):
    return sorted(
        (r["store_code"], tuple(r["file_names"]), r["run_seq"], r["file_count"], r["product_count"])
        for r in store.runs().collect()
    )


def test_save_twice_equals_save_once(spark, flow, scratch):
    once = HistoryStore(spark, f"{scratch}/once")
    once.save(flow.comparison, flow.sequence, history.SAVED_AT)
    twice = HistoryStore(spark, f"{scratch}/twice")
    twice.save(flow.comparison, flow.sequence, history.SAVED_AT)
    twice.save(flow.comparison, flow.sequence, history.SAVED_AT)
    assert runs_of(once) == runs_of(twice)
    assert spark_rows(once.replay()) == spark_rows(twice.replay())


def test_runs_numbered_in_store_order(spark, flow, scratch):
    store = HistoryStore(spark, scratch)
    store.save(flow.comparison, flow.sequence, history.SAVED_AT)
    runs = runs_of(store)
    stores = sorted(r[0] for r in runs)
    assert [r[2] for r in sorted(runs, key=lambda r: r[0])] == list(range(1, len(stores) + 1))
    counts = {r["store_code"]: r["n"] for r in flow.comparison.groupBy("store_code").agg(F.count("*").alias("n")).collect()}
    assert {r[0]: r[4] for r in runs} == counts
    saved = store.runs().select("saved_at").distinct().collect()
    assert [r["saved_at"] for r in saved] == [SAVED_AT]


def test_restart_after_stop_equals_one_save(spark, sf_small):
    full = spark_rows(history.history_save(spark, sf_small))
    restarted = spark_rows(history.history_save_restart(spark, sf_small))
    assert full == restarted


def test_first_save_wins_when_content_changes(spark, scratch):
    flow = TableFlow(golden.table_inventory(spark))
    store = HistoryStore(spark, scratch)
    store.save(flow.comparison, flow.sequence, history.SAVED_AT)
    first = spark_rows(store.replay())
    changed = flow.comparison.withColumn("delta", F.col("delta") + 1)
    store.save(changed, flow.sequence, history.SAVED_AT)
    assert spark_rows(store.replay()) == first
    assert len(runs_of(store)) == 1


def test_reordered_files_are_a_new_run(spark, scratch):
    flow = TableFlow(golden.table_inventory(spark))
    store = HistoryStore(spark, scratch)
    store.save(flow.comparison, flow.sequence, history.SAVED_AT)
    reordered = flow.sequence.withColumn("slot_no", F.lit(10) - F.col("slot_no"))
    store.save(flow.comparison, reordered, history.SAVED_AT)
    runs = runs_of(store)
    assert [r[1] for r in runs] == [("jan.xlsx", "feb.xlsx", "mar.xlsx"), ("mar.xlsx", "feb.xlsx", "jan.xlsx")]
    listing = store.listing().orderBy("list_position").collect()
    assert [r["names_text"] for r in listing] == ["mar.xlsx, feb.xlsx, jan.xlsx", "jan.xlsx, feb.xlsx, mar.xlsx"]
    assert listing[0]["saved_text"] == "2026-12-31 23:59:59"


def test_clear_then_save_behaves_as_empty(spark, flow, scratch):
    store = HistoryStore(spark, scratch)
    store.save(flow.comparison, flow.sequence, history.SAVED_AT)
    before, saved_in = runs_of(store), store.versions.current()
    store.clear()
    assert store.listing().count() == 0
    assert store.replay().count() == 0
    assert (store.runs().count(), store.run_rows().count()) == (0, 0)
    assert store.runs().columns == RUNS_SCHEMA.names and store.run_rows().columns == ROWS_SCHEMA.names
    assert spark.read.parquet(f"{saved_in}/run_rows").count() == sum(run[4] for run in before)  # no file is deleted
    assert store.listing().columns == ["list_position", "store_code", "saved_text", "names_text", "file_count", "product_count"]
    store.save(flow.comparison, flow.sequence, history.SAVED_AT)
    assert runs_of(store) == before


def test_interrupted_rows_stay_invisible(spark, flow, scratch):
    store = HistoryStore(spark, scratch)
    pending = store.pending_runs(flow.comparison, flow.sequence, history.SAVED_AT)
    store.write_rows(flow.comparison, pending, "crashed")
    assert store.replay().count() == 0
    store.save(flow.comparison, flow.sequence, history.SAVED_AT)
    assert store.replay().count() == flow.comparison.count()


def test_replay_export_keeps_saved_positions(spark, sf_small):
    report = history.history_report_export(spark, sf_small)
    rows = report.collect()
    assert rows
    by_run = {}
    for r in rows:
        by_run.setdefault(r["run_seq"], []).append(r["position"])
    for positions in by_run.values():
        assert sorted(positions) == list(range(1, len(positions) + 1))


def test_replay_one_run(spark, flow, scratch):
    store = HistoryStore(spark, scratch)
    store.save(flow.comparison, flow.sequence, history.SAVED_AT)
    first = store.runs().where("run_seq = 1").collect()[0]
    one = store.replay(run_seq=1)
    assert {r["store_code"] for r in one.select("store_code").distinct().collect()} == {first["store_code"]}
    assert one.count() == first["product_count"]


def test_a_save_works_the_comparison_out_once(spark, flow, scratch):
    comparison, read = flow.comparison.checkpoint(), spark.sparkContext.accumulator(0)

    def count(store_code):
        read.add(1)
        return store_code

    counted = F.udf(count, "string").asNondeterministic()  # so that Spark calls it once per row
    store = HistoryStore(spark, scratch)
    store.save(comparison.withColumn("store_code", counted("store_code")), flow.sequence, history.SAVED_AT)
    assert read.value == comparison.count() == store.replay().count()
