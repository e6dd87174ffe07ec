"""The stream maintainer on hand-made batches."""

from datetime import datetime, timedelta

from zaiko.sources import schemas
from zaiko.streaming.maintainer import _KINDS as maintained
from zaiko.streaming.maintainer import ComparisonMaintainer, _envelope

NOON = datetime(2026, 3, 1, 12)


def batch(spark, uploads, quantities):
    """Uploads as (id, slot, microseconds after noon), each with one stock line if it has a quantity."""
    rows = [(i, "S1", slot, f"{i}.csv", "table", 10, NOON + timedelta(microseconds=after), None, None) for i, slot, after in uploads]
    stock = [(i, 1, "4900000000001", str(quantity), None) for i, quantity in quantities.items()]
    master = [(i, 1, "4900000000001", "Tea", None) for i in quantities]
    parts = ((rows, "uploads"), (stock, "stock_counts"), (master, "product_master"))
    frames = [_envelope(spark.createDataFrame(part, maintained[kind]), kind) for part, kind in parts]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def test_microseconds_decide_and_empty_comparisons_vanish(spark, scratch):
    keeper = ComparisonMaintainer(spark, f"{scratch}/state", f"{scratch}/out")
    # The later of two files for slot 2 has the smaller id and came 3 microseconds after the other.
    keeper.handle(batch(spark, [(1, 1, 0), (8, 2, 100), (7, 2, 103)], {1: 5, 8: 100, 7: 7}), 0)
    assert [(r.qty_old, r.qty_new) for r in keeper.comparison().collect()] == [(5, 7)]
    # New files without lines replace both slots, so there is nothing left to compare.
    keeper.handle(batch(spark, [(9, 1, 200), (10, 2, 201)], {}), 1)
    assert keeper.comparison().count() == 0


def test_refresh_reads_only_buckets_of_the_stores_files(spark, scratch):
    keeper = ComparisonMaintainer(spark, f"{scratch}/state", f"{scratch}/out")
    keeper.handle(batch(spark, [(i, i, i) for i in range(1, 9)], dict.fromkeys(range(1, 9), 3)), 0)
    stock = spark.read.parquet(f"{scratch}/state/stock_counts")
    of_first = [r.bucket for r in stock.where("upload_id = 1").collect()]
    part = keeper._state("stock_counts", 0, of_first)
    assert {r.upload_id for r in part.collect()} == {r.upload_id for r in stock.where(stock.bucket.isin(of_first)).collect()}
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "bucket" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_arrivals_read_kept_totals_and_merging_changes_nothing(spark, scratch):
    """Lines that come late, a re-upload and two merges, against the same arrivals without merging."""
    arrivals = [
        ([(1, 1, 0), (2, 2, 10)], {1: 5, 2: 6}),
        ([(3, 2, 20)], {}),  # replaces upload 2; its lines come in the next batch
        ([], {3: 9, 4: 2}),  # upload 4 has lines before its slot is known
        ([(4, 3, 30)], {}),
        ([], {1: 5}),  # the same line again
    ]
    merging = ComparisonMaintainer(spark, f"{scratch}/state", f"{scratch}/out", merge_every=2)
    plain = ComparisonMaintainer(spark, f"{scratch}/plain", f"{scratch}/plain-out")
    seen = []
    for number, (uploads, quantities) in enumerate(arrivals):
        for keeper in (merging, plain):
            keeper.handle(batch(spark, uploads, quantities), number)
        assert merging.comparison().collect() == plain.comparison().collect()
        seen += [[q.qty for q in row.quantities] for row in merging.comparison().collect()]
    assert seen == [[5, 6], [5, 0], [5, 9], [5, 9, 2], [5, 9, 2]]
    merging.handle(batch(spark, [], {1: 5}), 4)  # a batch repeated after a restart
    assert merging.comparison().collect() == plain.comparison().collect()
    upto, folder = merging._merged()
    assert upto == 3 and 2 not in {r.upload_id for r in spark.read.parquet(f"{folder}/stock_counts").collect()}
    assert all("batch=4" in path or folder in path for path in merging._state("stock_counts", 4).inputFiles())


def test_a_store_is_written_as_one_file(spark, scratch):
    keeper = ComparisonMaintainer(spark, f"{scratch}/state", f"{scratch}/out")
    rows = spark.range(400).selectExpr("concat('S', id % 3) AS store_code", "id AS n").repartition(8)
    keeper._replace(rows, "rows")
    written = spark.read.parquet(f"{scratch}/out/rows")
    assert written.count() == 400 and len(written.inputFiles()) == 3
