"""Written outputs read back unchanged; reruns replace instead of duplicating."""

import csv
import os

import golden
from support import spark_rows
from zaiko.operators import report as rpt
from zaiko.plans import comparison, ingest, views
from zaiko.plans.flows import TableFlow
from zaiko.sources.versions import VersionedFolder


def test_comparison_round_trip(spark, sf_small, scratch):
    comparison.run_store_comparison(spark, sf_small, scratch)
    written = comparison.read_comparison(spark, scratch)
    assert spark_rows(written) == spark_rows(comparison.store_comparison(spark, sf_small))
    folder = VersionedFolder(spark, scratch).current()
    assert spark.read.parquet(f"{folder}/stores_not_compared").columns[0] == "store_code"


def test_report_round_trip_and_empty_stores_write_nothing(spark, sf_small, scratch):
    out = f"{scratch}/report"
    views.export_filtered_report(spark, sf_small, out)
    report = views.filtered_report_export(spark, sf_small)
    assert spark_rows(rpt.read_report(spark, out)) == spark_rows(report)
    stores_with_rows = {r["store_code"] for r in report.select("store_code").distinct().collect()}
    written = {r["store_code"] for r in spark.read.parquet(out).select("store_code").distinct().collect()}
    assert written == stores_with_rows


def test_csv_report_is_the_spreadsheet_a_user_opens(spark, scratch):
    flow = TableFlow(golden.table_inventory(spark))
    report = rpt.report_rows(flow.comparison)
    out = f"{scratch}/csv"
    rpt.write_report(report, out, fmt="csv")
    rows = sorted(report.collect(), key=lambda r: r["position"])
    (folder,) = [name for name in os.listdir(out) if name.startswith("store_code=")]
    (name,) = [name for name in os.listdir(f"{out}/{folder}") if name.endswith(".txt")]
    with open(f"{out}/{folder}/{name}", encoding="utf-8", newline="") as file:
        lines = list(csv.reader(file))
    assert lines[0] == ["商品名", "棚番", "旧在庫", "中間在庫1", "新在庫", "増減数", "変動率(%)"]
    assert lines[1:] == [
        [r["product_label"], r["shelf"], *[str(q["qty"]) for q in r["quantities"]], str(r["delta"]), r["rate_label"]] for r in rows
    ]


def test_table_ingest_rerun_writes_each_upload_once(spark, sf_small, scratch):
    ingest.run_table_ingest(spark, sf_small, scratch, buckets=4)
    ingest.run_table_ingest(spark, sf_small, scratch, buckets=4)
    lines = spark.read.parquet(f"{VersionedFolder(spark, scratch).current()}/stock_lines")
    assert len(lines.inputFiles()) == 4
    assert lines.count() == TableFlow.load(spark, sf_small).lines.count()
    assert lines.groupBy("upload_id", "row_no").count().where("count > 1").count() == 0


def test_totals_of_ingested_tables_need_one_shuffle(spark, sf_small, scratch):
    ingest.run_table_ingest(spark, sf_small, scratch, buckets=4)
    for table in spark.catalog.listTables():  # as in another session
        if table.name.startswith("zaiko_"):
            spark.sql(f"DROP TABLE {table.name}")  # forgets the name only, as the folder was given
    totals = ingest.ingested_flow(spark, sf_small, scratch).all_totals
    assert spark_rows(totals) == spark_rows(TableFlow.load(spark, sf_small).all_totals)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = ingest.ingested_flow(spark, sf_small, scratch).all_totals._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(exchanges) == 1 and "product" in exchanges[0], plan  # only for the totals per product


def test_workbook_ingest_rerun_writes_each_upload_once(spark, sf_small, scratch):
    ingest.run_workbook_ingest(spark, sf_small, scratch)
    ingest.run_workbook_ingest(spark, sf_small, scratch)
    status = spark.read.parquet(f"{VersionedFolder(spark, scratch).current()}/load_status")
    assert status.count() == status.select("upload_id").distinct().count()
    failed = status.where("error_code IS NOT NULL AND error_code <> 'open'")
    assert all(r["wanted"] is not None for r in failed.collect())
