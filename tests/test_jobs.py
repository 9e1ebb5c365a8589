"""Whole jobs on the smallest tables: global positions, the warehouse
refresh and its snapshots, streaming restarts, the reminder job's
throttle across runs, and approximate counts against exact ones."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from erpstar.operators.keys import global_positions
from erpstar.plans import maintenance_jobs as M
from erpstar.plans import reminders as RM
from erpstar.plans import warehouse as WH
from erpstar.plans import warehouse_jobs as W
from erpstar.schemas import struct_type
from erpstar.sources.store import TableStore
from erpstar.sources.tables import scan_table
from erpstar.streaming import jobs as SJ


def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_global_positions_follow_the_sort_order(spark):
    rows = [("b", 2), ("a", 1), (None, 5), ("a", 0), ("c", 3), ("b", 2), ("", 9)]
    df = spark.createDataFrame(rows * 3, "k string, v int")
    got = global_positions(df, ["k"], "pos", partitions=4).collect()
    expected = sorted(rows * 3, key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    assert [r.pos for r in sorted(got, key=lambda r: r.pos)] == list(range(1, 22))
    assert [(r.k, r.v) for r in sorted(got, key=lambda r: r.pos)] == expected


def test_refresh_publishes_a_complete_snapshot(spark, data_root):
    target = tempfile.mkdtemp(prefix="erpstar-wh-")
    counts, summary = WH.refresh_warehouse(spark, small(data_root), target,
                                           register_views=False)
    by_object = {r.object: r.rows for r in counts.collect()}
    assert set(by_object) == set(WH.DIMENSION_TABLES + WH.FACT_TABLES + WH.VIEWS)
    opened = WH.open_warehouse(spark, target, register_views=False)
    for name, rows in by_object.items():
        assert opened[name].count() == rows
    assert by_object["dim_date"] == 7670
    lines = W.fact_docrig(spark, small(data_root))
    assert by_object["fact_docrig"] == lines.count()
    again, summary2 = WH.refresh_warehouse(spark, small(data_root), target,
                                           register_views=False)
    assert summary2["snapshot"] != summary["snapshot"]
    assert {r.object: r.rows for r in again.collect()} == by_object


def split_events(spark, data_root, folder):
    """Write the completions as two files; return the second half's path
    so the test can add it later."""
    table = pq.read_table(os.path.join(small(data_root), "maintenance_events.parquet"))
    half = table.num_rows // 2
    os.makedirs(os.path.join(folder, "maintenance_events.parquet"))
    pq.write_table(table.slice(0, half),
                   os.path.join(folder, "maintenance_events.parquet", "part-0.parquet"))
    return table.slice(half)


def test_streams_resume_without_counting_twice(spark, data_root):
    folder = tempfile.mkdtemp(prefix="erpstar-stream-")
    rest = split_events(spark, data_root, folder)
    work = tempfile.mkdtemp(prefix="erpstar-stream-work-")
    first = SJ.last_done_stream(spark, folder, work_dir=f"{work}/last")
    SJ.completions_per_day_stream(spark, folder, work_dir=f"{work}/day")
    assert first.count() > 0
    pq.write_table(rest, os.path.join(folder, "maintenance_events.parquet", "part-1.parquet"))
    done = SJ.last_done_stream(spark, folder, work_dir=f"{work}/last")
    per_day = SJ.completions_per_day_stream(spark, folder, work_dir=f"{work}/day")
    batch = M.last_done(spark, small(data_root))
    assert sorted(done.collect()) == sorted(batch.collect())
    events = scan_table(spark, small(data_root), "maintenance_events")
    exact = (events.groupBy(F.to_date("done_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("completions"),
                  F.countDistinct("task_id").alias("tasks")))
    assert sorted(per_day.collect()) == sorted(exact.collect())


def test_second_reminder_run_sends_nothing_new(spark, data_root):
    store = TableStore(spark, tempfile.mkdtemp(prefix="erpstar-store-"))
    store.replace(RM.LOG_TABLE, spark.createDataFrame([], struct_type(RM.LOG_TABLE)))
    t = RM.MaintenanceTables.from_source(spark, small(data_root))
    as_of = "2026-12-15 08:00:00"

    def deliver(outbox):
        return outbox.withColumn("delivered", F.lit(True))

    first = RM.reminder_run(spark, t, store, as_of, deliver=deliver)
    sent = first.outbox.count()
    assert sent > 0
    c = first.counters.first()
    assert (c.distinct_recipients, c.sent, c.skipped) == (sent, sent, 0)
    pairs = first.outbox.select(F.explode("tasks")).count()
    assert first.logged.count() == pairs
    second = RM.reminder_run(spark, t, store, as_of, deliver=deliver)
    assert second.outbox.count() == 0
    assert store.read(RM.LOG_TABLE).count() == pairs


def test_reports_do_not_depend_on_partitioning(spark, data_root):
    from compare import spark_rows
    root = small(data_root)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "29"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append((spark_rows(W.sales_by_month_customer(spark, root)),
                            spark_rows(W.top_customers_by_year(spark, root)),
                            spark_rows(M.next_due(spark, root))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
