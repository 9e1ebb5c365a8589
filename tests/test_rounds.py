"""Rounds of maintenance work, from a table and from a stream."""

import datetime as dt

from compare import spark_rows
from erpstar.operators.schedule import maintenance_rounds
from erpstar.streaming.jobs import maintenance_rounds_stream

START = dt.datetime(2024, 5, 1, 8)
SCHEMA = "id bigint, task_id bigint, done_at timestamp_ntz, done_by_operator_id bigint, notes string"


def rows(*completions):
    return [(i, task, START + dt.timedelta(minutes=minute), operator, None) for i, (operator, minute, task) in enumerate(completions)]


def test_a_gap_of_exactly_the_limit_starts_a_round(spark):
    events = spark.createDataFrame(rows((1, 0, 7), (1, 59, 7), (1, 118, 8), (1, 178, 9), (2, 178, 9), (2, 178, 9), (None, 0, 1)), SCHEMA)
    found = sorted(tuple(r) for r in maintenance_rounds(events, 60).collect())
    at = lambda m: START + dt.timedelta(minutes=m)
    assert found == [(1, at(0), at(118), 3, 2), (1, at(178), at(178), 1, 1), (2, at(178), at(178), 2, 1)]


def test_late_completions_join_rounds_of_a_stream(spark, tmp_path):
    root, work = str(tmp_path / "live"), str(tmp_path / "work")

    def arrive(*completions):
        spark.createDataFrame(rows(*completions), SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/maintenance_events.parquet")
        return maintenance_rounds_stream(spark, root, work, gap_minutes=60)

    assert arrive((1, 0, 7), (1, 100, 8)).count() == 2
    # The completion in between arrives after a restart, years of work later.
    result = arrive((1, 50, 9), (3, 900_000, 1))
    assert result.count() == 2
    assert arrive().count() == 2
    table = spark.read.schema(SCHEMA).parquet(f"{root}/maintenance_events.parquet")
    assert spark_rows(result) == spark_rows(maintenance_rounds(table, 60))
