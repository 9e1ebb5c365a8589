"""The work plan equals planning one task after the other."""

import datetime as dt
from random import Random

from erpstar.operators.capacity import maintenance_plan_within_capacity

NOW = dt.datetime(2026, 12, 16, 8)
MONDAY = dt.date(2026, 12, 14)


def planned(rows, capacity):
    """(week, late) of each task."""
    out, used, week, last = {}, 0, 0, None
    for task, operator, due, minutes in sorted(rows, key=lambda r: (r[1] or 0, r[2], r[0])):
        minutes = max(minutes or 0, 0)
        if operator is None:
            out[task] = None, None
            continue
        if operator != last:
            last, used, week = operator, minutes, 0
        elif used + minutes <= capacity:
            used += minutes
        else:
            used, week = minutes, week + 1
        start = MONDAY + dt.timedelta(weeks=week)
        out[task] = start, start > due.date()
    return out


def test_one_operator_over_several_parts(spark):
    rng = Random(2)
    rows = [(i, rng.choice([1, 1, 1, 1, 2, 3, None]), NOW + dt.timedelta(days=rng.randint(-30, 60)), rng.choice([None, -5, 0, 10, 45, 60, 100, 241, 500]))
            for i in range(700)]
    tasks = spark.createDataFrame([(i, o, m) for i, o, _, m in rows], "id bigint, responsible_operator_id bigint, estimated_minutes int")
    due = spark.createDataFrame([(i, d) for i, _, d, _ in rows], "task_id bigint, next_due_at timestamp_ntz")
    for capacity in (240, 0):
        result = maintenance_plan_within_capacity(due, tasks, NOW, capacity, parts=7).collect()
        assert len(result) == len(rows)
        assert {r.task_id: (r.week_start, r.late) for r in result} == planned(rows, capacity)


def test_nothing_due(spark):
    tasks = spark.createDataFrame([(1, 1, 5)], "id bigint, responsible_operator_id bigint, estimated_minutes int")
    due = spark.createDataFrame([], "task_id bigint, next_due_at timestamp_ntz")
    assert maintenance_plan_within_capacity(due, tasks).count() == 0
