"""Work plan of maintenance tasks over weeks of limited capacity.

Each operator's tasks are planned in order, so a task's week depends on all tasks
before it.  Only one number of that past matters, though: the minutes already
planned in the current week.  The sorted tasks are therefore cut into parts that
are followed from every possible number at once; the parts are then put together
and planned with their true start.  An operator with very many tasks is spread
over several parts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpstar.functions.clock import DEFAULT_AS_OF, as_datetime

PLANNED = "task_id bigint, operator_id bigint, next_due_at timestamp_ntz, minutes int, week int"


def follow(minutes: list[int], used: np.ndarray, weeks: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Minutes in the current week and weeks gone by after some tasks, for
    several starts at once.  ``used`` is -1 before the first task; more than the
    capacity counts as one above it."""
    for m in minutes:
        onward = (used >= 0) & (used + m > capacity)
        weeks = weeks + onward
        used = np.minimum(np.where(onward | (used < 0), m, used + m), capacity + 1)
    return used, weeks


def _operators(batch: pa.RecordBatch) -> Iterator[tuple[int, int, int]]:
    """Each operator of a sorted batch with its first row and the row after its last."""
    ids = batch["operator_id"].to_numpy()
    cuts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])) if len(ids) else []
    for start, end in zip(cuts, [*cuts[1:], len(ids)]):
        yield int(ids[start]), int(start), int(end)


def plan_weeks(tasks: DataFrame, weekly_minutes: int, parts: int | None = None) -> DataFrame:
    """``tasks`` (task_id, operator_id, next_due_at, minutes; no nulls) plus
    ``week``, counted from 0 for each operator.

    The first task goes into week 0; a further one into the week of the task
    before it if that stays within ``weekly_minutes``, else into the next.
    """
    spark = tasks.sparkSession
    order = ["operator_id", "next_due_at", "task_id"]
    # The checkpoint fixes which tasks a part holds.
    dealt = (tasks.repartitionByRange(parts or spark.sparkContext.defaultParallelism, *order).sortWithinPartitions(*order)
             .withColumn("part", F.spark_partition_id()).checkpoint())
    starts = np.arange(-1, weekly_minutes + 2)

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What the first and the last operator of a part lead to from each start."""
        from_all = starts, np.zeros(len(starts), np.int64)
        first = last = None
        held: list[int] = []
        part = 0
        for batch in batches:
            for operator, a, b in _operators(batch):
                if operator != last:
                    if last is not None and first is None:
                        first = last, *follow(held, *from_all, weekly_minutes)
                    last, held = operator, []
                held += batch["minutes"].slice(a, b - a).to_pylist()
                part = batch["part"][0].as_py()
        found = [first] if first else []
        if last is not None:
            found.append((last, *follow(held, *from_all, weekly_minutes)))
        for operator, used, weeks in found:
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([operator], pa.int64()), pa.array([used.tolist()]), pa.array([weeks.tolist()])],
                                  names=["part", "operator_id", "used", "weeks"])

    # Two rows for each part at most.
    known: dict[tuple[int, int], tuple[int, int]] = {}
    now: dict[int, tuple[int, int]] = {}
    for r in sorted(dealt.mapInArrow(ends, "part int, operator_id bigint, used array<bigint>, weeks array<bigint>").collect()):
        used, week = now.get(r.operator_id, (-1, 0))
        known[r.part, r.operator_id] = used, week
        now[r.operator_id] = r.used[used + 1], week + r.weeks[used + 1]

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, used, week = None, -1, 0
        for batch in batches:
            weeks = []
            for operator, a, b in _operators(batch):
                if operator != last:
                    last = operator
                    used, week = known.get((batch["part"][0].as_py(), operator), (-1, 0))
                for m in batch["minutes"].slice(a, b - a).to_pylist():
                    if used >= 0 and used + m > weekly_minutes:
                        week, used = week + 1, m
                    else:
                        used = max(used, 0) + m
                    weeks.append(week)
            yield pa.record_batch([*batch.columns[:-1], pa.array(weeks, pa.int32())], names=[*batch.schema.names[:-1], "week"])

    return dealt.select("task_id", "operator_id", "next_due_at", "minutes", "part").mapInArrow(plan, PLANNED)


def maintenance_plan_within_capacity(due: DataFrame, tasks: DataFrame, as_of=DEFAULT_AS_OF, weekly_minutes: int = 240,
                                     parts: int | None = None) -> DataFrame:
    """The week in which each due task is done, earliest due first.

    ``due`` has ``task_id`` and ``next_due_at``.  Tasks without a responsible
    operator are returned without a week.
    """
    details = tasks.select(F.col("id").alias("task_id"), F.col("responsible_operator_id").alias("operator_id"),
                           F.greatest(F.coalesce("estimated_minutes", F.lit(0)), F.lit(0)).cast("int").alias("minutes"))
    work = due.select("task_id", "next_due_at").join(details, "task_id").select("task_id", "operator_id", "next_due_at", "minutes")
    day = as_datetime(as_of).date()
    monday = day - dt.timedelta(days=day.weekday())
    start = F.date_add(F.lit(monday), F.col("week") * 7)
    planned = plan_weeks(work.where("operator_id is not null"), weekly_minutes, parts)
    return (planned.withColumn("week_start", start).withColumn("late", F.col("week_start") > F.to_date("next_due_at")).drop("week")
            .union(work.where("operator_id is null").select("*", F.lit(None).cast("date"), F.lit(None).cast("boolean"))))
