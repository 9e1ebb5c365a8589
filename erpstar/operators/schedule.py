"""Recurring-maintenance schedules.

A task is due at the earliest of *anchor + interval* over its active
rules, where the anchor is the task's latest completion (future-dated
ones included) or, without completions, its creation time.  Only tasks
and rules with ``active = 1`` count.

Rules are folded into one small array per task (``rule_steps``) so the
earliest step is an ``array_min`` over that array, with no aggregation
after the join.  Completions are reduced per task with a map-side partial
aggregate, so tasks that hold a large share of the history cost no more
than others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erpstar.functions import add_rule_interval, area_of, rule_interval
from erpstar.functions.clock import DEFAULT_AS_OF, as_datetime, day_bound, ts_lit
from erpstar.operators.facts import maybe_broadcast

TITLE_ORDER_COLLATION = "UNICODE_CI_AI"
SMALL_TABLE_ROWS = 1_000_000


def active(df: DataFrame) -> DataFrame:
    return df.filter(F.col("active") == 1)


def last_done(events: DataFrame) -> DataFrame:
    """Latest completion time per task present in the history."""
    return events.groupBy("task_id").agg(F.max("done_at").alias("last_done_at"))


def rule_steps(rules: DataFrame) -> DataFrame:
    """Per task with an active rule: ``steps``, an array of
    (n_days, n_months) structs, null fields for a rule without interval."""
    n_days, n_months = rule_interval()
    return (active(rules)
            .groupBy("task_id")
            .agg(F.collect_list(F.struct(n_days.alias("n_days"), n_months.alias("n_months")))
                 .alias("steps")))


def earliest_step(anchor: Column, steps: Column) -> Column:
    """Earliest anchor + interval over the steps; null when all are null."""
    return F.array_min(F.transform(steps, lambda r: add_rule_interval(anchor, r["n_days"],
                                                                      r["n_months"])))


def next_due_detail(tasks: DataFrame, rules: DataFrame, events: DataFrame | None = None,
                    last_done_df: DataFrame | None = None) -> DataFrame:
    """next_due plus the task columns the reports need: department_id,
    area_label, estimated_minutes, responsible_operator_id."""
    done = last_done_df if last_done_df is not None else last_done(events)
    t = active(tasks).select(
        F.col("id").alias("task_id"), "title", "created_at", "department_id", "area_label",
        "estimated_minutes", "responsible_operator_id")
    j = (t.join(rule_steps(rules), "task_id")
         .join(done, "task_id", "left"))
    anchor = F.coalesce(F.col("last_done_at"), F.col("created_at"))
    return j.select("task_id", "title", earliest_step(anchor, F.col("steps")).alias("next_due_at"),
                    "department_id", "area_label", "estimated_minutes",
                    "responsible_operator_id")


def next_due(tasks: DataFrame, rules: DataFrame, events: DataFrame | None = None,
             last_done_df: DataFrame | None = None) -> DataFrame:
    """Per active task with an active rule, its next due time (null when
    no active rule has an interval)."""
    return next_due_detail(tasks, rules, events, last_done_df).select(
        "task_id", "title", "next_due_at")


def with_department(df: DataFrame, departments: DataFrame) -> DataFrame:
    dep = departments.select(F.col("id").alias("department_id"),
                             F.col("name").alias("department_name"))
    return df.join(maybe_broadcast(dep, SMALL_TABLE_ROWS), "department_id", "left")


def due_order(prefix: str = "") -> list[Column]:
    """Due order: due time, then title ignoring case and accents, then id."""
    return [F.col(prefix + "next_due_at"),
            F.collate(F.col(prefix + "title"), TITLE_ORDER_COLLATION),
            F.col(prefix + "task_id")]


def due_within_detail(detail: DataFrame, departments: DataFrame, as_of=DEFAULT_AS_OF,
                      days: int = 7) -> DataFrame:
    """Due rows (overdue included) up to midnight starting day
    date(as_of) + days, with department_name and the task columns."""
    bound = ts_lit(day_bound(as_of, days))
    due = detail.filter(F.col("next_due_at").isNotNull() & (F.col("next_due_at") <= bound))
    return with_department(due, departments)


DUE_COLUMNS = ["task_id", "title", "next_due_at", "department_name", "area_label"]


def due_within(tasks: DataFrame, rules: DataFrame, events: DataFrame, departments: DataFrame,
               as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Active tasks due before midnight starting day date(as_of) + days,
    overdue included, in due order."""
    detail = next_due_detail(tasks, rules, events)
    return (due_within_detail(detail, departments, as_of, days)
            .select(DUE_COLUMNS).orderBy(*due_order()))


def event_history(events: DataFrame, operators: DataFrame, task_id: int | None = None) -> DataFrame:
    """Completions (of one task, or all) with the operator's names, newest
    first."""
    ev = events if task_id is None else events.filter(F.col("task_id") == F.lit(task_id))
    ops = operators.select(F.col("id").alias("done_by_operator_id"), "first_name", "last_name")
    return (ev.join(maybe_broadcast(ops, SMALL_TABLE_ROWS), "done_by_operator_id", "left")
            .select("id", "task_id", "done_at", "done_by_operator_id", "first_name",
                    "last_name", "notes")
            .orderBy(F.col("done_at").desc(), F.col("id").desc()))


def overdue_by_area(tasks: DataFrame, rules: DataFrame, events: DataFrame,
                    departments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Overdue active tasks per area: count, oldest due time and planned
    minutes.  Area is the department name, else the area label, else ''."""
    detail = with_department(next_due_detail(tasks, rules, events), departments)
    over = detail.filter(F.col("next_due_at") < ts_lit(as_of))
    return (over.groupBy(area_of().alias("area"))
            .agg(F.count(F.lit(1)).alias("overdue_tasks"),
                 F.min("next_due_at").alias("oldest_due_at"),
                 F.sum(F.col("estimated_minutes").cast("bigint")).alias("planned_minutes")))


def completions_by_operator_month(events: DataFrame, operators: DataFrame) -> DataFrame:
    """Completions and distinct tasks per operator and month of completion."""
    month = F.date_format("done_at", "yyyy-MM")
    per_task = (events.groupBy("done_by_operator_id", month.alias("month"), "task_id")
                .agg(F.count(F.lit(1)).alias("_n")))
    per_month = (per_task.groupBy("done_by_operator_id", "month")
                 .agg(F.sum("_n").cast("bigint").alias("completions"),
                      F.count(F.lit(1)).alias("tasks")))
    ops = operators.select(F.col("id").alias("done_by_operator_id"), "first_name", "last_name")
    return (per_month.join(maybe_broadcast(ops, SMALL_TABLE_ROWS), "done_by_operator_id", "left")
            .select("done_by_operator_id", "month", "first_name", "last_name",
                    "completions", "tasks"))


def previous_completion(events: DataFrame) -> DataFrame:
    """Each completion with the time of the task's previous completion
    (order: done_at, then id), null for the first.

    A window over all of a task's history would put a busy task in one
    task slot, so the window runs per (task, day) and the first completion
    of each day takes the last one of the task's previous active day from
    a per-day summary; that summary has at most one row per task and day.
    """
    ev = events.select(F.col("id").alias("event_id"), "task_id", "done_at",
                       F.to_date("done_at").alias("_day"))
    w = Window.partitionBy("task_id", "_day").orderBy("done_at", "event_id")
    within = ev.withColumn("_prev", F.lag("done_at").over(w))
    days = (ev.groupBy("task_id", "_day")
            .agg(F.max(F.struct("done_at", "event_id"))["done_at"].alias("_day_last")))
    days = days.withColumn("_carry", F.lag("_day_last").over(
        Window.partitionBy("task_id").orderBy("_day")))
    return (within.join(days.select("task_id", "_day", "_carry"), ["task_id", "_day"], "left")
            .select("event_id", "task_id", "done_at",
                    F.coalesce("_prev", "_carry").alias("previous_done_at")))


def completion_punctuality(tasks: DataFrame, rules: DataFrame, events: DataFrame) -> DataFrame:
    """For each completion of an active task with an active rule: the due
    time implied by the previous completion (or the creation time) and
    today's active rules, and how many seconds late it was done."""
    t = active(tasks).select(F.col("id").alias("task_id"), "created_at")
    steps = t.join(rule_steps(rules), "task_id")
    ev = previous_completion(events).join(steps, "task_id")
    anchor = F.coalesce(F.col("previous_done_at"), F.col("created_at"))
    due = earliest_step(anchor, F.col("steps"))
    late = F.timestamp_diff("SECOND", F.col("due_at"), F.col("done_at"))
    return (ev.select("event_id", "task_id", "done_at", due.alias("due_at"))
            .withColumn("lateness_seconds", late.cast("bigint")))


def schedule_forecast(tasks: DataFrame, rules: DataFrame, events: DataFrame,
                      as_of=DEFAULT_AS_OF, horizon_days: int = 90) -> DataFrame:
    """Every active task's due times up to as_of + horizon_days, assuming
    each occurrence is completed exactly when due.

    The occurrences of one task are generated inside its row, then exploded.
    Where all its rules count days, they are evenly spaced by the least
    interval.  Where months take part, they are found by folding over a
    per-task number of steps.  The number is exact, not a cap: a step moves
    time forward by at least the task's smallest interval (a month step by at
    least 28 days), so a task starting at ``first`` can have at most
    (end - first) / smallest + 1 occurrences up to ``end``.
    """
    end_dt = as_datetime(as_of) + dt.timedelta(days=horizon_days)
    end = ts_lit(end_dt)
    t = active(tasks).select(F.col("id").alias("task_id"), "created_at")
    base = (t.join(rule_steps(rules), "task_id").join(last_done(events), "task_id", "left"))
    first = earliest_step(F.coalesce("last_done_at", "created_at"), F.col("steps"))
    base = base.select("task_id", "steps", first.alias("_first")).filter(
        F.col("_first").isNotNull())
    smallest = F.array_min(F.transform(
        "steps", lambda r: F.when(r["n_months"] != 0, r["n_months"] * 28).otherwise(r["n_days"])))
    span_days = F.timestamp_diff("SECOND", F.col("_first"), end) / 86400.0
    even = (smallest > 0) & (F.col("_first") <= end) & F.forall(
        "steps", lambda r: F.coalesce(r["n_months"], F.lit(0)) == 0)
    n_steps = (F.when((smallest > 0) & (span_days > 0) & ~even, F.ceil(span_days / smallest) + 1)
               .otherwise(F.lit(1)).cast("int"))

    def step(acc, _i):
        last = F.element_at(acc["dates"], -1)
        nxt = earliest_step(last, F.col("steps"))
        stop = acc["stop"] | nxt.isNull() | (nxt <= last) | (nxt > end)
        return F.struct(F.when(stop, acc["dates"]).otherwise(F.array_append(acc["dates"], nxt))
                        .alias("dates"), stop.alias("stop"))

    init = F.struct(F.array(F.col("_first")).alias("dates"),
                    (F.col("_first") > end).alias("stop"))
    spaced = F.sequence("_first", F.greatest(end, "_first"),
                        F.make_dt_interval(F.greatest(smallest, F.lit(1)).cast("int")))
    dates = F.when(even, spaced).otherwise(F.aggregate(F.sequence(F.lit(1), n_steps), init, step)["dates"])
    return (base.select("task_id", F.posexplode(dates).alias("_pos", "due_at"))
            .filter(F.col("due_at") <= end)
            .select("task_id", (F.col("_pos") + 1).cast("int").alias("occurrence"), "due_at"))


def maintenance_workload_by_week(tasks: DataFrame, rules: DataFrame, events: DataFrame,
                                 operators: DataFrame, as_of=DEFAULT_AS_OF,
                                 horizon_days: int = 90) -> DataFrame:
    """Jobs and planned minutes per responsible operator and week, weeks from
    Monday.  All that a task is behind counts as one job in the current week."""
    now = ts_lit(as_of)
    jobs = (schedule_forecast(tasks, rules, events, as_of, horizon_days)
            .where((F.col("due_at") >= now) | (F.col("occurrence") == 1)))
    week = F.to_date(F.date_trunc("week", F.greatest("due_at", now)))
    detail = tasks.select(F.col("id").alias("task_id"), "estimated_minutes",
                          F.col("responsible_operator_id").alias("operator_id"))
    per_week = (jobs.join(detail, "task_id").groupBy("operator_id", week.alias("week_start"))
                .agg(F.count(F.lit(1)).alias("jobs"),
                     F.sum(F.col("estimated_minutes").cast("bigint")).alias("planned_minutes"),
                     F.count(F.when(F.col("estimated_minutes").isNull(), 1)).alias("unestimated_jobs")))
    names = operators.select(F.col("id").alias("operator_id"), "first_name", "last_name")
    return (per_week.join(maybe_broadcast(names, SMALL_TABLE_ROWS), "operator_id", "left")
            .select("operator_id", "week_start", "first_name", "last_name", "jobs", "planned_minutes",
                    "unestimated_jobs"))


def tasks_without_schedule(tasks: DataFrame, rules: DataFrame) -> DataFrame:
    """Active tasks that can never fall due: no active rule, or active
    rules whose own intervals are all missing."""
    n_days, _ = rule_interval()
    per_task = (active(rules).groupBy("task_id")
                .agg(F.count(F.lit(1)).alias("_rules"),
                     F.count(n_days).alias("_with_interval")))
    t = active(tasks).select(F.col("id").alias("task_id"), "title")
    j = t.join(per_task, "task_id", "left")
    reason = (F.when(F.col("_rules").isNull(), F.lit("no_active_rule"))
              .when(F.col("_with_interval") == 0, F.lit("no_interval")))
    return j.select("task_id", "title", reason.alias("reason")).filter(F.col("reason").isNotNull())


__all__ = ["last_done", "next_due", "next_due_detail", "due_within", "due_within_detail",
           "event_history", "overdue_by_area", "completions_by_operator_month",
           "completion_punctuality", "schedule_forecast", "maintenance_workload_by_week",
           "tasks_without_schedule",
           "rule_steps", "earliest_step", "due_order", "DUE_COLUMNS"]


def maintenance_rounds(events: DataFrame, gap_minutes: int = 720) -> DataFrame:
    """Rounds of work: an operator's completions, each less than
    ``gap_minutes`` after the one before.  ``events`` may be a stream.

    Completions of a round are merged before they leave their task, so an operator
    with very many of them sends on only the rounds.
    """
    # A window also takes what starts exactly at its end.
    gap = f"{gap_minutes * 60_000_000 - 1} microseconds"
    rounds = events.where("done_by_operator_id is not null").groupBy(
        F.col("done_by_operator_id").alias("operator_id"), F.session_window("done_at", gap)).agg(
        F.min("done_at").alias("started_at"), F.max("done_at").alias("ended_at"),
        F.count(F.lit(1)).alias("completions"), F.collect_set("task_id").alias("_tasks"))
    return rounds.select("operator_id", "started_at", "ended_at", "completions", F.size("_tasks").cast("bigint").alias("tasks"))
