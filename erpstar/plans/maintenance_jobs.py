"""Maintenance jobs over a folder of operational tables.

Each function takes a session and the folder holding the maintenance
Parquet tables and returns its result as a DataFrame.  The run time
defaults to :data:`erpstar.functions.clock.DEFAULT_AS_OF`; horizons and
throttle windows default to seven days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erpstar.functions.clock import DEFAULT_AS_OF
from erpstar.operators import capacity as CP
from erpstar.operators import notify as N
from erpstar.operators import schedule as S
from erpstar.plans import reminders as RM
from erpstar.sources.tables import scan_table


def _t(spark: SparkSession, root: str) -> RM.MaintenanceTables:
    return RM.MaintenanceTables.from_source(spark, root)


def last_done(spark: SparkSession, root: str) -> DataFrame:
    return S.last_done(scan_table(spark, root, "maintenance_events"))


def next_due(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return S.next_due(t.tasks, t.rules, t.events)


def due_within(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    t = _t(spark, root)
    return S.due_within(t.tasks, t.rules, t.events, t.departments, as_of, days)


def event_history(spark: SparkSession, root: str, task_id: int | None = None) -> DataFrame:
    t = _t(spark, root)
    return S.event_history(t.events, t.operators, task_id)


def task_recipients(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return N.task_recipients(t.tasks, t.operators)


def normalize_recipients(spark: SparkSession, root: str) -> DataFrame:
    return N.normalize_recipients(scan_table(spark, root, "operators"))


def throttle(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    t = _t(spark, root)
    kept = N.throttle(RM.due_pairs(t, as_of, 7), t.log, as_of, days)
    return kept.select("task_id", "recipient")


def throttled_pairs(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                    days: int = 7) -> DataFrame:
    t = _t(spark, root)
    return N.throttled_pairs(RM.due_pairs(t, as_of, 7), t.log, as_of, days)


def owner_digests(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return RM.owner_digests(_t(spark, root), as_of)


def render_digests(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                   within_days: int = 7) -> DataFrame:
    digests = RM.owner_digests(_t(spark, root), as_of, within_days)
    return N.render_digests(digests, within_days, as_of)


def notifications_by_recipient_day(spark: SparkSession, root: str) -> DataFrame:
    return N.notifications_by_recipient_day(scan_table(spark, root, "maintenance_notification_log"))


def approx_distinct_recipients_by_month(spark: SparkSession, root: str) -> DataFrame:
    return N.approx_distinct_recipients_by_month(
        scan_table(spark, root, "maintenance_notification_log"))


def overdue_by_area(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, root)
    return S.overdue_by_area(t.tasks, t.rules, t.events, t.departments, as_of)


def completions_by_operator_month(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return S.completions_by_operator_month(t.events, t.operators)


def completion_punctuality(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return S.completion_punctuality(t.tasks, t.rules, t.events)


def schedule_forecast(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                      horizon_days: int = 90) -> DataFrame:
    t = _t(spark, root)
    return S.schedule_forecast(t.tasks, t.rules, t.events, as_of, horizon_days)


def tasks_without_schedule(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return S.tasks_without_schedule(t.tasks, t.rules)


def maintenance_workload_by_week(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                                 horizon_days: int = 90) -> DataFrame:
    t = _t(spark, root)
    return S.maintenance_workload_by_week(t.tasks, t.rules, t.events, t.operators, as_of, horizon_days)


def reminder_response_by_month(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    t = _t(spark, root)
    return N.reminder_response_by_month(t.log, t.events, t.tasks, days)


def maintenance_rounds(spark: SparkSession, root: str, gap_minutes: int = 720) -> DataFrame:
    return S.maintenance_rounds(scan_table(spark, root, "maintenance_events"), gap_minutes)


def maintenance_plan_within_capacity(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 90,
                                     weekly_minutes: int = 240) -> DataFrame:
    return CP.maintenance_plan_within_capacity(due_within(spark, root, as_of, days), scan_table(spark, root, "maintenance_tasks"),
                                               as_of, weekly_minutes)
