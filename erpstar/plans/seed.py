"""Seeding a site's maintenance plan.

A site brings its starting tasks (by title), their schedule rules and the
first completion anchors.  Every step is idempotent: tasks are matched by
title and rules by (task, kind, interval) ignoring what already exists,
and an anchor is skipped when the task already has a completion that day.
Running the seed again with the same run time inserts nothing; in a later
year it adds that year's anchors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpstar.functions import code_key
from erpstar.functions.clock import DEFAULT_AS_OF, as_datetime, ts_lit
from erpstar.operators import upkeep as U
from erpstar.sources.store import TableStore

ANCHOR_HOUR = dt.time(8, 0)
# Notes written on seeded anchors; {d} is the anchor date (YYYY-MM-DD).
BASELINE_NOTE = "AUTO_SEED baseline {d}"
JUNE_NOTE = "AUTO_SEED baseline giugno {d}"


def _anchor(d: dt.date):
    return ts_lit(dt.datetime.combine(d, ANCHOR_HOUR))


def baseline_events(events: DataFrame, chosen: DataFrame, as_of=DEFAULT_AS_OF,
                    june: DataFrame | None = None,
                    fixed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Schedule anchors for next year.

    ``chosen`` (task_id) get a completion on 1 January of year(as_of) + 1
    at 08:00; ``june`` tasks (task_id) instead lose their January events
    of that year and get 1 June; ``fixed`` (task_id, day, notes) get that
    day at 08:00.  An anchor is skipped when the task already has an event
    on that day.  Returns (events after the June deletions, inserted rows
    with new ids).
    """
    spark = events.sparkSession
    year = as_datetime(as_of).year + 1
    jan1, jun1 = dt.date(year, 1, 1), dt.date(year, 6, 1)
    empty_ids = spark.createDataFrame([], "task_id bigint")
    june_ids = (june if june is not None else empty_ids).select("task_id").distinct()
    fixed = fixed if fixed is not None else spark.createDataFrame(
        [], "task_id bigint, day date, notes string")
    overridden = june_ids.unionByName(fixed.select("task_id")).distinct()
    plain = chosen.select("task_id").distinct().join(overridden, "task_id", "left_anti")

    marked = events.join(june_ids.withColumn("_june", F.lit(True)), "task_id", "left")
    in_january = (F.year("done_at") == year) & (F.month("done_at") == 1)
    remaining = U.delete_where(marked, F.col("_june") & in_january).drop("_june")

    candidates = (
        plain.select("task_id", _anchor(jan1).alias("done_at"),
                     F.lit(BASELINE_NOTE.format(d=jan1.isoformat())).alias("notes"))
        .unionByName(june_ids.select("task_id", _anchor(jun1).alias("done_at"),
                                     F.lit(JUNE_NOTE.format(d=jun1.isoformat())).alias("notes")))
        .unionByName(fixed.select("task_id",
                                  (F.col("day").cast("timestamp_ntz")
                                   + F.make_dt_interval(F.lit(0), F.lit(ANCHOR_HOUR.hour)))
                                  .alias("done_at"), "notes")))
    days = remaining.select("task_id", F.to_date("done_at").alias("_day")).distinct()
    fresh = (U.least_per_key(candidates.withColumn("_day", F.to_date("done_at")), ["task_id", "_day"])
             .join(days, ["task_id", "_day"], "left_anti").drop("_day")
             .withColumn("done_by_operator_id", F.lit(None).cast("bigint")))
    inserted = U.append_rows(remaining, fresh, "maintenance_events", as_of)
    return remaining, inserted


def department_ids(departments: DataFrame) -> DataFrame:
    """Department name (ignoring case, accents, trailing spaces) -> the
    smallest id with that name."""
    return (departments.groupBy(code_key("name").alias("_dk"))
            .agg(F.min("id").alias("department_id")))


def task_ids_by_title(tasks: DataFrame) -> DataFrame:
    return tasks.groupBy(code_key("title").alias("_tk")).agg(F.min("id").alias("task_id"))


def seed_maintenance(spark: SparkSession, store: TableStore, site_tasks: DataFrame,
                     site_rules: DataFrame, departments: DataFrame, as_of=DEFAULT_AS_OF,
                     june_titles: DataFrame | None = None,
                     fixed_titles: DataFrame | None = None) -> DataFrame:
    """Seed tasks, rules and anchors into the store's tables.

    ``site_tasks``: title, notes_oper, estimated_minutes, department_name,
    area_label.  ``site_rules``: title, kind and the interval columns.
    ``june_titles``: titles anchored in June.  ``fixed_titles``: title, day
    and notes of anchors on a date of their own.  Tasks whose title exists
    (ignoring case, accents and trailing spaces) are skipped; unknown
    department names give a null department.  Returns (table_name,
    inserted) per table.
    """
    tasks = store.read("maintenance_tasks")
    deps = department_ids(departments)
    cand = (site_tasks.join(deps, code_key("department_name") == deps["_dk"], "left")
            .drop("_dk", "department_name"))
    fresh_tasks = U.insert_if_absent(tasks, cand, ["title"], collated=("title",))
    new_tasks = store.append("maintenance_tasks",
                             U.append_rows(tasks, fresh_tasks, "maintenance_tasks", as_of))
    tasks = store.read("maintenance_tasks")

    ids = task_ids_by_title(tasks)
    rule_cand = (site_rules.join(ids, code_key("title") == ids["_tk"]).drop("_tk", "title"))
    rules = store.read("maintenance_rules")
    new_rules = store.append("maintenance_rules", U.new_rules(rules, rule_cand, as_of))

    seeded = (site_tasks.select(code_key("title").alias("_tk")).distinct()
              .join(ids, "_tk").select("task_id"))
    june = None
    if june_titles is not None:
        june = june_titles.select(code_key("title").alias("_tk")).join(ids, "_tk") \
            .select("task_id")
    events = store.read("maintenance_events")
    fixed = None
    if fixed_titles is not None:
        fixed = (fixed_titles.withColumn("_tk", code_key("title")).join(ids, "_tk")
                 .select("task_id", "day", "notes"))
    remaining, inserted = baseline_events(events, seeded, as_of, june, fixed)
    if june is not None:
        store.replace("maintenance_events", remaining)
    new_events = store.append("maintenance_events", inserted)
    counts = [("maintenance_tasks", new_tasks.count()), ("maintenance_rules", new_rules.count()),
              ("maintenance_events", new_events.count())]
    return spark.createDataFrame(counts, "table_name string, inserted bigint")
