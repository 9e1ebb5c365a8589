"""Streaming jobs over a folder of tables.

Each job streams its growing table to the end of what is available,
keeping progress, state and output below ``work_dir`` (by default a fresh
folder below the session's checkpoint folder), and returns the current
result.  Calling a job again with the same ``work_dir`` resumes from the
checkpoint: rows already counted are not counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erpstar.plans import warehouse as WH
from erpstar.operators import schedule as S
from erpstar.session import new_work_dir
from erpstar.sources.tables import scan_table
from erpstar.streaming import incremental as I


def _dirs(spark: SparkSession, work_dir: str | None, name: str) -> tuple[str, str]:
    base = work_dir or new_work_dir(spark, f"stream-{name}")
    return f"{base}/output", f"{base}/checkpoint"


def last_done_stream(spark: SparkSession, root: str, work_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest completion per task, kept current as completions arrive."""
    out, ck = _dirs(spark, work_dir, "last-done")
    events = I.read_stream(spark, root, "maintenance_events", max_files_per_trigger)
    I.run_to_end(I.last_done_updates(events), out, ck)
    return I.current(spark, out, ["task_id"], I.LAST_DONE_SCHEMA)


def next_due_stream(spark: SparkSession, root: str, work_dir: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Next due time per active task from streamed completions and the
    current task and rule tables."""
    out, ck = _dirs(spark, work_dir, "next-due")
    events = I.read_stream(spark, root, "maintenance_events", max_files_per_trigger)
    I.run_to_end(I.last_done_updates(events), out, ck)
    done = I.current(spark, out, ["task_id"], I.LAST_DONE_SCHEMA)
    return S.next_due(scan_table(spark, root, "maintenance_tasks"),
                      scan_table(spark, root, "maintenance_rules"), last_done_df=done)


def completions_per_day_stream(spark: SparkSession, root: str, work_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Completions and distinct tasks per calendar day of completion."""
    out, ck = _dirs(spark, work_dir, "per-day")
    events = I.read_stream(spark, root, "maintenance_events", max_files_per_trigger)
    I.run_to_end(I.completions_per_day_updates(events), out, ck)
    per_task = I.current(spark, out, ["day", "task_id"],
                         "day date, task_id bigint, completions bigint")
    return I.completions_per_day(per_task)


def throttle_state_stream(spark: SparkSession, root: str, work_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest notice per (task, normalised address) from the streamed log."""
    out, ck = _dirs(spark, work_dir, "throttle-state")
    log = I.read_stream(spark, root, "maintenance_notification_log", max_files_per_trigger)
    I.run_to_end(I.throttle_state_updates(log), out, ck)
    return I.current(spark, out, ["task_id", "recipient"],
                     "task_id bigint, recipient string, last_sent_at timestamp_ntz, "
                     "notices bigint")


ROUND_SCHEMA = ("operator_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, completions bigint, "
                "tasks bigint")


def maintenance_rounds_stream(spark: SparkSession, root: str, work_dir: str | None = None,
                              max_files_per_trigger: int | None = None, gap_minutes: int = 720) -> DataFrame:
    """Rounds of work, kept current as completions arrive.

    A late completion may join two rounds into one, so every micro-batch writes
    all rounds anew.
    """
    out, ck = _dirs(spark, work_dir, "rounds")
    events = I.read_stream(spark, root, "maintenance_events", max_files_per_trigger)
    I.run_to_end(S.maintenance_rounds(events, gap_minutes), out, ck, mode="complete")
    return I.newest(spark, out, ROUND_SCHEMA)


def _materialised_dims(spark: SparkSession, root: str, names: list[str],
                       base: str) -> tuple[WH.Warehouse, dict[str, DataFrame]]:
    """Dimensions written once, so every micro-batch joins files rather
    than recomputing them."""
    w = WH.Warehouse.from_source(spark, root)
    w.prepare(names)
    dims = {}
    for n in names:
        path = f"{base}/dims/{n}"
        w[n].write.mode("overwrite").parquet(path)
        dims[n] = spark.read.parquet(path)
    return w, dims


def sales_by_month_customer_stream(spark: SparkSession, root: str, work_dir: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly sales per customer, kept current as document lines arrive."""
    out, ck = _dirs(spark, work_dir, "sales-customer")
    w, dims = _materialised_dims(spark, root, ["dim_customer"], out.rsplit("/", 1)[0])
    lines = I.read_stream(spark, root, "docrig", max_files_per_trigger)
    I.run_to_end(I.line_partials(lines, w.staging["doctes"], "_h_codicecf"), out, ck)
    partials = I.keyed_partials(I.current(spark, out, ["_month_key", "code"], I.PARTIAL_SCHEMA),
                                dims["dim_customer"], "codice", "customer_key", w.rows.get("dim_customer"))
    return I.customer_report(partials, dims["dim_customer"])


def sales_by_month_group_class_stream(spark: SparkSession, root: str,
                                      work_dir: str | None = None,
                                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly sales per article group and class, kept current as
    document lines arrive."""
    out, ck = _dirs(spark, work_dir, "sales-group-class")
    names = ["dim_article", "dim_art_group", "dim_art_class"]
    w, dims = _materialised_dims(spark, root, names, out.rsplit("/", 1)[0])
    lines = I.read_stream(spark, root, "docrig", max_files_per_trigger)
    I.run_to_end(I.line_partials(lines, w.staging["doctes"], "codicearti"), out, ck)
    partials = I.keyed_partials(I.current(spark, out, ["_month_key", "code"], I.PARTIAL_SCHEMA),
                                dims["dim_article"], "codicearti", "article_key", w.rows.get("dim_article"))
    return I.group_class_report(partials, dims["dim_article"], dims["dim_art_group"],
                                dims["dim_art_class"])
