"""Reminder digests and the notification log.

Due tasks are matched to their responsible operator's address, pairs
(task, address) notified recently are held back by the throttle, and the
rest are grouped into one digest per exact address.  The throttle compares
addresses ignoring case, accents and trailing spaces; digests keep the
exact spelling.  Everything is a join or an aggregate over all pairs at
once; there is no per-task or per-pair lookup.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erpstar.functions import code_key, html_escape, normalize_address_list, strip_ws
from erpstar.functions.clock import DEFAULT_AS_OF, as_datetime, ts_lit
from erpstar.functions.text import area_of
from erpstar.operators.facts import maybe_broadcast
from erpstar.operators.schedule import DUE_COLUMNS, SMALL_TABLE_ROWS, TITLE_ORDER_COLLATION

DIGEST_TASK_TYPE = ("array<struct<task_id:bigint,title:string,next_due_at:timestamp_ntz,"
                    "department_name:string,area_label:string>>")
REASON_DUE = "due_time"


def task_recipients(tasks: DataFrame, operators: DataFrame) -> DataFrame:
    """The responsible operator's address per task, trimmed of white
    space; tasks without one are dropped.  The address is not split."""
    ops = operators.select(F.col("id").alias("_op"), strip_ws("email").alias("email"))
    ops = ops.filter(F.col("email").isNotNull() & (F.col("email") != ""))
    t = tasks.select(F.col("id").alias("task_id"), F.col("responsible_operator_id").alias("_op"))
    return t.join(maybe_broadcast(ops, SMALL_TABLE_ROWS), "_op").select("task_id", "email")


def normalize_recipients(operators: DataFrame) -> DataFrame:
    """Each operator's address cell read as an address list."""
    return operators.select("id", normalize_address_list("email").alias("addresses"))


def due_pairs(due: DataFrame, recipients: DataFrame) -> DataFrame:
    """(task, address) pairs of due tasks, with the due row's columns."""
    return due.join(recipients.withColumnRenamed("email", "recipient"), "task_id")


def recent_log(log: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Log rows sent at or after as_of - days (no upper bound)."""
    since = ts_lit(as_datetime(as_of) - dt.timedelta(days=days))
    return log.filter(F.col("sent_at") >= since)


def _log_keys(log: DataFrame) -> DataFrame:
    return log.select("task_id", code_key("recipient_email").alias("_rk"), "sent_at")


def throttle(pairs: DataFrame, log: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Pairs not notified within the last ``days`` days: a log row for the
    same task and the address (ignoring case, accents, trailing spaces)
    sent at or after as_of - days holds a pair back.  reason is ignored."""
    recent = _log_keys(recent_log(log, as_of, days)).select("task_id", "_rk").distinct()
    keyed = pairs.withColumn("_rk", code_key("recipient"))
    return keyed.join(recent, ["task_id", "_rk"], "left_anti").drop("_rk")


def throttled_pairs(pairs: DataFrame, log: DataFrame, as_of=DEFAULT_AS_OF,
                    days: int = 7) -> DataFrame:
    """The pairs the throttle holds back, with the latest matching send."""
    recent = (_log_keys(recent_log(log, as_of, days))
              .groupBy("task_id", "_rk").agg(F.max("sent_at").alias("last_sent_at")))
    keyed = pairs.select("task_id", "recipient", code_key("recipient").alias("_rk"))
    return keyed.join(recent, ["task_id", "_rk"]).select("task_id", "recipient", "last_sent_at")


def sorted_tasks(rows: Column) -> Column:
    """Collected due rows sorted in due order, as the digest's task array."""
    return F.transform(F.array_sort(rows), lambda x: F.struct(
        x["task_id"].alias("task_id"), x["title"].alias("title"),
        x["next_due_at"].alias("next_due_at"), x["department_name"].alias("department_name"),
        x["area_label"].alias("area_label")))


def _task_struct() -> Column:
    # leading fields give the sort order: due time, title ignoring case and
    # accents, task id
    return F.struct(F.col("next_due_at").alias("_o1"),
                    F.collate(F.col("title"), TITLE_ORDER_COLLATION).alias("_o2"),
                    F.col("task_id").alias("_o3"),
                    *[F.col(c) for c in DUE_COLUMNS])


def owner_digests(kept_pairs: DataFrame) -> DataFrame:
    """One digest per exact recipient address holding its kept due tasks
    in due order."""
    return (kept_pairs.groupBy("recipient")
            .agg(sorted_tasks(F.collect_list(_task_struct())).alias("tasks")))


def address_list(setting: str | None) -> Column:
    """A comma-separated address setting as a normalised array column."""
    return normalize_address_list(F.lit(setting).cast("string"))


def static_digest(due: DataFrame, to: str | None, cc: str | None, bcc: str | None) -> DataFrame:
    """One digest of every due task for fixed To, Cc and Bcc lists; no row
    when nothing is due or all lists are empty."""
    out = due.agg(F.count(F.lit(1)).alias("_n"),
                  sorted_tasks(F.collect_list(_task_struct())).alias("tasks"))
    out = out.select("_n", address_list(to).alias("to"), address_list(cc).alias("cc"),
                     address_list(bcc).alias("bcc"), "tasks")
    any_address = (F.size("to") + F.size("cc") + F.size("bcc")) > 0
    return out.filter((F.col("_n") > 0) & any_address).select("to", "cc", "bcc", "tasks")


def digest_subject(within_days: int, as_of=DEFAULT_AS_OF) -> str:
    """Subject line: horizon and run date."""
    return (f"[Manutenzioni] Scadenze entro {within_days} giorni "
            f"({as_datetime(as_of):%Y-%m-%d})")


def _cell(c: Column) -> Column:
    return F.concat(F.lit("<td>"), html_escape(c), F.lit("</td>"))


def digest_body(tasks: Column, within_days: int, as_of=DEFAULT_AS_OF) -> Column:
    """HTML body: the horizon, the generation minute and one escaped table
    row per task (id, title, due time, area); a placeholder row when the
    digest is empty."""
    generated = f"{as_datetime(as_of):%Y-%m-%d %H:%M}"
    row = lambda t: F.concat(
        F.lit("<tr>"), _cell(t["task_id"]), _cell(t["title"]),
        _cell(F.date_format(t["next_due_at"], "yyyy-MM-dd HH:mm:ss")),
        _cell(area_of(t["department_name"], t["area_label"])), F.lit("</tr>"))
    rows = F.array_join(F.transform(tasks, row), "")
    empty = F.lit('<tr><td colspan="4">Nessuna attività in scadenza</td></tr>')
    head = (f"<html><body><p>Attività di manutenzione in scadenza entro {within_days} "
            f"giorni.</p><p>Generato il {generated}</p>"
            "<table border=\"1\" cellpadding=\"4\"><tr><th>ID</th><th>Titolo</th>"
            "<th>Scadenza</th><th>Area</th></tr>")
    return F.concat(F.lit(head), F.when(F.size(tasks) > 0, rows).otherwise(empty),
                    F.lit("</table></body></html>"))


def render_digests(digests: DataFrame, within_days: int = 7, as_of=DEFAULT_AS_OF,
                   keep_tasks: bool = False) -> DataFrame:
    """Outbox rows: subject, HTML body and task count per digest.  Other
    columns of ``digests`` (recipient, address lists) are kept in front;
    with ``keep_tasks`` the task array is kept last."""
    keep = [c for c in digests.columns if c != "tasks"]
    return digests.select(
        *keep, F.lit(digest_subject(within_days, as_of)).alias("subject"),
        digest_body(F.col("tasks"), within_days, as_of).alias("body"),
        F.size("tasks").cast("int").alias("task_count"),
        *(["tasks"] if keep_tasks else []))


def notification_rows(delivered: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One log row (without id) per (task, recipient) of each delivered
    digest: recipient, subject and tasks columns are read."""
    return (delivered.select("recipient", "subject", F.explode("tasks").alias("_t"))
            .select(F.col("_t.task_id").alias("task_id"),
                    F.col("recipient").alias("recipient_email"),
                    ts_lit(as_of).alias("sent_at"), "subject",
                    F.lit(REASON_DUE).alias("reason")))


def notifications_by_recipient_day(log: DataFrame) -> DataFrame:
    """Notices per normalised recipient and send day."""
    per_task = (log.groupBy(F.lower(strip_ws("recipient_email")).alias("recipient"),
                            F.to_date("sent_at").alias("sent_date"), "task_id")
                .agg(F.count(F.lit(1)).alias("_n"), F.min("sent_at").alias("_first"),
                     F.max("sent_at").alias("_last")))
    return (per_task.groupBy("recipient", "sent_date")
            .agg(F.sum("_n").cast("bigint").alias("notices"), F.count(F.lit(1)).alias("tasks"),
                 F.min("_first").alias("first_sent_at"), F.max("_last").alias("last_sent_at")))


def approx_distinct_recipients_by_month(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per send month: exact notice count and an estimate of distinct
    normalised recipients."""
    return (log.groupBy(F.date_format("sent_at", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("notices"),
                 F.approx_count_distinct(F.lower(strip_ws("recipient_email")), rsd)
                 .cast("double").alias("recipients")))


def reminder_response_by_month(log: DataFrame, events: DataFrame, tasks: DataFrame, days: int = 30) -> DataFrame:
    """Notices per month and department, how many a completion followed within
    ``days`` days, and the median time to it in days.

    Time is cut into stretches of ``days`` days: an answer in time lies in the
    notice's own stretch or is the first completion of the next one.  A task with
    very many notices is thus worked on in pieces.
    """
    seconds = lambda c: F.unix_micros(F.col(c).cast("timestamp_ltz"))
    length = days * 86_400_000_000
    done = events.select("task_id", seconds("done_at").alias("_done")).distinct().withColumn("_stretch", F.floor(F.col("_done") / length))
    notices = log.select("task_id", F.date_format("sent_at", "yyyy-MM").alias("month"), seconds("sent_at").alias("_at"))
    notices = notices.withColumn("_stretch", F.floor(F.col("_at") / length))
    both = notices.withColumn("_done", F.lit(None).cast("long")).unionByName(
        done.select("task_id", "_stretch", "_done", F.col("_done").alias("_at"), F.lit(None).cast("string").alias("month")))
    later = Window.partitionBy("task_id", "_stretch").orderBy("_at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    following = done.groupBy("task_id", (F.col("_stretch") - 1).alias("_stretch")).agg(F.min("_done").alias("_next"))
    answer = F.coalesce("_own", "_next") - F.col("_at")
    answered = (both.withColumn("_own", F.min("_done").over(later)).where("month is not null")
                .join(following, ["task_id", "_stretch"], "left")
                .withColumn("_days", F.when(answer <= length, answer / 86_400_000_000))
                .join(tasks.select(F.col("id").alias("task_id"), "department_id"), "task_id", "left"))
    return answered.groupBy("month", "department_id").agg(
        F.count(F.lit(1)).alias("notices"), F.count("_days").alias("answered"), F.median("_days").alias("median_days"))
