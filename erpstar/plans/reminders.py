"""The daily reminder run.

Owner mode: due tasks -> each task's responsible address -> throttle
against the notification log -> one digest per address -> outbox.  Static
mode: one unthrottled digest of all due tasks to fixed To/Cc/Bcc lists.

The outbox is written (and read back) before anything is delivered or
logged, so the log rows appended afterwards cannot change it through lazy
re-evaluation.  Delivery happens outside Spark: the caller's ``deliver``
function receives the written outbox and returns which rows went out
(a task retry must not send a mail twice, so sending is not a Spark task).
Only delivered digests are logged; a failed one is retried next run.
Sending never moves a schedule.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpstar.functions.clock import DEFAULT_AS_OF, ts_lit
from erpstar.operators import notify as N
from erpstar.operators import schedule as S
from erpstar.operators.upkeep import with_new_ids
from erpstar.sources.store import TableStore
from erpstar.sources.tables import scan_table

LOG_TABLE = "maintenance_notification_log"
OUTBOX_TABLES = {"owner": "outbox_owner", "static": "outbox_static"}


@dataclass
class MaintenanceTables:
    tasks: DataFrame
    rules: DataFrame
    events: DataFrame
    log: DataFrame
    operators: DataFrame
    departments: DataFrame

    @classmethod
    def from_source(cls, spark: SparkSession, root: str) -> "MaintenanceTables":
        r = lambda t: scan_table(spark, root, t)
        return cls(r("maintenance_tasks"), r("maintenance_rules"), r("maintenance_events"),
                   r("maintenance_notification_log"), r("operators"), r("departments"))

    @classmethod
    def from_store(cls, store: TableStore) -> "MaintenanceTables":
        """The tables as the last jobs left them in a store."""
        r = store.read
        return cls(r("maintenance_tasks"), r("maintenance_rules"), r("maintenance_events"),
                   r("maintenance_notification_log"), r("operators"), r("departments"))


def due_detail(t: MaintenanceTables, as_of=DEFAULT_AS_OF, within_days: int = 7) -> DataFrame:
    """Due tasks with department name and responsible operator id."""
    detail = S.next_due_detail(t.tasks, t.rules, t.events)
    return S.due_within_detail(detail, t.departments, as_of, within_days)


def due_pairs(t: MaintenanceTables, as_of=DEFAULT_AS_OF, within_days: int = 7) -> DataFrame:
    """(task, address) pairs of the due tasks with the due columns."""
    due = due_detail(t, as_of, within_days).select(S.DUE_COLUMNS)
    return N.due_pairs(due, N.task_recipients(t.tasks, t.operators))


def owner_digests(t: MaintenanceTables, as_of=DEFAULT_AS_OF, within_days: int = 7,
                  throttle_days: int = 7) -> DataFrame:
    kept = N.throttle(due_pairs(t, as_of, within_days), t.log, as_of, throttle_days)
    return N.owner_digests(kept)


def owner_outbox(t: MaintenanceTables, as_of=DEFAULT_AS_OF, within_days: int = 7,
                 throttle_days: int = 7) -> DataFrame:
    """recipient, subject, body, task_count, tasks per digest."""
    digests = owner_digests(t, as_of, within_days, throttle_days)
    return N.render_digests(digests, within_days, as_of, keep_tasks=True)


def static_outbox(t: MaintenanceTables, to: str | None, cc: str | None, bcc: str | None,
                  as_of=DEFAULT_AS_OF, within_days: int = 7) -> DataFrame:
    """to, cc, bcc, subject, body, task_count, tasks; at most one row."""
    due = due_detail(t, as_of, within_days).select(S.DUE_COLUMNS)
    digest = N.static_digest(due, to, cc, bcc)
    return N.render_digests(digest, within_days, as_of, keep_tasks=True)


@dataclass
class RunResult:
    outbox: DataFrame
    counters: DataFrame
    logged: DataFrame | None


COUNTER_SCHEMA = "rows_found bigint, distinct_recipients bigint, sent bigint, skipped bigint"


def append_log(store: TableStore, rows: DataFrame) -> DataFrame:
    """Append notification rows (task_id, recipient_email, sent_at,
    subject, reason) to the store's log with new ids; returns them."""
    keyed = with_new_ids(rows, store.read(LOG_TABLE)).select(
        "id", "task_id", "recipient_email", "sent_at", "subject", "reason")
    return store.append(LOG_TABLE, keyed)


def log_delivered(store: TableStore, delivered: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Log one row per (task, recipient) of each delivered owner digest."""
    return append_log(store, N.notification_rows(delivered, as_of))


def reminder_run(spark: SparkSession, t: MaintenanceTables, store: TableStore,
                 as_of=DEFAULT_AS_OF, within_days: int = 7, throttle_days: int = 7,
                 mode: str = "owner", to: str | None = None, cc: str | None = None,
                 bcc: str | None = None, dry_run: bool = False,
                 deliver: Callable[[DataFrame], DataFrame] | None = None) -> RunResult:
    """Run the reminder job once.

    ``store`` holds the notification log (read for the throttle, appended
    to) and the outbox; its log replaces ``t.log`` when present.
    ``deliver`` gets the written outbox and returns a DataFrame with the
    outbox columns it was given plus ``delivered`` (boolean); without it,
    nothing counts as delivered.
    """
    if store.exists(LOG_TABLE):
        t = replace(t, log=store.read(LOG_TABLE))
    n_due = due_detail(t, as_of, within_days).count()
    if mode == "owner":
        outbox = owner_outbox(t, as_of, within_days, throttle_days)
    elif mode == "static":
        outbox = static_outbox(t, to, cc, bcc, as_of, within_days)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    stamped = outbox.withColumn("generated_at", ts_lit(as_of)).withColumn("mode", F.lit(mode))
    written = store.append(OUTBOX_TABLES[mode], stamped)
    k = written.count()
    logged = None
    if dry_run or deliver is None or k == 0:
        sent, failed = 0, k
    else:
        results = deliver(written)
        ok = results.filter(F.col("delivered"))
        sent = ok.count()
        failed = k - sent
        if mode == "owner":
            rows = N.notification_rows(ok, as_of)
        else:
            # static: To addresses of the delivered digest, for the due
            # pairs the throttle would keep
            pairs = (ok.select("subject", "to", F.explode("tasks").alias("_t"))
                     .select(F.col("_t.task_id").alias("task_id"), "subject",
                             F.explode("to").alias("recipient")))
            kept = N.throttle(pairs, t.log, as_of, throttle_days)
            rows = kept.select("task_id", F.col("recipient").alias("recipient_email"),
                               ts_lit(as_of).alias("sent_at"), "subject",
                               F.lit(N.REASON_DUE).alias("reason"))
        logged = append_log(store, rows)
    if mode == "owner":
        counts = (n_due, k, sent, failed)
    else:
        if n_due == 0:
            counts = (0, 0, 0, 0)
        elif k == 0:
            counts = (n_due, 0, 0, 1)
        else:
            counts = (n_due, 1, 1 if sent else 0, 0 if sent else 1)
    if n_due == 0:
        counts = (0, 0, 0, 0)
    counters = spark.createDataFrame([counts], COUNTER_SCHEMA)
    return RunResult(written.drop("generated_at", "mode"), counters, logged)
