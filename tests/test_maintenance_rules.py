"""Schedule, throttle and digest rules on small hand-built rows (titles
and addresses are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from erpstar import schemas
from erpstar.operators import notify as N
from erpstar.operators import schedule as S
from erpstar.operators import upkeep as U
from erpstar.plans import seed as SD

T8 = dt.time(8, 0)


def ts(y, m, d, h=8, mi=0, s=0):
    return dt.datetime(y, m, d, h, mi, s)


def table(spark, name, rows):
    cols = schemas.column_names(name)
    ddl = ", ".join(f"{c.name} {c.type}" for c in schemas.TABLES[name])
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], ddl)


def task(i, title, created=ts(2025, 1, 1), active=1, dep=None, area=None, resp=None):
    return {"id": i, "title": title, "active": active, "created_at": created,
            "updated_at": created, "department_id": dep, "area_label": area,
            "responsible_operator_id": resp}


def rule(i, task_id, kind, n, active=1, column=None):
    r = {"id": i, "task_id": task_id, "kind": kind, "active": active, "created_at": ts(2025, 1, 1)}
    r[column or schemas.RULE_KINDS[kind]] = n
    return r


@pytest.fixture(scope="module")
def plant(spark):
    tasks = table(spark, "maintenance_tasks", [
        task(1, "Weekly and monthly", dep=1, resp=1),
        task(2, "No events", created=ts(2025, 12, 20, 10), area="Linea", resp=2),
        task(3, "Only inactive rule"),
        task(4, "Null interval"),
        task(5, "Inactive task", active=0),
        task(6, "<a&'b'>", dep=2, area="X", resp=3),
        task(7, "Month end", created=ts(2025, 1, 31)),
    ])
    rules = table(spark, "maintenance_rules", [
        rule(1, 1, "WEEKLY", 1), rule(2, 1, "MONTHLY", 1), rule(3, 2, "INTERVAL_DAYS", 10),
        rule(4, 3, "MONTHLY", 1, active=0), rule(5, 4, "MONTHLY", None),
        rule(6, 4, "MONTHLY", 3, column="interval_days"),   # value in another kind's column
        rule(7, 5, "MONTHLY", 1), rule(8, 6, "INTERVAL_DAYS", 1), rule(9, 7, "MONTHLY", 1),
    ])
    events = table(spark, "maintenance_events", [
        {"id": 1, "task_id": 1, "done_at": ts(2025, 12, 20)},
        {"id": 2, "task_id": 1, "done_at": ts(2025, 12, 1)},
        {"id": 3, "task_id": 6, "done_at": ts(2025, 12, 30)},
        {"id": 4, "task_id": 6, "done_at": ts(2025, 12, 30)},   # repeated completion
    ])
    departments = spark.createDataFrame([(1, "Officina"), (2, "")], "id bigint, name string")
    operators = spark.createDataFrame(
        [(1, "A", "B", " Op1@example.com\t"), (2, None, None, "  "), (3, None, None, "x@example.com")],
        "id bigint, first_name string, last_name string, email string")
    return dict(tasks=tasks, rules=rules, events=events, departments=departments,
                operators=operators)


def test_next_due(plant):
    got = {r.task_id: r.next_due_at for r in
           S.next_due(plant["tasks"], plant["rules"], plant["events"]).collect()}
    assert got == {1: ts(2025, 12, 27), 2: ts(2025, 12, 30, 10), 4: None, 6: ts(2025, 12, 31),
                   7: ts(2025, 2, 28)}


def test_due_horizon_ends_at_midnight(plant):
    due = S.due_within(plant["tasks"], plant["rules"], plant["events"], plant["departments"],
                       as_of=ts(2025, 12, 24, 12), days=6)
    rows = due.collect()
    assert [r.task_id for r in rows] == [7, 1]      # task 2 at 10:00 on day 30 is excluded
    assert rows[1].department_name == "Officina"
    later = S.due_within(plant["tasks"], plant["rules"], plant["events"], plant["departments"],
                         as_of=ts(2025, 12, 24, 12), days=7).collect()
    assert [r.task_id for r in later] == [7, 1, 2]


def test_tasks_without_schedule(plant):
    got = {r.task_id: r.reason for r in S.tasks_without_schedule(plant["tasks"],
                                                                 plant["rules"]).collect()}
    assert got == {3: "no_active_rule", 4: "no_interval"}


def test_forecast_clamps_month_steps(plant):
    fc = S.schedule_forecast(plant["tasks"], plant["rules"], plant["events"],
                             as_of=ts(2025, 1, 31), horizon_days=60).filter("task_id = 7")
    assert [r.due_at for r in fc.orderBy("occurrence").collect()] == [ts(2025, 2, 28),
                                                                        ts(2025, 3, 28)]


def test_punctuality_anchors(plant):
    got = {r.event_id: (r.due_at, r.lateness_seconds) for r in
           S.completion_punctuality(plant["tasks"], plant["rules"], plant["events"]).collect()}
    assert got[2] == (ts(2025, 1, 8), (ts(2025, 12, 1) - ts(2025, 1, 8)).total_seconds())
    assert got[1][0] == ts(2025, 12, 8)
    assert got[4] == (ts(2025, 12, 31), -86400)   # repeated completion: anchored on the first


def test_recipients_and_throttle_window(spark, plant):
    rec = {r.task_id: r.email for r in
           N.task_recipients(plant["tasks"], plant["operators"]).collect()}
    assert rec == {1: "Op1@example.com", 6: "x@example.com"}
    as_of = ts(2025, 12, 24, 8)
    log = spark.createDataFrame(
        [(1, 1, "op1@example.com ", ts(2025, 12, 17, 8), None, None),
         (2, 6, "x@example.com", ts(2025, 12, 17, 7, 59, 59), None, "manual")],
        schemas.struct_type("maintenance_notification_log"))
    pairs = spark.createDataFrame([(1, "Op1@example.com"), (6, "x@example.com")],
                                  "task_id bigint, recipient string")
    kept = [(r.task_id, r.recipient) for r in N.throttle(pairs, log, as_of, 7).collect()]
    held = [(r.task_id, r.last_sent_at) for r in
            N.throttled_pairs(pairs, log, as_of, 7).collect()]
    assert kept == [(6, "x@example.com")]            # one second too early to count
    assert held == [(1, ts(2025, 12, 17, 8))]        # exactly seven days: held back


def test_digest_order_and_rendering(spark):
    rows = spark.createDataFrame(
        [(3, "beta", ts(2025, 1, 2), None, "L"), (1, "Alpha", ts(2025, 1, 2), "", "X"),
         (2, "<a&'b'>", ts(2025, 1, 1), "Dep", None)],
        "task_id bigint, title string, next_due_at timestamp_ntz, department_name string, "
        "area_label string").withColumn("recipient", __import__("pyspark.sql.functions",
                                                                fromlist=["lit"]).lit("a@x"))
    digest = N.owner_digests(rows).first()
    assert [t.task_id for t in digest.tasks] == [2, 1, 3]
    out = N.render_digests(N.owner_digests(rows), 7, ts(2025, 1, 1, 8, 30)).first()
    assert out.subject == "[Manutenzioni] Scadenze entro 7 giorni (2025-01-01)"
    assert out.task_count == 3
    assert "&lt;a&amp;&#39;b&#39;&gt;" in out.body and "2025-01-01 08:30" in out.body
    assert "<td>X</td>" in out.body and "<td>Dep</td>" in out.body


def test_static_digest_needs_an_address_and_a_task(spark):
    due = spark.createDataFrame([(1, "t", ts(2025, 1, 1), None, None)],
                                "task_id bigint, title string, next_due_at timestamp_ntz, "
                                "department_name string, area_label string")
    assert N.static_digest(due, " ,", None, "") .count() == 0
    assert N.static_digest(due.limit(0), "a@x", None, None).count() == 0
    one = N.static_digest(due, "a@x, A@X", "c@x", None).first()
    assert (one.to, one.cc, one.bcc, len(one.tasks)) == (["a@x"], ["c@x"], [], 1)


def test_upkeep(spark, plant):
    new = U.append_rows(plant["tasks"], plant["tasks"].select("title").limit(2),
                        "maintenance_tasks", ts(2026, 1, 1))
    got = new.collect()
    assert sorted(r.id for r in got) == [8, 9]
    assert all(r.active == 1 and r.created_at == ts(2026, 1, 1) for r in got)
    cand = spark.createDataFrame([(1, "MONTHLY", 1), (1, "MONTHLY", 1), (2, "MONTHLY", 1),
                                  (3, "MONTHLY", 1)],
                                 "task_id bigint, kind string, interval_months int")
    inserted = U.new_rules(plant["rules"], cand, ts(2026, 1, 1))
    assert sorted(r.task_id for r in inserted.collect()) == [2, 3]   # rule 4 is inactive
    unknown = F.lit(None).cast("boolean")
    assert U.delete_where(plant["events"], unknown).count() == plant["events"].count()
    gone = F.col("task_id") == 1
    left = U.delete_where(plant["events"], gone)
    assert left.count() + plant["events"].filter(gone).count() == plant["events"].count()
    kept, removed = U.cascade_delete(
        {"maintenance_tasks": plant["tasks"], "maintenance_rules": plant["rules"],
         "maintenance_events": plant["events"],
         "maintenance_notification_log": spark.createDataFrame(
             [], schemas.struct_type("maintenance_notification_log"))},
        spark.createDataFrame([(1,)], "task_id bigint"))
    assert sorted((r.table_name, r.id) for r in removed.collect()) == [
        ("maintenance_events", 1), ("maintenance_events", 2), ("maintenance_rules", 1),
        ("maintenance_rules", 2), ("maintenance_tasks", 1)]
    assert kept["maintenance_rules"].filter("task_id = 1").count() == 0


def test_baseline_is_idempotent(spark, plant):
    chosen = spark.createDataFrame([(1,), (2,)], "task_id bigint")
    june = spark.createDataFrame([(6,)], "task_id bigint")
    events = plant["events"].unionByName(table(spark, "maintenance_events", [
        {"id": 9, "task_id": 6, "done_at": ts(2026, 1, 5)},
        {"id": 10, "task_id": 2, "done_at": ts(2026, 1, 1, 17)}]))
    remaining, inserted = SD.baseline_events(events, chosen, ts(2025, 6, 1), june)
    got = sorted((r.task_id, r.done_at, r.notes) for r in inserted.collect())
    assert got == [(1, ts(2026, 1, 1), "AUTO_SEED baseline 2026-01-01"),
                   (6, ts(2026, 6, 1), "AUTO_SEED baseline giugno 2026-06-01")]
    assert remaining.filter("id = 9").count() == 0
    again = remaining.unionByName(inserted.select(remaining.columns))
    assert SD.baseline_events(again, chosen, ts(2025, 6, 1), june)[1].count() == 0


def test_weekly_workload_counts_arrears_once(spark):
    tasks = table(spark, "maintenance_tasks", [
        task(1, "oil", resp=7) | {"estimated_minutes": 30},
        task(2, "belts", resp=7),
        task(3, "lamps") | {"estimated_minutes": 20},
        task(4, "unused", active=0, resp=7) | {"estimated_minutes": 99}])
    rules = table(spark, "maintenance_rules", [
        rule(1, 1, "INTERVAL_DAYS", 7), rule(2, 2, "INTERVAL_DAYS", 7), rule(3, 3, "INTERVAL_DAYS", 30), rule(4, 4, "INTERVAL_DAYS", 7)])
    events = table(spark, "maintenance_events", [
        {"id": i, "task_id": i, "done_at": at} for i, at in [(1, ts(2025, 3, 3)), (2, ts(2025, 2, 1)), (3, ts(2025, 2, 5)), (4, ts(2025, 3, 3))]])
    operators = table(spark, "operators", [{"id": 7, "first_name": "Ada", "last_name": "Test"}])
    rows = S.maintenance_workload_by_week(tasks, rules, events, operators, ts(2025, 3, 5), 14).collect()
    got = {(r.operator_id, r.week_start.isoformat()): (r.first_name, r.jobs, r.planned_minutes, r.unestimated_jobs) for r in rows}
    # The belts are four weeks behind, which is one job, and due again on 8 and 15 March.
    assert got == {(7, "2025-03-03"): ("Ada", 2, None, 2), (7, "2025-03-10"): ("Ada", 2, 30, 1),
                   (7, "2025-03-17"): ("Ada", 1, 30, 0), (None, "2025-03-03"): (None, 1, 20, 0)}
