"""Jobs that write: a failing refresh, completions and deletes in the stored
tables, and constraint and movement rules.  All rows are made up."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from erpstar import schemas
from erpstar.operators import facts as FA
from erpstar.operators import schedule as S
from erpstar.plans import reminders as RM
from erpstar.plans import stored as SO
from erpstar.plans import warehouse as WH
from erpstar.sources.store import SnapshotStore, TableStore

AS_OF = "2026-12-15 08:00:00"


def rows(spark, name, values):
    cols = schemas.column_names(name)
    return spark.createDataFrame([tuple(v.get(c) for c in cols) for v in values], schemas.struct_type(name))


def staging(spark, **values):
    return {t: rows(spark, t, values.get(t, [])) for t in WH.STAGING_TABLES}


def test_a_failing_view_leaves_the_last_snapshot_current(spark, monkeypatch):
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="erpstar-wh-"))
    tables = staging(spark, anagrafe=[{"codice": "C1"}], doctes=[
        {"tipodoc": "OC", "esanno": "2025", "numerodoc": "1", "datadoc": dt.date(2025, 3, 1), "codicecf": "c1 "}],
        docrig=[{"tipodoc": "OC", "esanno": "2025", "numerodoc": "1", "numeroriga": 1, "prezzotot": Decimal(5)}])
    first = WH.write_snapshot(store, tables, ["sales_by_month_customer"])
    assert set(first.rows) == {"dim_customer", "dim_article", "dim_warehouse", "dim_tipodoc", "fact_docrig",
                               "sales_by_month_customer"}
    assert first.tables["sales_by_month_customer"].first().customer_code == "C1"
    assert first.tables["fact_docrig"].first().year_num == 2025

    def broken(*_args, **_kwargs):
        raise RuntimeError("view")

    monkeypatch.setattr(WH, "build_view", broken)
    with pytest.raises(RuntimeError):
        WH.write_snapshot(store, tables, ["sales_by_month_customer"])
    assert store.current() == first.name


@pytest.fixture
def store(spark):
    s = TableStore(spark, tempfile.mkdtemp(prefix="erpstar-store-"))
    long_ago = dt.datetime(2026, 1, 1, 8)
    task = {"active": 1, "created_at": long_ago, "updated_at": long_ago}
    s.replace("maintenance_tasks", rows(spark, "maintenance_tasks", [
        {"id": 1, "title": "oil", **task}, {"id": 2, "title": "belt", **task}]))
    s.replace("maintenance_rules", rows(spark, "maintenance_rules", [
        {"id": i, "task_id": i, "kind": "INTERVAL_DAYS", "interval_days": 10, "active": 1, "created_at": long_ago}
        for i in (1, 2)]))
    for name in ("maintenance_events", RM.LOG_TABLE, "operators", "departments"):
        s.replace(name, rows(spark, name, []))
    return s


def due(store):
    t = RM.MaintenanceTables.from_store(store)
    return {r.task_id: r.next_due_at for r in S.due_within(
        t.tasks, t.rules, t.events, t.departments, AS_OF, 30).collect()}


def test_a_recorded_completion_moves_the_next_due_time(spark, store):
    assert due(store)[1] == dt.datetime(2026, 1, 11, 8)
    done = spark.createDataFrame([(1, None, None)], "task_id bigint, done_by_operator_id bigint, notes string")
    SO.record_completions(store, done, AS_OF)
    assert due(store) == {1: dt.datetime(2026, 12, 25, 8), 2: dt.datetime(2026, 1, 11, 8)}


def test_anchors_are_set_once(spark, store):
    chosen = spark.createDataFrame([(1,), (2,)], "task_id bigint")
    june = chosen.where("task_id = 2")
    assert {r.task_id: r.done_at for r in SO.anchor_schedules(store, chosen, AS_OF, june).collect()} == {
        1: dt.datetime(2027, 1, 1, 8), 2: dt.datetime(2027, 6, 1, 8)}
    assert SO.anchor_schedules(store, chosen, AS_OF, june).count() == 0


def test_deleted_tasks_take_their_rows_along(spark, store):
    gone = SO.delete_tasks(store, spark.createDataFrame([(2,)], "task_id bigint"))
    assert sorted((r.table_name, r.id) for r in gone.collect()) == [("maintenance_rules", 2), ("maintenance_tasks", 2)]
    assert list(due(store)) == [1]


def test_movements_keep_every_row_and_null_unknown_codes(spark):
    tables = staging(spark, magart=[{"codice": "A1"}], magana=[{"codice": "W1"}], caumag=[{"codice": "VEN"}], magmov=[
        {"id": 1, "datamov": dt.date(2025, 2, 3), "codicearti": "a1 ", "magazzino": "w1", "codcausale": "ven"},
        {"id": 1, "datamov": dt.date(2025, 2, 3), "codicearti": "a1 ", "magazzino": "w1", "codcausale": "ven"},
        {"id": 2, "datamov": dt.date(2001, 1, 1), "codicearti": "ZZ"}])
    w = WH.Warehouse(spark, tables)
    fact = w["fact_magmov"]
    assert fact.columns == FA.FACT_MAGMOV_COLUMNS
    got = sorted((r.mov_id, r.mov_date_key, r.article_key is None, r.warehouse_key is None, r.causale_key is None)
                 for r in fact.collect())
    assert got == [(1, 20250203, False, False, False)] * 2 + [(2, None, True, True, True)]
    assert fact.select(F.count_distinct("fact_id")).first()[0] == 3
