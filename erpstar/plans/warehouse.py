"""The warehouse refresh: staging tables to a published star schema.

Order of work: read the ten staging tables with their declared schemas,
build the calendar and the eight other dimensions (each fails on a
duplicate natural key), write them into a new snapshot, read them back so
the facts look up the keys as written, build and write both facts, then
publish the snapshot and the three reporting views over it.  The previous
snapshot stays the current one until the new one is complete, so a failed
refresh leaves readers on the last good warehouse.  A snapshot may also hold
just some objects and what they are built from.

Facts are stored in one folder per calendar year, column ``year_num``; a
filter on it reads only those years.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from erpstar.functions import CALENDAR_END, CALENDAR_START
from erpstar.operators import dimensions as D
from erpstar.operators import facts as FA
from erpstar.operators import reports as R
from erpstar.operators.keys import KeyedTable
from erpstar.sources.store import SnapshotStore
from erpstar.sources.tables import apply_schema, scan_table

STAGING_TABLES = ["anagrafe", "magart", "magana", "maggrp", "magcls", "caumag", "lotti",
                  "doctes", "docrig", "magmov"]

DIMENSION_TABLES = ["dim_date", "dim_customer", "dim_article", "dim_warehouse",
                    "dim_tipodoc", "dim_causale_mag", "dim_lotto", "dim_art_group",
                    "dim_art_class"]
FACT_TABLES = ["fact_docrig", "fact_magmov"]
VIEWS = ["sales_by_month_group_class", "sales_by_month_customer", "fact_docrig_detail"]

# What each warehouse object is built from.
FACT_INPUTS = {
    "fact_docrig": ["dim_customer", "dim_article", "dim_warehouse", "dim_tipodoc"],
    "fact_magmov": ["dim_customer", "dim_article", "dim_warehouse", "dim_causale_mag"],
}
VIEW_INPUTS = {
    "sales_by_month_group_class": ["fact_docrig", "dim_article", "dim_art_group", "dim_art_class"],
    "sales_by_month_customer": ["fact_docrig", "dim_customer"],
    "fact_docrig_detail": ["fact_docrig", "dim_customer", "dim_article", "dim_art_group",
                           "dim_art_class", "dim_warehouse", "dim_tipodoc"],
}
# The calendar key that places a fact row in a year.
FACT_DATES = {"fact_docrig": "doc_date_key", "fact_magmov": "mov_date_key"}


class StagingTables(Mapping):
    """The staging tables under a root, each opened with its declared
    schema on first use, so a report touches only the tables it needs."""

    def __init__(self, spark: SparkSession, root: str, names: list[str]):
        self.spark, self.root, self.names = spark, root, list(names)
        self._open: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.names:
            raise KeyError(name)
        if name not in self._open:
            self._open[name] = scan_table(self.spark, self.root, name)
        return self._open[name]

    def __iter__(self):
        return iter(self.names)

    def __len__(self) -> int:
        return len(self.names)


def read_staging(spark: SparkSession, root: str,
                 names: list[str] | None = None) -> StagingTables:
    """The staging tables under ``root`` with their declared schemas,
    opened lazily."""
    return StagingTables(spark, root, names or STAGING_TABLES)


def build_dimension(name: str, staging: dict[str, DataFrame], spark: SparkSession,
                    start: dt.date = CALENDAR_START,
                    end: dt.date = CALENDAR_END) -> KeyedTable:
    """A dimension and its row count."""
    if name == "dim_date":
        return KeyedTable(D.dim_date(spark, start, end), (end - start).days + 1)
    if name == "dim_tipodoc":
        return D.dim_tipodoc_keyed(staging["doctes"])
    spec = D.DIMENSIONS[name]
    return D.build_dimension_keyed(staging[spec.source], spec)


def build_fact(name: str, staging: dict[str, DataFrame], dims, start: dt.date = CALENDAR_START,
               end: dt.date = CALENDAR_END, dim_rows: dict[str, int] | None = None) -> DataFrame:
    if name == "fact_docrig":
        return FA.fact_docrig(staging["docrig"], staging["doctes"], dims["dim_customer"],
                              dims["dim_article"], dims["dim_warehouse"],
                              dims["dim_tipodoc"], start, end, dim_rows=dim_rows)
    return FA.fact_magmov(staging["magmov"], dims["dim_customer"], dims["dim_article"],
                          dims["dim_warehouse"], dims["dim_causale_mag"], start, end,
                          dim_rows=dim_rows)


def build_view(name: str, tables, dim_rows: dict[str, int] | None = None) -> DataFrame:
    """A reporting view over the given tables; ``dim_rows`` holds known
    dimension row counts for the broadcast decisions."""
    t = tables
    if name == "sales_by_month_group_class":
        return R.sales_by_month_group_class(t["fact_docrig"], t["dim_article"],
                                            t["dim_art_group"], t["dim_art_class"],
                                            dim_rows=dim_rows)
    if name == "sales_by_month_customer":
        return R.sales_by_month_customer(t["fact_docrig"], t["dim_customer"], dim_rows=dim_rows)
    return R.fact_docrig_detail(t["fact_docrig"], t["dim_customer"], t["dim_article"],
                                t["dim_art_group"], t["dim_art_class"], t["dim_warehouse"],
                                t["dim_tipodoc"], dim_rows=dim_rows)


class Warehouse:
    """Warehouse objects built lazily from staging tables, each at most
    once per instance.  Used when a report is wanted without a refresh."""

    def __init__(self, spark: SparkSession, staging: dict[str, DataFrame],
                 start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END):
        self.spark, self.staging, self.start, self.end = spark, staging, start, end
        self._built: dict[str, DataFrame] = {}
        self.rows: dict[str, int] = {}

    @classmethod
    def from_source(cls, spark: SparkSession, root: str, **kw) -> "Warehouse":
        return cls(spark, read_staging(spark, root), **kw)

    def prepare(self, names: list[str]) -> None:
        """Build the given master-data dimensions together (one job for
        their key checks and counts); others are built one by one."""
        todo = [n for n in names if n not in self._built and n in D.DIMENSIONS]
        if todo:
            for n, keyed in D.build_dimensions_keyed(self.staging, todo).items():
                self._built[n], self.rows[n] = keyed.df, keyed.rows
        for n in names:
            self[n]

    def lines(self, keys: list[str]) -> DataFrame:
        """Document lines with calendar keys and only the given dimension
        keys looked up (the fact itself when it is already built)."""
        if "fact_docrig" in self._built:
            return self._built["fact_docrig"]
        self.prepare([FA.DOCRIG_LOOKUPS[k][1] for k in keys])
        return FA.docrig_lines(self.staging["docrig"], self.staging["doctes"], self, keys,
                               self.start, self.end, dim_rows=self.rows)

    def movements(self, keys: list[str]) -> DataFrame:
        """Stock movements with their calendar key and the given dimension keys."""
        self.prepare([FA.MAGMOV_LOOKUPS[k][1] for k in keys])
        return FA.magmov_lines(self.staging["magmov"], self, keys, self.start, self.end,
                               dim_rows=self.rows)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            if name in DIMENSION_TABLES:
                keyed = build_dimension(name, self.staging, self.spark, self.start, self.end)
                df, self.rows[name] = keyed.df, keyed.rows
            elif name in FACT_TABLES:
                self.prepare(FACT_INPUTS[name])
                df = build_fact(name, self.staging, self, self.start, self.end, self.rows)
            else:
                df = build_view(name, self, self.rows)
            self._built[name] = df
        return self._built[name]


def refresh_plan(spark: SparkSession) -> DataFrame:
    """The refresh's steps in execution order, without reading or writing."""
    steps = ([(o, "table") for o in DIMENSION_TABLES] + [(o, "table") for o in FACT_TABLES]
             + [(o, "view") for o in VIEWS])
    rows = [(i + 1, o, a) for i, (o, a) in enumerate(steps)]
    return spark.createDataFrame(rows, "step int, object string, action string")


@dataclass
class Snapshot:
    """Tables as written, views over them, and the row count of each."""

    name: str
    tables: dict[str, DataFrame] = field(default_factory=dict)
    rows: dict[str, int] = field(default_factory=dict)


def with_inputs(names: list[str]) -> list[str]:
    """``names`` and everything they are built from, in build order."""
    wanted = set(names)
    for inputs in (VIEW_INPUTS, FACT_INPUTS):
        for name in wanted & set(inputs):
            wanted = wanted | set(inputs[name])
    return [n for n in DIMENSION_TABLES + FACT_TABLES + VIEWS if n in wanted]


def write_snapshot(store: SnapshotStore, staging: Mapping[str, DataFrame], names: list[str],
                   start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
                   count_views: bool = True) -> Snapshot:
    """Write the named objects, and all that they are built from, into a new
    snapshot, then publish it.

    Each table is read back after it was written, so facts and views use the
    keys as stored.  Views are built, and counted on demand, before the
    snapshot is published: a failure anywhere publishes nothing.
    """
    spark, todo = store.spark, with_inputs(names)
    snap = Snapshot(store.begin())
    keyed_dims = D.build_dimensions_keyed(staging, [n for n in todo if n in D.DIMENSIONS]) \
        if any(n in D.DIMENSIONS for n in todo) else {}
    for name in todo:
        if name in DIMENSION_TABLES:
            keyed = keyed_dims.get(name) or build_dimension(name, staging, spark, start, end)
            store.write(snap.name, name, keyed.df)
            snap.rows[name] = keyed.rows
        elif name in FACT_TABLES:
            # the row count is observed while the fact is written, not re-read
            seen = Observation(name)
            fact = FA.by_year(build_fact(name, staging, snap.tables, start, end, snap.rows),
                              FACT_DATES[name])
            store.write(snap.name, name, fact.observe(seen, F.count(F.lit(1)).alias("rows")),
                        partition_by=["year_num"])
            snap.rows[name] = seen.get["rows"]
        else:
            snap.tables[name] = build_view(name, snap.tables, snap.rows)
            if count_views:
                snap.rows[name] = snap.tables[name].count()
            continue
        snap.tables[name] = store.read(name, snap.name)
    store.publish(snap.name)
    return snap


def refresh_warehouse(spark: SparkSession, staging: str | Mapping[str, DataFrame],
                      target_root: str, start: dt.date = CALENDAR_START,
                      end: dt.date = CALENDAR_END,
                      register_views: bool = True) -> tuple[DataFrame, dict]:
    """Rebuild every warehouse table into a new snapshot and publish it.

    ``staging`` is the folder of the staging tables, or the tables themselves
    by name, for instance read over JDBC.  Returns the per-object row counts
    (object, kind, rows) and a summary with the snapshot name and elapsed
    seconds.  Any failure raises before the snapshot is published.
    """
    t0 = time.time()
    if isinstance(staging, str):
        staging = read_staging(spark, staging)
    snap = write_snapshot(SnapshotStore(spark, target_root), staging,
                          DIMENSION_TABLES + FACT_TABLES + VIEWS, start, end)
    if register_views:
        for name in VIEWS:
            snap.tables[name].createOrReplaceTempView(name)
    counts = [(n, "view" if n in VIEWS else "table", rows) for n, rows in snap.rows.items()]
    summary = {"snapshot": snap.name, "objects": len(counts),
               "elapsed_sec": round(time.time() - t0, 3)}
    result = spark.createDataFrame(counts, "object string, kind string, rows bigint")
    return result, summary


def refresh_from_source(spark: SparkSession, read: Callable[[str], DataFrame], target_root: str) -> DataFrame:
    """Rebuild the warehouse from a source database.

    ``read`` returns a source table by its name, for instance through
    :func:`erpstar.sources.tables.read_jdbc`.  Columns are found by name in any
    case and order; others are ignored.  Each table is read once, cast to its
    declared schema and written below ``target_root``; all objects are built from
    these copies, so changes in the source during the run do not show.  Returns
    the rows read from each source table and those of :func:`refresh_warehouse`.
    """
    copies = SnapshotStore(spark, f"{target_root.rstrip('/')}/source")
    name, rows = copies.begin(), []
    # a missing table or column shows before the first one is copied
    source = {table: apply_schema(read(table), table) for table in STAGING_TABLES}
    for table, df in source.items():
        seen = Observation(table)
        copies.write(name, table, df.observe(seen, F.count(F.lit(1)).alias("rows")))
        rows.append((table, "source", seen.get["rows"]))
    copies.publish(name)
    counts, _ = refresh_warehouse(spark, {table: copies.read(table, name) for table in STAGING_TABLES}, target_root)
    return spark.createDataFrame(rows, counts.schema).union(counts)


def open_warehouse(spark: SparkSession, target_root: str,
                   register_views: bool = True) -> dict[str, DataFrame]:
    """The tables of the current snapshot and the views over them."""
    store = SnapshotStore(spark, target_root)
    snap = store.current()
    if snap is None:
        raise FileNotFoundError(f"no published warehouse under {target_root}")
    tables = {n: store.read(n, snap) for n in DIMENSION_TABLES + FACT_TABLES}
    for name in VIEWS:
        tables[name] = build_view(name, tables)
        if register_views:
            tables[name].createOrReplaceTempView(name)
    return tables
