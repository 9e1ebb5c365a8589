"""Table upkeep for the operational tables: appends with new ids and
defaults, idempotent inserts, deletes and cascades.

New ids continue above the table's current maximum; the new rows are
numbered in parallel (see :mod:`erpstar.operators.keys`).  Deletes never
edit files in place: callers write the remaining rows as a new table
version (:class:`erpstar.sources.store.TableStore`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erpstar import schemas
from erpstar.functions import code_key
from erpstar.functions.clock import DEFAULT_AS_OF, ts_lit
from erpstar.operators.keys import surrogate_keys

# Defaults filled on insert, per table: column -> "as_of" or a literal.
INSERT_DEFAULTS = {
    "maintenance_tasks": {"active": 1, "created_at": "as_of", "updated_at": "as_of"},
    "maintenance_rules": {"active": 1, "created_at": "as_of"},
    "maintenance_events": {"done_at": "as_of"},
    "maintenance_notification_log": {"sent_at": "as_of"},
}


def max_id(table: DataFrame, column: str = "id") -> int:
    """The table's largest id, 0 when empty (one small aggregate)."""
    value = table.agg(F.max(column).alias("m")).collect()[0].m
    return int(value or 0)


def with_new_ids(rows: DataFrame, existing: DataFrame, column: str = "id") -> DataFrame:
    """Give every row a distinct id greater than every id in ``existing``."""
    order = [c for c in rows.columns if c != column]
    return surrogate_keys(rows.drop(column) if column in rows.columns else rows, order, column,
                          offset=max_id(existing, column), key_type="bigint")


def fill_defaults(rows: DataFrame, table: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """``rows`` in the table's declared column order, with defaults for
    the columns it lacks (or holds null in) and null for the others."""
    defaults = INSERT_DEFAULTS.get(table, {})
    cols: list[Column] = []
    for spec in schemas.TABLES[table]:
        typ = schemas.spark_type(spec.type)
        default = defaults.get(spec.name)
        fill = None if default is None else (ts_lit(as_of) if default == "as_of" else F.lit(default))
        if spec.name in rows.columns:
            c = F.col(spec.name).cast(typ)
            if fill is not None:
                c = F.coalesce(c, fill.cast(typ))
        else:
            c = (fill if fill is not None else F.lit(None)).cast(typ)
        cols.append(c.alias(spec.name))
    return rows.select(cols)


def append_rows(existing: DataFrame, rows: DataFrame, table: str,
                as_of=DEFAULT_AS_OF) -> DataFrame:
    """The rows to insert into ``table``: new ids above the existing ones,
    defaults filled (active 1, creation and update times at ``as_of``).
    No duplicate check: every candidate is inserted."""
    filled = fill_defaults(rows, table, as_of)
    keyed = with_new_ids(filled.drop("id"), existing)
    return keyed.select(schemas.column_names(table))


def least_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key (nulls equal): the least in column order, nulls
    first, however the rows are partitioned."""
    rest = [c for c in rows.columns if c not in keys]
    least = rows.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_least"))
    return least.select(*[F.col(c) if c in keys else F.col("_least")[c].alias(c)
                          for c in rows.columns])


def insert_if_absent(existing: DataFrame, candidates: DataFrame, keys: list[str],
                     existing_filter: Column | None = None,
                     collated: tuple[str, ...] = ()) -> DataFrame:
    """Candidates (one per key) that no existing row matches on ``keys``,
    nulls equal to nulls.  ``existing_filter`` limits which existing rows
    count (e.g. only active rules); keys in ``collated`` compare ignoring
    case, accents and trailing spaces."""
    def key_cols(df: DataFrame, prefix: str) -> list[Column]:
        return [(code_key(k) if k in collated else F.col(k)).alias(f"{prefix}{i}")
                for i, k in enumerate(keys)]

    ex = existing if existing_filter is None else existing.filter(existing_filter)
    ex = ex.select(*key_cols(ex, "_x")).distinct()
    cand = candidates.select("*", *key_cols(candidates, "_c"))
    order = [f"_c{i}" for i in range(len(keys))]
    cand = least_per_key(cand, order)
    cond = None
    for i in range(len(keys)):
        c = cand[f"_c{i}"].eqNullSafe(ex[f"_x{i}"])
        cond = c if cond is None else cond & c
    return cand.join(ex, cond, "left_anti").drop(*order)


def own_interval(kind: str = "kind") -> Column:
    """The interval column of a rule's own kind."""
    k = F.col(kind)
    out = None
    for name, column in schemas.RULE_KINDS.items():
        out = (F.when(k == name, F.col(column)) if out is None
               else out.when(k == name, F.col(column)))
    return out


def new_rules(rules: DataFrame, candidates: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Candidate rules to insert: those without an active rule of the same
    task, kind and own-kind interval (nulls equal), repeats inserted once;
    with new ids and defaults (active 1, created at ``as_of``)."""
    cand = fill_defaults(candidates, "maintenance_rules", as_of).withColumn(
        "_interval", own_interval())
    ex = rules.withColumn("_interval", own_interval())
    fresh = insert_if_absent(ex, cand, ["task_id", "kind", "_interval"],
                             F.col("active") == 1).drop("_interval")
    return append_rows(rules, fresh, "maintenance_rules", as_of)


def record_completions(events: DataFrame, completions: DataFrame,
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """Completions to append, stamped ``as_of``: task_id,
    done_by_operator_id and notes from ``completions``, a new id each.
    No duplicate check: recording the same input twice appends twice."""
    rows = completions.select("task_id", "done_by_operator_id", "notes",
                              ts_lit(as_of).alias("done_at"))
    return append_rows(events, rows, "maintenance_events", as_of)


def delete_where(table: DataFrame, predicate: Column) -> DataFrame:
    """The rows that remain after deleting those matching ``predicate``;
    a null predicate deletes nothing."""
    return table.filter(~F.coalesce(predicate, F.lit(False)))


# Child tables of maintenance_tasks and their task reference.
TASK_CHILDREN = ["maintenance_rules", "maintenance_events", "maintenance_notification_log"]


def cascade_delete(tables: dict[str, DataFrame], task_ids: DataFrame
                   ) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete tasks and every rule, completion and log row of theirs.

    Returns the remaining tables and the removed rows as
    (table_name, id).  ``task_ids`` has one column, ``task_id``.
    """
    ids = task_ids.select("task_id").distinct()
    remaining, removed = {}, None
    # children first: replaced in this order, a stop leaves no orphans
    parts = [(t, "task_id") for t in TASK_CHILDREN] + [("maintenance_tasks", "id")]
    for name, ref in parts:
        df = tables[name]
        keyed = ids.withColumnRenamed("task_id", ref)
        remaining[name] = df.join(keyed, ref, "left_anti")
        gone = df.join(keyed, ref, "left_semi").select(F.lit(name).alias("table_name"), "id")
        removed = gone if removed is None else removed.unionByName(gone)
    return remaining, removed
