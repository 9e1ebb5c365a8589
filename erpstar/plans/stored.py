"""Jobs that change the stored maintenance tables.

Each one reads the tables from a :class:`~erpstar.sources.store.TableStore`
and writes back to it, so the next reminder run or due list sees the change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from erpstar.functions.clock import DEFAULT_AS_OF
from erpstar.operators import upkeep as U
from erpstar.plans import seed as SD
from erpstar.session import new_work_dir
from erpstar.sources.store import TableStore


def record_completions(store: TableStore, completions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Append completions (task_id, done_by_operator_id, notes) stamped
    ``as_of``; returns them as written."""
    events = store.read("maintenance_events")
    return store.append("maintenance_events", U.record_completions(events, completions, as_of))


def anchor_schedules(store: TableStore, chosen: DataFrame, as_of=DEFAULT_AS_OF,
                     june: DataFrame | None = None, fixed: DataFrame | None = None) -> DataFrame:
    """Set next year's schedule anchors (see :func:`erpstar.plans.seed.baseline_events`);
    returns the inserted completions.  A second run inserts nothing."""
    remaining, inserted = SD.baseline_events(store.read("maintenance_events"), chosen, as_of, june, fixed)
    if june is not None:
        store.replace("maintenance_events", remaining)
    return store.append("maintenance_events", inserted)


def delete_tasks(store: TableStore, task_ids: DataFrame) -> DataFrame:
    """Delete tasks (task_id) with their rules, completions and notices;
    returns table_name and id of the removed rows."""
    names = [*U.TASK_CHILDREN, "maintenance_tasks"]
    remaining, removed = U.cascade_delete({n: store.read(n) for n in names}, task_ids)
    path = new_work_dir(store.spark, "removed")
    removed.write.parquet(path)
    for name in remaining:
        store.replace(name, remaining[name])
    return store.spark.read.parquet(path)
