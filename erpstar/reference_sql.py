"""Reference SQL for checking the queries with DuckDB.

Each ``.sql`` file beside the operators states, in DuckDB's dialect over
the input tables registered as views under their own names, what one
query returns; the file is named after the query.  Files starting with
``_`` hold shared common table expressions, pulled in by a
``-- @include <name>`` marker.  The incremental (streaming) jobs must end
with exactly the result of their batch counterpart, so they share its SQL.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "operators"
_INCLUDE = "-- @include "

# Streaming jobs and the batch result they converge to.
STREAM_RESULTS = {
    "last_done_stream": "last_done",
    "next_due_stream": "next_due",
    "sales_by_month_customer_stream": "sales_by_month_customer",
    "sales_by_month_group_class_stream": "sales_by_month_group_class",
    "throttle_state_stream": "throttle_state",
    "completions_per_day_stream": "completions_per_day",
    "maintenance_rounds_stream": "maintenance_rounds",
}


def _expand(text: str) -> str:
    out = []
    for line in text.splitlines():
        if _INCLUDE in line:
            head, name = line.split(_INCLUDE, 1)
            out.append(head + _expand((_SQL_DIR / f"{name.strip()}.sql").read_text()))
        else:
            out.append(line)
    return "\n".join(out)


# Queries that return estimates: their SQL states the exact value the
# estimate must stay close to, so it is not an equality check.
APPROXIMATE = {"approx_distinct_recipients_by_month"}


def load_reference_sql(include_approximate: bool = False) -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    sql = {p.stem: _expand(p.read_text()) for p in sorted(_SQL_DIR.glob("*.sql"))
           if not p.stem.startswith("_")}
    for stream, batch in STREAM_RESULTS.items():
        sql[stream] = sql[batch]
    # helper results that are only reached through their streaming job
    for name in ("throttle_state", "completions_per_day"):
        sql.pop(name, None)
    if not include_approximate:
        for name in APPROXIMATE:
            sql.pop(name, None)
    return sql
