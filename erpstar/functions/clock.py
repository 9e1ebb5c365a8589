"""The run's clock.

Operators never read the system clock: every "now" is an ``as_of``
argument, captured once per run, so a whole run sees one instant and can
be replayed.  Timestamps are wall-clock values without a zone
(``TIMESTAMP_NTZ``); literals are built by casting an ISO string, because
a Python ``datetime`` literal would become a zoned timestamp.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The instant the jobs default to when no run time is given.
DEFAULT_AS_OF = dt.datetime(2026, 12, 15, 8, 0, 0)


def as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None, microsecond=0)
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time())
    return dt.datetime.fromisoformat(str(value)).replace(tzinfo=None, microsecond=0)


def ts_lit(value) -> Column:
    """A TIMESTAMP_NTZ literal."""
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def day_bound(as_of, days: int) -> dt.datetime:
    """Midnight starting the day ``date(as_of) + days``."""
    return dt.datetime.combine(as_datetime(as_of).date() + dt.timedelta(days=days), dt.time())
