"""Calendar keys.

A date's key is ``year * 10000 + month * 100 + day`` (20251119).  Dates
outside the calendar's range get no key, so their rows fall out of the
monthly reports but stay in the detail view.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default calendar range, both ends included.
CALENDAR_START = dt.date(2015, 1, 1)
CALENDAR_END = dt.date(2035, 12, 31)


def date_key(c, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> Column:
    """yyyymmdd integer key of a date column, null outside [start, end]."""
    c = F.col(c) if isinstance(c, str) else c
    key = (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")
    inside = (c >= F.lit(start)) & (c <= F.lit(end))
    return F.when(inside, key)
