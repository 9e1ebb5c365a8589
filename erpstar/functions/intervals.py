"""Schedule arithmetic on wall-clock timestamps.

A rule adds its interval to an anchor time: ``INTERVAL_DAYS`` n days,
``WEEKLY`` 7n days, ``MONTHLY`` n months, ``YEARLY`` n years.  The time of
day is kept and month or year steps clamp to the end of a shorter month
(31 January + 1 month = 28 February).  Day steps add a day-time interval
and month steps a year-month interval to a ``TIMESTAMP_NTZ``, which gives
exactly that behaviour; ``date_add``/``add_months`` would drop the time.
Only the interval column of the rule's own kind is read; a null there
gives a null result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rule_interval(kind="kind", days="interval_days", weeks="interval_weeks",
                  months="interval_months", years="interval_years") -> tuple[Column, Column]:
    """(day count, month count) of a rule; the other one is 0, both null
    when the rule's own interval is null or the kind unknown."""
    k = F.col(kind) if isinstance(kind, str) else kind
    c = lambda x: F.col(x) if isinstance(x, str) else x
    n_days = (F.when(k == "INTERVAL_DAYS", c(days))
              .when(k == "WEEKLY", c(weeks) * 7)
              .when(k.isin("MONTHLY", "YEARLY"), F.lit(0)))
    n_months = (F.when(k == "MONTHLY", c(months))
                .when(k == "YEARLY", c(years) * 12)
                .when(k.isin("INTERVAL_DAYS", "WEEKLY"), F.lit(0)))
    valid = n_days.isNotNull() & n_months.isNotNull()
    return F.when(valid, n_days), F.when(valid, n_months)


def add_rule_interval(anchor, n_days, n_months) -> Column:
    """anchor + n_months months + n_days days (one of the two is zero)."""
    a = F.col(anchor) if isinstance(anchor, str) else anchor
    d = F.col(n_days) if isinstance(n_days, str) else n_days
    m = F.col(n_months) if isinstance(n_months, str) else n_months
    by_months = a + F.make_ym_interval(F.lit(0), m.cast("int"))
    return F.when(m != 0, by_months).otherwise(
        a + F.make_dt_interval(d.cast("long")))
