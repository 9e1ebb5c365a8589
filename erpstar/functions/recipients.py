"""Address-list settings.

A setting such as ``' A@example.com, b@example.com,,a@EXAMPLE.com '`` is
split on commas, each part is trimmed of white space, empty parts are
dropped and a part whose lower-cased form was already kept is dropped too.
The first spelling and the original order survive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from erpstar.functions.text import strip_ws


def normalize_address_list(c) -> Column:
    """array<string> of distinct addresses; null gives an empty array."""
    c = F.col(c) if isinstance(c, str) else c
    parts = F.transform(F.split(F.coalesce(c, F.lit("")), ","), strip_ws)
    kept = F.filter(parts, lambda x: x != F.lit(""))
    lowered = F.transform(kept, F.lower)
    # keep an element only where its lower-cased form first occurs
    return F.filter(kept, lambda x, i: F.array_position(lowered, F.lower(x)) == i + 1)
