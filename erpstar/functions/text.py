"""String helpers: white-space trimming, HTML escaping, area labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (Java's (?U)\s) plus the ASCII separators 0x1C-0x1F,
# which Python's str.strip() also removes.  Spark's trim() only removes
# spaces, so tabs and newlines need this pattern.
_WS = r"[\s\x{1C}-\x{1F}]"
_EDGE_WS = rf"(?U)^{_WS}+|{_WS}+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


# HTML escapes for text and attribute values; '&' must be replaced first.
HTML_ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"),
                ('"', "&quot;"), ("'", "&#39;")]
NULL_MARK = "—"  # shown for missing values


def html_escape(c) -> Column:
    """HTML-escape a value; null shows as an em dash."""
    out = _col(c).cast("string")
    for raw, escaped in HTML_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return F.coalesce(out, F.lit(NULL_MARK))


def area_of(department_name="department_name", area_label="area_label") -> Column:
    """Department name, else area label, else ''; empty counts as missing."""
    return F.coalesce(F.nullif(_col(department_name), F.lit("")),
                      F.nullif(_col(area_label), F.lit("")), F.lit(""))
