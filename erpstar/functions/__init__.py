"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it runs inside whole-stage code generation; no Python UDFs.
"""

from erpstar.functions.codes import code_key, clean_code, is_blank
from erpstar.functions.calendar import date_key, CALENDAR_START, CALENDAR_END
from erpstar.functions.money import amount_eur
from erpstar.functions.intervals import add_rule_interval, rule_interval
from erpstar.functions.text import strip_ws, html_escape, area_of
from erpstar.functions.recipients import normalize_address_list

__all__ = [
    "code_key", "clean_code", "is_blank", "date_key", "CALENDAR_START",
    "CALENDAR_END", "amount_eur", "add_rule_interval", "rule_interval",
    "strip_ws", "html_escape", "area_of", "normalize_address_list",
]
