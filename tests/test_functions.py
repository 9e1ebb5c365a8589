"""Column expressions on small rows, odd ones included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from erpstar.functions import (add_rule_interval, amount_eur, area_of, code_key, date_key,
                               html_escape, normalize_address_list, rule_interval, strip_ws)


def test_address_list_normalised(spark):
    df = spark.createDataFrame(
        [(" A@example.com, b@example.com,,a@EXAMPLE.com ",), (None,), (" ,\t, ",),
         ("x@example.com\t",)], "s string")
    got = [r.a for r in df.select(normalize_address_list("s").alias("a")).collect()]
    assert got == [["A@example.com", "b@example.com"], [], [], ["x@example.com"]]


def test_html_escape_and_null_mark(spark):
    df = spark.createDataFrame([("<a&'b'>",), ('"q"',), (None,)], "s string")
    got = [r.e for r in df.select(html_escape("s").alias("e")).collect()]
    assert got == ["&lt;a&amp;&#39;b&#39;&gt;", "&quot;q&quot;", "—"]


def test_area_prefers_department_then_label(spark):
    df = spark.createDataFrame([("", "X"), (None, None), ("Dep", "X"), (" ", "X")],
                               "department_name string, area_label string")
    got = [r.a for r in df.select(area_of().alias("a")).collect()]
    assert got == ["X", "", "Dep", " "]


def test_strip_unicode_whitespace(spark):
    df = spark.createDataFrame([("\t a@b.c \n",), (" a@b.c ",)], "s string")
    assert [r.t for r in df.select(strip_ws("s").alias("t")).collect()] == ["a@b.c", "a@b.c"]


def test_amount_uses_factor_unless_missing_or_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("100"), None), (Decimal("100"), Decimal("0")), (Decimal("100"), Decimal("1.1")),
         (None, Decimal("2"))], "prezzotot decimal(18,8), eurocambio decimal(18,6)")
    got = [r.a for r in df.select(amount_eur().alias("a")).collect()]
    assert got == [Decimal("100"), Decimal("100"), Decimal("110"), None]
    assert df.select(amount_eur().alias("a")).schema["a"].dataType.simpleString() == \
        "decimal(37,14)"


def test_date_key_inside_calendar_only(spark):
    df = spark.createDataFrame([(dt.date(2025, 11, 19),), (dt.date(2014, 12, 31),), (None,),
                                (dt.date(2036, 1, 1),)], "d date")
    assert [r.k for r in df.select(date_key("d").alias("k")).collect()] == [20251119, None, None,
                                                                             None]


def test_codes_match_ignoring_case_accents_trailing_spaces(spark):
    df = spark.createDataFrame([("a3 ", "A3"), ("Àb", "ab"), (" a", "a"), ("a", None)],
                               "x string, y string")
    got = [r.m for r in df.select((code_key("x") == code_key("y")).alias("m")).collect()]
    assert got == [True, True, False, None]


def test_code_keys_are_plain_text_and_match_as_the_collation_does(spark):
    pairs = [("Straße", "STRASSE"), ("Ærø", "aero"), ("ŁÓDŹ ", "lodz"), ("ΆΛΦΑΣ", "αλφας"), ("Ёлка", "елка"), ("й", "и"),
             ("e\u0301", "E"), ("a\u0001", "A"), ("ａ１", "A1"), ("a\t", "a"), ("a-1", "a1"), ("", "  "), ("ñ", "m")]
    df = spark.createDataFrame(pairs, "x string, y string")
    assert df.select(code_key("x").alias("k")).schema["k"].dataType == StringType()
    by_key = df.select((code_key("x") == code_key("y")).alias("m")).collect()
    collated = df.select((F.collate("x", "UNICODE_CI_AI_RTRIM") == F.collate("y", "UNICODE_CI_AI_RTRIM")).alias("m")).collect()
    assert by_key == collated


def test_month_steps_clamp_and_keep_time(spark):
    df = spark.createDataFrame(
        [("MONTHLY", None, None, 1, None, dt.datetime(2025, 1, 31, 8)),
         ("YEARLY", None, None, None, 1, dt.datetime(2024, 2, 29, 8)),
         ("WEEKLY", None, 2, None, None, dt.datetime(2025, 3, 1, 8)),
         ("INTERVAL_DAYS", 45, None, None, None, dt.datetime(2026, 1, 1, 8)),
         ("MONTHLY", None, None, None, None, dt.datetime(2026, 1, 1, 8)),
         ("WEEKLY", 3, None, None, None, dt.datetime(2026, 1, 1, 8))],
        "kind string, interval_days int, interval_weeks int, interval_months int, "
        "interval_years int, anchor timestamp_ntz")
    d, m = rule_interval()
    got = [r.n for r in df.select(add_rule_interval(F.col("anchor"), d, m).alias("n")).collect()]
    assert got == [dt.datetime(2025, 2, 28, 8), dt.datetime(2025, 2, 28, 8),
                   dt.datetime(2025, 3, 15, 8), dt.datetime(2026, 2, 15, 8), None, None]
