"""Warehouse facts: document lines and stock movements.

Every code lookup is a left join on the code's key (see
:func:`erpstar.functions.code_key`); a failed lookup leaves a null key,
never an "unknown" member.  Calendar keys need no join: the key is the
date's yyyymmdd number when the date lies inside the calendar.

Dimension sides are broadcast only after their row count has been checked
against ``broadcast_rows`` and their estimated size against
``BROADCAST_BYTES``; bigger dimensions take a shuffled join, where adaptive
execution splits skewed fact partitions (a few articles and one customer
carry a large share of the lines).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from erpstar.functions import CALENDAR_END, CALENDAR_START, code_key, date_key, is_blank
from erpstar.operators.keys import row_ids

# Largest join side sent by broadcast, in rows and in bytes.
DEFAULT_BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 128 << 20
# Bytes reckoned for a text cell (the longest declared code or name) and
# for any other.
TEXT_BYTES, OTHER_BYTES = 80, 16


def row_bytes(df: DataFrame) -> int:
    """Estimated bytes of one row of ``df``."""
    return sum(TEXT_BYTES if isinstance(f.dataType, StringType) else OTHER_BYTES for f in df.schema)


def maybe_broadcast(df: DataFrame, max_rows: int, rows: int | None = None) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows that together
    stay within ``BROADCAST_BYTES``; ``rows`` is its known row count,
    counted here when not given."""
    rows = df.count() if rows is None else rows
    return F.broadcast(df) if rows <= min(max_rows, BROADCAST_BYTES // row_bytes(df)) else df


def code_lookup(facts: DataFrame, code_col: str, dim: DataFrame, dim_code: str,
                dim_key: str, out_key: str, broadcast_rows: int,
                dim_rows: int | None = None) -> DataFrame:
    """Add ``out_key`` = the dimension key whose code equals ``code_col``
    ignoring case, accents and trailing spaces; null when none does."""
    side = dim.select(code_key(dim_code).alias("_lk"), F.col(dim_key).alias(out_key))
    side = maybe_broadcast(side, broadcast_rows, dim_rows)
    return (facts.withColumn("_lk", code_key(code_col))
            .join(side, "_lk", "left").drop("_lk"))


HEADER_KEY = ["tipodoc", "esanno", "numerodoc"]


def header_join(docrig: DataFrame, doctes: DataFrame, header_cols: list[str]) -> DataFrame:
    """Lines paired with every header of the same (tipodoc, esanno,
    numerodoc) up to case, accents and trailing spaces.  Headers with a
    blank type match nothing; lines without a header are dropped and a
    repeated header repeats its lines."""
    hdr = doctes.filter(~is_blank("tipodoc")).select(
        *[code_key(c).alias(f"_hk{i}") for i, c in enumerate(HEADER_KEY)],
        *[F.col(c).alias(f"_h_{c}") for c in header_cols])
    lines = docrig.select("*", *[code_key(c).alias(f"_hk{i}") for i, c in enumerate(HEADER_KEY)])
    # the number comes first: it tells most documents apart, so sorting rarely looks further
    keys = [f"_hk{i}" for i in reversed(range(len(HEADER_KEY)))]
    return lines.join(hdr, keys, "inner").drop(*keys)


FACT_DOCRIG_COLUMNS = [
    "fact_id", "tipodoc", "esanno", "numerodoc", "numeroriga", "doc_date_key",
    "deliv_date_key", "customer_key", "article_key", "warehouse_key", "tipodoc_key",
    "codicecf", "codicearti", "magpartenz", "magarrivo", "lotto", "quantita",
    "quantitare", "prezzoun", "prezzotot", "scontiv", "aliiva", "valuta", "cambio",
    "eurocambio"]


# Dimension keys of a document line: line or header code, dimension, and
# the dimension's code column.
DOCRIG_LOOKUPS = {
    "customer_key": ("codicecf", "dim_customer", "codice"),
    "article_key": ("codicearti", "dim_article", "codicearti"),
    "warehouse_key": ("magpartenz", "dim_warehouse", "codice"),
    "tipodoc_key": ("tipodoc", "dim_tipodoc", "tipodoc"),
}


def docrig_lines(docrig: DataFrame, doctes: DataFrame, dims, keys: list[str],
                 start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
                 broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                 dim_rows: dict[str, int] | None = None) -> DataFrame:
    """Lines joined to their headers, with calendar keys and only the
    dimension keys in ``keys`` looked up (a subset of
    :data:`DOCRIG_LOOKUPS`).  A report that needs one key then pays for
    one lookup join instead of four; the rows are those of the fact, with
    the header's ``datadoc`` and ``dataconseg`` beside the calendar keys."""
    rows = dim_rows or {}
    header_cols = ["datadoc", "dataconseg", "codicecf", "valuta", "cambio", "eurocambio"]
    f = header_join(docrig, doctes, header_cols)
    f = (f.withColumnsRenamed({f"_h_{c}": c for c in header_cols})
         .withColumn("doc_date_key", date_key("datadoc", start, end))
         .withColumn("deliv_date_key", date_key("dataconseg", start, end)))
    for key in keys:
        code, dim, dim_code = DOCRIG_LOOKUPS[key]
        f = code_lookup(f, code, dims[dim], dim_code, key, key, broadcast_rows, rows.get(dim))
    return f


def fact_docrig(docrig: DataFrame, doctes: DataFrame, dim_customer: DataFrame,
                dim_article: DataFrame, dim_warehouse: DataFrame, dim_tipodoc: DataFrame,
                start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
                broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                dim_rows: dict[str, int] | None = None) -> DataFrame:
    """Document-line fact: lines joined to headers, keys looked up."""
    dims = {"dim_customer": dim_customer, "dim_article": dim_article,
            "dim_warehouse": dim_warehouse, "dim_tipodoc": dim_tipodoc}
    f = docrig_lines(docrig, doctes, dims, list(DOCRIG_LOOKUPS), start, end, broadcast_rows,
                     dim_rows)
    return row_ids(f, "fact_id").select(FACT_DOCRIG_COLUMNS)


FACT_MAGMOV_COLUMNS = [
    "fact_id", "mov_id", "mov_date_key", "customer_key", "article_key", "warehouse_key",
    "causale_key", "codicecf", "codicearti", "magazzino", "codcausale", "lotto",
    "quantita", "quantitare", "qtaindist", "valore", "ultcosto", "ordin", "impegn",
    "qtacar", "qtascar", "qtatcar", "qtatscar", "qtaret"]


# Dimension keys of a stock movement, as for document lines.
MAGMOV_LOOKUPS = {
    "customer_key": ("codicecf", "dim_customer", "codice"),
    "article_key": ("codicearti", "dim_article", "codicearti"),
    "warehouse_key": ("magazzino", "dim_warehouse", "codice"),
    "causale_key": ("codcausale", "dim_causale_mag", "codice"),
}


def magmov_lines(magmov: DataFrame, dims, keys: list[str],
                 start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
                 broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                 dim_rows: dict[str, int] | None = None) -> DataFrame:
    """Stock movements with their calendar key and only the dimension keys
    in ``keys`` looked up (a subset of :data:`MAGMOV_LOOKUPS`)."""
    rows = dim_rows or {}
    f = (magmov.withColumn("mov_id", F.col("id"))
         .withColumn("mov_date_key", date_key("datamov", start, end)))
    for key in keys:
        code, dim, dim_code = MAGMOV_LOOKUPS[key]
        f = code_lookup(f, code, dims[dim], dim_code, key, key, broadcast_rows, rows.get(dim))
    return f


def fact_magmov(magmov: DataFrame, dim_customer: DataFrame, dim_article: DataFrame,
                dim_warehouse: DataFrame, dim_causale_mag: DataFrame,
                start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
                broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                dim_rows: dict[str, int] | None = None) -> DataFrame:
    """Stock-movement fact: every movement, duplicates included, with its
    calendar, customer, article, warehouse and reason keys."""
    dims = {"dim_customer": dim_customer, "dim_article": dim_article,
            "dim_warehouse": dim_warehouse, "dim_causale_mag": dim_causale_mag}
    f = magmov_lines(magmov, dims, list(MAGMOV_LOOKUPS), start, end, broadcast_rows, dim_rows)
    return row_ids(f, "fact_id").select(FACT_MAGMOV_COLUMNS)


def by_year(fact: DataFrame, date_key_column: str, wanted: Column | None = None) -> DataFrame:
    """The fact plus ``year_num``, the year of a calendar key, with rows of a
    year brought together for writing one folder per year.  Large years are
    spread over several tasks.  Row ids are given anew after that exchange.

    Only rows that are ``wanted`` are built: without the old row ids, Spark
    applies a condition on dates before it joins and looks up keys."""
    rows = fact.drop("fact_id")
    dealt = ((rows if wanted is None else rows.where(wanted))
             .withColumn("year_num", F.floor(F.col(date_key_column) / 10000).cast("int"))
             .hint("rebalance", F.col("year_num")))
    return row_ids(dealt, "fact_id").select(*fact.columns, "year_num")
