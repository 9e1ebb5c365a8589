"""Warehouse dimensions: the calendar, seven master-data dimensions and the
document-type dimension.

Master-data dimensions copy their staging table unfiltered, rename a few
columns and add a surrogate key.  Codes that collide when case, accents
and trailing spaces are ignored would make lookups ambiguous, so building
a dimension over such a table raises :class:`DuplicateKeyError`.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpstar.functions import CALENDAR_END, CALENDAR_START, clean_code, code_key, is_blank
from erpstar.operators.keys import (KeyedTable, bucket_counts, default_buckets,
                                    bucket_counts_many,
                                    number_rows)
from erpstar.sources.tables import apply_schema


class DuplicateKeyError(ValueError):
    """Two rows of a dimension have the same natural key."""


@dataclass(frozen=True)
class DimensionSpec:
    name: str
    source: str
    key: str
    natural_key: tuple[str, ...]
    renames: dict[str, str] = field(default_factory=dict)


_STAMP_RENAMES = {"timestamp_row": "timestamp_src", "username": "username_src"}

# The seven master-data dimensions: output name, staging table, surrogate
# key, natural key (staging names) and column renames.
DIMENSIONS: dict[str, DimensionSpec] = {
    "dim_customer": DimensionSpec(
        "dim_customer", "anagrafe", "customer_key", ("codice",),
        {"partiva": "partita_iva", "codfiscale": "codice_fiscale", "statocf": "stato_cf",
         "codnazione": "cod_nazione", "codiceiso": "cod_iso", "prov": "provincia",
         "dtultagg": "dt_ult_agg"}),
    "dim_article": DimensionSpec(
        "dim_article", "magart", "article_key", ("codice",),
        {"codice": "codicearti", "timestamp": "timestamp_src", "username": "username_src"}),
    "dim_warehouse": DimensionSpec(
        "dim_warehouse", "magana", "warehouse_key", ("codice",), _STAMP_RENAMES),
    "dim_causale_mag": DimensionSpec(
        "dim_causale_mag", "caumag", "causale_key", ("codice",), _STAMP_RENAMES),
    "dim_lotto": DimensionSpec(
        "dim_lotto", "lotti", "lotto_key", ("codicearti", "codice"), _STAMP_RENAMES),
    "dim_art_group": DimensionSpec("dim_art_group", "maggrp", "art_group_key", ("codice",)),
    "dim_art_class": DimensionSpec("dim_art_class", "magcls", "art_class_key", ("codice",)),
}


def collated_groups(df: DataFrame, cols: list[str]) -> DataFrame:
    """Groups of rows whose ``cols`` are equal ignoring case, accents and
    trailing spaces: the distinct exact spellings (as structs) and the row
    count.  Rows are first counted per exact spelling with a hash
    aggregate, so only the distinct spellings reach the collated grouping.
    """
    exact = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows"))
    return (exact.groupBy(*[code_key(c).alias(f"_k{i}") for i, c in enumerate(cols)])
            .agg(F.array_sort(F.collect_list(F.struct(*cols))).alias("spellings"),
                 F.sum("_rows").alias("rows")))


def duplicate_code_rows(df: DataFrame, cols: list[str], limit: int = 3) -> DataFrame:
    """Up to ``limit`` colliding natural-key groups, shaped for
    :func:`erpstar.operators.keys.bucket_counts`."""
    dup = collated_groups(df, cols).filter(F.col("rows") > 1).limit(limit)
    return dup.select(F.lit("duplicate").alias("_kind"), F.lit(0).alias("_b"),
                      F.col("rows").cast("bigint").alias("_n"),
                      F.to_json("spellings").alias("_s"))


def duplicate_key_error(df: DataFrame, cols: list[str], table: str, found: list) -> DuplicateKeyError:
    """The error for colliding groups of which ``found`` are examples; counts them all."""
    total = collated_groups(df, cols).filter(F.col("rows") > 1).count()
    return DuplicateKeyError(f"{table}: {total} duplicate natural keys {tuple(cols)}, such as "
                             f"{[r._s for r in found]}; the query code_collisions lists colliding codes")


def assert_unique_codes(df: DataFrame, cols: list[str], table: str) -> None:
    """Raise when two rows share a natural key up to case, accents and
    trailing spaces (exact repeats included)."""
    found = duplicate_code_rows(df, cols).collect()
    if found:
        raise duplicate_key_error(df, cols, table, found)


def build_dimension_keyed(staging: DataFrame, spec: DimensionSpec,
                          check: bool = True) -> KeyedTable:
    """Typed, renamed copy of ``staging`` with a surrogate key in front,
    and its row count.  The duplicate-key check and the per-bucket row
    counts for the keys run as one job."""
    typed = apply_schema(staging, spec.source)
    nk = list(spec.natural_key)
    extra = duplicate_code_rows(typed, nk) if check else None
    sizes, dups = bucket_counts(typed, nk, default_buckets(typed), extra)
    if dups:
        raise duplicate_key_error(typed, nk, spec.source, dups)
    keyed = number_rows(typed, nk, spec.key, sizes)
    cols = [F.col(spec.key)] + [F.col(c).alias(spec.renames.get(c, c)) for c in typed.columns]
    return KeyedTable(keyed.df.select(cols), keyed.rows)


def build_dimensions_keyed(staging: dict[str, DataFrame], names: list[str],
                           check: bool = True) -> dict[str, KeyedTable]:
    """Several master-data dimensions; all duplicate-key checks and key
    counts run as one job."""
    typed, requests = {}, {}
    for name in names:
        spec = DIMENSIONS[name]
        nk = list(spec.natural_key)
        typed[name] = apply_schema(staging[spec.source], spec.source)
        requests[name] = (typed[name], nk, duplicate_code_rows(typed[name], nk) if check else None)
    counted = bucket_counts_many(requests)
    out = {}
    for name in names:
        spec = DIMENSIONS[name]
        sizes, dups = counted[name]
        if dups:
            raise duplicate_key_error(typed[name], list(spec.natural_key), spec.source, dups)
        keyed = number_rows(typed[name], list(spec.natural_key), spec.key, sizes)
        cols = [F.col(spec.key)] + [F.col(c).alias(spec.renames.get(c, c))
                                    for c in typed[name].columns]
        out[name] = KeyedTable(keyed.df.select(cols), keyed.rows)
    return out


def build_dimension(staging: DataFrame, spec: DimensionSpec, check: bool = True) -> DataFrame:
    """Typed, renamed copy of ``staging`` with a surrogate key in front."""
    return build_dimension_keyed(staging, spec, check).df


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    n_days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    days = spark.range(n_days).select(d.alias("full_date"))
    dow = F.dayofweek("full_date")  # 1 = Sunday .. 7 = Saturday
    return days.select(
        (F.year("full_date") * 10000 + F.month("full_date") * 100
         + F.dayofmonth("full_date")).cast("int").alias("date_key"),
        "full_date",
        F.year("full_date").cast("smallint").alias("year_num"),
        F.month("full_date").cast("tinyint").alias("month_num"),
        F.dayofmonth("full_date").cast("tinyint").alias("day_num"),
        F.date_format("full_date", "yyyy-MM").alias("year_month"),
        F.quarter("full_date").cast("tinyint").alias("quarter_num"),
        dow.cast("tinyint").alias("day_of_week"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.when(dow.isin(1, 7), 1).otherwise(0).cast("tinyint").alias("is_weekend"),
    )


# Document-type classification: codes, fiscal type, direction, flag set.
TIPODOC_CLASSES = [
    (("OC", "OF", "OR", "OX"), "ORDINE", "OUT", "is_order"),
    (("FA", "FB", "FI"), "FATTURA", "OTHER", "is_invoice"),
    (("DD", "DT"), "DDT", "OUT", "is_ddt"),
    (("AI", "AF", "NA"), "ALTRO", "IN", None),
]
TIPODOC_DEFAULT = ("ALTRO", "OTHER")


def classify_tipodoc(code) -> tuple:
    """(tipo_fiscale, direction, is_order, is_invoice, is_ddt) columns."""
    k = code_key(code)
    tipo = direction = None
    flags = {}
    for codes, fiscal, dirn, flag in TIPODOC_CLASSES:
        hit = k.isin(*[code_key(F.lit(c)) for c in codes])
        tipo = F.when(hit, fiscal) if tipo is None else tipo.when(hit, fiscal)
        direction = F.when(hit, dirn) if direction is None else direction.when(hit, dirn)
        if flag:
            flags[flag] = F.when(hit, 1).otherwise(0).cast("tinyint")
    return (tipo.otherwise(TIPODOC_DEFAULT[0]), direction.otherwise(TIPODOC_DEFAULT[1]),
            flags["is_order"], flags["is_invoice"], flags["is_ddt"])


def dim_tipodoc_keyed(doctes: DataFrame) -> KeyedTable:
    """Distinct non-blank header types, one row per type up to case,
    accents and trailing spaces, each classified; with its row count."""
    spellings = doctes.select("tipodoc").filter(~is_blank("tipodoc")).distinct()
    types = (spellings.groupBy(code_key("tipodoc").alias("_k"))
             .agg(F.min(clean_code("tipodoc")).alias("tipodoc"))
             .select("tipodoc"))
    sizes, _ = bucket_counts(types, ["tipodoc"], default_buckets(types))
    keyed = number_rows(types, ["tipodoc"], "tipodoc_key", sizes)
    tipo, direction, is_order, is_invoice, is_ddt = classify_tipodoc(F.col("tipodoc"))
    return KeyedTable(keyed.df.select(
        "tipodoc_key", "tipodoc", F.col("tipodoc").alias("descrizione"),
        tipo.alias("tipo_fiscale"), direction.alias("direction"),
        is_order.alias("is_order"), is_invoice.alias("is_invoice"), is_ddt.alias("is_ddt")),
        keyed.rows)


def dim_tipodoc(doctes: DataFrame) -> DataFrame:
    """Distinct non-blank header types, one row per type up to case,
    accents and trailing spaces, each classified."""
    return dim_tipodoc_keyed(doctes).df
