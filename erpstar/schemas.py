"""Declared schemas of the input tables.

Each table is a list of ``Column`` specs: name, Spark SQL type, declared
maximum length for strings (``None`` when unbounded) and whether the
column may hold nulls.  The types are applied on read (see
:func:`erpstar.sources.tables.scan_table`) and the lengths and null rules
are checked by :func:`erpstar.operators.constraints.check_constraints`.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    length: int | None = None
    nullable: bool = True


def _cols(spec: str) -> list[Column]:
    """Parse ``"name type[(len)][!]"`` entries separated by commas.

    ``str(n)`` is a string of at most n characters, a trailing ``!`` marks
    a never-null column.
    """
    out = []
    for item in re.split(r",(?![^(]*\))", spec):
        item = item.strip()
        if not item:
            continue
        name, typ = item.split(" ", 1)
        nullable = not typ.endswith("!")
        typ = typ.rstrip("!")
        length = None
        if typ.startswith("str("):
            length = int(typ[4:-1])
            typ = "string"
        elif typ.startswith("dec("):
            typ = "decimal(" + typ[4:]
        elif typ == "ts":
            typ = "timestamp_ntz"
        out.append(Column(name, typ, length, nullable))
    return out


# ERP staging tables (inputs of the warehouse refresh).
STAGING: dict[str, list[Column]] = {
    "anagrafe": _cols(
        "codice str(6)!, descrizion str(50), supragsoc str(40), partiva str(28),"
        " codfiscale str(16), estero tinyint, statocf str(1), codnazione str(3),"
        " codiceiso str(2), localita str(40), prov str(2), cap str(5),"
        " indirizzo str(50), telefono str(16), email str(80), cli_pa tinyint,"
        " dtultagg date"),
    "magart": _cols(
        "codice str(20)!, descrizion str(50), unmisura str(2), gruppo str(5),"
        " classe str(5), classeabc str(1), statoart str(1), pesounit dec(18,6),"
        " qtaconf dec(18,6), ubicazione str(6), marca str(3), cer str(6),"
        " timestamp ts, username str(20)"),
    "magana": _cols(
        "codice str(5)!, descrizion str(50), fiscale tinyint, nonfiscale tinyint,"
        " cantiere str(12), vds str(11), timestamp_row ts, username str(20)"),
    "maggrp": _cols("codice str(5)!, descrizion str(30), livello int"),
    "magcls": _cols("codice str(5)!, descrizion str(60), livello int"),
    "caumag": _cols(
        "codice str(5)!, descrizion str(80), magpflag tinyint, magaflag tinyint,"
        " clifor smallint, ppordin str(1), ppimpegn str(1), pcordin str(1),"
        " pcimpegn str(1), apordin str(1), apimpegn str(1), acordin str(1),"
        " acimpegn str(1), timestamp_row ts, username str(20)"),
    "lotti": _cols(
        "codicearti str(20)!, codice str(20)!, descrizion str(50), datascad date,"
        " timestamp_row ts, username str(20)"),
    "doctes": _cols(
        "tipodoc str(2), esanno str(4), numerodoc str(20), datadoc date,"
        " dataconseg date, codicecf str(6), valuta str(3), cambio dec(18,8),"
        " eurocambio dec(18,6)"),
    "docrig": _cols(
        "tipodoc str(2)!, esanno str(4)!, numerodoc str(20)!, numeroriga int!,"
        " codicearti str(20), magpartenz str(5), magarrivo str(5), lotto str(20),"
        " quantita dec(18,6), quantitare dec(18,6), prezzoun dec(18,8),"
        " prezzotot dec(18,8), scontiv dec(18,8), aliiva str(3)"),
    "magmov": _cols(
        "id bigint, datamov date, codicecf str(6), codicearti str(20),"
        " magazzino str(5), codcausale str(5), lotto str(20), quantita dec(18,6),"
        " quantitare dec(18,6), qtaindist dec(18,6), valore dec(18,6),"
        " ultcosto dec(18,6), ordin smallint, impegn smallint, qtacar smallint,"
        " qtascar smallint, qtatcar smallint, qtatscar smallint, qtaret smallint"),
}

# Operational maintenance tables (inputs and outputs of the reminder job).
MAINTENANCE: dict[str, list[Column]] = {
    "departments": _cols("id bigint!, name string"),
    "operators": _cols("id bigint!, first_name string, last_name string, email string"),
    "maintenance_tasks": _cols(
        "id bigint!, title str(255)!, notes_oper string, estimated_minutes int,"
        " department_id bigint, area_label str(120), responsible_operator_id bigint,"
        " active tinyint!, created_at ts!, updated_at ts!"),
    "maintenance_rules": _cols(
        "id bigint!, task_id bigint!, kind string!, interval_days int,"
        " interval_weeks int, interval_months int, interval_years int,"
        " window_days int, active tinyint!, created_at ts!"),
    "maintenance_events": _cols(
        "id bigint!, task_id bigint!, done_at ts!, done_by_operator_id bigint,"
        " notes string"),
    "maintenance_notification_log": _cols(
        "id bigint!, task_id bigint!, recipient_email str(190)!, sent_at ts!,"
        " subject str(255), reason str(64)"),
}

TABLES: dict[str, list[Column]] = {**STAGING, **MAINTENANCE}

# The four schedule rule kinds and the interval column each one reads.
RULE_KINDS = {
    "INTERVAL_DAYS": "interval_days",
    "WEEKLY": "interval_weeks",
    "MONTHLY": "interval_months",
    "YEARLY": "interval_years",
}


def struct_type(table: str) -> T.StructType:
    """The declared schema of ``table`` as a Spark ``StructType``."""
    fields = [T.StructField(c.name, spark_type(c.type), c.nullable)
              for c in TABLES[table]]
    return T.StructType(fields)


_SIMPLE_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "tinyint": T.ByteType(), "smallint": T.ShortType(), "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(), "double": T.DoubleType(),
    "boolean": T.BooleanType(),
}


def spark_type(name: str) -> T.DataType:
    """Spark type for a declared type name such as ``decimal(18,6)``."""
    if name.startswith("decimal("):
        precision, scale = name[8:-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def column_names(table: str) -> list[str]:
    return [c.name for c in TABLES[table]]
