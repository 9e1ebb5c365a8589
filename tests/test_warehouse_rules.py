"""Warehouse rules on small hand-built staging rows (codes and names are
made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from erpstar import schemas
from erpstar.operators import dimensions as D
from erpstar.operators import facts as FA
from erpstar.operators import reports as R
from erpstar.operators.keys import surrogate_keys


def table(spark, name, rows):
    """A staging table with the declared schema; unspecified columns null."""
    cols = schemas.column_names(name)
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, schemas.struct_type(name).simpleString()
                                 .replace("struct<", "").rstrip(">").replace(":", " "))


def dims(spark, customers, articles, warehouses, headers):
    return {
        "dim_customer": D.build_dimension(table(spark, "anagrafe", customers),
                                          D.DIMENSIONS["dim_customer"]),
        "dim_article": D.build_dimension(table(spark, "magart", articles),
                                         D.DIMENSIONS["dim_article"]),
        "dim_warehouse": D.build_dimension(table(spark, "magana", warehouses),
                                           D.DIMENSIONS["dim_warehouse"]),
        "dim_tipodoc": D.dim_tipodoc(headers),
    }


def hdr(tipodoc, num, datadoc, codicecf="C1", eurocambio=None):
    return {"tipodoc": tipodoc, "esanno": "2025", "numerodoc": num, "datadoc": datadoc,
            "codicecf": codicecf, "eurocambio": eurocambio}


def line(tipodoc, num, row, art="A3", total="100"):
    return {"tipodoc": tipodoc, "esanno": "2025", "numerodoc": num, "numeroriga": row,
            "codicearti": art, "quantita": Decimal("1"), "prezzotot": Decimal(total)}


@pytest.fixture(scope="module")
def sample(spark):
    headers = table(spark, "doctes", [
        hdr("OC", "1", dt.date(2025, 3, 1)),
        hdr("oc", "2", dt.date(2025, 3, 2), eurocambio=Decimal("1.1")),
        hdr("FA", "3", dt.date(2025, 3, 3), eurocambio=Decimal("0")),
        hdr("FA", "3", dt.date(2025, 3, 4)),                      # repeated key
        hdr("DD", "4", dt.date(2014, 12, 31)),                    # before the calendar
        hdr("DD", "5", None, codicecf="ZZ"),                      # undated, unknown customer
        hdr("", "6", dt.date(2025, 3, 6)), hdr(" ", "7", dt.date(2025, 3, 6)),
        hdr(None, "8", dt.date(2025, 3, 6)),
    ])
    lines = table(spark, "docrig", [
        line("OC", "1", 1, art="a3 "), line("OC", "2", 1), line("FA", "3", 1),
        line("DD", "4", 1), line("DD", "5", 1, art="OLD-1"), line("XX", "9", 1),
        line("OC", "1", 1, art="a3 "),                            # exact duplicate line
    ])
    d = dims(spark, [{"codice": "C1", "descrizion": "Uno"}],
             [{"codice": "A3", "gruppo": "g1 ", "classe": "K9"}],
             [{"codice": "W1"}], headers)
    fact = FA.fact_docrig(lines, headers, d["dim_customer"], d["dim_article"],
                          d["dim_warehouse"], d["dim_tipodoc"])
    groups = D.build_dimension(table(spark, "maggrp", [{"codice": "G1", "descrizion": "Grp"}]),
                               D.DIMENSIONS["dim_art_group"])
    classes = D.build_dimension(table(spark, "magcls", [{"codice": "K1"}]),
                                D.DIMENSIONS["dim_art_class"])
    return {"headers": headers, "lines": lines, "fact": fact, "groups": groups,
            "classes": classes, **d}


def test_tipodoc_collapses_spellings_and_drops_blank(sample):
    rows = {r.tipodoc: r for r in sample["dim_tipodoc"].collect()}
    assert set(rows) == {"OC", "FA", "DD"}
    assert (rows["OC"].tipo_fiscale, rows["OC"].direction, rows["OC"].is_order) == \
        ("ORDINE", "OUT", 1)
    assert (rows["FA"].direction, rows["FA"].is_invoice) == ("OTHER", 1)
    assert len({r.tipodoc_key for r in rows.values()}) == 3


def test_fact_pairs_lines_with_every_header(sample):
    f = sample["fact"]
    # 7 lines: one orphan (XX), one with two headers -> 7 - 1 + 1
    assert f.count() == 7
    assert f.filter("numerodoc = '3'").count() == 2
    assert f.select("fact_id").distinct().count() == 7
    # 'a3 ' finds article A3; the unknown article and customer get null keys
    assert f.filter("numerodoc = '1' and article_key is null").count() == 0
    assert f.filter("numerodoc = '5'").select("article_key", "customer_key").first() == (None, None)
    # dates outside the calendar have no key
    assert f.filter("numerodoc in ('4', '5')").filter("doc_date_key is not null").count() == 0


def test_amounts_and_monthly_reports(sample):
    detail = R.fact_docrig_detail(sample["fact"], sample["dim_customer"], sample["dim_article"],
                                  sample["groups"], sample["classes"], sample["dim_warehouse"],
                                  sample["dim_tipodoc"])
    amounts = sorted(float(r.amount_eur) for r in detail.filter("numerodoc = '2'").collect())
    assert amounts == [110.0]
    assert detail.count() == 7
    by_cust = R.sales_by_month_customer(sample["fact"], sample["dim_customer"]).collect()
    assert sum(r.rows_count for r in by_cust) == 5       # undated rows left out
    group = R.sales_by_month_group_class(sample["fact"], sample["dim_article"],
                                         sample["groups"], sample["classes"]).collect()
    g = [r for r in group if r.art_group_code == "G1"][0]
    assert g.art_group_descr == "Grp" and g.art_class_code is None   # class K9 is unknown
    recon = R.reconcile_sales_views(
        R.sales_by_month_group_class(sample["fact"], sample["dim_article"], sample["groups"],
                                     sample["classes"]),
        R.sales_by_month_customer(sample["fact"], sample["dim_customer"]), detail).first()
    assert recon.balanced and recon.detail_rows == 5


def test_surrogate_keys_dense_distinct_and_stable(spark):
    df = spark.range(5000).select(F.format_string("K%05d", "id").alias("code"))
    keyed = surrogate_keys(df, ["code"], "k", offset=10)
    keys = [r.k for r in keyed.collect()]
    assert sorted(keys) == list(range(11, 5011))
    again = {r.code: r.k for r in surrogate_keys(df.repartition(7), ["code"], "k", 10).collect()}
    assert again == {r.code: r.k for r in keyed.collect()}


def test_calendar(spark):
    cal = D.dim_date(spark)
    assert cal.count() == 7670
    leap = cal.filter("date_key = 20240229").first()
    assert (leap.day_name, leap.month_name, leap.day_of_week, leap.is_weekend) == \
        ("Thursday", "February", 5, 0)
    sunday = cal.filter("date_key = 20251116").first()
    assert (sunday.day_of_week, sunday.is_weekend, sunday.quarter_num) == (1, 1, 4)


def test_the_load_error_counts_all_colliding_codes(spark):
    rows = spark.createDataFrame([(f"{c}{i}",) for i in range(5) for c in "aA"], "codice string")
    with pytest.raises(D.DuplicateKeyError, match="5 duplicate natural keys.*code_collisions"):
        D.assert_unique_codes(rows, ["codice"], "magart")
