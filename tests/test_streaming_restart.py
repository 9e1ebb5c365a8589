"""Streamed sales reports equal the batch ones after a stop during which
lines, customers and articles were added."""

import os

import pytest
from pyspark.sql import functions as F

from erpstar.plans import warehouse_jobs as W
from erpstar.streaming import jobs as S

TABLES = ["anagrafe", "magart", "maggrp", "magcls", "magana", "doctes", "docrig"]


@pytest.mark.parametrize("stream, batch", [
    (S.sales_by_month_customer_stream, W.sales_by_month_customer),
    (S.sales_by_month_group_class_stream, W.sales_by_month_group_class)])
def test_restart_with_new_dimension_rows(spark, data_root, tmp_path, stream, batch):
    part = {"anagrafe": F.crc32("codice") % 3 > 0, "magart": F.crc32("codice") % 3 > 0,
            "docrig": F.crc32("numerodoc") % 2 > 0}
    tables = {t: spark.read.parquet(os.path.join(data_root, "sf0.001", f"{t}.parquet")) for t in TABLES}
    for name, df in tables.items():
        df.where(part.get(name, F.lit(True))).write.parquet(f"{tmp_path}/in/{name}.parquet")
    stream(spark, f"{tmp_path}/in", f"{tmp_path}/work")
    for name, first in part.items():
        tables[name].where(~first).write.mode("append").parquet(f"{tmp_path}/in/{name}.parquet")
    got, expected = stream(spark, f"{tmp_path}/in", f"{tmp_path}/work"), batch(spark, f"{tmp_path}/in")
    got = got.select(expected.columns)
    assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0
    assert expected.count() > 0
