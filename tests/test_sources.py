"""Reading tables with their declared schema: columns in declared order,
exact values pass, values that would change on the cast fail the job."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from erpstar import schemas
from erpstar.sources.store import TableStore
from erpstar.sources.tables import apply_schema, scan_table


def stored(spark, overrides):
    """A maggrp-shaped frame whose ``livello`` has the given stored type."""
    return spark.createDataFrame(overrides, "livello bigint, descrizion string, codice string")


def test_declared_order_and_exact_values(spark):
    df = apply_schema(stored(spark, [(3, "Group", "G1")]), "maggrp")
    assert df.columns == schemas.column_names("maggrp")
    assert df.first().livello == 3


def test_overflow_fails_the_read(spark):
    df = apply_schema(stored(spark, [(2**40, "Too big", "G2")]), "maggrp")
    with pytest.raises(PySparkException):
        df.collect()


def test_lost_decimal_digits_fail_the_read(spark):
    wide = spark.createDataFrame([("A", Decimal("1.1234567"))],
                                 "codice string, pesounit decimal(20,7)")
    cols = [F.lit(None).cast("string").alias(c.name) for c in schemas.TABLES["magart"]
            if c.name not in ("codice", "pesounit")]
    df = apply_schema(wide.select("*", *cols), "magart")
    with pytest.raises(PySparkException):
        df.collect()


def written(spark, tmp_path, df):
    df.write.parquet(f"{tmp_path}/maggrp.parquet")
    return scan_table(spark, str(tmp_path), "maggrp")


def test_files_with_a_wider_type_are_read_if_values_fit(spark, tmp_path):
    assert written(spark, tmp_path, stored(spark, [(3, "Group", "G1")])).first().livello == 3


def test_files_with_values_that_do_not_fit_fail(spark, tmp_path):
    with pytest.raises(PySparkException):
        written(spark, tmp_path, stored(spark, [(2**40, "Too big", "G2")])).collect()


def test_files_without_a_declared_column_fail(spark, tmp_path):
    with pytest.raises(ValueError, match="descrizion"):
        written(spark, tmp_path, stored(spark, [(3, "Group", "G1")]).drop("descrizion"))


def test_half_written_segments_do_not_show(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace("t", spark.range(3))
    store.append("t", spark.range(2))
    # A segment of a writer that stopped before its marker.
    spark.range(100).write.parquet(f"{tmp_path}/t/{store.current_version('t')}/seg-unfinished")
    assert store.read("t").count() == 5
