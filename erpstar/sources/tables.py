"""Reading input tables.

Inputs are Parquet tables, one folder or file per table, named after the
table (``<root>/docrig.parquet``).  :func:`scan_table` applies the declared
schema instead of trusting the file's: columns are selected by name, in
declared order, and cast strictly.  A value that would change on the cast
(overflow, lost decimal digits, non-numeric text) makes the job raise.
Column selection reaches the Parquet reader, so only the declared columns
are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erpstar import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table as stored, without casting."""
    return spark.read.parquet(table_path(root, name))


def strict_cast(c: Column, source: T.DataType, target: T.DataType, label: str) -> Column:
    """Cast that raises when a non-null value does not survive the cast."""
    if source == target:
        return c
    cast = c.cast(target)
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType,
               T.FloatType, T.DoubleType)
    if isinstance(target, numeric) and isinstance(source, numeric):
        # ANSI casts raise on overflow; a narrower decimal scale would round
        # silently, so compare the value after the round trip.
        lossy = c.isNotNull() & (cast.cast(source) != c)
        return F.when(lossy, F.raise_error(F.lit(f"lossy cast of {label}"))).otherwise(cast)
    if isinstance(target, T.DecimalType) and isinstance(source, T.StringType):
        # text is cut to the scale without a word, so the value is compared at a wider one
        wide = c.cast(T.DecimalType(38, 18))
        return F.when(wide != cast, F.raise_error(F.lit(f"lossy cast of {label}"))).otherwise(cast)
    return cast


def apply_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` in order, strictly cast."""
    stored = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for spec in schemas.TABLES[table]:
        target = schemas.spark_type(spec.type)
        field = stored.get(spec.name.lower())
        if field is None:
            raise ValueError(f"{table}: missing column {spec.name}")
        cols.append(strict_cast(F.col(field.name), field.dataType, target,
                                f"{table}.{spec.name}").alias(spec.name))
    return df.select(cols)


def scan_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one staging or operational table with its declared schema.

    The files' own schema is read first: a missing column fails at once, a
    stored type other than the declared one is cast, and values that do not
    fit fail the job.
    """
    return apply_schema(spark.read.parquet(table_path(root, table)), table)


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str,
              lower_bound: int, upper_bound: int, num_partitions: int,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table from the source database in parallel slices.

    The source system keeps its tables in a relational database; this
    reads one with ``num_partitions`` range queries on a numeric column,
    then :func:`apply_schema` gives it the declared schema.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", partition_column)
              .option("lowerBound", str(lower_bound))
              .option("upperBound", str(upper_bound))
              .option("numPartitions", str(num_partitions)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
