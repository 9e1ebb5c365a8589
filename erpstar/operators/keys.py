"""Surrogate keys without a single-partition window.

A global ``row_number()`` moves the whole table into one task.  Instead
each row falls in one of ``buckets`` hash buckets of its natural key and
is numbered inside its bucket by a window partitioned on the bucket, so
the numbering runs in parallel.  One small job counts the rows per bucket
(a bounded array of ``buckets`` numbers reaches the driver) and each
bucket's starting offset is then a literal in the key expression, with no
join.  Keys are dense (offset+1 .. offset+n), reproducible for the same
input, and independent of how the input happens to be partitioned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1024
INT_MAX = 2**31 - 1


def default_buckets(df: DataFrame) -> int:
    """Buckets for numbering ``df``: at least 1,024, and four per core of
    the cluster so every core takes part in the numbering."""
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
    except (AttributeError, NotImplementedError):
        cores = 0
    return max(DEFAULT_BUCKETS, 4 * cores)


@dataclass
class KeyedTable:
    df: DataFrame
    rows: int


def _bucket(natural_key: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*natural_key), F.lit(buckets)).cast("int")


def bucket_counts(df: DataFrame, natural_key: list[str], buckets: int,
                  extra: DataFrame | None = None) -> tuple[list[int], list]:
    """Row count per bucket, plus the rows of ``extra`` in the same job.

    ``extra`` is a small diagnostic frame with the columns
    ``_kind, _b, _n, _s`` (string, int, bigint, string).
    """
    counts = (df.groupBy(_bucket(natural_key, buckets).alias("_b"))
              .agg(F.count(F.lit(1)).alias("_n"))
              .select(F.lit("count").alias("_kind"), "_b", "_n",
                      F.lit(None).cast("string").alias("_s")))
    if extra is not None:
        counts = counts.unionByName(extra)
    sizes = [0] * buckets
    other = []
    for row in counts.collect():
        if row._kind == "count":
            sizes[row._b] = row._n
        else:
            other.append(row)
    return sizes, other


def bucket_counts_many(requests: dict[str, tuple[DataFrame, list[str], DataFrame | None]],
                       buckets: int | None = None) -> dict[str, tuple[list[int], list]]:
    """:func:`bucket_counts` for several tables in a single job.

    ``requests`` maps a name to (table, natural key, diagnostic frame or
    None); the result maps it to (per-bucket counts, diagnostic rows).
    """
    union = None
    if buckets is None:
        buckets = max([default_buckets(df) for df, _, _ in requests.values()] or [DEFAULT_BUCKETS])
    for name, (df, natural_key, extra) in requests.items():
        part = (df.groupBy(_bucket(natural_key, buckets).alias("_b"))
                .agg(F.count(F.lit(1)).alias("_n"))
                .select(F.lit("count").alias("_kind"), "_b", "_n",
                        F.lit(None).cast("string").alias("_s")))
        if extra is not None:
            part = part.unionByName(extra)
        part = part.withColumn("_table", F.lit(name))
        union = part if union is None else union.unionByName(part)
    out = {name: ([0] * buckets, []) for name in requests}
    if union is None:
        return out
    for row in union.collect():
        sizes, other = out[row._table]
        if row._kind == "count":
            sizes[row._b] = row._n
        else:
            other.append(row)
    return out


def number_rows(df: DataFrame, natural_key: list[str], name: str, sizes: list[int],
                offset: int = 0, key_type: str = "int") -> KeyedTable:
    """Add the key column given per-bucket row counts."""
    buckets = len(sizes)
    starts, total = [], offset
    for n in sizes:
        starts.append(total)
        total += n
    if key_type == "int" and total > INT_MAX:
        raise OverflowError(f"surrogate key {name} would exceed 32 bits ({total})")
    b = _bucket(natural_key, buckets)
    tie_break = [c for c in df.columns if c not in natural_key]
    order = [F.col(c).asc_nulls_first() for c in natural_key + tie_break]
    pos = F.row_number().over(Window.partitionBy("_b").orderBy(*order))
    start = F.element_at(F.array(*[F.lit(s) for s in starts]).cast("array<bigint>"),
                         F.col("_b") + 1)
    keyed = (df.withColumn("_b", b)
             .withColumn(name, (start + pos).cast(key_type))
             .drop("_b"))
    return KeyedTable(keyed, total - offset)


def surrogate_keys(df: DataFrame, natural_key: list[str], name: str, offset: int = 0,
                   key_type: str = "int", buckets: int | None = None) -> DataFrame:
    """Every row of ``df`` plus ``name``, a distinct key above ``offset``.

    With ``key_type='int'`` the job raises if a key would not fit 32 bits.
    """
    sizes, _ = bucket_counts(df, natural_key, buckets or default_buckets(df))
    return number_rows(df, natural_key, name, sizes, offset, key_type).df


def row_ids(df: DataFrame, name: str = "fact_id") -> DataFrame:
    """A distinct positive bigint per row, assigned in parallel.

    Values are not dense; they are fixed once the table is written.
    """
    return df.withColumn(name, F.monotonically_increasing_id() + 1)


def global_positions(df: DataFrame, order: list[str], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """``df`` plus ``name``, each row's 1-based place in the total order
    of ``order`` (ties broken by the remaining columns), without a
    single-partition window.

    Rows are range-partitioned on the order, the partition id is fixed by
    a reliable checkpoint, one small job counts rows per partition (a list
    of ``partitions`` numbers reaches the driver), and each partition's
    start is a literal in the position expression.
    """
    tie_break = [c for c in df.columns if c not in order]
    cols = order + tie_break
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = (df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in cols])
              .withColumn("_p", F.spark_partition_id())
              .checkpoint())
    sizes = [0] * n
    for row in ranged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n")).collect():
        sizes[row._p] = row._n
    starts, total = [], 0
    for size in sizes:
        starts.append(total)
        total += size
    start = F.element_at(F.array(*[F.lit(s) for s in starts]).cast("array<bigint>"),
                         F.col("_p") + 1)
    pos = F.row_number().over(Window.partitionBy("_p").orderBy(
        *[F.col(c).asc_nulls_first() for c in cols]))
    return ranged.withColumn(name, start + pos).drop("_p")
