"""Written intermediate tables and fixed-size key filters."""

from __future__ import annotations

from collections.abc import Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpstar.operators.facts import maybe_broadcast
from erpstar.session import new_work_dir

FILTER_BITS = 27
#: The longest list of ids that is broadcast.
MOST_IDS = 8_000_000
#: Makes Spark remove a query's shuffle files when the query ends.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then start from files that every executor sees, so a lost
    executor costs only its running tasks.  The shuffle files of the write are of
    no further use and go at once.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    before = spark.conf.get(CLEAN_SHUFFLES, "false")
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)
    out = spark.read.schema(df.schema).parquet(path)
    _folders[out] = path
    return out


def discard(*tables: DataFrame) -> None:
    """Remove the folders of tables that ``stored`` returned, once nothing reads them any more."""
    for t in tables:
        context = t.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(t))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def without_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not in ``ids``, a written table; null ids stay.

    Lists of up to 128 MB are broadcast, so that whole texts need no shuffle.
    """
    ids = ids.select(F.col("doc_id").alias("unwanted"))
    return documents.join(maybe_broadcast(ids, MOST_IDS), documents["doc_id"] == ids["unwanted"], "left_anti")


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """A bit set of fixed size that holds at least the given 64-bit keys.

    It is 16 MB whatever the number of keys.  Other keys may be in it too: it
    only spares work before an exact join, and spares less as keys grow in
    number.  The keys must be well-spread hashes.
    """
    bit = F.shiftrightunsigned(column, 64 - FILTER_BITS)
    cells = (keys.where(F.col(column).isNotNull())
             .select(F.shiftright(bit, 6).cast("int").alias("cell"),
                     F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(63).cast("int")).alias("bits"))
             .groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow())
    out = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    out[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return out


def in_filter(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the hashed keys (uint64) may be in the filter."""
    bit = keys >> np.uint64(64 - FILTER_BITS)
    return (bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def whole_shards(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Input sorted by its first column, the shard, in tables of about ``rows``
    rows or more that end where a shard ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        shard = batch.column(0).to_numpy()
        starts = np.flatnonzero(np.append(True, shard[1:] != shard[:-1]))
        if held and held[-1].column(0)[-1].as_py() == shard[0]:
            starts = starts[1:]
        cut = int(starts[-1]) if len(starts) else 0
        if len(starts) and cut + sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
            batch = batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
