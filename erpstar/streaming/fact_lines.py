"""The document-line fact while lines and headers both arrive as streams.

Lines and headers wait for each other in the state of a stream-to-stream join,
without a time limit: a line may come long before its header, and a header serves
all later lines.  The state grows with the tables, so it is kept in RocksDB on the
executors' disks and saved with the checkpoint.  Each micro-batch adds its new
pairs to the fact, in a folder that a repeated batch replaces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpstar.functions import date_key
from erpstar.operators import facts as FA
from erpstar.plans import warehouse as WH
from erpstar.session import new_work_dir
from erpstar.sources.store import FileSystem, SnapshotStore
from erpstar.streaming import incremental as I

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Row ids leave room for so many micro-batches of up to 2,048 tasks each.
BATCH_IDS = 1 << 44
FACT_SCHEMA = (
    "fact_id bigint, tipodoc string, esanno string, numerodoc string, numeroriga int, doc_date_key int, deliv_date_key int, "
    "customer_key int, article_key int, warehouse_key int, tipodoc_key int, codicecf string, codicearti string, "
    "magpartenz string, magarrivo string, lotto string, quantita decimal(18,6), quantitare decimal(18,6), "
    "prezzoun decimal(18,8), prezzotot decimal(18,8), scontiv decimal(18,8), aliiva string, valuta string, "
    "cambio decimal(18,8), eurocambio decimal(18,6)")
HEADER_COLUMNS = ["datadoc", "dataconseg", "codicecf", "valuta", "cambio", "eurocambio"]


def fact_writer(dims: dict[str, DataFrame], output: str) -> Callable[[DataFrame, int], None]:
    """Function that looks up the keys of a micro-batch and writes its rows."""
    rows = {name: dim.count() for name, dim in dims.items()}

    def write(batch: DataFrame, epoch: int) -> None:
        fact = (batch.withColumn("doc_date_key", date_key("datadoc")).withColumn("deliv_date_key", date_key("dataconseg")))
        for key, (code, dim, dim_code) in FA.DOCRIG_LOOKUPS.items():
            fact = FA.code_lookup(fact, code, dims[dim], dim_code, key, key, FA.DEFAULT_BROADCAST_ROWS, rows[dim])
        fact = fact.withColumn("fact_id", F.monotonically_increasing_id() + F.lit(epoch * BATCH_IDS) + 1)
        fact.select(FA.FACT_DOCRIG_COLUMNS).write.mode("overwrite").parquet(f"{output}/epoch={epoch}")

    return write


def follow_lines(lines: DataFrame, headers: DataFrame, dims: dict[str, DataFrame], output: str, checkpoint: str) -> None:
    """Add all rows that have arrived to the fact below ``output``, then stop.

    Called again with the same folders, it goes on where it stopped.
    """
    spark = lines.sparkSession
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        pairs = FA.header_join(lines, headers, HEADER_COLUMNS).withColumnsRenamed({f"_h_{c}": c for c in HEADER_COLUMNS})
        (pairs.writeStream.outputMode("append").foreachBatch(fact_writer(dims, output))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    finally:
        spark.conf.set(STATE_STORE, before)


def fact_so_far(spark: SparkSession, output: str) -> DataFrame:
    """The fact rows of all micro-batches."""
    if not FileSystem(spark).exists(output):
        return spark.createDataFrame([], FACT_SCHEMA)
    return spark.read.schema(FACT_SCHEMA).parquet(output)


def fact_docrig_stream(spark: SparkSession, root: str, work_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The document-line fact from streamed lines and headers.

    The dimensions are built once for each ``work_dir`` and stay as they are.
    """
    base = work_dir or new_work_dir(spark, "stream-fact-lines")
    store = SnapshotStore(spark, f"{base}/dimensions")
    names = WH.FACT_INPUTS["fact_docrig"]
    if store.current() is None:
        WH.write_snapshot(store, WH.read_staging(spark, root), names)
    dims = {name: store.read(name) for name in names}
    follow_lines(I.read_stream(spark, root, "docrig", max_files_per_trigger),
                 I.read_stream(spark, root, "doctes", max_files_per_trigger), dims, f"{base}/output", f"{base}/checkpoint")
    return fact_so_far(spark, f"{base}/output")
