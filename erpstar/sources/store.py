"""Versioned Parquet tables on a shared file system.

Without a transactional table format, a table here is a folder of
versions, each a folder of Parquet segments::

    <root>/<table>/<version>/<segment>/part-*.parquet
    <root>/<table>/<version>/_PUBLISHED

* appending writes a new segment into the current version;
* replacing (a delete, a rebuild) writes a new version and publishes it by
  creating its ``_PUBLISHED`` marker, so readers see the old or the new
  version, never a mix;
* a warehouse snapshot publishes several tables at once: all of them are
  written under one version name and a single marker in the snapshot
  folder makes them visible together.  A table's partitions may stay in the
  folder of an earlier snapshot, which ``_TABLE.json`` beside the data names;
  such a snapshot must be kept for as long as a later one needs it.

Version names sort by creation time.  Readers take the newest published
version.  Nothing is ever deleted: retention of old versions is left to
the operator.  File-system calls go through Hadoop's ``FileSystem`` so the
same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import json
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MARKER = "_PUBLISHED"
ABOUT = "_TABLE.json"


def _new_name(prefix: str) -> str:
    return f"{prefix}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"


class FileSystem:
    """Thin access to Hadoop's file system for markers and listings."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p))

    def is_dir(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())

    def touch(self, path: str) -> None:
        fs, p = self._path(path)
        fs.create(p, False).close()

    def write_text(self, path: str, text: str) -> None:
        fs, p = self._path(path)
        out = fs.create(p, False)
        out.write(bytearray(text.encode()))
        out.close()

    def read_text(self, path: str) -> str:
        fs, p = self._path(path)
        stream = fs.open(p)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def list_dirs(self, path: str) -> list[str]:
        fs, p = self._path(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


class SnapshotStore:
    """Warehouse snapshots: many tables published together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)

    @property
    def snapshots_dir(self) -> str:
        return f"{self.root}/snapshots"

    def begin(self) -> str:
        """Name of a new, unpublished snapshot."""
        return _new_name("s")

    def table_path(self, snapshot: str, table: str) -> str:
        return f"{self.snapshots_dir}/{snapshot}/{table}"

    def write(self, snapshot: str, table: str, df: DataFrame,
              partition_by: list[str] | None = None,
              kept: dict[str, list[str]] | None = None,
              notes: dict | None = None) -> str:
        """Write a table of the snapshot.

        ``kept`` names folders of partitions, by the snapshot that holds them,
        that belong to the table as they are.  The schema is stored beside the
        data, so a table without rows can be read too; ``notes`` go with it.
        """
        path = self.table_path(snapshot, table)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        about = {"schema": df.schema.jsonValue(), "partitions": partition_by or [],
                 "folders": {snapshot: None} | (kept or {}), "notes": notes}
        self.fs.write_text(f"{path}/{ABOUT}", json.dumps(about))
        return path

    def about(self, table: str, snapshot: str) -> dict:
        """Schema and folders of a table as written."""
        return json.loads(self.fs.read_text(f"{self.table_path(snapshot, table)}/{ABOUT}"))

    def partition_folders(self, table: str, snapshot: str) -> dict[str, list[str]]:
        """The folders of a table's partitions, by the snapshot that holds them."""
        return {s: folders if folders is not None else
                [d for d in self.fs.list_dirs(self.table_path(s, table)) if "=" in d]
                for s, folders in self.about(table, snapshot)["folders"].items()}

    def publish(self, snapshot: str) -> None:
        self.fs.touch(f"{self.snapshots_dir}/{snapshot}/{MARKER}")

    def current(self) -> str | None:
        """The newest published snapshot, or None."""
        for name in reversed(self.fs.list_dirs(self.snapshots_dir)):
            if self.fs.exists(f"{self.snapshots_dir}/{name}/{MARKER}"):
                return name
        return None

    def read(self, table: str, snapshot: str | None = None) -> DataFrame:
        snapshot = snapshot or self.current()
        if snapshot is None:
            raise FileNotFoundError(f"no published snapshot under {self.root}")
        about = self.about(table, snapshot)
        schema = T.StructType.fromJson(about["schema"])
        if about["partitions"]:
            # partition columns come last, as when they are inferred
            last = about["partitions"]
            schema = T.StructType([f for f in schema if f.name not in last] + [schema[c] for c in last])
        parts = []
        for holder, folders in about["folders"].items():
            base = self.table_path(holder, table)
            reader = self.spark.read.schema(schema).option("basePath", base)
            if folders is None:
                parts.append(reader.parquet(base))
            elif folders:
                parts.append(reader.parquet(*[f"{base}/{f}" for f in folders]))
        return reduce(DataFrame.unionByName, parts)


class TableStore:
    """Operational tables that grow by appends and change by new versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)

    def _table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def current_version(self, table: str) -> str | None:
        base = self._table_dir(table)
        for name in reversed(self.fs.list_dirs(base)):
            if self.fs.exists(f"{base}/{name}/{MARKER}"):
                return name
        return None

    def exists(self, table: str) -> bool:
        return self.current_version(table) is not None

    def read(self, table: str) -> DataFrame:
        version = self.current_version(table)
        if version is None:
            raise FileNotFoundError(f"table {table} has no published version")
        base = f"{self._table_dir(table)}/{version}"
        # a segment counts once its marker is there: half-written ones do not show
        whole = [f"{base}/{s}" for s in self.fs.list_dirs(base)
                 if self.fs.exists(f"{base}/{s}/{MARKER}")]
        return self.spark.read.parquet(*whole)

    def replace(self, table: str, df: DataFrame) -> None:
        """Write ``df`` as the table's new version and publish it."""
        version = _new_name("v")
        base = f"{self._table_dir(table)}/{version}"
        self._write_segment(base, df)
        self.fs.touch(f"{base}/{MARKER}")

    def _write_segment(self, base: str, df: DataFrame) -> str:
        path = f"{base}/{_new_name('seg')}"
        df.write.mode("errorifexists").parquet(path)
        self.fs.touch(f"{path}/{MARKER}")
        return path

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` as a new segment; returns the appended rows as
        written, so later reads do not re-evaluate the input plan."""
        version = self.current_version(table)
        if version is None:
            self.replace(table, self.spark.createDataFrame([], df.schema))
            version = self.current_version(table)
        return self.spark.read.parquet(
            self._write_segment(f"{self._table_dir(table)}/{version}", df))
