"""Built tables kept as Parquet folders under one root.

The store holds the intermediate and analytics layers.  Rows are always
written to a new folder, and a small pointer file then names the folders that
make up the table.  The pointer is replaced in one step, so a run that stops
earlier leaves the table as it was, and starting it again ends the same.

Incremental tables are cut into period buckets (period key // width) with a
pointer per bucket.  A refresh writes the buckets from its mark on, each row
once, and the pointers of earlier buckets stay.

A table can be laid out by ``order`` columns: its rows are dealt over the
files by ranges of these columns and sorted within each file.  A filter on
them then skips most files and row groups by their statistics.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.operators.joins import small
from shelfcast.operators.ordering import ordered
from shelfcast.session import run_dir

PART = "part"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


COMMITTED = "_COMMITTED"
CURRENT = "_CURRENT"
BUCKETS = "_BUCKETS.json"
DESCRIPTION = "_DESCRIPTION.json"


def remove_dir(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller has made."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def mark_committed(spark: SparkSession, path: str) -> None:
    """Leaves a marker once everything under ``path`` is written."""
    write_text(spark, f"{path}/{COMMITTED}", "")


def is_committed(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/{COMMITTED}")


SCHEMA = "_SCHEMA.json"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small file in one step: readers see the old text or the new."""
    new = f"{path}.{uuid.uuid4().hex[:12]}"
    fs, p = _fs(spark, new)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    jvm = spark.sparkContext._jvm
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(p, jvm.org.apache.hadoop.fs.Path(path), overwrite)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream))
        return "".join(iter(reader.readLine, None))
    finally:
        stream.close()


def write_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Keeps a table's schema beside its files, so an empty table reads."""
    write_text(spark, f"{path}/{SCHEMA}", schema.json())


def read_schema(spark: SparkSession, path: str) -> T.StructType | None:
    text = read_text(spark, f"{path}/{SCHEMA}")
    return None if text is None else T.StructType.fromJson(json.loads(text))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    schema = read_schema(spark, path)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


class Store:
    """Tables of the built layers under ``root`` (a shared, Hadoop-readable path)."""

    def __init__(self, spark: SparkSession, root: str, width: int = 28):
        self.spark = spark
        self.root = root.rstrip("/")
        self.width = width
        # Folders of table versions that this object wrote itself.
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return is_committed(self.spark, self.path(name))

    def location(self, name: str) -> str:
        """Folder of a whole table's files: its current version."""
        version = read_text(self.spark, f"{self.path(name)}/{CURRENT}")
        return f"{self.path(name)}/{version}"

    def read(self, name: str) -> DataFrame:
        buckets = self.buckets(name)
        return read_parquet(self.spark, self.location(name)) if buckets is None else self._read(name, buckets)

    def overwrite(self, name: str, df: DataFrame, order: Sequence[str] = ()) -> None:
        """Replaces a whole table once ``df`` is written, laid out by ``order``."""
        version = self._new_version(name)
        path = f"{self.path(name)}/{version}"
        (ordered(df, *order) if order else df).write.parquet(path)
        write_schema(self.spark, path, df.schema)
        write_text(self.spark, f"{self.path(name)}/{CURRENT}", version)
        mark_committed(self.spark, self.path(name))

    def _new_version(self, name: str) -> str:
        version = f"v-{uuid.uuid4().hex[:12]}"
        self._written.add(f"{self.path(name)}/{version}")
        return version

    def remove_replaced(self, name: str) -> list[str]:
        """Removes the former versions of a whole table that this object wrote,
        and returns the folders of the others."""
        current, others = self.location(name), []
        for folder in list_dirs(self.spark, self.path(name)):
            path = f"{self.path(name)}/{folder}"
            if path in self._written and path != current:
                fs, p = _fs(self.spark, path)
                fs.delete(p, True)
            elif path != current:
                others.append(path)
        return others

    def create(self, name: str, schema: T.StructType) -> None:
        """Makes an empty table of this schema unless the table exists."""
        if not self.exists(name):
            self.overwrite(name, self.spark.createDataFrame([], schema))

    def describe(self, name: str, text: str, **columns: str) -> None:
        """Keeps a description of the table and of some of its columns beside it."""
        write_text(self.spark, f"{self.path(name)}/{DESCRIPTION}", json.dumps({"table": text, "columns": columns}))

    def description(self, name: str) -> dict | None:
        text = read_text(self.spark, f"{self.path(name)}/{DESCRIPTION}")
        return None if text is None else json.loads(text)

    # Incremental tables -------------------------------------------------

    def buckets(self, name: str) -> dict[int, str] | None:
        """The folder of each period bucket, None for a whole table."""
        text = read_text(self.spark, f"{self.path(name)}/{BUCKETS}")
        return None if text is None else {int(k): v for k, v in json.loads(text).items()}

    def _read(self, name: str, buckets: dict[int, str]) -> DataFrame:
        schema = read_schema(self.spark, self.path(name))
        if not buckets:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path(name)}/{version}/{PART}={bucket}" for bucket, version in sorted(buckets.items())])

    def mark(self, name: str, period: str, known: DataFrame | None = None):
        """Greatest ``period`` in the table, NULL when empty or missing.

        ``known`` (one column of period keys, such as the calendar's days)
        limits the mark to periods that exist there.  Buckets are scanned from
        the highest down, until one gives a mark.
        """
        buckets = self.buckets(name) or {}
        if known is not None:
            key = known.columns[0]
            last = known.agg(F.max(key)).first()[0]
            buckets = {b: v for b, v in buckets.items() if last is not None and b <= last // self.width}
        for bucket in sorted(buckets, reverse=True):
            rows = self._read(name, {bucket: buckets[bucket]})
            if known is not None:
                rows = rows.join(small(known), F.col(period) == F.col(key), "left_semi")
            value = rows.agg(F.max(period)).first()[0]
            if value is not None:
                return value
        return None

    def replace_from(self, name: str, rebuilt: DataFrame, period: str, since, order: Sequence[str] = ()) -> None:
        """Rows with ``period >= since`` are replaced by ``rebuilt`` (which
        holds only such rows); earlier rows stay.  ``since`` None replaces
        the whole table."""
        buckets = self.buckets(name) or {}
        if since is not None:
            buckets = {b: v for b, v in buckets.items() if b >= int(since) // self.width}
            first = {b: v for b, v in buckets.items() if b == int(since) // self.width}
            if first:
                rebuilt = self._read(name, first).where(F.col(period) < F.lit(since)).unionByName(rebuilt)
        self._replace(name, buckets, rebuilt, period, order)

    def replace_periods(self, name: str, rebuilt: DataFrame, period: str, periods: DataFrame,
                        order: Sequence[str] = ()) -> None:
        """Replaces the rows of ``periods`` (one column) by ``rebuilt``, which
        holds only such rows.  Buckets without any of them are not touched."""
        key = periods.columns[0]
        touched = {r[0] for r in periods.select(self._bucket(key)).distinct().collect()}
        buckets = {b: v for b, v in (self.buckets(name) or {}).items() if b in touched}
        if buckets:
            kept = self._read(name, buckets).join(small(periods), F.col(period) == F.col(key), "left_anti")
            rebuilt = kept.unionByName(rebuilt)
        self._replace(name, buckets, rebuilt, period, order)

    def _bucket(self, period: str):
        return F.floor(F.col(period) / F.lit(self.width)).cast("bigint")

    def _replace(self, name: str, old: dict[int, str], rows: DataFrame, period: str, order: Sequence[str]) -> None:
        """Puts ``rows`` in place of the ``old`` buckets."""
        version = self._new_version(name)
        new = rows.withColumn(PART, self._bucket(period))
        # Few files per bucket, while a large bucket is still split.
        new = ordered(new, PART, *order) if order else new.hint("rebalance", PART)
        new.write.partitionBy(PART).parquet(f"{self.path(name)}/{version}")
        self._point(name, old, version, rows.schema)

    def _point(self, name: str, old: dict[int, str], version: str, schema: T.StructType) -> None:
        written = [d.split("=", 1)[1] for d in list_dirs(self.spark, f"{self.path(name)}/{version}")
                   if d.startswith(PART + "=")]
        kept = {b: v for b, v in (self.buckets(name) or {}).items() if b not in old}
        write_schema(self.spark, self.path(name), schema)
        write_text(self.spark, f"{self.path(name)}/{BUCKETS}", json.dumps(kept | {int(b): version for b in written}))
        mark_committed(self.spark, self.path(name))


def written(df: DataFrame, name: str, order: Sequence[str] = (), **beside: DataFrame) -> DataFrame:
    """Writes ``df`` as table ``name`` of a new store and returns what was written.

    Further tables, such as rows set aside, go ``beside`` it."""
    store = Store(df.sparkSession, run_dir(df.sparkSession, name.replace("_", "-")))
    for other, rows in beside.items():
        store.overwrite(other, rows)
    store.overwrite(name, df, order)
    return store.read(name)
