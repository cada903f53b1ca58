"""Intermediate tables kept in the cluster's shared folder.

An operator that reads an intermediate result more than once writes it to
Parquet first.  That cuts the lineage, and a lost executor costs no more than
its running tasks, because every other executor can read the files.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from shelfcast.session import run_dir
from shelfcast.sources.store import remove_dir


# Deletes the shuffle files of a query as soon as it ends; nothing reads them again once its rows are stored.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` to a fresh folder under the shared folder and reads it back."""
    return _stored(df, run_dir(df.sparkSession, label))


@contextmanager
def briefly_stored(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`stored`, but the folder is removed at the end of the block."""
    path = run_dir(df.sparkSession, label)
    try:
        yield _stored(df, path)
    finally:
        remove_dir(df.sparkSession, path)


def _stored(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_width(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
