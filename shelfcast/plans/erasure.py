"""Erases the personal data of customers from the stored customer tables.

Keys and validity dates stay, so sales still join and history keeps its shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.joins import join_dim
from shelfcast.plans import dimensions
from shelfcast.plans.incremental import CUSTOMER_DIM, HISTORY
from shelfcast.session import run_dir
from shelfcast.sources.store import Store
from shelfcast.sources.tables import Tables

KEPT = ("start_date", "end_date")


def departed_customers(feed: DataFrame) -> DataFrame:
    """Customers that the latest extract no longer holds (one column)."""
    latest = feed.groupBy("c_customer_sk").agg(F.max("extract_date").alias("last"))
    newest = feed.agg(F.max("extract_date").alias("newest"))
    return latest.join(F.broadcast(newest), F.col("last") < F.col("newest"), "left_semi").select("c_customer_sk")


def erased(table: DataFrame, key: str, customers: DataFrame) -> DataFrame:
    """``table`` with every column but the key and the dates NULL for the given customers."""
    gone = customers.select(F.col(customers.columns[0]).alias("_gone")).distinct()
    marked = join_dim(table, gone, F.col(key) == F.col("_gone"), "left")
    return marked.select(*[F.col(c) if c == key or c in KEPT else F.when(F.col("_gone").isNull(), F.col(c)).alias(c)
                           for c in table.columns])


def erase_customers(store: Store, customers: DataFrame) -> list[str]:
    """Erases ``customers`` (one column of keys) in the stored history and dimension.

    The tables' former files still hold the data.  Those that this store wrote
    in the same run are removed; the folders of all others are returned, for
    their owner to remove.
    """
    left = []
    for name, key in ((HISTORY, dimensions.KEY), (CUSTOMER_DIM, dimensions.KEY.removeprefix("c_"))):
        store.overwrite(name, erased(store.read(name), key, customers))
        left += store.remove_replaced(name)
    return left


def build_erase_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Stores history and dimension, then erases the customers who left; returns the history."""
    t, store = Tables(spark, folder), Store(spark, run_dir(spark, "erase-customers"))
    store.overwrite(HISTORY, dimensions.customer_history(t.customer_feed))
    store.overwrite(CUSTOMER_DIM, dimensions.customer_dim_current(store.read(HISTORY), t))
    erase_customers(store, departed_customers(t.customer_feed))
    return store.read(HISTORY)
