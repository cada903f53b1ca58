"""Builds the whole warehouse from its sources, layer by layer.

The raw layer takes delivered stock files, the intermediate layer customer
history and the daily facts, the analytics layer the dimensions and the
weekly facts.  Each table is replaced only once its new rows are written, so
building again over the same sources leaves the same tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.channels import LINE_COLUMNS, channel_frames, sales_lines
from shelfcast.plans import customers, dimensions, loading, sales
from shelfcast.sources import inventory_files
from shelfcast.sources.store import Store
from shelfcast.sources.tables import Tables


def build_warehouse(spark: SparkSession, sources: Tables, stock_files: str, root: str) -> DataFrame:
    """Fills all tables under ``root`` (one folder per layer) and returns their sizes.

    ``stock_files`` is a folder of comma-separated stock files; lines that do
    not load are kept in the raw layer's table ``inventory_rejects`` with the
    reason.  Missing tables are first created empty with their column types;
    existing ones stay readable until they are replaced.  Returns layer,
    table_name and row_count.
    """
    layers = {name: Store(spark, f"{root.rstrip('/')}/{name}") for name in ("raw", "intermediate", "analytics")}
    raw, intermediate, analytics = layers.values()
    lines = sales_lines(channel_frames(sources), LINE_COLUMNS)
    stock_lines = inventory_files.read_stock_files(spark, stock_files)
    raw.create("inventory", inventory_files.loaded_rows(inventory_files.parse_lines(stock_lines)).schema)

    # A table may read those above it, so each plan is made when its turn comes.
    plans = [
        (intermediate, "customer_snapshot", lambda: dimensions.customer_history(sources.customer_feed)),
        (intermediate, "daily_aggregated_sales", lambda: sales.daily_sales(lines, sources.date_dim)),
        (intermediate, "daily_customers", lambda: customers.daily_customers(lines, sources.date_dim)),
        (analytics, "customer_dim", lambda: dimensions.customer_dim_current(
            intermediate.read("customer_snapshot"), sources)),
        (analytics, "weekly_sales_inventory", lambda: sales.weekly_sales_inventory(
            lines, raw.read("inventory"), sources.date_dim)),
        (analytics, "weekly_customer_count", lambda: customers.weekly_customer_count(lines, sources.date_dim)),
        (analytics, "item_dim", lambda: sources.item),
        (analytics, "warehouse_dim", lambda: sources.warehouse),
        (analytics, "date_dim", lambda: sources.date_dim),
    ]
    for store, name, plan in plans:
        if not store.exists(name):
            store.create(name, plan().schema)
    analytics.describe("date_dim", "The retail calendar, one row per day; weeks run from Sunday to Saturday.",
                       cal_dt="Calendar date of the day")

    loading.load_inventory(raw, stock_lines)
    for store, name, plan in plans:
        store.overwrite(name, plan())
    tables = [("raw", "inventory"), *((next(k for k, v in layers.items() if v is store), name)
                                      for store, name, _ in plans)]
    return reduce(DataFrame.unionByName, [
        layers[layer].read(name).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count") for layer, name in tables])
