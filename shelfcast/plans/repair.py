"""Finds the periods of the stored facts that late lines left wrong, and rebuilds just those.

Nightly refresh never goes back behind its mark, so lines that land late are
missing from the facts.  A repair compares each stored fact with its full
build, period by period, and replaces the periods that differ.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.plans import customers, incremental, sales
from shelfcast.session import run_dir
from shelfcast.sources.store import Store
from shelfcast.sources.tables import Tables

REPAIR_COLUMNS = ["table_name", "period_sk", "removed_rows", "added_rows"]


def changed_periods(stored: DataFrame, full: DataFrame, period: str) -> DataFrame:
    """Per period that differs: rows only ``stored`` has and rows only ``full`` has.

    Equal rows of both sides cancel out, so neither side is held or joined.
    """
    columns = full.columns
    both = (stored.select(*columns, F.lit(-1).alias("_side"))
            .unionByName(full.withColumn("_side", F.lit(1))))
    rest = both.groupBy(*columns).agg(F.sum("_side").alias("_left")).where(F.col("_left") != 0)
    return rest.groupBy(F.col(period).alias("period_sk")).agg(
        F.coalesce(F.sum(F.when(F.col("_left") < 0, -F.col("_left"))), F.lit(0)).alias("removed_rows"),
        F.coalesce(F.sum(F.when(F.col("_left") > 0, F.col("_left"))), F.lit(0)).alias("added_rows"))


def full_builds(t: Tables, cutoff) -> dict[str, DataFrame]:
    """The four facts over all lines that landed before ``cutoff``."""
    lines = incremental.visible_lines(t, cutoff)
    return {
        incremental.DAILY_SALES: sales.daily_sales(lines, t.date_dim),
        incremental.WEEKLY_SALES: sales.weekly_sales_inventory(lines, t.inventory, t.date_dim),
        incremental.DAILY_CUSTOMERS: customers.daily_customers(lines, t.date_dim),
        incremental.WEEKLY_COUNTS: customers.weekly_customer_count(lines, t.date_dim),
    }


def repair_facts(store: Store, t: Tables, cutoff) -> DataFrame:
    """Makes the stored facts equal their full build over lines before ``cutoff``.

    Returns one row per fact and replaced period.  A fact's periods are
    replaced together, so a run that stops leaves each fact either as it was
    or repaired, and starting it again repairs the rest.
    """
    reports = []
    for name, build in full_builds(t, cutoff).items():
        period = incremental.MARK_COLUMNS[name]
        store.overwrite(f"_full_{name}", build)
        full = store.read(f"_full_{name}")
        # Written down before the fact changes, which would change the comparison too.
        store.overwrite(f"_changed_{name}", changed_periods(store.read(name), full, period))
        changed = store.read(f"_changed_{name}")
        if not changed.isEmpty():
            wrong = changed.select(F.col("period_sk").alias("_period"))
            rebuilt = full.join(wrong, F.col(period) == F.col("_period"), "left_semi")
            store.replace_periods(name, rebuilt, period, wrong, incremental.ORDER.get(name, ()))
        reports.append(changed.withColumn("table_name", F.lit(name)).select(*REPAIR_COLUMNS))
    return reduce(DataFrame.unionByName, reports)


def build_repair_facts(spark: SparkSession, folder: str, c1=None, c2=None) -> DataFrame:
    """Refreshes the four facts at ``c1`` and ``c2``, then repairs what late lines left wrong."""
    t, store = Tables(spark, folder), Store(spark, run_dir(spark, "repair-facts"))
    d1, d2 = incremental.default_cutoffs(t)
    for cutoff in (c1 or d1, c2 or d2):
        incremental.refresh_facts(store, t, cutoff)
    return repair_facts(store, t, c2 or d2)
