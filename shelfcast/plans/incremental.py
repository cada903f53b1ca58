"""Incremental refresh of the built tables.

Each fact refresh reads its high-water mark from the target table, rebuilds
the rows from that period on from the lines visible at the cut-off, and
replaces only those periods (see :class:`shelfcast.sources.store.Store`).
Rows of earlier periods stay; lines that arrive late with a date before the
mark are therefore never counted, unless a backfill names an explicit start.

The customer dimension refresh advances type-2 history by one extract.  The
history is stored by step: versions closed at a step never change again, so
each step writes only the versions it closed plus the open set, and reads
only the previous open set.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import calendar, scd2
from shelfcast.operators.channels import channel_frames, sales_lines
from shelfcast.plans import customers, dimensions, quality, sales
from shelfcast.session import run_dir
from shelfcast.sources.store import Store, is_committed, list_dirs, mark_committed
from shelfcast.sources.tables import Tables

DAILY_SALES = "daily_aggregated_sales"
WEEKLY_SALES = "weekly_sales_inventory"
DAILY_CUSTOMERS = "daily_customers"
WEEKLY_COUNTS = "weekly_customer_count"
CUSTOMER_DIM = "customer_dim"
HISTORY = "customer_history"

# Target table -> its mark column.
MARK_COLUMNS = {
    DAILY_SALES: "sold_date_sk", WEEKLY_SALES: "sold_wk_sk",
    DAILY_CUSTOMERS: "purchase_date_sk", WEEKLY_COUNTS: "purchase_wk_sk",
}

DAY = 86400

# Target table -> the columns that its files are sorted by.
ORDER = {DAILY_SALES: sales.DAILY_ORDER}

# Landed lines lie in one folder per period of so many sold days.
SOLD_PERIOD, PERIOD_DAYS = "sold_period", 28

LINE_COLUMNS = ["warehouse_sk", "item_sk", "sold_date_sk", "quantity", "sales_price",
                "net_profit", "bill_customer_sk", "loaded_at"]


def visible_lines(t: Tables, cutoff) -> DataFrame:
    """Sales lines of all channels that reached the raw layer before ``cutoff``."""
    lines = sales_lines(channel_frames(t), LINE_COLUMNS)
    return lines.where(F.col("loaded_at") < F.lit(cutoff).cast("timestamp"))


def day_keys(date_dim: DataFrame) -> DataFrame:
    """The days that can be a mark; sold dates outside the calendar never are."""
    return date_dim.select(F.col("d_date_sk").alias("_day"))


def first_day_of_weeks_from(date_dim: DataFrame, week_sk):
    """Smallest day key whose week key is at least ``week_sk``."""
    return (calendar.day_weeks(date_dim).where(F.col("week_sk") >= F.lit(week_sk))
            .agg(F.min("d_date_sk")).first()[0])


def with_sold_period(lines: DataFrame) -> DataFrame:
    """Adds the period by which landed lines are partitioned on disk."""
    return lines.withColumn(SOLD_PERIOD, F.floor(F.col("sold_date_sk") / PERIOD_DAYS).cast("bigint"))


def sold_from(lines: DataFrame, day) -> DataFrame:
    """Lines sold on ``day`` or later, all lines where it is None.  Where they
    are stored by sold period, earlier periods are not read."""
    if day is None:
        return lines
    if SOLD_PERIOD in lines.columns:
        lines = lines.where(F.col(SOLD_PERIOD) >= day // PERIOD_DAYS)
    return lines.where(F.col("sold_date_sk") >= F.lit(day))


def _lines(t: Tables, cutoff, lines):
    return visible_lines(t, cutoff) if lines is None else lines


def refresh_daily_sales(store: Store, t: Tables, cutoff, since=None, lines=None):
    """Rebuilds daily sales from the table's newest day (or from ``since``).

    ``lines`` replaces the raw channels as the source (for landed lines)."""
    mark = store.mark(DAILY_SALES, "sold_date_sk", day_keys(t.date_dim)) if since is None else since
    lines = sold_from(_lines(t, cutoff, lines), mark)
    store.replace_from(DAILY_SALES, sales.daily_sales(lines, t.date_dim), "sold_date_sk", mark,
                       ORDER[DAILY_SALES])
    return mark


def refresh_weekly_sales_inventory(store: Store, t: Tables, cutoff, since=None, lines=None):
    """Rebuilds the weekly fact from the table's newest week on; stock is
    read for those weeks only."""
    mark = store.mark(WEEKLY_SALES, "sold_wk_sk") if since is None else since
    lines, inventory = _lines(t, cutoff, lines), t.inventory
    if mark is not None:
        first_day = first_day_of_weeks_from(t.date_dim, mark)
        if first_day is None:
            return mark
        lines = sold_from(lines, first_day)
        inventory = sales.inventory_columns(inventory).where(F.col("inv_date_sk") >= F.lit(first_day))
    weekly = sales.weekly_sales_inventory(lines, inventory, t.date_dim)
    if mark is not None:
        weekly = weekly.where(F.col("sold_wk_sk") >= F.lit(mark))
    store.replace_from(WEEKLY_SALES, weekly, "sold_wk_sk", mark)
    return mark


def refresh_daily_customers(store: Store, t: Tables, cutoff, since=None, lines=None):
    mark = store.mark(DAILY_CUSTOMERS, "purchase_date_sk", day_keys(t.date_dim)) if since is None else since
    lines = sold_from(_lines(t, cutoff, lines), mark)
    store.replace_from(DAILY_CUSTOMERS, customers.daily_customers(lines, t.date_dim),
                       "purchase_date_sk", mark)
    return mark


def refresh_weekly_customer_count(store: Store, t: Tables, cutoff, since=None, lines=None):
    mark = store.mark(WEEKLY_COUNTS, "purchase_wk_sk") if since is None else since
    lines = _lines(t, cutoff, lines)
    if mark is not None:
        first_day = first_day_of_weeks_from(t.date_dim, mark)
        if first_day is None:
            return mark
        lines = sold_from(lines, first_day)
    counts = customers.weekly_customer_count(lines, t.date_dim)
    if mark is not None:
        counts = counts.where(F.col("purchase_wk_sk") >= F.lit(mark))
    store.replace_from(WEEKLY_COUNTS, counts, "purchase_wk_sk", mark)
    return mark


# Customer history by step ------------------------------------------------

def history_steps(store: Store) -> list[str]:
    """Committed steps (extract dates, ISO text) of the stored history."""
    root = store.path(HISTORY)
    return sorted(d.split("=", 1)[1] for d in list_dirs(store.spark, root)
                  if d.startswith("batch=") and is_committed(store.spark, f"{root}/{d}"))


def read_history(store: Store) -> DataFrame | None:
    steps = history_steps(store)
    if not steps:
        return None
    current = steps[-1]
    df = (store.spark.read.option("basePath", store.path(HISTORY))
          .parquet(*[f"{store.path(HISTORY)}/batch={s}" for s in steps]))
    df = df.withColumn("batch", F.col("batch").cast("string"))
    versions = df.where(((F.col("state") == "closed")) | (F.col("batch") == current))
    return versions.select(*dimensions.HISTORY_COLUMNS)


def read_open_versions(store: Store) -> DataFrame:
    """The versions open after the last step; files of closed ones are not read."""
    last = f"{store.path(HISTORY)}/batch={history_steps(store)[-1]}"
    if "state=open" not in list_dirs(store.spark, last):
        return read_history(store).limit(0)
    return store.spark.read.parquet(f"{last}/state=open").select(*dimensions.HISTORY_COLUMNS)


def write_history_step(store: Store, versions: DataFrame, step) -> None:
    """Writes the versions of one step: those it closed and the open set."""
    state = F.when(F.col("end_date").isNull(), "open").otherwise("closed")
    path = f"{store.path(HISTORY)}/batch={dt.date.fromisoformat(str(step)).isoformat()}"
    versions.withColumn("state", state).write.mode("overwrite").partitionBy("state").parquet(path)
    mark_committed(store.spark, path)


def refresh_customer_dim(store: Store, t: Tables, extract_date) -> DataFrame:
    """Advances history by the extract of ``extract_date`` and rebuilds the
    current dimension.  An empty store first takes the history of all
    earlier extracts.  Applying an already applied extract again changes
    nothing."""
    step = dt.date.fromisoformat(str(extract_date)).isoformat()
    steps = history_steps(store)
    if not steps:
        seed_history(store, t, step)
        steps = history_steps(store)
    if not steps or steps[-1] < step:
        extract = t.customer_feed.where(F.col("extract_date") == F.lit(step).cast("date"))
        if steps:
            stepped = scd2.step_open(read_open_versions(store), extract, dimensions.KEY, dimensions.TRACKED, step)
        else:
            stepped = scd2.build_history(extract, dimensions.KEY, dimensions.TRACKED)
        write_history_step(store, stepped.select(*dimensions.HISTORY_COLUMNS), step)
    elif steps[-1] > step:
        raise ValueError(f"history is already at {steps[-1]}, after {step}")
    dim = dimensions.customer_dim_current(read_open_versions(store), t)
    store.overwrite(CUSTOMER_DIM, dim)
    return store.read(CUSTOMER_DIM)


def seed_history(store: Store, t: Tables, before) -> None:
    """Stores the history built from all extracts dated before ``before``."""
    feed = t.customer_feed.where(F.col("extract_date") < F.lit(str(before)).cast("date"))
    last = feed.agg(F.max("extract_date")).first()[0]
    if last is not None and not history_steps(store):
        write_history_step(store, dimensions.customer_history(feed), last)


# Whole nights --------------------------------------------------------------

def nightly_refresh(store: Store, t: Tables, cutoff, extract_date) -> DataFrame:
    """Refreshes the dimension, then daily and weekly sales, then daily
    customers and weekly counts, and checks the results.  Each step is
    restartable, so a stopped night started again ends the same."""
    if extract_date is not None:
        refresh_customer_dim(store, t, extract_date)
    refresh_facts(store, t, cutoff)
    return stored_check_suite(store, t)


def refresh_facts(store: Store, t: Tables, cutoff, lines=None) -> None:
    """Refreshes daily and weekly sales, then daily customers and weekly counts."""
    for refresh in (refresh_daily_sales, refresh_weekly_sales_inventory, refresh_daily_customers,
                    refresh_weekly_customer_count):
        refresh(store, t, cutoff, lines=lines)


def stored_check_suite(store: Store, t: Tables) -> DataFrame:
    dim = (store.read(CUSTOMER_DIM) if store.exists(CUSTOMER_DIM)
           else dimensions.customer_dim_current(dimensions.customer_history(t.customer_feed.limit(0)), t))
    return quality.check_suite(dim, store.read(WEEKLY_SALES), store.read(WEEKLY_COUNTS),
                               t.item, t.date_dim)


def marks(store: Store) -> DataFrame:
    """High-water mark of each incremental table in the store."""
    rows = [(name, col, store.mark(name, col) if store.exists(name) else None)
            for name, col in MARK_COLUMNS.items()]
    return store.spark.createDataFrame(rows, "target string, mark_column string, mark bigint")


def full_build_marks(t: Tables) -> DataFrame:
    """Marks that full builds of the four facts would hold."""
    lines = sales_lines(channel_frames(t), LINE_COLUMNS)
    frames = {
        DAILY_SALES: sales.daily_sales(lines, t.date_dim),
        WEEKLY_SALES: sales.weekly_sales_inventory(lines, t.inventory, t.date_dim),
        DAILY_CUSTOMERS: customers.daily_customers(lines, t.date_dim),
        WEEKLY_COUNTS: customers.weekly_customer_count(lines, t.date_dim),
    }
    out = None
    for name, df in frames.items():
        col = MARK_COLUMNS[name]
        part = df.agg(F.max(col).alias("mark")).select(
            F.lit(name).alias("target"), F.lit(col).alias("mark_column"), "mark")
        out = part if out is None else out.unionByName(part)
    return out


# Parameters and entry points ---------------------------------------------

def default_cutoffs(t: Tables):
    """Default refresh cut-offs: ``c1`` is 06:00 UTC on the day midway between
    the first and the last landing day (rounded down), ``c2`` a moment after
    the last line landed."""
    lines = sales_lines(channel_frames(t), ["loaded_at"])
    lo, hi = lines.agg(F.unix_seconds(F.min("loaded_at")), F.unix_seconds(F.max("loaded_at"))).first()
    if lo is None:
        lo = hi = 0
    middle = (lo // DAY + hi // DAY) // 2
    return tuple(dt.datetime.fromtimestamp(s, dt.timezone.utc) for s in (middle * DAY + 6 * 3600, hi + 1))


def _two_step(spark, folder, label, refresh, c1=None, c2=None):
    t = Tables(spark, folder)
    d1, d2 = default_cutoffs(t)
    store = Store(spark, run_dir(spark, label))
    refresh(store, t, c1 or d1)
    refresh(store, t, c2 or d2)
    return store, t


def build_refresh_daily_sales(spark: SparkSession, folder: str, c1=None, c2=None) -> DataFrame:
    store, _ = _two_step(spark, folder, "refresh-daily-sales", refresh_daily_sales, c1, c2)
    return store.read(DAILY_SALES).select(*sales.DAILY_COLUMNS)


def build_refresh_weekly_sales_inventory(spark: SparkSession, folder: str, c1=None, c2=None) -> DataFrame:
    store, _ = _two_step(spark, folder, "refresh-weekly-sales", refresh_weekly_sales_inventory, c1, c2)
    return store.read(WEEKLY_SALES).select(*sales.WEEKLY_COLUMNS)


def build_refresh_daily_customers(spark: SparkSession, folder: str, c1=None, c2=None) -> DataFrame:
    store, _ = _two_step(spark, folder, "refresh-daily-customers", refresh_daily_customers, c1, c2)
    return store.read(DAILY_CUSTOMERS).select(*customers.DAILY_CUSTOMER_COLUMNS)


def build_refresh_weekly_customer_count(spark: SparkSession, folder: str, c1=None, c2=None) -> DataFrame:
    store, _ = _two_step(spark, folder, "refresh-weekly-counts", refresh_weekly_customer_count, c1, c2)
    return store.read(WEEKLY_COUNTS).select(*customers.WEEKLY_COUNT_COLUMNS)


def build_backfill_daily_sales(spark: SparkSession, folder: str, c1=None, c2=None,
                               since=None) -> DataFrame:
    """Refresh at ``c1`` then ``c2``, then backfill from ``since`` (by
    default 91 days before the newest calendar day sold by ``c2``, which
    picks up lines up to 90 days late)."""
    store, t = _two_step(spark, folder, "backfill-daily-sales", refresh_daily_sales, c1, c2)
    c2 = c2 or default_cutoffs(t)[1]
    if since is None:
        days = t.date_dim.select(F.col("d_date_sk").alias("_d"))
        newest = (visible_lines(t, c2).join(F.broadcast(days), F.col("sold_date_sk") == F.col("_d"),
                                            "left_semi")
                  .agg(F.max("sold_date_sk")).first()[0])
        since = None if newest is None else newest - 91
    if since is not None:
        refresh_daily_sales(store, t, c2, since=since)
    return store.read(DAILY_SALES).select(*sales.DAILY_COLUMNS)


def latest_extract_before(t: Tables, cutoff):
    """The latest extract whose midnight lies before the cut-off."""
    earlier = F.col("extract_date").cast("timestamp") < F.lit(cutoff).cast("timestamp")
    return t.customer_feed.where(earlier).agg(F.max("extract_date")).first()[0]


def build_refresh_customer_dim(spark: SparkSession, folder: str, extract_date=None) -> DataFrame:
    """History over the extracts before ``extract_date`` (default: the
    latest), advanced by that extract; returns the rebuilt dimension."""
    t = Tables(spark, folder)
    if extract_date is None:
        extract_date = dimensions.latest_extract_date(t.customer_feed)
    store = Store(spark, run_dir(spark, "refresh-customer-dim"))
    return refresh_customer_dim(store, t, extract_date)


def build_nightly_refresh(spark: SparkSession, folder: str, cutoff=None) -> DataFrame:
    t = Tables(spark, folder)
    cutoff = cutoff or default_cutoffs(t)[1]
    store = Store(spark, run_dir(spark, "nightly"))
    return nightly_refresh(store, t, cutoff, latest_extract_before(t, cutoff))


def build_refresh_marks(spark: SparkSession, folder: str) -> DataFrame:
    return full_build_marks(Tables(spark, folder))
