"""Approximate aggregates with stated error bounds.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which merge
map-side and never hold a group's values; quantiles use Spark's mergeable
percentile sketch.  Frequent items are counted exactly,
since a per-item count is itself a mergeable partial aggregate and costs no
more than a sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.operators import calendar
from shelfcast.operators.channels import CHANNELS, eligible, sales_lines, channel_frames
from shelfcast.operators.joins import small
from shelfcast.sources.store import written
from shelfcast.sources.tables import Tables

# Log2 of the sketch's register count: 2^14 registers give a relative
# standard error near 0.8%, well inside a 5% bound.
SKETCH_LG_K = 14


def approx_distinct(col, dtype: str | None = None):
    """HyperLogLog estimate of the distinct non-NULL values of ``col``.

    The sketch takes integers, strings and binaries: decimals are counted by
    their text and timestamps by their microseconds.
    """
    c = F.col(col) if isinstance(col, str) else col
    if dtype is not None and dtype.startswith("decimal"):
        c = c.cast("string")
    elif dtype in ("timestamp", "timestamp_ntz", "date"):
        c = F.unix_micros(c.cast("timestamp")) if dtype != "date" else F.unix_date(c)
    elif dtype in ("double", "float"):
        c = c.cast("string")
    elif dtype == "boolean":
        c = c.cast("int")
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_LG_K)), F.lit(0))
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_weekly_customer_count(lines: DataFrame, date_dim: DataFrame) -> DataFrame:
    e = calendar.with_week(lines.where(eligible()).select(
        F.col("bill_customer_sk").alias("customer_sk"), "sold_date_sk", "channel"),
        "sold_date_sk", date_dim)
    cat = F.when(F.col("channel") == "catalog", F.col("customer_sk"))
    web = F.when(F.col("channel") == "web", F.col("customer_sk"))
    return (e.groupBy("week_sk")
            .agg(F.max("wk_num").alias("purchase_wk_num"), F.max("yr_num").alias("purchase_yr_num"),
                 approx_distinct(cat).alias("catalog_customers_wk"),
                 approx_distinct(web).alias("web_customers_wk"))
            .select(F.col("week_sk").alias("purchase_wk_sk"), "purchase_wk_num", "purchase_yr_num",
                    "catalog_customers_wk", "web_customers_wk"))


def weekly_buyer_sketches(lines: DataFrame, date_dim: DataFrame) -> DataFrame:
    """One sketch of the buyers of either channel per week (NULL where none is known)."""
    e = calendar.with_week(lines.where(eligible()).select("bill_customer_sk", "sold_date_sk"), "sold_date_sk", date_dim)
    return (e.groupBy(F.col("week_sk").alias("purchase_wk_sk"))
            .agg(F.hll_sketch_agg("bill_customer_sk", SKETCH_LG_K).alias("buyers")))


def buyers_between(sketches: DataFrame, first_week: int, last_week: int) -> DataFrame:
    """Distinct buyers (one row, ``customers``) over a range of week keys, from the weeks' sketches alone."""
    weeks = sketches.where(F.col("purchase_wk_sk").between(first_week, last_week))
    return weeks.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("buyers")), F.lit(0)).alias("customers"))


def active_customers_rolling(sketches: DataFrame, spans: tuple[int, ...] = (4, 13, 52)) -> DataFrame:
    """Per week, the distinct buyers of the last 4, 13 and 52 weeks.

    There is one sketch per week at any size of the data, so the window over
    all weeks stays small.
    """
    def active(weeks: int):
        span = Window.orderBy("purchase_wk_sk").rangeBetween(-7 * (weeks - 1), 0)
        merged = F.hll_union_agg("buyers").over(span)
        return F.coalesce(F.hll_sketch_estimate(merged), F.lit(0)).alias(f"customers_{weeks}wk")

    return sketches.select("purchase_wk_sk", *map(active, spans))


def approx_top_items(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Items carrying at least ``min_share`` of all eligible lines."""
    e = lines.where(eligible())
    total = e.count()
    per_item = e.groupBy("item_sk").agg(F.count(F.lit(1)).alias("est_lines"))
    return (per_item.withColumn("share_est", F.col("est_lines") / F.lit(max(total, 1)))
            .where(F.col("share_est") >= F.lit(min_share))
            .select("item_sk", "est_lines", "share_est"))


def approx_daily_qty_quantiles(lines: DataFrame, date_dim: DataFrame) -> DataFrame:
    days = date_dim.select(F.col("d_date_sk").alias("_d"))
    daily = (lines.where(eligible()).join(small(days), F.col("sold_date_sk") == F.col("_d"), "left_semi")
             .groupBy("item_sk", "sold_date_sk").agg(F.sum("quantity").alias("qty")))
    q = F.percentile_approx("qty", [0.5, 0.9], QUANTILE_ACCURACY)
    return (daily.groupBy("item_sk").agg(F.count(F.lit(1)).alias("days"), q.alias("_q"))
            .select("item_sk", "days", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90")))


def approx_profile_cardinality(t: Tables) -> DataFrame:
    """Approximate distinct values of every column of both sales tables, one
    scan per table."""
    out = None
    for _, (table, _) in CHANNELS.items():
        df = t[table]
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[approx_distinct(c, t).alias(f"_d{i}")
                       for i, (c, t) in enumerate(df.dtypes)])
        stacked = agg.select("_rows", F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").alias("approx_distinct"))
            for i, c in enumerate(df.columns)])).alias("_c"))
        part = stacked.select(F.lit(table).alias("table_name"), "_c.column_name",
                              "_c.approx_distinct", F.col("_rows").alias("rows"))
        out = part if out is None else out.unionByName(part)
    return out


def _lines(t: Tables, cols) -> DataFrame:
    return sales_lines(channel_frames(t), cols)


def build_approx_weekly_customer_count(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return approx_weekly_customer_count(
        _lines(t, ["bill_customer_sk", "sold_date_sk", "quantity", "sales_price"]), t.date_dim)


def build_approx_top_items(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return approx_top_items(_lines(t, ["item_sk", "sold_date_sk", "quantity", "sales_price"]))


def build_approx_daily_qty_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return approx_daily_qty_quantiles(
        _lines(t, ["item_sk", "sold_date_sk", "quantity", "sales_price"]), t.date_dim)


def build_approx_profile_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return approx_profile_cardinality(Tables(spark, folder))


def build_active_customers_rolling(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    sketches = weekly_buyer_sketches(_lines(t, ["bill_customer_sk", "sold_date_sk", "quantity", "sales_price"]), t.date_dim)
    return active_customers_rolling(written(sketches, "weekly_buyer_sketches"))
