"""Customer channel facts: who bought through which channel, per day and week.

Distinct buyers are found by grouping on (period, customer), which spreads
the work by customer; the per-week totals then combine at most one partial
row per week and map task.  Counts stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import calendar
from shelfcast.operators.channels import channel_frames, eligible, sales_lines
from shelfcast.sources.store import written
from shelfcast.sources.tables import Tables

CUSTOMER_LINE_COLUMNS = ["bill_customer_sk", "sold_date_sk", "quantity", "sales_price"]

DAILY_CUSTOMER_COLUMNS = ["customer_sk", "purchase_date_sk", "purchase_wk_num",
                          "purchase_yr_num", "catalog_purchase", "web_purchase"]

WEEKLY_COUNT_COLUMNS = ["purchase_wk_sk", "purchase_wk_num", "purchase_yr_num",
                        "catalog_customers_wk", "web_customers_wk"]


def _flag(channel: str):
    """TRUE when some grouped line is of ``channel``, else NULL (never FALSE)."""
    return F.max(F.when(F.col("channel") == channel, F.lit(True)))


def daily_customers(lines: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Which channels each billing customer used each day.

    NULL customers never match across channels: their catalog and web lines
    of one day give two separate rows.  Repeated lines add nothing.
    """
    e = lines.where(eligible()).select(
        F.col("bill_customer_sk").alias("customer_sk"),
        F.col("sold_date_sk").alias("purchase_date_sk"), "channel")
    unmatched = F.when(F.col("customer_sk").isNull(), F.col("channel"))
    g = (e.groupBy("customer_sk", "purchase_date_sk", unmatched.alias("_unmatched"))
         .agg(_flag("catalog").alias("catalog_purchase"), _flag("web").alias("web_purchase")))
    g = calendar.with_week_names(g, "purchase_date_sk", date_dim,
                                 "purchase_wk_num", "purchase_yr_num")
    return g.select(*DAILY_CUSTOMER_COLUMNS)


def weekly_buyers(lines: DataFrame, date_dim: DataFrame) -> DataFrame:
    """One row per (week key, customer) with the channels used that week.

    NULL customers form one row per week, so weeks with only such lines
    still appear.
    """
    e = lines.where(eligible()).select(
        F.col("bill_customer_sk").alias("customer_sk"), "sold_date_sk", "channel")
    e = calendar.with_week(e, "sold_date_sk", date_dim)
    return (e.groupBy("week_sk", "customer_sk")
            .agg(F.max("wk_num").alias("wk_num"), F.max("yr_num").alias("yr_num"),
                 F.coalesce(_flag("catalog"), F.lit(False)).alias("catalog"),
                 F.coalesce(_flag("web"), F.lit(False)).alias("web")))


def weekly_customer_count(lines: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Distinct non-NULL catalog buyers and web buyers per calendar week."""
    known = F.col("customer_sk").isNotNull()
    return (weekly_buyers(lines, date_dim)
            .groupBy("week_sk")
            .agg(F.max("wk_num").alias("purchase_wk_num"),
                 F.max("yr_num").alias("purchase_yr_num"),
                 F.count_if(known & F.col("catalog")).alias("catalog_customers_wk"),
                 F.count_if(known & F.col("web")).alias("web_customers_wk"))
            .withColumnRenamed("week_sk", "purchase_wk_sk")
            .select(*WEEKLY_COUNT_COLUMNS))


def customer_channel_overlap_weekly(lines: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Per week, billing customers who bought only by catalog, only on the
    web, or through both."""
    b = weekly_buyers(lines.where(F.col("bill_customer_sk").isNotNull()), date_dim)
    return (b.groupBy("week_sk")
            .agg(F.max("yr_num").alias("yr_num"), F.max("wk_num").alias("wk_num"),
                 F.count_if(F.col("catalog") & ~F.col("web")).alias("catalog_only"),
                 F.count_if(F.col("web") & ~F.col("catalog")).alias("web_only"),
                 F.count_if(F.col("catalog") & F.col("web")).alias("both")))


def _lines(t: Tables) -> DataFrame:
    return sales_lines(channel_frames(t), CUSTOMER_LINE_COLUMNS)


def build_daily_customers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return written(daily_customers(_lines(t), t.date_dim), "daily_customers")


def build_weekly_customer_count(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return written(weekly_customer_count(_lines(t), t.date_dim), "weekly_customer_count")


def build_customer_channel_overlap_weekly(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return customer_channel_overlap_weekly(_lines(t), t.date_dim)
