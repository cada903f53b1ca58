"""Quality reports over the built tables and the raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import calendar, checks
from shelfcast.operators.channels import CHANNELS, LINE_COLUMNS, channel_frames, sales_lines
from shelfcast.operators.joins import join_dim, small
from shelfcast.plans import customers, dimensions, sales
from shelfcast.sources.tables import Tables

WAREHOUSES = [1, 2, 3, 4, 5]


def check_suite(dim_current: DataFrame, weekly: DataFrame, weekly_count: DataFrame,
                item: DataFrame, date_dim: DataFrame) -> DataFrame:
    """The six assertions over the customer dimension and the weekly facts;
    every check is reported whatever the others find."""
    return checks.suite(
        checks.check_not_null("customer_sk_not_null", dim_current, "customer_sk"),
        checks.check_unique("weekly_key_unique", weekly, ["warehouse_sk", "item_sk", "sold_wk_sk"]),
        checks.check_relationship("item_exists", weekly, "item_sk", item, "i_item_sk"),
        checks.check_accepted_values("warehouse_accepted", weekly, "warehouse_sk", WAREHOUSES),
        checks.check_not_null("week_not_null", weekly_count, "purchase_wk_sk"),
        checks.check_relationship("week_exists", weekly_count, "purchase_wk_sk", date_dim, "d_date_sk"),
    )


def raw_quality_checks(t: Tables) -> DataFrame:
    """Unknown keys, missing required fields, bad quantities and repeats in
    the raw sources, before any build."""
    lines = sales_lines(channel_frames(t), ["item_sk", "warehouse_sk", "sold_date_sk",
                                            "quantity", "sales_price"])
    item_keys = t.item.select(F.col("i_item_sk").alias("_k")).distinct()
    wh_keys = t.warehouse.select(F.col("w_warehouse_sk").alias("_k")).distinct()
    day_keys = t.date_dim.select(F.col("d_date_sk").alias("_k"))

    def unknown(name, col, keys, nulls_fail):
        per_key = lines.groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        miss = join_dim(per_key, keys, F.col("_v") == F.col("_k"), "left_anti")
        if not nulls_fail:
            miss = miss.where(F.col("_v").isNotNull())
        return checks._result(name, miss.agg(F.sum("_n").alias("v")))

    repeats = None
    for channel, (table, _) in CHANNELS.items():
        df = t[table]
        extra = df.groupBy(*df.columns).count().agg(F.sum(F.col("count") - 1).alias("v"))
        repeats = extra if repeats is None else repeats.unionByName(extra)
    repeats = checks._result("sales_exact_repeats", repeats.agg(F.sum("v").alias("v")))
    inv = t.inventory
    feed = t.customer_feed
    feed_rows = F.struct(*[F.col(c) for c in dimensions.TRACKED])
    multi = (feed.groupBy("extract_date", "c_customer_sk")
             .agg(F.count_distinct(feed_rows).alias("_d")).where(F.col("_d") > 1))
    return checks.suite(
        unknown("sales_item_known", "item_sk", item_keys, True),
        unknown("sales_warehouse_known", "warehouse_sk", wh_keys, False),
        unknown("sales_date_known", "sold_date_sk", day_keys, False),
        checks.count_where("sales_required_present", lines,
                           F.col("sold_date_sk").isNull() | F.col("quantity").isNull()
                           | F.col("sales_price").isNull()),
        checks.count_where("sales_quantity_positive", lines,
                           F.col("quantity").isNotNull() & (F.col("quantity") <= 0)),
        repeats,
        checks.check_unique("inventory_key_unique", inv,
                            ["inv_date_sk", "inv_item_sk", "inv_warehouse_sk"]),
        checks.count_where("inventory_quantity_nonnegative", inv, F.col("inv_quantity_on_hand") < 0),
        checks._result("customer_extract_key_unique", multi.agg(F.count(F.lit(1)).alias("v"))),
    )


def ineligible_lines(lines: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Lines left out of the facts, per channel and first applying reason."""
    days = date_dim.select(F.col("d_date_sk").alias("_d")).withColumn("_known", F.lit(True))
    j = lines.join(small(days), F.col("sold_date_sk") == F.col("_d"), "left")
    reason = (F.when(F.col("sold_date_sk").isNull(), "sold_date_null")
              .when(F.col("quantity").isNull(), "quantity_null")
              .when(F.col("sales_price").isNull(), "price_null")
              .when(F.col("_known").isNull(), "date_unknown")
              .when(F.col("warehouse_sk").isNull(), "warehouse_null")
              .when(F.col("bill_customer_sk").isNull(), "customer_null"))
    return (j.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .groupBy("channel", "reason")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("qty")))


def duplicate_lines(t: Tables) -> DataFrame:
    """Exactly repeated lines per channel with their number of copies."""
    lines = sales_lines(channel_frames(t), LINE_COLUMNS)
    cols = ["channel", *LINE_COLUMNS]
    return (lines.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("channel", "order_number", "item_sk", "sold_date_sk", "loaded_at", "copies"))


def build_check_suite(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    dim = dimensions.customer_dim_current(dimensions.customer_history(t.customer_feed), t)
    weekly = sales.weekly_sales_inventory(sales.lines_of(t), t.inventory, t.date_dim)
    counts = customers.weekly_customer_count(customers._lines(t), t.date_dim)
    return check_suite(dim, weekly, counts, t.item, t.date_dim)


def build_raw_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    return raw_quality_checks(Tables(spark, folder))


def build_ineligible_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    lines = sales_lines(channel_frames(t), ["sold_date_sk", "quantity", "sales_price",
                                            "warehouse_sk", "bill_customer_sk"])
    return ineligible_lines(lines, t.date_dim)


def build_calendar_week_check(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.week_check(Tables(spark, folder).date_dim)


def build_duplicate_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_lines(Tables(spark, folder))
