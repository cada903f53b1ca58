"""Weekly reports over the conformed sales lines and the weekly fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.measures import line_amount, money
from shelfcast.operators import calendar
from shelfcast.operators.channels import LINE_COLUMNS, channel_frames, eligible, sales_lines
from shelfcast.operators.joins import join_dim
from shelfcast.plans import sales
from shelfcast.sources.tables import Tables

CONFORMED_COLUMNS = ["channel", "order_number", "sold_date_sk", "ship_date_sk",
                     "bill_customer_sk", "warehouse_sk", "item_sk", "quantity",
                     "sales_price", "net_profit", "sales_amount", "loaded_at"]


def conformed_sales_lines(lines: DataFrame) -> DataFrame:
    """Every line of every channel in one shape, with its line amount."""
    return lines.select(*[c for c in CONFORMED_COLUMNS if c != "sales_amount"],
                        line_amount("sales_price", "quantity").alias("sales_amount")
                        ).select(*CONFORMED_COLUMNS)


def weekly_lines(lines: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Eligible lines dated in a calendar week that has a Sunday key."""
    e = lines.where(eligible()).withColumn("amount", line_amount("sales_price", "quantity"))
    return calendar.with_week(e, "sold_date_sk", date_dim)


def channel_mix_weekly(lines: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Lines, quantity and amount per week and channel, with the channel's
    share of the week's amount."""
    g = (weekly_lines(lines, date_dim)
         .groupBy("week_sk", "channel")
         .agg(F.max("yr_num").alias("yr_num"), F.max("wk_num").alias("wk_num"),
              F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("qty"),
              F.sum("amount").alias("_amount")))
    total = F.sum("_amount").over(Window.partitionBy("week_sk"))
    share = F.when(total != 0, money(F.col("_amount")) / money(total))
    return g.select("week_sk", "yr_num", "wk_num", "channel", "lines", "qty",
                    money(F.col("_amount")).alias("amount"), share.alias("amount_share"))


def sales_by_category_weekly(lines: DataFrame, item: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Lines, quantity, amount and profit per week and item category.

    Lines are first combined per (week, item), so the item join sees one row
    per item and week however many lines an item has; unknown items and NULL
    categories fall in category NULL.
    """
    per_item = (weekly_lines(lines, date_dim)
                .groupBy("week_sk", "item_sk")
                .agg(F.max("yr_num").alias("yr_num"), F.max("wk_num").alias("wk_num"),
                     F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("qty"),
                     F.sum("amount").alias("amount"), F.sum("net_profit").alias("profit")))
    cats = item.select(F.col("i_item_sk").alias("item_sk"), F.col("i_category").alias("category"))
    j = join_dim(per_item, cats, "item_sk", "left")
    return (j.groupBy("week_sk", "category")
            .agg(F.max("yr_num").alias("yr_num"), F.max("wk_num").alias("wk_num"),
                 F.sum("lines").alias("lines"), F.sum("qty").alias("qty"),
                 money(F.sum("amount")).alias("amount"), money(F.sum("profit")).alias("profit"))
            .select("week_sk", "yr_num", "wk_num", "category", "lines", "qty", "amount", "profit"))


def top_items_weekly(lines: DataFrame, date_dim: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items with the highest sales amount in each week.

    Ties on amount go to the smaller item key.  Spark applies the rank limit
    to each map task's rows before the shuffle, so only ``k`` rows per week
    and task move.
    """
    per_item = (weekly_lines(lines, date_dim)
                .groupBy("week_sk", "item_sk")
                .agg(F.max("yr_num").alias("yr_num"), F.max("wk_num").alias("wk_num"),
                     F.sum("quantity").alias("qty"), F.sum("amount").alias("_amount")))
    rank = F.row_number().over(Window.partitionBy("week_sk")
                               .orderBy(F.col("_amount").desc(), F.col("item_sk").asc()))
    return (per_item.withColumn("item_rank", rank).where(F.col("item_rank") <= k)
            .select("week_sk", "yr_num", "wk_num", F.col("item_rank").cast("bigint"),
                    "item_sk", "qty", money(F.col("_amount")).alias("amount")))


def warehouse_weekly_summary(weekly: DataFrame) -> DataFrame:
    """Per warehouse and week: rows, quantity, amount, low-stock rows and stock.

    ``weekly`` is the weekly fact with its exact amount in ``_amount``.
    """
    return (weekly.groupBy("warehouse_sk", "sold_wk_sk")
            .agg(F.count(F.lit(1)).alias("items"), F.sum("sum_qty_wk").alias("qty"),
                 money(F.sum("_amount")).alias("amount"),
                 F.count_if(F.col("low_stock_flg_wk")).alias("low_items"),
                 F.sum("inv_qty_wk").alias("stock"))
            .withColumn("low_share", F.col("low_items") / F.col("items")))


def build_conformed_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    return conformed_sales_lines(sales_lines(channel_frames(Tables(spark, folder)), LINE_COLUMNS))


def _measure_lines(t: Tables) -> DataFrame:
    return sales_lines(channel_frames(t), ["item_sk", "sold_date_sk", "quantity",
                                           "sales_price", "net_profit"])


def build_channel_mix_weekly(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return channel_mix_weekly(_measure_lines(t), t.date_dim)


def build_sales_by_category_weekly(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sales_by_category_weekly(_measure_lines(t), t.item, t.date_dim)


def build_top_items_weekly(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return top_items_weekly(_measure_lines(t), t.date_dim)


def build_warehouse_weekly_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    weekly = sales.weekly_sales_inventory(sales.lines_of(t), t.inventory, t.date_dim,
                                          keep_exact=True)
    return warehouse_weekly_summary(weekly)
