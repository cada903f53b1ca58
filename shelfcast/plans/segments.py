"""Customers and items by what they are worth, monthly sales by every cut, shipping times and load volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.measures import line_amount, money
from shelfcast.operators.channels import channel_frames, eligible, sales_lines
from shelfcast.operators.joins import join_dim, small
from shelfcast.operators.ordering import count_below, numbered
from shelfcast.sources.tables import Tables

CUBE = ("channel", "warehouse_sk", "category")

# Sales lines whose cuts one task sums; each line takes part in eight.
LINES_PER_TASK = 100_000


def _dated(lines: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Eligible lines sold on a day of the calendar, with the date."""
    days = date_dim.select(F.col("d_date_sk").alias("sold_date_sk"), "cal_dt")
    return lines.where(eligible()).join(small(days), "sold_date_sk")


def customer_rfm_scores(lines: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Scores customers from 1 to 5 by their last purchase, number of orders and amount.

    A score is the fifth of all customers that a customer has reached, counted
    by how many rank strictly lower.
    """
    orders = (_dated(lines.where(F.col("bill_customer_sk").isNotNull()), date_dim)
              .groupBy("bill_customer_sk", "channel", "order_number")
              .agg(F.max("cal_dt").alias("last_purchase"), F.sum(line_amount("sales_price", "quantity")).alias("amount")))
    out = orders.groupBy(F.col("bill_customer_sk").alias("customer_sk")).agg(
        F.max("last_purchase").alias("last_purchase"), F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount"))
    n = out.count()
    for value, name in (("last_purchase", "recency"), ("orders", "frequency"), ("amount", "monetary")):
        out = count_below(out, value, f"{name}_below")
    return out.select("customer_sk", "last_purchase", "orders", money(F.col("amount")).alias("amount"),
                      *[F.expr(f"1 + 5 * {name}_below DIV {max(n, 1)}").alias(f"{name}_score")
                        for name in ("recency", "frequency", "monetary")])


def item_abc_classes(lines: DataFrame) -> DataFrame:
    """Items by amount sold: A brings the first 80 % of all sales, B the next 15 %, C the rest."""
    items = (lines.where(eligible()).groupBy("item_sk")
             .agg(F.sum(line_amount("sales_price", "quantity")).cast("decimal(34,2)").alias("amount")).where("amount > 0"))
    ranked = numbered(items, F.col("amount").desc(), "item_sk", name="item_rank", total="amount")
    total = ranked.agg(F.sum("amount")).first()[0]
    before = (F.col("amount_upto") - F.col("amount")).cast("decimal(34,2)")
    share = F.lit(total).cast("decimal(34,2)")
    return ranked.select(
        "item_sk", "item_rank", money(F.col("amount")).alias("amount"),
        (money(F.col("amount_upto")) / money(share)).alias("cumulative_share"),
        F.when(before * 5 < share * 4, "A").when(before * 20 < share * 19, "B").otherwise("C").alias("abc_class"))


def sales_cube_monthly(lines: DataFrame, date_dim: DataFrame, item: DataFrame) -> DataFrame:
    """Monthly sales and buyers for one or all channels, warehouses and categories.

    Sales are first summed per customer within each combination, so buyers are
    counted without holding any set of them.
    """
    kinds = item.select(F.col("i_item_sk").alias("item_sk"), F.col("i_category").alias("category"))
    # Items are joined after summing, when each appears once per day and buyer at most.
    sums = (_dated(lines, date_dim).withColumn("month", F.trunc("cal_dt", "month"))
            .groupBy("month", "bill_customer_sk", "channel", "warehouse_sk", "item_sk")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("qty"),
                 F.sum(line_amount("sales_price", "quantity")).alias("amount"), F.sum("net_profit").alias("profit")))
    measures = ["lines", "qty", "amount", "profit"]
    # All cuts of a buyer's month are summed where its sales lie, so the eight copies of each row are never shuffled.
    parts = max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-lines.count() // LINES_PER_TASK))
    by_buyer = join_dim(sums, kinds, "item_sk").repartition(parts, "month", "bill_customer_sk")
    flags = [f"all_{c}" for c in CUBE]
    cuts = F.explode(F.array(*[F.struct(*[F.lit(bool(cut >> i & 1)).alias(f) for i, f in enumerate(flags)])
                               for cut in range(2 ** len(CUBE))]))
    per_buyer = (by_buyer.withColumn("cut", cuts)
                 .select("month", "bill_customer_sk", *[F.when(~F.col(f"cut.{f}"), F.col(c)).alias(c) for c, f in zip(CUBE, flags)],
                         "cut.*", *measures)
                 .groupBy("month", "bill_customer_sk", *CUBE, *flags).agg(*[F.sum(c).alias(c) for c in measures]))
    return (per_buyer.groupBy("month", *CUBE, *flags)
            .agg(F.count("bill_customer_sk").alias("customers"), *[F.sum(c).alias(c) for c in measures])
            .select("month", *CUBE, *[F.col(flag).alias(name) for flag, name in zip(
                flags, ("all_channels", "all_warehouses", "all_categories"))],
                    "lines", "customers", "qty", money(F.col("amount")).alias("amount"), money(F.col("profit")).alias("profit")))


def shipping_times_monthly(lines: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Days from sale to shipment per warehouse and month: median, 90th percentile and longest, all exact."""
    took = _dated(lines, date_dim).select("warehouse_sk", F.trunc("cal_dt", "month").alias("month"),
                                          (F.col("ship_date_sk") - F.col("sold_date_sk")).alias("days"))
    # Percentiles count equal values together, and there are only so many different delays.
    return took.groupBy("warehouse_sk", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("days").isNull()).alias("no_ship_date"),
        *[F.expr(f"CAST(percentile_disc({p}) WITHIN GROUP (ORDER BY days) AS BIGINT)").alias(name)
          for p, name in ((0.5, "median_days"), (0.9, "p90_days"))], F.max("days").alias("max_days"))


def load_monitor(lines: DataFrame, span: int = 28) -> DataFrame:
    """Lines that arrived per channel and UTC day beside the usual number of the ``span`` days before."""
    missing = F.col("sold_date_sk").isNull() | F.col("quantity").isNull() | F.col("sales_price").isNull()
    landed = lines.groupBy("channel", F.timestamp_seconds(F.unix_seconds("loaded_at")).cast("date").alias("load_date")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(missing).alias("incomplete_lines"))
    every = landed.groupBy("channel").agg(F.min("load_date").alias("a"), F.max("load_date").alias("b")).select(
        "channel", F.explode(F.sequence("a", "b")).alias("load_date"))
    before = Window.partitionBy("channel").orderBy("load_date").rowsBetween(-span, -1)
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("lines", "incomplete_lines")]
    return (every.join(landed, ["channel", "load_date"], "left").select("channel", "load_date", *counts)
            .withColumn("usual_lines", F.avg("lines").over(before))
            .withColumn("ratio", F.try_divide(F.col("lines").cast("double"), F.col("usual_lines"))))


def _lines(t: Tables, *columns: str) -> DataFrame:
    return sales_lines(channel_frames(t), ["sold_date_sk", "quantity", "sales_price", *columns])


def build_customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return customer_rfm_scores(_lines(t, "bill_customer_sk", "order_number"), t.date_dim)


def build_item_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    return item_abc_classes(_lines(Tables(spark, folder), "item_sk"))


def build_sales_cube_monthly(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sales_cube_monthly(_lines(t, "bill_customer_sk", "warehouse_sk", "item_sk", "net_profit"), t.date_dim, t.item)


def build_shipping_times_monthly(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return shipping_times_monthly(_lines(t, "warehouse_sk", "ship_date_sk"), t.date_dim)


def build_load_monitor(spark: SparkSession, folder: str) -> DataFrame:
    return load_monitor(_lines(Tables(spark, folder), "loaded_at"))
