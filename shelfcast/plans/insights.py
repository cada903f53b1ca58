"""Analyses for buyers and planners: repeat customers, items bought together,
sales by income band, what to reorder, and where stock goes or lies idle.

Lines are combined per key before any join or window, so a hot item or
customer reaches those as one row per day or month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.measures import line_amount, money, zero_if_null
from shelfcast.operators.channels import channel_frames, eligible, sales_lines
from shelfcast.operators.joins import join_dim, small
from shelfcast.plans import dimensions, sales, stock
from shelfcast.sources.tables import Tables

PAIR = ["warehouse_sk", "item_sk"]


def _with_month(lines: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Eligible lines with a known date, and the first day of its month."""
    months = date_dim.select(F.col("d_date_sk").alias("sold_date_sk"),
                             F.trunc("cal_dt", "month").alias("month"))
    return lines.where(eligible()).join(small(months), "sold_date_sk")


def customer_retention_monthly(lines: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many bought in each later one."""
    bought = (_with_month(lines.where(F.col("bill_customer_sk").isNotNull()), date_dim)
              .groupBy("bill_customer_sk").agg(F.collect_set("month").alias("months")))
    since = (F.months_between("month", "cohort_month")).cast("bigint")
    active = (bought.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
              .groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("customers")))
    size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return (active.withColumn("cohort_size", size)
            .select("cohort_month", "months_since", "cohort_size", "customers",
                    (F.col("customers") / F.col("cohort_size")).alias("retention")))


def item_companions(lines: DataFrame, k: int = 5, block_items: int = 500) -> DataFrame:
    """The ``k`` items most often in one order with each item; ties go to the smaller key.

    Each pair is counted once, from its smaller item, and then listed for both.
    An order of more than ``block_items`` items is cut into blocks, and each
    pair of blocks is joined by itself, so a bulk order is spread over tasks.
    """
    held = (lines.where(eligible() & F.col("order_number").isNotNull() & F.col("item_sk").isNotNull())
            .select("channel", "order_number", "item_sk").distinct())
    sizes = held.groupBy("channel", "order_number").agg(F.ceil(F.count(F.lit(1)) / block_items).cast("int").alias("blocks"))
    blocked = (held.join(sizes, ["channel", "order_number"]).withColumn("block", F.pmod(F.hash("item_sk"), "blocks"))
               .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("channel", "order_number", "item_sk", "block",
                       F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high")))
    other = blocked.withColumnsRenamed({"item_sk": "companion_sk", "block": "other"})
    pairs = (blocked.join(other, ["channel", "order_number", "low", "high"])
             .where("item_sk < companion_sk AND least(block, other) = low AND greatest(block, other) = high")
             .groupBy("item_sk", "companion_sk").agg(F.count(F.lit(1)).alias("orders_together")))
    both = pairs.select(F.explode(F.array(
        F.struct("item_sk", "companion_sk", "orders_together"),
        F.struct(F.col("companion_sk").alias("item_sk"), F.col("item_sk").alias("companion_sk"),
                 "orders_together"))).alias("p")).select("p.*")
    rank = F.row_number().over(Window.partitionBy("item_sk").orderBy(F.desc("orders_together"), "companion_sk"))
    best = both.withColumn("companion_rank", rank.cast("bigint")).where(F.col("companion_rank") <= k)
    orders = held.groupBy("item_sk").agg(F.count(F.lit(1)).alias("item_orders"))
    return best.join(orders, "item_sk").select(
        "item_sk", "companion_rank", "companion_sk", "orders_together", "item_orders",
        (F.col("orders_together") / F.col("item_orders")).alias("share"))


def sales_by_income_band_monthly(lines: DataFrame, date_dim: DataFrame, history: DataFrame,
                                 household: DataFrame, income_band: DataFrame) -> DataFrame:
    """Monthly buyers and sales by the income band in the customer's current version.

    Lines without a customer, a current version or a band count in band NULL.
    """
    bands = income_band.select(F.col("ib_income_band_sk").alias("income_band_sk"),
                               F.col("ib_lower_bound").alias("lower_bound"),
                               F.col("ib_upper_bound").alias("upper_bound")).distinct()
    homes = household.select(F.col("hd_demo_sk").alias("_home"),
                             F.col("hd_income_band_sk").alias("income_band_sk")).distinct()
    customers = dimensions.current_versions(history).select(
        F.col(dimensions.KEY).alias("_customer"), F.col("c_current_hdemo_sk").alias("_home"))
    customers = join_dim(customers, homes, "_home").select("_customer", "income_band_sk")
    per_customer = (_with_month(lines, date_dim).groupBy("month", "bill_customer_sk")
                    .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("qty"),
                         F.sum(line_amount("sales_price", "quantity")).alias("amount"),
                         F.sum("net_profit").alias("profit")))
    per_band = (per_customer.join(customers, F.col("bill_customer_sk") == F.col("_customer"), "left")
                .groupBy("month", "income_band_sk")
                .agg(F.count("bill_customer_sk").alias("customers"), F.sum("lines").alias("lines"),
                     F.sum("qty").alias("qty"), money(F.sum("amount")).alias("amount"),
                     money(F.sum("profit")).alias("profit")))
    return join_dim(per_band, bands, "income_band_sk").select(
        "month", "income_band_sk", "lower_bound", "upper_bound", "customers", "lines", "qty", "amount", "profit")


def pace_and_stock(lines: DataFrame, inventory: DataFrame, date_dim: DataFrame,
                   week_sk: int | None, weeks: int) -> DataFrame:
    """Per warehouse and item: the quantity sold in the ``weeks`` that end with
    ``week_sk``, and the stock last counted by that week's Saturday."""
    last = F.lit(week_sk).cast("bigint")
    first = last - 7 * (weeks - 1)
    recent = lines.where(F.col("sold_date_sk").between(first, last + 6) & F.col("warehouse_sk").isNotNull()
                         & F.col("item_sk").isNotNull())
    sold = (sales.weekly_sales(recent, date_dim).where((F.col("qty") > 0) & F.col("week_sk").between(first, last))
            .groupBy(*PAIR).agg(F.sum("qty").alias("sold_qty")))
    counted = stock.latest_snapshot(inventory, last + 6).select(
        F.col("inv_warehouse_sk").alias("warehouse_sk"), F.col("inv_item_sk").alias("item_sk"),
        F.col("qty_on_hand"), F.col("as_of_date_sk").alias("count_date_sk"))
    return sold.join(counted, PAIR, "full").select(
        *PAIR, zero_if_null(F.col("sold_qty")).alias("sold_qty"), zero_if_null(F.col("qty_on_hand")).alias("stock_qty"),
        "count_date_sk", F.col("sold_qty").isNotNull().alias("sells"))


def replenishment_plan(lines: DataFrame, inventory: DataFrame, date_dim: DataFrame,
                       week_sk: int | None, weeks: int = 4) -> DataFrame:
    """What to order so that stock covers the next ``weeks`` at the pace of the
    ``weeks`` that end with ``week_sk``; items with enough stock are left out."""
    return (pace_and_stock(lines, inventory, date_dim, week_sk, weeks).where("sells")
            .withColumn("order_qty", F.col("sold_qty") - F.col("stock_qty")).where("order_qty > 0")
            .select(*PAIR, "sold_qty", "stock_qty", "count_date_sk", "order_qty"))


def stock_transfer_plan(lines: DataFrame, inventory: DataFrame, date_dim: DataFrame,
                        week_sk: int | None, weeks: int = 4) -> DataFrame:
    """What to move from warehouses with spare stock to those running short.

    Per item, shortages and surpluses are each laid end to end, largest first;
    where a surplus and a shortage overlap, that much is moved.
    """
    gap = pace_and_stock(lines, inventory, date_dim, week_sk, weeks).select(
        *PAIR, (F.col("sold_qty") - F.col("stock_qty")).alias("gap"))

    def laid(side: DataFrame, name: str) -> DataFrame:
        line = Window.partitionBy("item_sk").orderBy(F.col("qty").desc(), "warehouse_sk")
        return side.withColumn("upto", F.sum("qty").over(line.rowsBetween(Window.unboundedPreceding, 0))).select(
            "item_sk", F.col("warehouse_sk").alias(f"{name}_warehouse_sk"),
            (F.col("upto") - F.col("qty")).alias(f"{name}_start"), F.col("upto").alias(f"{name}_end"))

    short = laid(gap.where("gap > 0").withColumn("qty", F.col("gap")), "to")
    spare = laid(gap.where("gap < 0").withColumn("qty", -F.col("gap")), "from")
    moved = F.least("from_end", "to_end") - F.greatest("from_start", "to_start")
    return (spare.join(short, "item_sk").withColumn("transfer_qty", moved).where("transfer_qty > 0")
            .select("item_sk", "from_warehouse_sk", "to_warehouse_sk", "transfer_qty"))


def stock_movements(lines: DataFrame, inventory: DataFrame) -> DataFrame:
    """Between consecutive counts: the change in stock, what was sold, and the rest.

    Counts and daily sales of an item and warehouse form one series; running
    totals of what was sold are compared from count to count.
    """
    counts = (sales.inventory_columns(inventory).where(F.col("inv_quantity_on_hand").isNotNull())
              .select(F.col("inv_warehouse_sk").alias("warehouse_sk"), F.col("inv_item_sk").alias("item_sk"),
                      F.col("inv_date_sk").alias("to_date_sk"), F.col("inv_quantity_on_hand").alias("counted"),
                      F.lit(0).cast("bigint").alias("sold")))
    sold = lines.where(eligible() & F.col("warehouse_sk").isNotNull()).select(
        *PAIR, F.col("sold_date_sk").alias("to_date_sk"), F.lit(None).cast("bigint").alias("counted"),
        F.col("quantity").alias("sold"))
    by_pair = Window.partitionBy(*PAIR).orderBy("to_date_sk")
    series = (counts.unionByName(sold).groupBy(*PAIR, "to_date_sk")
              .agg(F.sum("counted").alias("closing_qty"), F.sum("sold").alias("sold"))
              .withColumn("sold", F.sum("sold").over(by_pair)).where(F.col("closing_qty").isNotNull()))
    return (series.withColumn("from_date_sk", F.lag("to_date_sk").over(by_pair))
            .withColumn("opening_qty", F.lag("closing_qty").over(by_pair))
            .withColumn("sold_qty", F.col("sold") - F.lag("sold").over(by_pair))
            .where(F.col("from_date_sk").isNotNull())
            .select(*PAIR, "from_date_sk", "to_date_sk", "opening_qty", "closing_qty", "sold_qty",
                    (F.col("closing_qty") - F.col("opening_qty") + F.col("sold_qty")).alias("net_receipts")))


def unsold_stock_weekly(lines: DataFrame, inventory: DataFrame, date_dim: DataFrame, item: DataFrame) -> DataFrame:
    """Stock that lay in a warehouse through a week without sales, its value and when the item last sold there."""
    held = (sales.weekly_stock(inventory, date_dim).where("latest_qty > 0")
            .select(*sales.WEEK_KEYS, F.col("latest_qty").alias("qty_on_hand")))
    sold = sales.weekly_sales(lines, date_dim).where("qty > 0").select(*sales.WEEK_KEYS)
    idle = held.join(sold, sales.WEEK_KEYS, "left_anti")
    days = date_dim.select(F.col("d_date_sk").alias("week_sk"))
    sale_days = (lines.where(eligible() & (F.col("quantity") > 0))
                 .select(*PAIR, F.col("sold_date_sk").alias("week_sk")).distinct()
                 .join(small(days), "week_sk", "left_semi")
                 .select(*PAIR, "week_sk", F.lit(None).cast("bigint").alias("qty_on_hand"),
                         F.col("week_sk").alias("sold_on")))
    # A sale on the Sunday itself sorts after the week it falls in.
    before = Window.partitionBy(*PAIR).orderBy("week_sk", F.col("sold_on").asc_nulls_first())
    dated = (idle.withColumn("sold_on", F.lit(None).cast("bigint")).unionByName(sale_days)
             .withColumn("last_sold_date_sk", F.last("sold_on", ignorenulls=True).over(
                 before.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .where(F.col("qty_on_hand").isNotNull()))
    costs = item.groupBy(F.col("i_item_sk").alias("item_sk")).agg(F.max("i_wholesale_cost").alias("cost"))
    return join_dim(dated, costs, "item_sk").select(
        *sales.WEEK_KEYS, "qty_on_hand", money(F.col("qty_on_hand") * F.col("cost")).alias("stock_value"),
        "last_sold_date_sk")


def build_customer_retention_monthly(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    lines = sales_lines(channel_frames(t), ["sold_date_sk", "bill_customer_sk", "quantity", "sales_price"])
    return customer_retention_monthly(lines, t.date_dim)


def build_item_companions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return item_companions(sales_lines(channel_frames(t), ["order_number", "item_sk", "sold_date_sk", "quantity",
                                                           "sales_price"]))


def build_sales_by_income_band_monthly(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    lines = sales_lines(channel_frames(t), ["sold_date_sk", "bill_customer_sk", "quantity", "sales_price",
                                            "net_profit"])
    return sales_by_income_band_monthly(lines, t.date_dim, dimensions.customer_history(t.customer_feed),
                                        t.household_demographics, t.income_band)


def build_replenishment_plan(spark: SparkSession, folder: str, weeks: int = 4) -> DataFrame:
    t = Tables(spark, folder)
    lines = sales.lines_of(t)
    return replenishment_plan(lines, t.inventory, t.date_dim, stock.latest_complete_week(lines, t.date_dim), weeks)


def build_stock_transfer_plan(spark: SparkSession, folder: str, weeks: int = 4) -> DataFrame:
    t = Tables(spark, folder)
    lines = sales.lines_of(t)
    return stock_transfer_plan(lines, t.inventory, t.date_dim, stock.latest_complete_week(lines, t.date_dim), weeks)


def build_stock_movements(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return stock_movements(sales.lines_of(t), t.inventory)


def build_unsold_stock_weekly(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return unsold_stock_weekly(sales.lines_of(t), t.inventory, t.date_dim, t.item)
