"""Profiles of the raw tables: coverage dates, volumes, grains, key
relationships, entities, cardinalities and NULL counts.

Key profiles aggregate each fact key first (one partial row per key and map
task), so a hot key or a five-valued warehouse key never lands whole in one
task; only the per-key counts meet the dimension.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.operators.channels import CHANNELS
from shelfcast.operators.joins import join_dim, small
from shelfcast.sources.tables import RAW_TABLES, Tables

# Fact-to-dimension key pairs: (fact table, fact column, dimension, key).
def relationship_edges() -> list[tuple[str, str, str, str]]:
    edges = []
    for table, prefix in (("catalog_sales", "cs_"), ("web_sales", "ws_")):
        for col, dim, key in (
                ("sold_date_sk", "date_dim", "d_date_sk"),
                ("ship_date_sk", "date_dim", "d_date_sk"),
                ("bill_customer_sk", "customer_feed", "c_customer_sk"),
                ("ship_customer_sk", "customer_feed", "c_customer_sk"),
                ("bill_cdemo_sk", "customer_demographics", "cd_demo_sk"),
                ("bill_hdemo_sk", "household_demographics", "hd_demo_sk"),
                ("bill_addr_sk", "customer_address", "ca_address_sk"),
                ("warehouse_sk", "warehouse", "w_warehouse_sk"),
                ("item_sk", "item", "i_item_sk")):
            edges.append((table, prefix + col, dim, key))
    edges += [("inventory", "inv_date_sk", "date_dim", "d_date_sk"),
              ("inventory", "inv_item_sk", "item", "i_item_sk"),
              ("inventory", "inv_warehouse_sk", "warehouse", "w_warehouse_sk")]
    return edges


def key_counts(t: Tables) -> DataFrame:
    """Rows per edge and key value (NULL included), with ``known``: whether the
    dimension holds the key.

    Each fact is scanned once and counted by all its key columns together, as
    grouping sets; the dimensions' keys meet the counts in one join.
    """
    edges, counts = relationship_edges(), []
    for table in dict.fromkeys(edge[0] for edge in edges):
        own = [edge for edge in edges if edge[0] == table]
        cols = [col for _, col, _, _ in own]
        # Of the grouping id's bits, the one of the set's own column is 0.
        edge = F.coalesce(*[F.when(F.col("_set") == (1 << len(cols)) - 1 - (1 << (len(cols) - 1 - i)),
                                   F.struct(F.lit(f"{table}.{col}").alias("edge"), F.lit(dim).alias("dim")))
                            for i, (_, col, dim, _) in enumerate(own)])
        sets = t[table].groupingSets([[c] for c in cols], *cols).agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_set"))
        counts.append(sets.select(edge.alias("_edge"), F.coalesce(*cols).alias("key_value"), "n")
                      .select("_edge.*", "key_value", "n"))
    keys = [t[dim].select(F.lit(dim).alias("dim"), F.col(key).alias("key_value")).where(F.col(key).isNotNull()).distinct()
            for dim, key in dict.fromkeys(edge[2:] for edge in edges)]
    return join_dim(reduce(DataFrame.unionByName, counts), reduce(DataFrame.unionByName, keys).withColumn("known", F.lit(True)),
                    ["dim", "key_value"], "left")


def relationship_coverage(t: Tables) -> DataFrame:
    """Per edge: fact rows, NULL keys, matched, orphaned and distinct orphans."""
    orphan = F.col("key_value").isNotNull() & F.col("known").isNull()
    found = key_counts(t).groupBy("edge").agg(
        F.sum("n").alias("fact_rows"), F.sum(F.when(F.col("key_value").isNull(), F.col("n"))).alias("null_keys"),
        F.sum(F.when(F.col("known"), F.col("n"))).alias("matched"), F.sum(F.when(orphan, F.col("n"))).alias("orphaned"),
        F.count_if(orphan).alias("distinct_orphans"))
    edges = t.spark.createDataFrame([(f"{table}.{col}",) for table, col, _, _ in relationship_edges()], "edge string")
    return edges.join(found, "edge", "left").select(
        "edge", *[F.coalesce(c, F.lit(0)).alias(c) for c in found.columns if c != "edge"])


def relationship_samples(t: Tables, n: int = 5) -> DataFrame:
    """Per edge, up to ``n`` key values of fact rows whose key exists in the
    dimension."""
    first = F.row_number().over(Window.partitionBy("edge").orderBy("key_value"))
    keys = key_counts(t).where("known").withColumn("_r", first).where(F.col("_r") <= n)
    rows = keys.select("edge", F.explode(F.array_repeat("key_value", F.least("n", F.lit(n)).cast("int"))).alias("key_value"))
    return rows.withColumn("_r", first).where(F.col("_r") <= n).drop("_r")


def date_range(t: Tables) -> DataFrame:
    """First and last calendar date, unknown keys and rows of each fact."""
    days = t.date_dim.select(F.col("d_date_sk").alias("_d")).withColumn("_hit", F.lit(True))
    out = None
    for source, col in (("catalog_sales", "cs_sold_date_sk"), ("web_sales", "ws_sold_date_sk"),
                        ("inventory", "inv_date_sk")):
        per_key = t[source].groupBy(F.col(col).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        j = per_key.join(small(days), F.col("_k") == F.col("_d"), "left")
        agg = j.agg(F.min(F.when(F.col("_hit"), F.col("_k"))).alias("_lo"),
                    F.max(F.when(F.col("_hit"), F.col("_k"))).alias("_hi"),
                    F.coalesce(F.sum(F.when(F.col("_k").isNotNull() & F.col("_hit").isNull(),
                                            F.col("_n"))), F.lit(0)).alias("unknown_keys"),
                    F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"))
        cal = t.date_dim.select("d_date_sk", "cal_dt")
        lo = cal.select(F.col("d_date_sk").alias("_lo"), F.col("cal_dt").alias("first_date"))
        hi = cal.select(F.col("d_date_sk").alias("_hi"), F.col("cal_dt").alias("last_date"))
        row = (agg.join(small(lo), "_lo", "left").join(small(hi), "_hi", "left")
               .select(F.lit(source).alias("source"), "first_date", "last_date",
                       F.col("unknown_keys").cast("bigint"), F.col("rows").cast("bigint")))
        out = row if out is None else out.unionByName(row)
    return out


def daily_volume(t: Tables, latest_days: dict[str, int] | None = None) -> DataFrame:
    """Rows per known sold date for each channel's latest days."""
    latest_days = latest_days or {"catalog": 1000, "web": 100}
    cal = t.date_dim.select(F.col("d_date_sk").alias("sold_date_sk"), "cal_dt")
    out = None
    for channel, (table, prefix) in CHANNELS.items():
        per_day = (t[table].groupBy(F.col(prefix + "sold_date_sk").alias("sold_date_sk"))
                   .agg(F.count(F.lit(1)).alias("rows")))
        per_day = per_day.join(small(cal), "sold_date_sk", "inner")
        rank = F.row_number().over(Window.partitionBy(F.lit(channel)).orderBy(F.col("sold_date_sk").desc()))
        part = (per_day.withColumn("_r", rank).where(F.col("_r") <= latest_days[channel])
                .select(F.lit(channel).alias("channel"), "sold_date_sk", "cal_dt", "rows"))
        out = part if out is None else out.unionByName(part)
    return out


def grain(inventory: DataFrame) -> DataFrame:
    return (inventory.groupBy("inv_date_sk", "inv_item_sk")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("inv_warehouse_sk").alias("warehouses")))


def snapshot_cadence(inventory: DataFrame, date_dim: DataFrame, item_sk) -> DataFrame:
    """Dates on which one item's stock was counted, with the calendar's view."""
    per_date = (inventory.where(F.col("inv_item_sk") == F.lit(item_sk))
                .groupBy("inv_date_sk").agg(F.count_distinct("inv_warehouse_sk").alias("warehouses")))
    cal = date_dim.select(F.col("d_date_sk").alias("inv_date_sk"), "cal_dt", "day_of_wk_num",
                          "wk_num", "yr_num")
    return (per_date.join(small(cal), "inv_date_sk", "left")
            .select("inv_date_sk", "cal_dt", "day_of_wk_num", "wk_num", "yr_num", "warehouses"))


def sales_cadence(t: Tables, item_sk) -> DataFrame:
    """Days on which one item sold, per channel, with line counts."""
    cal = t.date_dim.select(F.col("d_date_sk").alias("sold_date_sk"), "cal_dt", "wk_num", "yr_num")
    out = None
    for channel, (table, prefix) in CHANNELS.items():
        per_day = (t[table].where(F.col(prefix + "item_sk") == F.lit(item_sk))
                   .groupBy(F.col(prefix + "sold_date_sk").alias("sold_date_sk"))
                   .agg(F.count(F.lit(1)).alias("lines")))
        part = (per_day.join(small(cal), "sold_date_sk", "inner")
                .select(F.lit(channel).alias("channel"), "sold_date_sk", "cal_dt", "wk_num",
                        "yr_num", "lines"))
        out = part if out is None else out.unionByName(part)
    return out


def entities_items(item: DataFrame) -> DataFrame:
    return item.select("i_item_sk", "i_product_name").distinct()


def entities_customers(feed: DataFrame) -> DataFrame:
    return feed.select("c_customer_sk", "c_first_name", "c_last_name").distinct()


def cardinality(item: DataFrame, feed: DataFrame) -> DataFrame:
    """Distinct items, customers over all extracts, and customers of the
    latest extract."""
    latest = feed.agg(F.max("extract_date").alias("_latest"))
    items = item.agg(F.count_distinct("i_item_sk").alias("distinct_keys")).select(
        F.lit("item").alias("entity"), "distinct_keys")
    customers = feed.agg(F.count_distinct("c_customer_sk").alias("distinct_keys")).select(
        F.lit("customer").alias("entity"), "distinct_keys")
    last = (feed.join(F.broadcast(latest), F.col("extract_date") == F.col("_latest"), "left_semi")
            .agg(F.count_distinct("c_customer_sk").alias("distinct_keys"))
            .select(F.lit("customer_latest").alias("entity"), "distinct_keys"))
    return items.unionByName(customers).unionByName(last)


def nulls(t: Tables, names=RAW_TABLES) -> DataFrame:
    """NULL count of every column of every table, one scan per table."""
    out = None
    for name in names:
        df = t[name]
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
        stacked = agg.select(
            "_rows", F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                  F.col(f"_n{i}").alias("nulls"))
                                         for i, c in enumerate(cols)])).alias("_c"))
        part = stacked.select(F.lit(name).alias("table_name"), "_c.column_name",
                              F.col("_rows").alias("rows"), "_c.nulls")
        out = part if out is None else out.unionByName(part)
    return (out.withColumn("null_fraction", F.when(F.col("rows") > 0,
                                                   F.col("nulls") / F.col("rows")))
            .withColumn("all_null", F.col("nulls") == F.col("rows")))


def default_item(t: Tables):
    """The item profiled by default: the smallest item key of the item table."""
    return t.item.agg(F.min("i_item_sk")).first()[0]


def build_profile_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return date_range(Tables(spark, folder))


def build_profile_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    return daily_volume(Tables(spark, folder))


def build_profile_relationships(spark: SparkSession, folder: str) -> DataFrame:
    return relationship_samples(Tables(spark, folder))


def build_relationship_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return relationship_coverage(Tables(spark, folder))


def build_profile_grain(spark: SparkSession, folder: str) -> DataFrame:
    return grain(Tables(spark, folder).inventory)


def build_profile_snapshot_cadence(spark: SparkSession, folder: str, item_sk=None) -> DataFrame:
    t = Tables(spark, folder)
    return snapshot_cadence(t.inventory, t.date_dim, default_item(t) if item_sk is None else item_sk)


def build_profile_sales_cadence(spark: SparkSession, folder: str, item_sk=None) -> DataFrame:
    t = Tables(spark, folder)
    return sales_cadence(t, default_item(t) if item_sk is None else item_sk)


def build_profile_entities_items(spark: SparkSession, folder: str) -> DataFrame:
    return entities_items(Tables(spark, folder).item)


def build_profile_entities_customers(spark: SparkSession, folder: str) -> DataFrame:
    return entities_customers(Tables(spark, folder).customer_feed)


def build_profile_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cardinality(t.item, t.customer_feed)


def build_profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return nulls(Tables(spark, folder))
