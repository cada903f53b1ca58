"""Sales and stock stored in matching buckets, for reports that join them again and again.

Both tables are bucketed by warehouse, item and week.  Weekly sums and the join
of sales with stock then work bucket by bucket: the shuffle is paid once, when
the tables are written.  They are catalog tables, since only the catalog knows
how a table is bucketed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import calendar
from shelfcast.plans import sales

SALES_TABLE, STOCK_TABLE = "week_sales", "week_stock"


def save_bucketed(df: DataFrame, table: str, path: str, keys: list[str], buckets: int) -> None:
    """Stores ``df`` as catalog table ``table`` under ``path``, one file per bucket of ``keys``."""
    (df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys).mode("overwrite")
     .option("path", f"{path}/{table.rsplit('.', 1)[-1]}-{uuid.uuid4().hex[:12]}").saveAsTable(table))


def store_week_tables(lines: DataFrame, inventory: DataFrame, date_dim: DataFrame, path: str, prefix: str = "",
                      buckets: int | None = None) -> None:
    """Writes daily sales and stock counts, each with its week, in matching buckets.

    Sales are summed by day first, so a hot item fills a bucket with one row
    per day at most.  ``buckets`` defaults to the number of shuffle partitions.
    """
    buckets = buckets or int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    daily = (sales.eligible_lines(lines).groupBy("warehouse_sk", "item_sk", "sold_date_sk")
             .agg(*[F.sum(c).alias(c) for c in ("quantity", "amount", "net_profit")]))
    save_bucketed(calendar.with_week(daily, "sold_date_sk", date_dim), prefix + SALES_TABLE, path, sales.WEEK_KEYS, buckets)
    counts = calendar.with_week(sales.stock_counts(inventory), "date_sk", date_dim)
    save_bucketed(counts, prefix + STOCK_TABLE, path, sales.WEEK_KEYS, buckets)


def weekly_sales_inventory(spark: SparkSession, prefix: str = "", compat: bool = False) -> DataFrame:
    """The weekly sales and stock fact from the stored tables, without a shuffle."""
    return sales.sales_beside_stock(sales.sales_per_week(spark.table(prefix + SALES_TABLE)),
                                    sales.stock_per_week(spark.table(prefix + STOCK_TABLE)), compat)
