"""Total order over large tables: sorted layout and consecutive numbers.

Rows are dealt over partitions by ranges of the sort keys and sorted within
each, so no task sees more than its range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.joins import small
from shelfcast.session import run_dir

# A row's place by partition (upper bits) and by order within it (lower 33 bits).
ROW_BITS = 33


def ordered(df: DataFrame, *keys: str | Column) -> DataFrame:
    """``df`` dealt by ranges of ``keys`` and sorted by them in each partition."""
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def numbered(df: DataFrame, *keys: str | Column, name: str = "number", total: str | None = None) -> DataFrame:
    """Numbers the rows from 1 without gaps in the order of ``keys``, as column ``name``.

    ``total`` names a column to sum up along the way: ``<total>_upto`` then
    holds its sum over the row and all before it.  The sorted rows are written
    out first.  Each partition then needs only the count and sum of the
    partitions before it, one row per partition.
    """
    path = run_dir(df.sparkSession, "numbered")
    placed = ordered(df, *keys).withColumn("_place", F.monotonically_increasing_id())
    placed.write.parquet(path)
    placed = (df.sparkSession.read.schema(placed.schema).parquet(path)
              .withColumn("_part", F.shiftright("_place", ROW_BITS)))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = {"_rows": F.count(F.lit(1))} | ({"_sum": F.sum(total)} if total else {})
    before = (placed.groupBy("_part").agg(*[agg.alias(c) for c, agg in sums.items()])
              .select("_part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in sums]))
    out = placed.join(small(before), "_part")
    columns = [*df.columns, (F.col("_rows_before") + F.col("_place").bitwiseAND((1 << ROW_BITS) - 1) + 1).alias(name)]
    if total:
        within = Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
        columns.append((F.col("_sum_before") + F.sum(total).over(within)).alias(f"{total}_upto"))
    return out.select(*columns)


def count_below(df: DataFrame, value: str, name: str) -> DataFrame:
    """Adds the number of rows with a strictly lower ``value`` (never NULL), as column ``name``."""
    held = numbered(df.groupBy(value).agg(F.count(F.lit(1)).alias("_n")), value, total="_n")
    return df.join(small(held.select(value, (F.col("_n_upto") - F.col("_n")).alias(name))), value)
