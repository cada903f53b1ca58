"""Delivered stock files: parse lines into typed inventory rows.

A line, after removing one trailing carriage return, is split on every
comma.  It loads when it has exactly four fields (``inv_date_sk``,
``inv_item_sk``, ``inv_quantity_on_hand``, ``inv_warehouse_sk``), every
field is empty or an optional minus sign followed by decimal digits that fit
a signed 64-bit integer, and the first, second and fourth fields are not
empty.  An empty quantity loads as NULL.  Everything else is rejected with
the first reason that applies: ``field_count``, ``required_empty`` or
``not_integer``.  Headers, blank lines, quotes and padded fields are thereby
rejected too.

Parsing is a narrow per-line projection with built-in string functions, so
it runs inside whole-stage code generation with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.operators.joins import small
from shelfcast.session import run_dir
from shelfcast.sources.tables import Tables

FIELDS = ["inv_date_sk", "inv_item_sk", "inv_quantity_on_hand", "inv_warehouse_sk"]
REQUIRED = ["inv_date_sk", "inv_item_sk", "inv_warehouse_sk"]
INVENTORY_COLUMNS = FIELDS

_INTEGER = r"\A-?[0-9]+\z"


def _is_int64(text: Column) -> Column:
    """True when ``text`` is an optional minus and digits fitting a bigint."""
    return text.rlike(_INTEGER) & text.try_cast("bigint").isNotNull()


def parse_lines(lines: DataFrame) -> DataFrame:
    """Judges each stock line; adds the four typed fields and ``reason``
    (NULL when the line loads)."""
    text = F.regexp_replace(F.col("line"), "\r\\z", "")
    parts = F.split(text, ",", -1)
    out = lines.withColumn("_parts", parts)
    n = F.size(F.col("_parts"))
    fields = [F.col("_parts")[i] for i in range(4)]
    bad_int = F.lit(False)
    for f in fields:
        bad_int = bad_int | ((f != "") & ~_is_int64(f))
    required_empty = (fields[0] == "") | (fields[1] == "") | (fields[3] == "")
    reason = (F.when(n != 4, F.lit("field_count"))
              .when(required_empty, F.lit("required_empty"))
              .when(bad_int, F.lit("not_integer")))
    typed = [F.when(n == 4, F.nullif(fields[i], F.lit("")).try_cast("bigint")).alias(name)
             for i, name in enumerate(FIELDS)]
    return out.select(*[c for c in lines.columns], *typed, reason.alias("reason"))


def loaded_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*INVENTORY_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def load_summary(parsed: DataFrame) -> DataFrame:
    """Per file: lines, loaded, rejected and loaded lines with no quantity."""
    ok = F.col("reason").isNull()
    return (parsed.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(ok).alias("loaded"),
                 F.count_if(~ok).alias("rejected"),
                 F.count_if(ok & F.col("inv_quantity_on_hand").isNull()).alias("null_quantity")))


def read_stock_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of all stock files under ``path`` as (file_name, line_no from 1, line).

    A large file is read in blocks by several tasks.  Each knows the order of
    its own lines; their numbers follow from the line counts of the blocks
    before.  The lines are written out first, so that the blocks stay the same.
    """
    lines = (spark.read.option("recursiveFileLookup", True).text(path, lineSep="\n")
             .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_place")))
    landed = run_dir(spark, "stock-lines")
    lines.write.parquet(landed)
    lines = spark.read.schema(lines.schema).parquet(landed)
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file_name", "_block")
              .agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_lines"))
              .select("file_name", "_block", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before")))
    number = F.col("_before") + F.col("_place") - F.col("_first") + 1
    return lines.join(small(blocks), ["file_name", "_block"]).select("file_name", number.alias("line_no"), "line")


def build_inventory_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return rejected_lines(parse_lines(Tables(spark, folder).inventory_lines))


def build_inventory_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    return load_summary(parse_lines(Tables(spark, folder).inventory_lines))
