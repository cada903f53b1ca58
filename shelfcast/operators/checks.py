"""Data-quality assertions.  Each returns a one-row frame
``(check, violations, passed)``; an empty table passes every check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.joins import join_dim


def _result(name: str, violations: DataFrame) -> DataFrame:
    return violations.select(F.lit(name).alias("check"),
                             F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("violations")
                             ).withColumn("passed", F.col("violations") == 0)


def count_where(name: str, df: DataFrame, condition: Column) -> DataFrame:
    return _result(name, df.agg(F.count_if(condition).alias("v")))


def check_not_null(name: str, df: DataFrame, column: str) -> DataFrame:
    return count_where(name, df, F.col(column).isNull())


def check_unique(name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Counts key groups (NULLs grouping together) holding more than one row."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1)
    return _result(name, dup.agg(F.count(F.lit(1)).alias("v")))


def check_relationship(name: str, fact: DataFrame, key: str, dim: DataFrame,
                       dim_key: str) -> DataFrame:
    """Rows whose key is NULL or absent from the dimension; a NULL fails."""
    keys = dim.select(F.col(dim_key).alias("_dk")).where(F.col("_dk").isNotNull()).distinct()
    per_key = fact.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    miss = join_dim(per_key, keys, F.col("_k") == F.col("_dk"), "left_anti")
    return _result(name, miss.agg(F.sum("_n").alias("v")))


def check_accepted_values(name: str, df: DataFrame, column: str, values) -> DataFrame:
    """Rows whose non-NULL value is outside ``values``; NULL passes."""
    return count_where(name, df, F.col(column).isNotNull() & ~F.col(column).isin(list(values)))


def suite(*results: DataFrame) -> DataFrame:
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out
