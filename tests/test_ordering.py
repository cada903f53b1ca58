"""Consecutive numbers over a table sorted across partitions."""

from pyspark.sql import functions as F

from shelfcast.operators.ordering import numbered


def test_numbers_follow_the_order_without_gaps(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 1000).alias("a"), F.col("id").alias("b"), F.lit("x").alias("other"))
    got = [(r.n, r.a, r.b) for r in numbered(rows, F.col("a").desc(), "b", name="n").orderBy("n").collect()]
    expected = sorted(((r.a, r.b) for r in rows.collect()), key=lambda r: (-r[0], r[1]))
    assert got == [(n + 1, *r) for n, r in enumerate(expected)]


def test_ties_and_nulls_are_numbered_once_each_and_empty_stays_empty(spark):
    rows = spark.createDataFrame([(None,), (None,), (3,), (3,), (1,)], "a int")
    got = [(r.number, r.a) for r in numbered(rows, F.col("a").asc_nulls_last()).orderBy("number").collect()]
    assert got == [(1, 1), (2, 3), (3, 3), (4, None), (5, None)]
    assert numbered(rows.limit(0), "a").count() == 0
