"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.storage import stored


def connected_components(edges: DataFrame, label: str = "components") -> DataFrame:
    """Labels every node of ``edges`` (a long, b long) with its component.

    Returns node, component: the smallest node reachable.  Self-links and
    repeated edges are harmless; an empty graph gives no rows.

    Each round lets every node move to the smallest node two steps away and
    keeps only the edges whose ends still differ, so the graph shrinks
    quickly even when it holds long chains.  Neighbours are never collected:
    a node of any degree costs one partial minimum per task.
    """
    spark = edges.sparkSession
    edges = stored(edges.where(F.col("a") != F.col("b"))
                   .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct(), label)
    labels = spark.createDataFrame([], "node bigint, component bigint")
    first = True
    while not edges.isEmpty():
        ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("a").alias("to")),
                                              F.struct(F.col("b").alias("node"), F.col("a").alias("to")))).alias("e"))
        hook = stored(ends.select("e.*").groupBy("node").agg(F.min("to").alias("to")), label)
        onward = hook.select(F.col("node").alias("to"), F.col("to").alias("root"))
        moved = stored(hook.join(onward, "to").select("node", "root"), label)
        if first:
            labels, first = moved.withColumnRenamed("root", "component"), False
        else:
            step = moved.select(F.col("node").alias("component"), "root")
            labels = stored(labels.join(step, "component", "left")
                            .select("node", F.coalesce("root", "component").alias("component")), label)
        edges = stored(
            edges.join(moved.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a")
            .join(moved.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b")
            .where(F.col("ra") != F.col("rb"))
            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(), label)
    return labels
