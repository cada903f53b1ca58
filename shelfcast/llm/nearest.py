"""Exact top-k search by inner product over integer vectors.

Most candidates never get an exact score.  Every vector is summarised by the
means and deviations of its segments, at several resolutions.  For a segment
of length n the inner product is at most n * mean * mean + dev * dev (dev is
the norm of what is left after taking out the mean), so the sum over segments
bounds the whole score from above, which is the same as bounding the distance
from below.  Coarse bounds are tried first, finer ones on what is left, and
only the survivors are scored exactly.

Queries and candidates meet in the cells of a grid: a cell holds one block of
each, and passes on at most k results per query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfcast.llm.storage import shuffle_width, stored

CANDIDATES_PER_CELL = 16_384
QUERIES_PER_CELL = 1024
RESULT = "query_id bigint, vec_id bigint, score bigint"


def to_integers(vector: Column, scale: int = 1024) -> Column:
    """Each component as floor(scale * x); null when any is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint")))


def summaries(x: np.ndarray) -> list[np.ndarray]:
    """Rows whose products bound those of the rows of ``x``, coarse to fine."""
    levels, segments, size = [], 1, x.shape[1]
    while segments <= size // 2:
        starts = np.arange(segments) * size // segments
        lengths = np.diff([*starts, size])
        means = np.add.reduceat(x, starts, axis=1) / lengths
        rest = x - np.repeat(means, lengths, axis=1)
        deviations = np.sqrt(np.add.reduceat(rest * rest, starts, axis=1))
        levels.append(np.hstack([means * np.sqrt(lengths), deviations]))
        segments *= 4
    return levels


def scores(x: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products; those beyond 64 bits are cut to the largest long."""
    largest = float(np.abs(x).max(initial=0)) * float(np.abs(query).max(initial=0)) * max(len(query), 1)
    if largest < 2.0**53:
        return (x.astype(float) @ query.astype(float)).astype(np.int64)
    limits = np.iinfo(np.int64)
    return np.array([min(max(sum(int(a) * int(b) for a, b in zip(row, query)), limits.min), limits.max)
                     for row in x], np.int64)


def best_of_cell(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The k best candidates of one cell for each query; ties go to smaller ids."""
    out = []
    levels, query_levels = summaries(x.astype(float)), summaries(queries.astype(float))
    coarse = query_levels[0] @ levels[0].T if levels else None
    for row, (query_id, query) in enumerate(zip(query_ids, queries)):
        left = np.flatnonzero(ids != query_id)
        if coarse is not None and len(left) > k:
            bound = coarse[row, left]
            likely = left[np.argpartition(-bound, k - 1)[:k]]
            for level in range(len(levels)):
                if level:
                    bound = levels[level][left] @ query_levels[level][row]
                    likely = left[np.argpartition(-bound, k - 1)[:k]]
                least = scores(x[likely], query).min()
                left = left[bound * (1 + 1e-9 * np.sign(bound)) + 1e-3 >= least]
                if len(left) <= k:
                    break
        got = scores(x[left], query)
        best = np.lexsort((ids[left], -got.astype(float) if not len(got) else -got))[:k]
        out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[left][best], "score": got[best]}))
    return pd.concat(out)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's k best vectors.

    Both inputs have vec_id and vector (array<bigint>).  The score is the
    inner product, ties go to the smaller vec_id, and a query is never its own
    result.  Rows with a null vector take no part, vectors only meet others of
    their length, and a query with fewer than k candidates returns them all.
    """
    vectors = stored(vectors.where("vector IS NOT NULL").select("vec_id", "vector"), "nearest-vectors")
    queries = stored(queries.where("vector IS NOT NULL").select("vec_id", "vector"), "nearest-queries")
    columns = max(2 * shuffle_width(vectors), vectors.count() // CANDIDATES_PER_CELL)
    rows = 1 + queries.count() // QUERIES_PER_CELL
    draw, length = F.xxhash64("vec_id"), F.size("vector").alias("length")
    left = vectors.select("vec_id", "vector", length, F.pmod(draw, F.lit(columns)).alias("column"),
                          F.explode(F.sequence(F.lit(0), F.lit(rows - 1))).alias("row"))
    right = queries.select("vec_id", "vector", length, F.pmod(draw, F.lit(rows)).cast("int").alias("row"),
                           F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(columns - 1).cast("bigint"))).alias("column"))

    def cell(candidates: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(candidates) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best_of_cell(candidates["vec_id"].to_numpy(), np.stack(candidates["vector"].to_list()),
                            asked["vec_id"].to_numpy(), np.stack(asked["vector"].to_list()), k)

    found = (left.groupBy("column", "row", "length").cogroup(right.groupBy("column", "row", "length"))
             .applyInPandas(cell, RESULT))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
