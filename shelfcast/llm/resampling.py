"""Draws the documents that look most like a target set, by importance resampling.

Each text is seen as a bag of hashed words and word pairs.  A bucket's gain is
the logarithm of how much more often the target uses it than the corpus does,
and a document's weight the mean gain of its features, looked up in an array.
Adding Gumbel noise to the weights and taking the highest sums draws without
replacement in proportion to the weights' exponentials.

The lowest sum drawn is found without sorting the corpus.  Blocks of keys
report their medians; the median of these, weighted by what each block still
holds, splits off at least a quarter of the remaining keys, round after round,
until the exact cutoff key is known.  Only the documents drawn are sorted.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.storage import stored
from shelfcast.llm.words import SEPARATORS
from shelfcast.operators.ordering import numbered

BUCKETS = 10_000
MIN_WORDS = 20
#: Keys of which a task reports one median at a time.
BLOCK_KEYS = 1_000_000
#: This few remaining keys are sorted on the driver.
LAST_KEYS = 10_000
#: Stands for a missing id among the keys, so that it comes last among equals.
NO_ID = 2**63 - 1

LOWER = bytes.maketrans(SEPARATORS.encode() + bytes(range(65, 91)), b" " * len(SEPARATORS) + bytes(range(97, 123)))


def features(text: bytes | None) -> tuple[int, np.ndarray]:
    """The number of words of a UTF-8 text, and the buckets of all its words and word pairs."""
    words = (text or b"").translate(LOWER).split(b" ")
    words = [w for w in words if w]
    if not words:
        return 0, np.zeros(0, np.int64)
    # A checksum goes on where it stopped: that of "a b" is that of " b" begun with "a"'s.
    single = list(map(crc32, words))
    pairs = map(crc32, [b" " + w for w in words[1:]], single)
    return len(words), np.fromiter((*single, *pairs), np.int64, 2 * len(words) - 1) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts (one string column) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                found = [features(text)[1] for text in batch.column(0)[at:at + 1000].to_pylist()]
                total += np.bincount(np.concatenate(found), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch([used, total[used]], ["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    text = texts.select(F.col(texts.columns[0]).cast("binary"))
    for row in text.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of a bucket's smoothed shares in target and corpus, rounded down."""
    s_all, t_all = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(seed: int, doc_id: int | None) -> int:
    """1000 times a standard Gumbel value fixed by seed and id, rounded down."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def scored(docs: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """doc_id, n_words, n_features, weight and score (weight plus noise) of every document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                n_words, buckets = features(text)
                weight = int(gains[buckets].sum()) // max(1, len(buckets))
                rows.append((doc_id, n_words, len(buckets), weight, weight + noise(seed, doc_id)))
            columns = zip(*rows) if rows else [()] * 5
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns],
                                  ["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        score, "doc_id bigint, n_words bigint, n_features bigint, weight bigint, score bigint")


def _median(cost: np.ndarray, ids: np.ndarray) -> tuple[int, int]:
    """The middle key; keys are ordered by cost, then id."""
    middle = (len(cost) - 1) // 2
    at = np.partition(cost, middle)[middle]
    tied = np.sort(ids[cost == at])
    return int(at), int(tied[middle - np.count_nonzero(cost < at)])


def _survey(keys: DataFrame, pivot: tuple[int, int] | None) -> list:
    """Per block of keys and side of the pivot (-1 before, 0 equal, 1 after): their number and median."""

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(np.stack([np.asarray(c) for c in batch.columns]))
            size += len(batch)
            if size >= BLOCK_KEYS:
                yield block(np.concatenate(held, axis=1))
                held, size = [], 0
        if size:
            yield block(np.concatenate(held, axis=1))

    def block(some: np.ndarray) -> pa.RecordBatch:
        cost, ids = some
        side = np.ones(len(cost), np.int64)
        if pivot is not None:
            side = np.sign(cost - pivot[0])
            side = np.where(side == 0, np.sign((ids > pivot[1]).astype(np.int64) - (ids < pivot[1])), side)
        rows = [(s, int((side == s).sum()), *_median(cost[side == s], ids[side == s])) for s in (-1, 0, 1) if (side == s).any()]
        return pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], ["side", "n", "cost", "id"])

    return keys.mapInArrow(survey, "side bigint, n bigint, cost bigint, id bigint").collect()


def cutoff(keys: DataFrame, k: int) -> tuple[int, int]:
    """The k-th smallest key (cost, id) of a stored table that has at least k of them, k from 1.

    Each round costs one pass over the keys that are left.  The driver sees a
    few numbers per million keys.
    """
    blocks, side, pivot = _survey(keys, None), 1, None
    while True:
        blocks = sorted((b.cost, b.id, b.n) for b in blocks if b.side == side)
        left = sum(n for *_, n in blocks)
        if left <= LAST_KEYS:
            return tuple(sorted(map(tuple, keys.collect()))[k - 1])
        passed = 0
        for cost, at, n in blocks:
            passed += n
            if 2 * passed >= left:
                pivot = cost, at
                break
        blocks = _survey(keys, pivot)
        before, equal = (sum(b.n for b in blocks if b.side == s) for s in (-1, 0))
        if before < k <= before + equal:
            return pivot
        at = F.struct(F.lit(pivot[0]).cast("bigint").alias("cost"), F.lit(pivot[1]).cast("bigint").alias("id"))
        if k <= before:
            # The bounds on the cost alone reach the scan and skip row groups.
            side, keys = -1, keys.where((F.col("cost") <= pivot[0]) & (F.struct("cost", "id") < at))
        else:
            side, k = 1, k - before - equal
            keys = keys.where((F.col("cost") >= pivot[0]) & (F.struct("cost", "id") > at))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every row of ``docs`` (doc_id, text).

    Of the documents with at least MIN_WORDS words, ``percent`` in a hundred
    (rounded down) with the highest scores are drawn and ranked from 1, ties
    in order of doc_id; a null id comes last.  The others have no rank.
    ``target`` holds the texts to resemble in its column ``text``.

    A null or empty text has no features and weight 0.  Texts of any length
    are read whole.  Repeated rows count and are drawn each.  An empty corpus
    gives no rows; with an empty target every bucket counts as equally likely
    there.  Further columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs.select("text")), bucket_counts(target.select("text")))
    every = stored(scored(docs, gains, seed), "resampling-scores")
    key = [(-F.col("score")).alias("cost"), F.coalesce("doc_id", F.lit(NO_ID)).alias("id")]
    eligible = F.col("n_words") >= MIN_WORDS
    k = every.where(eligible).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if k == 0:
        return every.select(*columns, F.lit(None).cast("bigint").alias("rank"))
    cost, last = cutoff(every.where(eligible).select(*key), k)
    drawn = eligible & ((F.col("score") > -cost) | ((F.col("score") == -cost) & (F.coalesce("doc_id", F.lit(NO_ID)) <= last)))
    ranked = numbered(every.where(drawn).select(*columns), F.col("score").desc(), F.col("doc_id").asc_nulls_last(), name="rank")
    # Equal rows at the cutoff can make a few too many.
    return ranked.withColumn("rank", F.when(F.col("rank") <= k, F.col("rank"))).unionByName(
        every.where(~drawn).select(*columns, F.lit(None).cast("bigint").alias("rank")))
