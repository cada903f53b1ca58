"""Removal of lines that many documents share.

Each line is known by a 128-bit hash of its key (the line without white space
at its ends, A-Z lower-cased).  The repeated lines form an index of shards,
each a minimal perfect hash over the lines' hashes with compact arrays beside
it: a fingerprint to recognise a line, the number of documents that hold it
and the last of them.  Documents look their lines up in these arrays.

A line's lookups go to one shard, so lines that make up more than one in
``HEAVY_SHARE`` of all lines are indexed apart.  There can be no more than
``HEAVY_SHARE`` of them, and every task carries that small index along.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.storage import shuffle_width, stored

HEAVY_SHARE = 4096
SHARD_LINES = 250_000

LINE_SCHEMA = "doc_id bigint, line_no int, low bigint, high bigint, first boolean"


class LineIndex:
    """A minimal perfect hash over 64-bit keys with arrays of their values.

    The hash is a cascade of bit arrays: a key owns the bit of the first
    level on which no other key falls, and its index is that bit's rank.
    Keys that collide on every level (equal low halves) are kept in a list.
    """

    LEVELS = 24

    def __init__(self, low: np.ndarray, high: np.ndarray, count: np.ndarray, last: np.ndarray):
        low, left = low.astype(np.uint64), np.arange(len(low))
        self.levels, order, base = [], [], 0
        while len(left) and len(self.levels) < self.LEVELS:
            size = -(-len(left) * 2 // 64) * 64
            at = self._slot(low[left], len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            owner = np.zeros(size, np.int64)
            owner[at] = left
            order.append(owner[alone])
            words = np.packbits(alone, bitorder="little").view("<u8")
            counts = np.bitwise_count(words).astype(np.int64)
            self.levels.append((words, base + np.cumsum(counts) - counts))
            base += int(counts.sum())
            left = left[~alone[at]]
        order = np.concatenate([*order, left]).astype(np.int64)
        self.ranked = base
        self.low_rest = low[left]
        self.fingerprint = high[order].astype(np.int64)
        self.count, self.last = count[order].astype(np.int64), last[order].astype(np.int64)

    @staticmethod
    def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys ^ np.uint64((level * 0x9E3779B97F4A7C15) % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    def find(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Index of each line in the arrays, -1 where the index lacks it."""
        low, high = low.astype(np.uint64), high.astype(np.int64)
        found, left = np.full(len(low), -1, np.int64), np.arange(len(low))
        for level, (words, before) in enumerate(self.levels):
            at = self._slot(low[left], level, len(words) * 64)
            bit = np.uint64(1) << (at % 64).astype(np.uint64)
            word = words[at // 64]
            here = (word & bit) != 0
            rank = before[at // 64] + np.bitwise_count(word & (bit - np.uint64(1))).astype(np.int64)
            found[left[here]] = rank[here]
            left = left[~here]
        known = found >= 0
        known[known] = self.fingerprint[found[known]] == high[known]
        found[~known] = -1
        for k, rest in enumerate(self.low_rest):
            found[(low == rest) & (high == self.fingerprint[self.ranked + k])] = self.ranked + k
        return found

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        parts = {f"w{i}": w for i, (w, _) in enumerate(self.levels)}
        parts |= {f"b{i}": b for i, (_, b) in enumerate(self.levels)}
        np.savez(out, ranked=self.ranked, low_rest=self.low_rest, fingerprint=self.fingerprint,
                 count=self.count, last=self.last, **parts)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> LineIndex:
        index, got = cls.__new__(cls), np.load(io.BytesIO(data))
        index.levels = [(got[f"w{i}"], got[f"b{i}"]) for i in range(sum(k[0] == "w" for k in got.files))]
        index.ranked, index.low_rest = int(got["ranked"]), got["low_rest"]
        index.fingerprint, index.count, index.last = got["fingerprint"], got["count"], got["last"]
        return index


def line_hashes(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """One row per line whose key has at least ``min_chars`` code points.

    ``first`` marks the first of equal lines within a document.
    """

    def hashes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids, numbers, digests, firsts = [], [], [], []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                seen = set()
                for number, line in enumerate((text or b"").split(b"\n")):
                    key = line.strip().lower()
                    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
                        continue
                    digest = xxhash.xxh3_128_digest(key)
                    ids.append(doc_id)
                    numbers.append(number)
                    digests.append(digest)
                    firsts.append(digest not in seen)
                    seen.add(digest)
            halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
            yield pd.DataFrame({"doc_id": np.array(ids, np.int64), "line_no": np.array(numbers, np.int32),
                                "low": halves[:, 0], "high": halves[:, 1], "first": np.array(firsts, bool)})

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(hashes, LINE_SCHEMA)


def _index(frame: pd.DataFrame) -> LineIndex:
    return LineIndex(*(frame[c].to_numpy(np.int64) for c in ("low", "high", "n", "last")))


def repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """doc_id and line_no (from 0) of every line to remove.

    A line found in at least ``min_docs`` documents is removed everywhere but
    in the largest doc_id that holds it; there all its copies stay.
    """
    lines = stored(line_hashes(docs, min_chars), "lines-hashes")
    total = lines.count()
    repeated = stored(lines.where("first").groupBy("low", "high")
                      .agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("last"))
                      .where(F.col("n") >= min_docs), "lines-repeated")
    often = F.col("n") > total // HEAVY_SHARE
    heavy = _index(repeated.where(often).toPandas())

    @F.pandas_udf("int")
    def heavy_verdict(low: pd.Series, high: pd.Series, doc_id: pd.Series) -> pd.Series:
        at = heavy.find(low.to_numpy(), high.to_numpy())
        drop = np.zeros(len(at), np.int32)
        drop[at >= 0] = 1 + (heavy.last[at[at >= 0]] != doc_id.to_numpy()[at >= 0])
        return pd.Series(drop)

    shards = max(8 * shuffle_width(docs), total // SHARD_LINES)
    shard = F.pmod("high", F.lit(shards)).cast("int").alias("shard")

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"shard": frame["shard"][:1], "data": [_index(frame).to_bytes()]})

    def probe(lines: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        if not len(lines) or not len(index):
            return pd.DataFrame({"doc_id": [], "line_no": []})
        arrays = LineIndex.from_bytes(index["data"].iloc[0])
        at = arrays.find(lines["low"].to_numpy(), lines["high"].to_numpy())
        drop = at >= 0
        drop[drop] = arrays.last[at[drop]] != lines["doc_id"].to_numpy()[drop]
        return lines.loc[drop, ["doc_id", "line_no"]]

    index = stored(repeated.where(~often).select("*", shard).groupBy("shard")
                   .applyInPandas(build, "shard int, data binary"), "lines-index")
    judged = lines.withColumn("verdict", heavy_verdict("low", "high", "doc_id"))
    light = judged.where("verdict = 0").select("doc_id", "line_no", "low", "high", shard)
    dropped = (light.groupBy("shard").cogroup(index.groupBy("shard"))
               .applyInPandas(probe, "doc_id bigint, line_no int"))
    return dropped.unionByName(judged.where("verdict = 2").select("doc_id", "line_no"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with lines that many documents share removed from ``text``.

    Adds n_lines (before removal) and n_dropped; existing columns of these
    names are replaced.  A null or empty text is one empty line.  doc_id must
    be unique; an empty table gives no rows.
    """
    gone = (repeated_lines(docs, min_chars, min_docs).groupBy(F.col("doc_id").alias("_doc"))
            .agg(F.collect_list("line_no").alias("_gone")))

    @F.pandas_udf("string")
    def without(texts: pd.Series, gone: pd.Series) -> pd.Series:
        out = []
        for text, numbers in zip(texts, gone):
            if text is not None:
                drop = set(numbers)
                text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in drop)
            out.append(text)
        return pd.Series(out, dtype=object)

    text, hit = F.coalesce("text", F.lit("")), F.col("_gone").isNotNull()
    rest = [docs[c] for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    return docs.join(gone, docs["doc_id"] == gone["_doc"], "left").select(
        *rest, F.when(hit, without(F.when(hit, text), "_gone")).otherwise(text).alias("text"),
        F.size(F.split(text, "\n")).cast("bigint").alias("n_lines"),
        F.when(hit, F.size("_gone")).otherwise(0).cast("bigint").alias("n_dropped"))
