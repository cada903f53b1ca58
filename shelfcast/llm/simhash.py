"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint holds 64 majority votes over the hashes of its word
shingles.  Documents whose fingerprints differ in at most ``max_distance``
bits are linked, and linked documents form a group.

The search uses the generalised pigeonhole principle.  The 64 bits are split
into parts, correlated bits together, and part i gets a threshold t_i with
sum(t_i) = max_distance - parts + 1.  Two fingerprints within the distance
then agree in at least one part up to its threshold.  How many parts there are
and how the thresholds are dealt out is chosen by dynamic programming on the
expected number of rows, from bit counts over all fingerprints.

*Probe*: a fingerprint stays a candidate when another one shares one of its
part signatures.  *Verify*: each candidate is placed on every 64-bit point
within half the distance; two fingerprints meet on a point exactly when they
are within the distance.  A point can hold no more than the fingerprints
around it, so no group of near copies, however large, is ever gathered.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.graph import connected_components
from shelfcast.llm.storage import stored

BITS = 64
SEED = 42
HASHES_AT_ONCE = 1 << 16
# The parts are planned for at least this many fingerprints, so that a growing
# corpus keeps its plan and the share of candidates stays small.
PLANNED_FOR = 10_000_000


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """Signed 64-bit fingerprint of a UTF-8 text; 0 when it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    votes, total = np.zeros(BITS, np.int64), 0
    digest = xxhash.xxh64_intdigest
    while hashes := [digest(b" ".join(g), SEED) for g in itertools.islice(grams, HASHES_AT_ONCE)]:
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
        total += len(hashes)
        if len(words) < shingle:
            break
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint of every document, over its whole text."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select("doc_id", of(F.col("text").cast("binary")).alias("fingerprint"))


def bit_counts(prints: DataFrame) -> np.ndarray:
    """How often bits i and j are set together, over all fingerprints (64 x 64)."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for frame in frames:
            raw = frame["fingerprint"].to_numpy(dtype="<i8").view(np.uint8)
            bits = np.unpackbits(raw, bitorder="little").reshape(-1, BITS).astype(np.float32)
            total += bits.T @ bits
        yield pd.DataFrame({"cell": np.arange(BITS * BITS), "n": total.ravel().astype(np.int64)})

    cells = (prints.select("fingerprint").mapInPandas(count, "cell int, n bigint")
             .groupBy("cell").agg(F.sum("n").alias("n")).collect())
    out = np.zeros(BITS * BITS)
    for row in cells:
        out[row["cell"]] = row["n"]
    return out.reshape(BITS, BITS)


def correlated_parts(together: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Splits the bits into parts of even width, correlated bits together."""
    share = np.diag(together) / max(n, 1)
    spread = np.sqrt(share * (1 - share)) + 1e-9
    related = np.abs((together / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread))
    left, out = set(range(BITS)), []
    for k in range(parts):
        width = math.ceil(len(left) / (parts - k))
        part = [min(left, key=lambda b: (-sum(related[b, c] for c in left if c != b), b))]
        left.remove(part[0])
        while len(part) < width:
            best = min(left, key=lambda b: (-related[b, part].sum(), b))
            part.append(best)
            left.remove(best)
        out.append(sorted(part))
    return out


def agreement(share: np.ndarray, bits: list[int], most: int) -> list[float]:
    """Chance that two random fingerprints differ in at most 0..most of ``bits``."""
    chance = np.array([1.0] + [0.0] * most)
    for differ in 2 * share[bits] * (1 - share[bits]):
        chance = chance * (1 - differ) + np.concatenate([[0.0], chance[:-1]]) * differ
    return list(np.cumsum(chance))


def plan_parts(together: np.ndarray, n: int, max_distance: int) -> list[tuple[list[int], int]]:
    """Parts and their thresholds with the fewest expected rows to compare."""
    share, planned = np.diag(together) / max(n, 1), max(n, PLANNED_FOR)
    points = sum(math.comb(BITS, k) for k in range(max_distance // 2 + 1))
    best: tuple[float, list[tuple[list[int], int]]] = (math.inf, [])
    for count in range(1, max_distance + 2):
        groups = correlated_parts(together, n, count)
        # cheapest[s]: lowest cost of the parts so far with thresholds summing to s.
        cheapest: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for bits in groups:
            likely = agreement(share, bits, max_distance)
            step: dict[int, tuple[float, list[int]]] = {}
            for spent, (cost, chosen) in cheapest.items():
                for t in range(-1, max_distance + 1):
                    rows = 0.0 if t < 0 else math.comb(len(bits), t) + points * min(1.0, planned * likely[t])
                    if cost + rows < step.get(spent + t, (math.inf, []))[0]:
                        step[spent + t] = (cost + rows, [*chosen, t])
            cheapest = step
        cost, chosen = cheapest[max_distance - count + 1]
        if cost < best[0]:
            best = (cost, [(b, t) for b, t in zip(groups, chosen, strict=True) if t >= 0])
    return best[1]


def signature_masks(parts: list[tuple[list[int], int]]) -> list[int]:
    """Bit masks under which two fingerprints within a part's threshold are equal."""
    masks = []
    for bits, threshold in parts:
        for ignored in itertools.combinations(bits, threshold):
            masks.append(sum(1 << b for b in bits if b not in ignored))
    return masks


def _long(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """doc_id, fingerprint and component_id of every document of ``docs``.

    component_id is the smallest doc_id that links of at most ``max_distance``
    differing bits lead to, the document itself included.  ``max_distance``
    is even.  A null or empty text has fingerprint 0 and is linked like any
    other; further columns are ignored; an empty table gives no rows.
    """
    if max_distance < 0 or max_distance % 2:
        raise ValueError("max_distance must be even and not negative")
    prints = stored(fingerprints(docs, shingle), "simhash-prints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    n = distinct.count()
    masks = signature_masks(plan_parts(bit_counts(distinct), n, max_distance))
    signed = distinct.select("fingerprint", "first", F.posexplode(
        F.transform(F.array(*[F.lit(_long(m)) for m in masks]),
                    lambda m: m.bitwiseAND(F.col("fingerprint")))).alias("mask", "value"))
    shared = stored(signed.groupBy("mask", "value").agg(F.count(F.lit(1)).alias("n"))
                    .where(F.col("n") > 1).select("mask", "value"), "simhash-signatures")
    candidates = (signed.join(shared, ["mask", "value"], "left_semi")
                  .select("fingerprint", "first").distinct())
    flips = [sum(1 << b for b in bits) for k in range(max_distance // 2 + 1)
             for bits in itertools.combinations(range(BITS), k)]
    points = candidates.select("first", F.explode(
        F.transform(F.array(*[F.lit(_long(f)) for f in flips]),
                    lambda f: f.bitwiseXOR(F.col("fingerprint")))).alias("point"))
    met = (points.groupBy("point").agg(F.collect_list("first").alias("near"))
           .where(F.size("near") > 1))
    edges = met.select(F.array_min("near").alias("a"), F.explode("near").alias("b"))
    groups = connected_components(edges, "simhash-groups")
    classes = stored(
        distinct.join(groups, distinct["first"] == groups["node"], "left")
        .select("fingerprint", F.coalesce("component", "first").alias("component_id")), "simhash-classes")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with only the smallest doc_id of every near-duplicate group."""
    groups = near_duplicate_groups(docs, shingle, max_distance)
    others = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
