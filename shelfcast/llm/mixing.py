"""Interleaves sources so that every stretch of the output has the target mix.

Each source's documents are laid end to end and cut into blocks of equal
length.  As in proportionate-fair scheduling, block j of a source with weight
w ideally occupies the time from j/w to (j+1)/w; rounded outwards, that gives
its release time and deadline.  Filling one slot after another with the
released block of the earliest deadline meets all deadlines, so at any point
each source is less than one block away from its target.  When a source is
used up, the others share its part by their weights.

Blocks hold about ``BLOCK_CHARS`` characters, fewer where the sources are too
small or too many for that.  The driver sees each source's name and length and
plans the order of the blocks; the documents stay distributed.
"""

from __future__ import annotations

import bisect
import heapq
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfcast.llm.storage import stored
from shelfcast.operators.joins import small

BLOCK_CHARS = 1 << 20
#: At least so many blocks, and so many per source on average.
LEAST_BLOCKS, BLOCKS_PER_SOURCE = 10_000, 8
#: In a mix of terabytes blocks grow instead, so a source below a millionth of it is one block.
MOST_BLOCKS = 1_000_000
RUN_ROWS = 5_000
MIN_RUNS = 1024


def schedule(blocks: Mapping[str, int], weights: Mapping[str, float]) -> list[tuple[str, int, int]]:
    """(source, block, slot) for every block, in order of slots.

    Earliest deadline first over the blocks released so far; ties go to the
    source that comes first by name.
    """
    sources = sorted(s for s in blocks if blocks[s])
    lasts = sorted((blocks[s] / weights[s], blocks[s], weights[s]) for s in sources)

    # Slots used by all sources once every active one has had weight * time blocks.
    corners, used, rate, before = [], 0.0, sum(weights[s] for s in sources), 0.0
    for end, _, weight in lasts:
        corners.append((before, used, rate))
        used, before, rate = used + (end - before) * rate, end, rate - weight
    jobs, times = [], [start for start, _, _ in corners]
    for source in sources:
        at = 0.0
        for block in range(blocks[source]):
            release, end = at, (block + 1) / weights[source]
            start, slots, speed = corners[max(0, bisect.bisect_left(times, end) - 1)]
            at = slots + (end - start) * speed
            jobs.append((math.floor(release + 1e-6), math.ceil(at - 1e-6), source, block))
    jobs.sort()
    out, ready, upcoming = [], [], 0
    for slot in range(len(jobs)):
        while upcoming < len(jobs) and jobs[upcoming][0] <= slot:
            heapq.heappush(ready, jobs[upcoming][1:])
            upcoming += 1
        if not ready:
            heapq.heappush(ready, jobs[upcoming][1:])
            upcoming += 1
        _, source, block = heapq.heappop(ready)
        out.append((source, block, slot))
    return out


def target_weights(volumes: Mapping[str, float], exponent: float) -> dict[str, float]:
    """Weights in proportion to volume ** exponent: 1 keeps the natural mix, 0 treats all sources alike."""
    raw = {s: v ** exponent for s, v in volumes.items()}
    return {s: w / sum(raw.values()) for s, w in raw.items()}


def mixed_order(docs: DataFrame, weights: Mapping[str, float] | None = None,
                exponent: float = 0.7) -> DataFrame:
    """doc_id, source, block, slot and start of every document of ``docs``.

    Sorting by slot, start gives the mix.  ``start`` is the document's place
    in its source, counted in characters; documents of a source come in a
    fixed random order.  Without ``weights`` the targets follow the sources'
    volumes (see :func:`target_weights`); a source that ``weights`` lacks gets
    the smallest of them.  A null source counts as the source ''.  Null and
    empty texts count as one character.  An empty table gives no rows.
    """
    sized = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"),
                        F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1)).cast("bigint").alias("chars"),
                        F.xxhash64("doc_id").alias("draw"))
    sized = stored(sized, "mix-sizes")
    # A source is summed in runs of its random order, so none has to fit one task.
    runs = max(MIN_RUNS, sized.count() // RUN_ROWS)
    sized = sized.withColumn("run", F.floor((F.col("draw") / 2.0**64 + 0.5) * runs))
    totals = stored(sized.groupBy("source", "run").agg(F.sum("chars").alias("chars")), "mix-runs")
    earlier = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("source", "run", F.coalesce(F.sum("chars").over(earlier), F.lit(0)).alias("offset"))
    volumes = {r["source"]: r["chars"] for r in totals.groupBy("source").agg(F.sum("chars").alias("chars")).collect()}
    volume = sum(volumes.values())
    count = max(BLOCKS_PER_SOURCE * len(volumes), min(MOST_BLOCKS, max(LEAST_BLOCKS, volume // BLOCK_CHARS)))
    size = max(1, math.ceil(volume / count))
    if weights is None:
        weights = target_weights(volumes, exponent)
    least = min(weights.values(), default=1.0)
    slots = schedule({s: math.ceil(v / size) for s, v in volumes.items()},
                     {s: weights.get(s, least) for s in volumes})
    plan = docs.sparkSession.createDataFrame(slots, "source string, block bigint, slot bigint")
    within = Window.partitionBy("source", "run").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (sized.withColumn("before", F.coalesce(F.sum("chars").over(within), F.lit(0)))
              .join(small(offsets, 1_000_000), ["source", "run"])
              .withColumn("start", F.col("offset") + F.col("before"))
              .withColumn("block", F.floor(F.col("start") / size)))
    return placed.join(small(plan), ["source", "block"]).select("doc_id", "source", "block", "slot", "start")


def mix(docs: DataFrame, weights: Mapping[str, float] | None = None, exponent: float = 0.7) -> DataFrame:
    """``docs`` in mixed order: written out, the files hold the rows in that order.

    Repeated rows are kept, next to each other.
    """
    order = stored(mixed_order(docs, weights, exponent), "mix-order").dropDuplicates(["doc_id"])
    return (docs.join(order, docs["doc_id"].eqNullSafe(order["doc_id"]))
            .orderBy(order["slot"], order["start"], order["doc_id"]).select(*[docs[c] for c in docs.columns]))
