"""Passages that several documents share, wherever they stand in the text.

Shared text is found in two ways, side by side:

* Exact text need not keep its line breaks, so windows of ``WINDOW`` words are
  picked by content: of any ``REACH`` neighbouring windows, the one with the
  lowest hash is kept.  Two documents that share ``SHORTEST`` words in a row
  therefore always keep a common window.
* Whole lines of ``SHORTEST`` words or more are compared by MinHash, which also
  finds copies with a few words changed.  The number of bands is the smallest
  that finds a pair of the wanted similarity with the wanted recall.  In a band,
  the first text of a key stands for it and the others are checked against it
  by their exact Jaccard similarity, so a key of any size costs one row per
  text.  Links that the bands miss are found by rare shingles: if all shingles
  are put in one order, two similar lines always share one of their first few.
  Only lines that the bands left apart are compared there, and
  only those whose sketches allow that they are similar.  Similar lines form
  components, each kept in its first document only.

Every match is then extended word by word for as long as both documents agree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfcast.llm.graph import connected_components
from shelfcast.llm.storage import briefly_stored, stored

WORDS_PER_SHINGLE = 5
SHINGLES_PER_WINDOW = 4
WINDOW = WORDS_PER_SHINGLE * SHINGLES_PER_WINDOW
REACH = 5
SHORTEST = WINDOW + REACH - 1
ROWS = 2

# Common shingles come last in the order, so that few lines share their first ones.  They are learnt from about this
# many documents; links are found whole with any order.
SAMPLED_DOCS = 10_000
COMMON_SHINGLES = 100_000

# Shingles are ordered in this many groups (a power of two), each of the hashes with the same first bits.
ORDER_BITS = 20

# Numbers of 64 bits in the sketch of a line.
SKETCH = 4

# Texts are cut together up to about this many bytes.
BYTES_AT_ONCE = 500_000

# Lines that one part of a shared shingle compares with all others that hold it.
LINES_PER_PART = 1000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(31)


def bands_for(similarity: float, recall: float, rows: int = ROWS) -> int:
    """Fewest bands of ``rows`` hashes that find a pair of ``similarity`` with ``recall``."""
    bands = 1
    while 1 - (1 - similarity**rows) ** bands < recall:
        bands += 1
    return bands


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _SHIFT)) * _MIX
    return x ^ (x >> _SHIFT)


def _joined(hashes: np.ndarray, count: int, step: int = 1) -> np.ndarray:
    """One hash for every ``count`` hashes that stand ``step`` apart."""
    n = max(0, len(hashes) - (count - 1) * step)
    out = np.zeros(n, np.uint64)
    for i in range(0, count * step, step):
        out = out * np.uint64(0x100000001B3) + hashes[i:i + n]
    return _mixed(out)


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a text (white space apart, A-Z lower-cased)."""
    return (text or b"").lower().split()


def shingle_hashes(words: list[bytes]) -> np.ndarray:
    """One hash for every run of five words."""
    digests = {word: xxhash.xxh3_64_digest(word) for word in set(words)}
    hashes = np.frombuffer(b"".join(map(digests.__getitem__, words)), ">u8").astype(np.uint64)
    return _joined(hashes, WORDS_PER_SHINGLE)


def window_starts(windows: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """Places whose hash is the lowest of some ``REACH`` neighbouring ones that are all ``allowed``."""
    n = len(windows) - REACH + 1
    if n < 1:
        return np.zeros(0, np.int64)
    lowest, whole = windows[:n], allowed[:n]
    for i in range(1, REACH):
        lowest, whole = np.minimum(lowest, windows[i:n + i]), whole & allowed[i:n + i]
    picked = np.zeros(len(windows), bool)
    for i in range(REACH):
        picked[i:n + i] |= whole & (windows[i:n + i] == lowest)
    return np.flatnonzero(picked)


class Texts:
    """Some texts cut into words, one after the other.

    ``first`` and ``size`` give each text's first word and number of words,
    ``line_first``, ``line_size`` and ``line_text`` those of the lines of
    ``SHORTEST`` words or more, with the number of their text.
    """

    def __init__(self, texts: Sequence[bytes | None]):
        words, sizes, lines = [], [], []
        for text in texts:
            cut = [line.split() for line in (text or b"").lower().split(b"\n")]
            sizes += map(len, cut)
            lines.append(len(cut))
            for line in cut:
                words += line
        sizes = np.array(sizes, np.int64)
        ends = np.append(0, np.cumsum(sizes))
        bounds = ends[np.append(0, np.cumsum(lines)).astype(np.int64)]
        self.first, self.size = bounds[:-1], np.diff(bounds)
        long = sizes >= SHORTEST
        self.line_first, self.line_size = ends[:-1][long], sizes[long]
        self.line_text = np.repeat(np.arange(len(lines)), lines)[long]
        self.shingles = shingle_hashes(words)

    def line_shingles(self) -> np.ndarray:
        """First and end (exclusive) of each long line's shingles."""
        return np.stack([self.line_first, self.line_first + self.line_size - (WORDS_PER_SHINGLE - 1)], axis=1)


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, Texts]]:
    """Documents of about ``BYTES_AT_ONCE`` bytes at a time: their doc_ids and their texts."""
    for batch in batches:
        ids, texts = batch["doc_id"].to_numpy(zero_copy_only=False), batch["text"]
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.flatnonzero(np.diff(ends // BYTES_AT_ONCE)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(ids)]):
            yield ids[a:b], Texts(texts[a:b].to_pylist())


def _texts(docs: DataFrame) -> DataFrame:
    return docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))


def shingle_order(docs: DataFrame) -> np.ndarray:
    """For the first ``ORDER_BITS`` bits of a shingle, the bits that put common shingles last.

    Common are those that several long lines of a sample hold.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _together(batches):
            found = [texts.shingles[a:b] for a, b in texts.line_shingles()]
            yield pa.RecordBatch.from_pydict({"shingle": np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)})

    every = max(1, docs.count() // SAMPLED_DOCS)
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    top = (_texts(sample).mapInArrow(cut, "shingle bigint")
           .groupBy("shingle").count().where("count > 2").orderBy(F.desc("count"), "shingle").limit(COMMON_SHINGLES)).collect()
    seen = np.zeros(1 << ORDER_BITS, np.int64)
    common = np.array([row.shingle for row in top], np.int64).view(np.uint64) >> np.uint64(64 - ORDER_BITS)
    np.maximum.at(seen, common.astype(np.int64), np.array([row["count"] for row in top], np.int64))
    order = np.empty(1 << ORDER_BITS, np.uint64)
    order[np.argsort(seen, kind="stable")] = np.arange(1 << ORDER_BITS, dtype=np.uint64)
    return order


def in_order(shingles: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The shingles renamed one to one, so that their own order puts common ones last."""
    rest = np.uint64(64 - ORDER_BITS)
    return (order[(shingles >> rest).astype(np.int64)] << rest) | (shingles & np.uint64((1 << int(rest)) - 1))


def different_shingles(shingles: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of each stretch in ``bounds`` (first, end), sorted, and the number of their stretch."""
    sizes = bounds[:, 1] - bounds[:, 0]
    ends = np.cumsum(sizes)
    found = shingles[np.repeat(bounds[:, 0] - ends + sizes, sizes) + np.arange(sizes.sum())]
    new = np.ones(len(found), bool)
    for a, b in zip((ends - sizes).tolist(), ends.tolist()):
        found[a:b].sort()
    new[1:] = found[1:] != found[:-1]
    new[ends - sizes] = True
    return found[new], np.repeat(np.arange(len(bounds)), sizes)[new]


def shared_by_similar(line: np.ndarray, counts: np.ndarray, similarity: float) -> np.ndarray:
    """Which sorted shingles are among the first of their line: similar lines always share one of these."""
    first = counts - np.ceil(similarity * counts - 1e-9).astype(np.int64) + 1
    return np.arange(len(line)) - (np.cumsum(counts) - counts)[line] < first[line]


def sketches(different: np.ndarray, line: np.ndarray, lines: int) -> np.ndarray:
    """For each line, bits that tell whether an odd number of its shingles fall on them.

    Every shingle that only one of two lines holds changes one bit, so their
    sketches never differ in more bits than the lines do in shingles.
    """
    bits = 64 * SKETCH
    fallen = np.bincount(line * bits + (different & np.uint64(bits - 1)).astype(np.int64), minlength=lines * bits)
    return np.packbits((fallen & 1).astype(np.uint8).reshape(lines, bits), axis=1).view(np.int64)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), values.ravel().view(np.int64))


def candidates(docs: DataFrame, bands: int, similarity: float) -> DataFrame:
    """doc_id, start (word number), words (their number), same (hash of the text) and, for lines, their band keys,
    number of different shingles, sketch and rarest shingles."""
    order = shingle_order(docs)
    factors = _mixed(np.arange(1, bands * ROWS + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)) | np.uint64(1)
    lists = pa.list_(pa.int64())
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("words", pa.int32()), ("same", pa.int64()),
                        ("bands", lists), ("shingles", pa.int32()), ("sketch", lists), ("rarest", lists)])

    def windows_of(ids: np.ndarray, texts: Texts) -> pa.RecordBatch:
        windows = _joined(texts.shingles, SHINGLES_PER_WINDOW, WORDS_PER_SHINGLE)
        text = np.repeat(np.arange(len(ids)), texts.size)[:len(windows)]
        start = np.arange(len(windows)) - texts.first[text]
        picked = window_starts(windows, start + WINDOW <= texts.size[text])
        n = len(picked)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[text[picked]]), pa.array(start[picked].astype(np.int32)), pa.array(np.full(n, WINDOW, np.int32)),
             pa.array(windows[picked].view(np.int64)), pa.nulls(n, lists), pa.nulls(n, pa.int32()), pa.nulls(n, lists),
             pa.nulls(n, lists)], schema=schema)

    def lines_of(ids: np.ndarray, texts: Texts) -> pa.RecordBatch:
        # Every other stretch between these bounds is a line; the added 0 lets the last one end.
        bounds = texts.line_shingles()
        padded, ends = np.append(texts.shingles, np.uint64(0)), bounds.ravel()
        plain = np.add.reduceat(padded, ends)[::2]
        placed = np.add.reduceat(padded * np.arange(1, 2 * len(padded), 2, dtype=np.uint64), ends)[::2]
        same = _mixed(placed - np.uint64(2) * texts.line_first.astype(np.uint64) * plain)
        lowest = np.stack([np.minimum.reduceat(_mixed(padded * f), ends)[::2] for f in factors], axis=1)
        band = _mixed(lowest[:, ::ROWS] * np.uint64(31) + lowest[:, 1::ROWS]) + np.arange(bands, dtype=np.uint64)
        different, line = different_shingles(in_order(texts.shingles, order), bounds)
        n = len(bounds)
        counts = np.bincount(line, minlength=n)
        rare = shared_by_similar(line, counts, similarity)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[texts.line_text]), pa.array((texts.line_first - texts.first[texts.line_text]).astype(np.int32)),
             pa.array(texts.line_size.astype(np.int32)), pa.array(same.view(np.int64)), _lists(band, np.full(n, bands)),
             pa.array(counts.astype(np.int32)), _lists(sketches(different, line, n), np.full(n, SKETCH)),
             _lists(different[rare], np.bincount(line[rare], minlength=n))], schema=schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _together(batches):
            if len(texts.shingles):
                yield windows_of(ids, texts)
            if len(texts.line_first):
                yield lines_of(ids, texts)

    return _texts(docs).mapInArrow(
        cut, "doc_id bigint, start int, words int, same bigint, bands array<bigint>, shingles int, sketch array<bigint>, "
             "rarest array<bigint>")


def _pieces(docs: DataFrame, wanted: DataFrame, parts: Callable[[bytes], Sequence], kind: str) -> DataFrame:
    """``wanted`` (doc_id, at, look) with piece: the ``look`` parts of the text from ``at`` on.

    A negative ``look`` reads backwards from the part before ``at``.
    """

    @F.pandas_udf(f"array<array<{kind}>>")
    def fetch(texts: pd.Series, places: pd.Series, looks: pd.Series) -> pd.Series:
        out = []
        for text, at, look in zip(texts, places, looks):
            all_parts = parts(text)
            out.append([list(all_parts[a:a + n] if n > 0 else all_parts[max(0, a + n):a][::-1]) for a, n in zip(at, look)])
        return pd.Series(out, dtype=object)

    # Few places are sent to the documents; Spark knows how many there are once they are stored.
    places = stored(wanted.distinct().groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_list("at").alias("_at"), F.collect_list("look").alias("_look")), "passages-places")
    found = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(places, F.col("doc_id") == F.col("_doc"))
    return (found.select("doc_id", F.explode(F.arrays_zip(F.col("_at").alias("at"), F.col("_look").alias("look"),
                                                          fetch("text", "_at", "_look").alias("piece"))).alias("p"))
            .select("doc_id", "p.at", "p.look", "p.piece"))


def _may_be_similar(a: str, b: str, similarity: float) -> Column:
    """False only for lines (columns shingles, sketch) that differ in too many shingles to be similar."""
    differ = sum((F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH)), F.lit(0))
    return differ * (1 + similarity) <= (1 - similarity) * (F.col(f"{a}.shingles") + F.col(f"{b}.shingles")) + 1e-6


def _alike(docs: DataFrame, texts: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """Those ``pairs`` (a, b) whose exact Jaccard similarity is high enough."""
    compared = pairs.select(F.explode(F.array("a", "b")).alias("same")).distinct()
    wanted = stored(compared.join(texts, "same").select("same", "at.doc_id", F.col("at.start").alias("at"),
                                                        (F.col("at.words") - (WORDS_PER_SHINGLE - 1)).alias("look")),
                    "passages-compared")
    found = _pieces(docs, wanted.drop("same"), lambda text: shingle_hashes(words_of(text)).astype(np.uint32).view(np.int32), "int")
    shingles = stored(wanted.join(found, ["doc_id", "at", "look"]).select("same", "piece"), "passages-texts")
    ends = (pairs.join(shingles.select(F.col("same").alias("a"), F.col("piece").alias("here")), "a")
            .join(shingles.select(F.col("same").alias("b"), F.col("piece").alias("there")), "b"))
    alike = F.size(F.array_intersect("here", "there")) >= similarity * F.size(F.array_union("here", "there"))
    return ends.where(alike).select("a", "b")


def _left_apart(texts: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """a, b: lines of different ``groups`` that share a rare shingle and may be similar."""
    firsts = (texts.join(groups, F.col("same") == F.col("node"), "left")
              .select("same", F.coalesce("component", "same").alias("component"), F.explode("at.rarest").alias("key")))
    mixed = (firsts.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                       F.ceil(F.count(F.lit(1)) / LINES_PER_PART).alias("parts"))
             .where("low < high").select("key", "parts"))
    placed = stored(firsts.join(mixed, "key"), "passages-rare")
    lines = stored(placed.join(texts.select("same", "at.shingles", "at.sketch"), "same"), "passages-apart")
    here = lines.withColumn("part", F.expr("pmod(same, parts)")).alias("x")
    there = lines.withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)"))).alias("y")
    return (here.join(there, (F.col("x.key") == F.col("y.key")) & (F.col("x.part") == F.col("y.part"))
                      & (F.col("x.same") < F.col("y.same")) & (F.col("x.component") != F.col("y.component"))
                      & _may_be_similar("x", "y", similarity))
            .select(F.col("x.same").alias("a"), F.col("y.same").alias("b")).distinct())


def _similar_lines(docs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """a, b: hashes of different lines, linked so that similar ones are always connected."""
    texts = stored(lines.groupBy("same").agg(F.min(F.struct("doc_id", "start", "words", "bands", "shingles", "sketch", "rarest"))
                                             .alias("at")), "passages-different")
    sketched = texts.select("same", "at.shingles", "at.sketch")
    members = texts.select("same", F.explode("at.bands").alias("key"))
    leads = members.groupBy("key").agg(F.min("same").alias("lead"), F.max("same").alias("last")).where("lead < last")
    near = members.join(leads, "key").where("same != lead").select("same", "lead").distinct()
    pairs = stored(near.join(sketched.alias("x"), "same").join(sketched.alias("y"), F.col("lead") == F.col("y.same"))
                   .where(_may_be_similar("x", "y", similarity))
                   .select(F.col("x.same").alias("a"), F.col("lead").alias("b")), "passages-pairs")
    groups = connected_components(_alike(docs, texts, pairs, similarity), "passages-banded")
    apart = stored(_left_apart(texts, groups, similarity), "passages-missed")
    return (groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
            .unionByName(_alike(docs, texts, apart, similarity)))


def _end(at: Column, kept_doc: Column, kept_at: Column, look: int) -> Column:
    return F.struct(at.alias("at"), kept_doc.alias("kept_doc"), kept_at.alias("kept_at"), F.lit(look).alias("look"))


def _repeated_windows(windows: DataFrame) -> DataFrame:
    """doc_id, kept_doc_id, left and right end of each stretch of windows that earlier documents hold."""
    shared = stored(windows.groupBy("same").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                    .where("first < last").select("same", "first"), "passages-keys")
    held = stored(windows.select("doc_id", "start", "same").join(shared, "same"), "passages-windows")
    leads = held.where("doc_id = first").groupBy("same").agg(F.min("start").alias("at"))
    gone = held.where("doc_id > first").join(leads, "same").select(
        "doc_id", "start", F.struct(F.col("first").alias("doc_id"), F.col("at").alias("start")).alias("lead"))
    in_text = Window.partitionBy("doc_id").orderBy("start")
    new = F.coalesce((F.col("start") > F.lag("start").over(in_text) + WINDOW).cast("int"), F.lit(1))
    runs = (gone.withColumn("new", new).withColumn("run", F.sum("new").over(in_text)).groupBy("doc_id", "run")
            .agg(F.min(F.struct("start", "lead")).alias("a"), F.max(F.struct("start", "lead")).alias("b"),
                 F.min("lead.doc_id").alias("kept_doc_id")))
    # Had the documents REACH more words in common, the stretch would hold one more window.
    return runs.select("doc_id", "kept_doc_id",
                       _end(F.col("a.start"), F.col("a.lead.doc_id"), F.col("a.lead.start"), 1 - REACH).alias("left"),
                       _end(F.col("b.start") + WINDOW, F.col("b.lead.doc_id"), F.col("b.lead.start") + WINDOW,
                            REACH - 1).alias("right"))


def _repeated_lines(docs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """doc_id, kept_doc_id, left and right end of each line that is similar to one in an earlier document."""
    groups = connected_components(_similar_lines(docs, lines, similarity), "passages-groups")
    placed = stored(lines.join(groups, F.col("same") == F.col("node")).select("component", "doc_id", "start", "words"),
                    "passages-placed")
    kept = placed.groupBy("component").agg(F.min(F.struct("doc_id", "start", "words")).alias("kept"))
    gone = placed.join(kept, "component").where("doc_id > kept.doc_id")
    # SHORTEST more words in common would be found by their windows.
    return gone.select("doc_id", F.col("kept.doc_id").alias("kept_doc_id"),
                       _end(F.col("start"), F.col("kept.doc_id"), F.col("kept.start"), 1 - SHORTEST).alias("left"),
                       _end(F.col("start") + F.col("words"), F.col("kept.doc_id"), F.col("kept.start") + F.col("kept.words"),
                            SHORTEST - 1).alias("right"))


def _extended(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """doc_id, kept_doc_id, first and end (exclusive) of each match, both ends moved out as far as the words agree."""
    ends = matches.select("doc_id", "kept_doc_id", F.col("left.at").alias("first"), F.col("right.at").alias("end"),
                          F.explode(F.array("left", "right")).alias("e")).select("doc_id", "kept_doc_id", "first", "end", "e.*")
    wanted = ends.select("doc_id", "at", "look").unionByName(
        ends.select(F.col("kept_doc").alias("doc_id"), F.col("kept_at").alias("at"), "look"))
    words = stored(_pieces(docs, wanted, words_of, "binary"), "passages-ends")
    both = (ends.join(words.withColumnRenamed("piece", "here"), ["doc_id", "at", "look"])
            .join(words.select(F.col("doc_id").alias("kept_doc"), F.col("at").alias("kept_at"), "look",
                               F.col("piece").alias("there")), ["kept_doc", "kept_at", "look"]))
    differs = F.array_position(F.zip_with("here", "there", lambda a, b: a.eqNullSafe(b)), False)
    agree = F.when(differs > 0, differs - 1).otherwise(F.size("here")).cast("int")
    return both.select("doc_id", "kept_doc_id",
                       F.when(F.col("look") < 0, F.col("first") - agree).otherwise(F.col("first")).alias("first"),
                       F.when(F.col("look") > 0, F.col("end") + agree).otherwise(F.col("end")).alias("end"))


def repeated_passages(docs: DataFrame, similarity: float = 0.8, recall: float = 0.95) -> DataFrame:
    """Passages to remove from ``docs``, one row each.

    Returns doc_id, first_word and last_word (word numbers from 0, white
    space apart), n_words and kept_doc_id, the smallest document in which a
    copy of any part of the passage stays.  Texts of less than ``SHORTEST``
    words, null ones included, give no rows.  Copies within a single
    document stay.  Other columns are ignored.  ``recall`` is the share of
    similar lines that the bands alone find; the rest is found beside them.
    """
    with briefly_stored(candidates(docs, bands_for(similarity, recall), similarity), "passages-candidates") as found:
        windows = _repeated_windows(found.where("bands IS NULL").select("doc_id", "start", "same"))
        lines = stored(found.where("bands IS NOT NULL"), "passages-lines")
    matches = stored(windows.unionByName(_repeated_lines(docs, lines, similarity)), "passages-matches")
    in_text = Window.partitionBy("doc_id").orderBy("first", "end")
    before = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    return (_extended(docs, matches).withColumn("new", F.coalesce((F.col("first") > before).cast("int"), F.lit(1)))
            .withColumn("passage", F.sum("new").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "passage").agg(F.min("first").alias("first_word"), (F.max("end") - 1).alias("last_word"),
                                              F.min("kept_doc_id").alias("kept_doc_id"))
            .select("doc_id", "first_word", "last_word",
                    (F.col("last_word") - F.col("first_word") + 1).alias("n_words"), "kept_doc_id"))
