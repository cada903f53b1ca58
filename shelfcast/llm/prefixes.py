"""Prefix trie of conversations: which openings many of them share.

Each distinct sequence of first turns is a node.  It is known by a running
128-bit hash of the turns, so equal openings meet in one group wherever they
come from.

Sums over subtrees are rolled up by bands of ``BAND`` levels.  Every node adds
its values only to its ancestors within its own band, which completes the sums
inside bands.  Band by band from the deepest, the finished sums of a band's
top nodes then go to the band above.  A node is copied at most ``BAND`` times,
and the number of rounds is the greatest depth divided by ``BAND``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfcast.llm.storage import stored
from shelfcast.session import run_dir

BAND = 32
#: Conversation ids are put together in pieces of up to 2 ** PIECE_BITS ids.
PIECE_BITS = 12

NODE = "struct<x:bigint,y:bigint>"


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth: its node there, and those of up to BAND levels above.

    Turns are ordered by ``turn``, nulls first; those with equal numbers by a
    hash of role and text.  A conversation's rows pass through one task in
    order, spilled to disk where they are many.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.lit(1).alias("kind"), F.col("turn").cast("bigint").alias("turn"),
        F.xxhash64(F.lit(0), role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"))
    ids = conversations.select("conv_id").where("conv_id IS NOT NULL").unionByName(said.select("conv_id")).distinct()
    tops = ids.selectExpr("conv_id", "0 kind", "CAST(NULL AS BIGINT) turn", "0L a", "0L b", "0L words")
    along = Window.partitionBy("conv_id").orderBy("kind", "turn", "a", "b")
    upto = along.rowsBetween(Window.unboundedPreceding, 0)

    def running(part: str) -> Column:
        return F.bit_xor(F.when(F.col("depth") > 0, F.xxhash64("depth", part)).otherwise(F.lit(0))).over(upto).alias(part[-1])

    placed = said.unionByName(tops).withColumn("depth", F.row_number().over(along).cast("bigint") - 1)
    noded = placed.select("conv_id", "kind", "turn", "a", "b", "depth", "words",
                          F.struct(running("a").alias("x"), running("b").alias("y")).alias("node"),
                          F.lead("depth").over(along).isNull().alias("last"))
    return noded.select("conv_id", "depth", "words", "last", "node",
                        F.collect_list("node").over(along.rowsBetween(-BAND, 0)).alias("recent"))


def end_digests(paths: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the ids, comma-joined in ascending order, of the conversations that end there."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            done = []
            for x, y, piece in zip(*(column.to_pylist() for column in batch.columns)):
                if (x, y) == node:
                    sha.update(b"," + piece.encode())
                    continue
                if node is not None:
                    done.append((*node, sha.hexdigest()))
                node, sha = (x, y), hashlib.sha256(piece.encode())
            if done:
                yield pa.record_batch([pa.array(c) for c in zip(*done)], ["x", "y", "ends"])
        if node is not None:
            yield pa.record_batch([[node[0]], [node[1]], [sha.hexdigest()]], ["x", "y", "ends"])

    pieces = (paths.where("last").groupBy("node", F.shiftright("conv_id", PIECE_BITS).alias("at"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("piece")))
    sums = (pieces.repartition("node").sortWithinPartitions("node", "at").select("node.x", "node.y", "piece")
            .mapInArrow(digest, "x bigint, y bigint, ends string"))
    return sums.select(F.struct("x", "y").alias("node"), "ends")


def _summed(df: DataFrame) -> DataFrame:
    return df.groupBy("node").agg(*[F.sum(c).alias(c) for c in df.columns if c != "node"])


def subtree_sums(nodes: DataFrame) -> DataFrame:
    """node, leaves and saved, each summed over the node's subtree.

    ``nodes`` is a stored table of node, depth, recent (the nodes above it and
    itself, from the top), leaves and saved.
    """
    spark, height = nodes.sparkSession, F.col("depth") % BAND + 1
    inside = stored(_summed(nodes.select(F.explode(F.slice("recent", -height, height)).alias("node"), "leaves", "saved")),
                    "prefix-band-sums")
    tops = nodes.where((F.col("depth") > 0) & (F.col("depth") % BAND == 0))
    tops = stored(tops.select("node", "depth", F.slice("recent", 1, BAND).alias("above")).join(inside, "node"), "prefix-band-tops")
    deepest = tops.agg(F.max("depth")).first()[0]
    if deepest is None:
        return inside
    path = run_dir(spark, "prefix-bands")
    columns = ["node", "above", "leaves", "saved"]
    level = tops.where(F.col("depth") == deepest).select(*columns)
    for depth in range(deepest, 0, -BAND):
        level.write.parquet(f"{path}/depth={depth}")
        level = spark.read.schema(level.schema).parquet(f"{path}/depth={depth}")
        below = _summed(level.select(F.col("above")[0].alias("node"), F.col("leaves").alias("more_leaves"),
                                     F.col("saved").alias("more_saved")))
        level = tops.where(F.col("depth") == depth - BAND).join(below, "node", "left").select(
            "node", "above", *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in ("leaves", "saved")])
    handed = spark.read.schema(level.schema).parquet(path).select(F.explode("above").alias("node"), "leaves", "saved")
    return _summed(inside.unionByName(handed))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text), one row per node.

    A node is named by conv_id, the smallest conversation that starts with its
    turns, and depth, their number; the root has depth 0 and no parent.
    Further columns: parent_conv_id; n_convs, the conversations that start with
    it; n_children; n_leaves, the childless nodes of its subtree; saved_tokens,
    the words that sharing the subtree's nodes saves; ends_sha256, a digest of
    the conversations that end at the node.

    ``conversations`` may name further ones (conv_id), which have no turns.
    Null roles and texts count as empty, and rows without conv_id are left
    out.  Repeated rows are turns of their own.  Texts of any length are read
    whole.  Without conversations there is no node.  Further columns are
    ignored.
    """
    conversations = turns.select("conv_id") if conversations is None else conversations
    paths = stored(conversation_paths(turns, conversations), "prefix-paths")
    top = F.min(F.struct("conv_id", "depth", "words", "recent")).alias("top")
    nodes = (paths.groupBy("node").agg(top, F.count(F.lit(1)).alias("n_convs"), F.count_if("last").alias("n_ends"))
             .select("node", "top.*", "n_convs", (F.col("n_ends") == F.col("n_convs")).cast("bigint").alias("leaves"),
                     ((F.col("n_convs") - 1) * F.col("words")).alias("saved")))
    nodes = stored(nodes, "prefix-nodes")
    parent = F.when(F.col("depth") > 0, F.element_at("recent", -2))
    children = nodes.where("depth > 0").groupBy(parent.alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    named = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.select("node", "conv_id", "depth", "n_convs", parent.alias("parent"))
            .join(subtree_sums(nodes), "node").join(children, "node", "left").join(end_digests(paths), "node", "left")
            .join(named, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                    F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
                    F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
