"""Benchmark passages in training text, found through a positional index.

The index stores, for each looked-up term, where it stands in which document
(its postings) with the words around it.  A phrase is found by taking the
postings of its rarest terms, moving each by the term's offset in the phrase
and keeping the places on which all the moved lists agree.  The words stored
with a posting tell at once whether the whole phrase stands around it, or at
least all its words close together; other postings are left out of the lists
before these are shuffled.  Documents are read twice and never
shuffled: once to count how rare the terms are, once to write the postings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfcast.llm.storage import stored
from shelfcast.llm.words import word_array
from shelfcast.operators.joins import small

RAREST = 2


def phrases(items: DataFrame, size: int = 10) -> DataFrame:
    """item_id and phrase (array of words) for every window of ``size`` words.

    An item of fewer words is one phrase; one without words has none.
    """
    words = items.select("item_id", word_array(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0)))
    return (words.select("item_id", "words", F.explode(starts).alias("i"))
            .select("item_id", F.slice("words", F.col("i") + 1, F.lit(size)).alias("phrase")).distinct())


def _terms(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", word_array(F.col("text")).alias("words")).select(
        "doc_id", "words", F.posexplode("words").alias("pos", "term"))


def rarest_terms(docs: DataFrame, wanted: DataFrame, most: int = RAREST) -> DataFrame:
    """phrase, term, shift (its offset) and rank of each phrase's rarest terms in ``docs``."""
    placed = wanted.select("phrase").distinct().select("phrase", F.posexplode("phrase").alias("shift", "term"))
    vocabulary = stored(placed.select("term").distinct(), "index-vocabulary")
    counts = (_terms(docs).select("term").join(small(vocabulary), "term")
              .groupBy("term").agg(F.count(F.lit(1)).alias("n")))
    order = Window.partitionBy("phrase").orderBy(F.coalesce("n", F.lit(0)), "term", "shift")
    return stored(placed.join(counts, "term", "left").withColumn("rank", F.row_number().over(order))
                  .where(F.col("rank") <= most).select("phrase", "term", "shift", "rank"), "index-terms")


def positional_index(docs: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """Postings of ``terms``: term, doc_id, pos, around (words up to ``reach``
    places away) and from (the position of the first of them)."""
    start = F.greatest(F.col("pos") - reach, F.lit(0))
    found = _terms(docs).join(small(terms.select("term").distinct()), "term")
    return stored(found.select("term", "doc_id", "pos", start.alias("from"), F.slice(
        "words", start + 1, F.lit(2 * reach + 1)).alias("around")), "index-postings")


def phrase_matches(docs: DataFrame, wanted: DataFrame, size: int = 10) -> DataFrame:
    """Places in ``docs`` that hold a phrase of ``wanted``.

    Returns phrase, doc_id, start and exact: true where the phrase stands word
    for word from position ``start``, false where only all its words stand
    within reach of its rarest term.
    """
    terms = rarest_terms(docs, wanted)
    index = positional_index(docs, terms, size - 1)
    begin = F.col("pos") - F.col("shift") - F.col("from")
    stands = F.when(begin >= 0, F.slice("around", F.greatest(begin, F.lit(0)) + 1, F.size("phrase"))
                    == F.col("phrase")).otherwise(False)
    near = F.when(F.col("rank") == 1, F.size(F.array_except("phrase", "around")) == 0).otherwise(False)
    lists = index.join(small(terms), "term").select(
        "phrase", "doc_id", (F.col("pos") - F.col("shift")).alias("start"),
        stands.cast("int").alias("stands"), near.cast("int").alias("near")).where("stands + near > 0")
    places = lists.groupBy("phrase", "doc_id", "start").agg(F.sum("stands").alias("agree"), F.max("near").alias("near"))
    exact = F.col("agree") == F.least(F.size("phrase"), F.lit(RAREST))
    return places.select("phrase", "doc_id", "start", exact.alias("exact"), "near").where(
        "exact OR near = 1").drop("near")


def contamination(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """How much of each document is benchmark text.

    Returns for every doc_id: n_words, n_hit (words inside any phrase that
    stands there word for word), item_ids (sorted strings of the items they
    come from) and n_near (places with all words of a phrase close together,
    but not in its order).  Null and empty texts have no words; items with a
    null item_id count as hits but are not listed; an empty table on either
    side gives documents without hits.  Other columns are ignored.
    """
    wanted = stored(phrases(items, size), "index-phrases")
    matches = stored(phrase_matches(docs, wanted, size), "index-matches")
    exact = matches.where("exact")
    last = F.col("start") + F.size("phrase") - 1
    hit = (exact.select("doc_id", F.explode(F.sequence("start", last)).alias("pos")).distinct()
           .groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_hit")))
    found = (exact.join(small(wanted), "phrase").groupBy("doc_id")
             .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    near = matches.where("NOT exact").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_near"))

    def count(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("bigint").alias(name)

    words = docs.select("doc_id", F.size(word_array(F.col("text"))).cast("bigint").alias("n_words"))
    return (words.join(hit, "doc_id", "left").join(found, "doc_id", "left").join(near, "doc_id", "left")
            .select("doc_id", "n_words", count("n_hit"), count("n_near"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def drop_contaminated(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a benchmark phrase word for word."""
    matches = phrase_matches(docs, stored(phrases(items, size), "index-phrases"), size)
    hit = matches.where("exact").select("doc_id").distinct()
    return docs.join(hit, "doc_id", "left_anti").select(*docs.columns)
