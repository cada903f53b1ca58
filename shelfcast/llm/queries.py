"""Each operator applied to a folder of tables with its production settings.

The tables lie as ``<folder>/<name>.parquet``.  Every function takes the
session and the folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (archives, decontamination, lines, mixing, nearest, passages, pii, quality, reputation,
                           resampling, simhash, token_files)
from shelfcast.session import run_dir
from shelfcast.sources.tables import Tables

URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in a benchmark passage of ten words."""
    t = Tables(spark, folder)
    found = decontamination.contamination(t.documents, t.benchmark)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "n_near")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors closest to every hundredth one."""
    vectors = Tables(spark, folder).embeddings.select("vec_id", nearest.to_integers(F.col("embedding")).alias("vector"))
    return nearest.top_k(vectors, vectors.where("vec_id % 100 = 0"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and group of near copies."""
    groups = simhash.near_duplicate_groups(Tables(spark, folder).documents)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts of the plain spans and all spans."""
    found = pii.find_personal_data(Tables(spark, folder).documents).select(
        "doc_id", "spans", F.filter("spans", lambda s: s["plain"]).alias("plain"))

    def count(kind: str) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(_listed(F.col("plain")), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"),
                        (F.size("spans") - F.size("plain")).cast("bigint").alias("n_disguised"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's slot in a mix of all sources by target weight."""
    return mixing.mixed_order(Tables(spark, folder).documents)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learnt from the labelled ones."""
    t = Tables(spark, folder)
    return quality.quality_scores(t.documents, t.labels)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages to cut because an earlier document holds them too."""
    return passages.repeated_passages(Tables(spark, folder).documents)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to fetch or block, by rule or by their host's reputation."""
    return reputation.judge_urls(Tables(spark, folder).pages, URL_RULES)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of each document and a digest of what is kept of it."""
    kept = lines.drop_repeated_lines(Tables(spark, folder).documents.select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document in freshly written token files."""
    path = run_dir(spark, "token-files")
    token_files.write_token_files(Tables(spark, folder).documents, path)
    return token_files.read_token_files(spark, path)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What freshly written web archives hold of each page."""
    path = run_dir(spark, "archives")
    archives.write_archives(Tables(spark, folder).pages, path)
    return archives.read_archives(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark's texts."""
    t = Tables(spark, folder)
    return resampling.resample(t.documents, t.benchmark)
