"""From raw documents to token files, in five stages.

Each stage takes the session, the documents that the stage before it kept and
the folder of the side tables (labels, benchmark).  All but the last return
documents with their columns unchanged.  The mix is an order of rows, so it
lives in the order of the files that the fourth stage's result is written to;
the last stage reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import decontamination, mixing, quality, simhash, token_files
from shelfcast.llm.storage import stored
from shelfcast.session import run_dir
from shelfcast.sources.tables import Tables


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    return quality.keep_good(docs, Tables(spark, folder).labels)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of every group of near copies."""
    return simhash.keep_one_of_each_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that hold a benchmark passage."""
    return decontamination.drop_contaminated(docs, Tables(spark, folder).benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Puts the documents in an order in which every stretch has the target mix."""
    return mixing.mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes token files in the order of the rows and lists what they hold."""
    path = run_dir(spark, "token-files")
    file = F.col("_metadata.file_name")
    number, piece = (F.regexp_extract(file, pattern, 1).try_cast("bigint") for pattern in (r"^part-(\d+)", r"-c(\d+)\."))
    token_files.write_token_files(docs, path, order=[number, piece, file, F.col("_metadata.row_index")])
    return token_files.read_token_files(spark, path)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicate documents", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of ``folder``; each result is written and read again."""
    docs = Tables(spark, folder).documents
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
