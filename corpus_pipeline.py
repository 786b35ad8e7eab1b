"""From raw documents to a training mix: five stages, each writing what the next one reads.

``run(spark, folder)`` applies them to the folder's ``documents``.  All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, line_dedup, mixing, near_duplicates, queries
from strata.llm.storage import written
from strata.sources.raw import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
LEAST_ITEM_WORDS = 5


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the folder's labels, rejects."""
    scores = queries.scored(docs.select("doc_id", "text"), read_table(spark, sf_dir, "labels"))
    return docs.join(scores.where(F.col("score") >= queries.KEEP_SCORE).select("doc_id"), "doc_id", "left_semi").select(COLUMNS)


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that repeat earlier ones; ``n_chars`` follows the text."""
    return line_dedup.dedup_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = near_duplicates.near_duplicates(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(COLUMNS)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the folder's benchmark.

    Items of fewer than ``LEAST_ITEM_WORDS`` words don't count: they occur in ordinary texts.
    """
    long_enough = F.size(F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))) >= LEAST_ITEM_WORDS
    leaks = decontamination.contained_items(docs, read_table(spark, sf_dir, "benchmark").where(long_enough))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(COLUMNS)


def training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the training mix: blocks of text, shuffled within output shards."""
    return mixing.mixed(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", distinct_lines),
    ("near-duplicate join", distinct_documents),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", training_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of a folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
