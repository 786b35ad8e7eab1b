"""The operators of this package over the tables of a folder, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import compression, decontamination, language_id, line_dedup, mixing, near_duplicates, personal_data, quality, token_counts, toxicity
from strata.llm.storage import written
from strata.sources.raw import read_table

KEEP_SCORE = 0.3
TOKEN_LIMIT = 1024
LEAST_WORDS = 20


def _fold() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; labels of a fifth of the documents are held out of learning."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return scored(docs, read_table(spark, sf_dir, "labels")).select("doc_id", (_fold() == 0).alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit the quality classifier on labels outside fold 0, calibrate on fold 1, and score all of ``docs``."""
    stats = written(quality.with_statistics(docs), "statistics")
    labelled = stats.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id").where(_fold() != 0)
    return quality.score_quality(stats, quality.fit_quality(labelled, _fold() == 1))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones, and which lines those were."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs).select("doc_id", "removed_lines", "text")


def compression_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep documents that pass simple counts and compress neither too well nor too badly."""
    found = compression.compression_rules(read_table(spark, sf_dir, "documents"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    found = found.withColumn("base_failed", failed)
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & F.col("in_band")).alias("kept"), "ratio", "bad_chunks")


def toxicity_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected severity of every document, learnt from the toxic labels."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(toxicity.labelled_sample(docs, labels)))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that share three quarters of their five-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, sf_dir, "documents"))


def token_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document in the vocabulary file of the folder ``TOKENIZER_DIR`` names."""
    counts = token_counts.count_tokens(read_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of every document."""
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda total, p: total + p["words"])
    return mixing.mix_plan(read_table(spark, sf_dir, "documents")).select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return decontamination.contained_items(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of well-formed items, and all spans."""
    docs = read_table(spark, sf_dir, "documents")
    found = personal_data.personal_data(docs, personal_data.fit_on(docs))
    names = F.array(*[F.lit(k) for k in personal_data.KINDS])

    def listed(spans: str | F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")

    def number(kind: int) -> F.Column:
        # The function takes the span alone: Spark gives a second parameter, even one with a default, the span's place.
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    counts = [number(k).alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed(F.array_sort(F.concat("base", "added"))).alias("spans"))


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; a fifth of the documents is held out of learning."""
    docs = read_table(spark, sf_dir, "documents")
    model = language_id.fit_languages(docs.where(_fold() != 0).select("doc_id", "text", "lang"))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", (_fold() == 0).alias("held_out"), "lang_pred", "score")
