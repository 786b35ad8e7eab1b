"""Toxicity as a severity grade, by cumulative-link ordinal regression.

A document's grade runs from 0 (clean) to 3.  The features are counts of words
that labelled toxic documents use far more often than others, all of them, however rare.  One weight per word is
shared by all grades; each grade adds a threshold only: P(grade > k) is the
logistic function of the weighted counts less threshold k.  The score is the
expected grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import Words, pieces

SAMPLE = 20_000  # labelled documents to learn from, at most
LEAST_DOCS = 5
LEAST_ODDS = 2.0  # log odds from which a word counts as telling
GRADES = 3
STEPS = 600
RATE = 0.3
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # letters and digits, and all beyond ASCII
TOXIC = 0.25  # expected severity from which a document counts as toxic


@dataclass
class ToxicityModel:
    words: list[str]
    weights: np.ndarray
    thresholds: np.ndarray

    def expected(self, score: np.ndarray) -> np.ndarray:
        return _logistic(score[:, None] - self.thresholds).sum(axis=1)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_ordinal(doc: np.ndarray, word: np.ndarray, counts: np.ndarray, grades: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Weights and rising thresholds by gradient ascent on the penalised likelihood of ``grades`` (0 to ``GRADES``).

    Only counts above zero are given, each with the numbers of its document and word.
    """
    weights, thresholds = np.full(word.max() + 1, 0.5), np.arange(GRADES) + 0.5
    # The more words documents share, the steeper the likelihood; beyond this rate, steps would overshoot.
    rate = min(RATE, 4 * len(grades) / (counts**2).sum())
    speed = [np.zeros_like(weights), np.zeros_like(thresholds)]
    for _ in range(steps):
        score = np.bincount(doc, counts * weights[word], minlength=len(grades))
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper, lower = _logistic(bounds[grades + 1] - score), _logistic(bounds[grades] - score)
        density = [np.where(np.isfinite(bounds[g]), p * (1 - p), 0) for g, p in ((grades + 1, upper), (grades, lower))]
        chance = np.maximum(upper - lower, 1e-9)
        by_score = (density[1] - density[0]) / chance
        change = [np.bincount(word, counts * by_score[doc]) / len(grades) - 1e-4 * weights, np.zeros(GRADES)]
        for k in range(GRADES):
            change[1][k] = (density[0] / chance)[grades == k].sum() - (density[1] / chance)[grades == k + 1].sum()
        change[1] /= len(grades)
        speed = [0.9 * s + rate * c for s, c in zip(speed, change, strict=True)]
        weights = np.maximum(weights + speed[0], 0)
        thresholds = np.maximum.accumulate(thresholds + speed[1] + np.arange(GRADES) * 1e-6)
    return weights, thresholds


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE) -> DataFrame:
    """Up to ``limit`` documents with their ``label``.  They are picked by id, so that only their texts leave the scan."""
    known = labels.where("label in (0, 1)").join(docs.select("doc_id"), "doc_id", "left_semi")
    picked = known.select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def fit_toxicity(labelled: DataFrame, limit: int = SAMPLE) -> ToxicityModel:
    """Learn from ``doc_id``, ``text`` and ``label`` (1 toxic, 0 not; others are ignored).

    At most ``limit`` documents count, picked by a hash of ``doc_id``.  Toxic ones are
    graded by thirds of their number of telling words.  When no word tells toxic documents
    from others, as in an empty table, the model finds every text clean.
    """
    sample = labelled.where("label in (0, 1)").orderBy(F.xxhash64("doc_id")).limit(limit).select("doc_id", "label", F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)).alias("words"))
    sample = sample.withColumn("words", F.coalesce("words", F.array().cast("array<string>"))).persist()
    toxic, clean = (sample.where(f"label = {k}").count() for k in (1, 0))
    odds = F.log((F.sum("label") + 0.5) / (toxic + 1)) - F.log((F.count("*") - F.sum("label") + 0.5) / (clean + 1))
    telling = sample.select("label", F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(odds.alias("odds"), F.sum("label").alias("docs"))
    words = [r["word"] for r in telling.where(f"docs >= {LEAST_DOCS} and odds >= {LEAST_ODDS}").orderBy("word").collect()]
    if not words:
        sample.unpersist()
        return ToxicityModel([], np.zeros(0), np.full(GRADES, np.inf))
    numbers = F.broadcast(sample.sparkSession.createDataFrame(list(enumerate(words)), "number int, word string"))
    used = sample.select("doc_id", "label").distinct().orderBy("doc_id", "label").collect()
    found = sample.select("doc_id", "label", F.explode("words").alias("word")).join(numbers, "word").groupBy("doc_id", "label", "number").count().collect()
    sample.unpersist()
    row = {(r["doc_id"], r["label"]): i for i, r in enumerate(used)}
    doc, word, counts = np.array([(row[r["doc_id"], r["label"]], r["number"], r["count"]) for r in found]).T
    label = np.array([r["label"] for r in used])
    total = np.bincount(doc, counts, minlength=len(used))
    cuts = np.quantile(total[label == 1], [1 / 3, 2 / 3])
    grades = np.where(label == 1, 1 + (total[:, None] > cuts).sum(axis=1), 0)
    return ToxicityModel(words, *fit_ordinal(doc, word, np.log1p(counts), grades))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, expected ``severity`` (0 to 3) and ``toxic`` (1 from ``TOXIC`` on) of every document, without a shuffle.

    A null or empty text has the severity of one without telling words.
    """
    known = Words(pa.array(model.words, pa.string())).hashes()
    order = np.argsort(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            if not model.words:
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(np.zeros(piece.num_rows)), pa.array(np.zeros(piece.num_rows, np.int32))], names=["doc_id", "severity", "toxic"])
                continue
            words = Words(piece.column("text"), bare=True)
            hashes = words.hashes(lower=True)
            at = np.minimum(np.searchsorted(known[order], hashes), len(known) - 1)
            hit = np.flatnonzero(known[order][at] == hashes)
            doc = np.searchsorted(words.first, hit, side="right") - 1
            pairs, counts = np.unique(doc * len(known) + order[at[hit]], return_counts=True)
            score = np.bincount(pairs // len(known), np.log1p(counts) * model.weights[pairs % len(known)], minlength=piece.num_rows)
            severity = model.expected(score)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(severity), pa.array((severity >= TOXIC).astype(np.int32))], names=["doc_id", "severity", "toxic"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, severity double, toxic int")
