"""Hard negatives of embeddings: rows of another label that score close to an anchor's positives, but not too close.

Scores are exact inner products of integer vectors, by the method of Four Russians.
Components are scaled and rounded down to integers.  For each group of eight
dimensions, an anchor has a table of the sums of all 256 subsets of its components.
A candidate's components are cut into bit planes, so eight dimensions of a plane are one
byte: the subset to look up.  The sums of a plane, shifted by its place and added, are the score.

Anchors go through the corpus in blocks of bounded number, each block against all
rows where they lie.  Tasks hand on only the best rows per anchor, so nothing but
these is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import written

SCALE = 256
GROUP = 8
POSITIVES = 5
NEGATIVES = 10
BAND = (Fraction(3, 10), Fraction(9, 10))
# Anchors of a block, about; their vectors and positives are sent to every task.
ANCHORS = 20_000
# Anchors whose tables a task holds at a time, and candidates scored against them at a time.
TABLES = 512
ROWS = 2048
# Scaled components are cut to this, so that scores of up to 500 dimensions fit 64 bits.
LARGEST = 1 << 27


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions (a multiple of them), the sums of all subsets of every anchor's components, by subset."""
    split = anchors.reshape(len(anchors), -1, GROUP).transpose(1, 2, 0)
    sums = np.zeros((split.shape[0], 1, len(anchors)), anchors.dtype)
    for k in range(GROUP):
        sums = np.concatenate([sums, sums + split[:, k, None]], axis=1)
    return sums


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Planes of the two's complement, the sign's last, each with one byte per eight dimensions."""
    planes = int(np.abs(vectors).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits((vectors >> k & 1).astype(np.uint8), axis=1, bitorder="little") for k in range(planes)])


def scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of candidates (rows) and anchors (columns), from their ``planes`` and ``tables``."""
    total = np.zeros((planes.shape[1], tables.shape[2]), tables.dtype)
    for k, plane in reversed(list(enumerate(planes))):
        total <<= 1
        for group, table in enumerate(tables):
            if k == len(planes) - 1:
                total -= table[plane[:, group]]
            else:
                total += table[plane[:, group]]
    return total


def _best(score: np.ndarray, allowed: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the ``most`` best allowed scores of each column, ties by smaller id."""
    score = np.where(allowed, score, np.iinfo(score.dtype).min)
    if len(score) > most:
        allowed = allowed & (score >= np.partition(score, len(score) - most, axis=0)[len(score) - most])
    column, row = np.nonzero(allowed.T)
    order = np.lexsort((ids[row], -score[row, column].astype(np.int64), column))
    column, row = column[order], row[order]
    first = np.searchsorted(column, column)
    keep = np.arange(len(column)) - first < most
    return row[keep], column[keep]


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the scaled ``vector`` of every row that has a label and only finite components."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    scaled = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    # coalesce(), as an optimizer may take a null condition for a false one only where it filters.
    return vectors.where(F.col("label").isNotNull() & F.coalesce(whole, F.lit(False))).select("vec_id", "label", scaled.alias("vector"))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    size = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(size), width), np.int64)
    out[np.arange(width) < size[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


class _Block:
    """The anchors of one block: ids, labels, vectors and, once known, the scores of their positives."""

    def __init__(self, ids: list[int], labels: list[int], vectors: np.ndarray):
        self.ids, self.labels, self.vectors = np.array(ids, np.int64), np.array(labels, np.int64), vectors
        self.positive_ids = np.zeros((len(ids), 0), np.int64)
        self.positive_scores = np.zeros((len(ids), 0), np.int64)
        self.positives = np.zeros(len(ids), np.int64)

    def scored(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """For each part of the candidates and of the anchors: candidates' ids and labels, the anchors' range, and the scores."""
        width = self.vectors.shape[1]
        largest = int(np.abs(self.vectors).max(initial=0)) * width
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                vectors = _matrix(part.column("vector"), width)
                kind = np.int32 if largest * int(np.abs(vectors).max(initial=0)) * 2 < 1 << 31 else np.int64
                planes = bit_planes(vectors)
                ids, labels = (part.column(c).to_numpy().astype(np.int64) for c in ("vec_id", "label"))
                for a in range(0, len(self.ids), TABLES):
                    some = slice(a, a + TABLES)
                    yield ids, labels, some, scores(subset_sums(self.vectors[some].astype(kind)), planes)


def _positives(shared, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        for ids, labels, some, score in block.scored(batches):
            row, column = _best(score, (labels[:, None] == block.labels[some]) & (ids[:, None] != block.ids[some]), ids, most)
            yield pa.RecordBatch.from_arrays([pa.array(block.ids[some][column]), pa.array(ids[row]), pa.array(score[row, column].astype(np.int64))], names=["anchor_id", "vec_id", "score"])

    return run


def _negatives(shared, most: int, band: tuple[Fraction, Fraction]):
    low, high = band

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        for ids, labels, some, score in block.scored(batches):
            other = labels[:, None] != block.labels[some]
            for k in range(block.positive_ids.shape[1]):
                positive = block.positive_scores[some, k]
                # Whole scores within the band: from the next whole number above its low end to the one below its high end.
                least, greatest = -(-positive * low.numerator // low.denominator), positive * high.numerator // high.denominator
                row, column = _best(score, other & (block.positives[some] > k) & (score >= least) & (score <= greatest), ids, most)
                names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
                found = block.ids[some][column], block.positive_ids[some, k][column], positive[column], ids[row], score[row, column].astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=names)

    return run


def hard_negatives(
    vectors: DataFrame,
    is_anchor: str,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    band: tuple[Fraction, Fraction] = BAND,
    at_once: int = ANCHORS,
) -> DataFrame:
    """The best-scoring rows of other labels within a band of each positive's score.

    ``vectors`` has ``vec_id`` (unique), ``embedding`` (an array of numbers) and ``label``; other
    columns are ignored.  ``is_anchor``, a condition on ``vec_id``, picks the anchors.  An
    anchor's positives are its best other rows of the same label.  For each, the first
    ``negatives`` rows of other labels count that score from ``band[0]`` to ``band[1]`` times as much as
    the positive.  Higher scores come first, ties by smaller ``vec_id``.

    Rows without a label or with a missing or infinite component take no part.  Where
    vectors differ in length, the shorter count as filled up with zeros.  Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id`` and both scores; nothing for an anchor
    without positives, and an empty table for an empty one.
    """
    spark = vectors.sparkSession
    usable = integer_vectors(vectors)
    anchors = usable.where(is_anchor)
    size = anchors.agg(F.count("*").alias("n")).first()["n"]
    width = usable.agg(F.max(F.size("vector")).alias("width")).first()["width"] or 0
    width = max(-(-width // GROUP), 1) * GROUP
    blocks = max(-(-size // at_once), 1)
    found = []
    for k in range(blocks):
        # One block of anchors, whose number is bounded, with a few positives each.
        own = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == k).orderBy("vec_id").collect()
        vector = _matrix(pa.array([r["vector"] for r in own], pa.list_(pa.int32())), width)
        block = _Block([r["vec_id"] for r in own], [r["label"] for r in own], vector)
        shared = spark.sparkContext.broadcast(block)
        best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
        ranked = usable.mapInArrow(_positives(shared, positives), "anchor_id long, vec_id long, score long").withColumn("rank", F.row_number().over(best))
        rows = ranked.where(F.col("rank") <= positives).collect()
        place = {int(a): i for i, a in enumerate(block.ids)}
        block.positive_ids, block.positive_scores = (np.zeros((len(own), positives), np.int64) for _ in range(2))
        for r in rows:
            at = place[r["anchor_id"]]
            block.positive_ids[at, r["rank"] - 1], block.positive_scores[at, r["rank"] - 1] = r["vec_id"], r["score"]
            block.positives[at] = max(block.positives[at], r["rank"])
        shared = spark.sparkContext.broadcast(block)
        schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
        best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
        ranked = usable.mapInArrow(_negatives(shared, negatives, band), schema).withColumn("rank", F.row_number().over(best))
        ranked = ranked.where(F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
        found.append(written(ranked, "hard_negatives"))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result
