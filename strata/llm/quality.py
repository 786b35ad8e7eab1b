"""A quality classifier over document statistics.

Each text is summed up by a few statistics of its words and characters.  Random
Fourier features of them approximate a Gaussian kernel, ridge regression on the
features gives a raw score, and isotonic calibration turns that into the
probability of a good document.

Training data never meet in one place: every task sums its part of the normal
equations, the sums are added row by row, and calibration counts labels per
score bin.  The driver sees only these sums, whose size is fixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import Words, mix, pieces, tally

STATISTICS = (
    "log_words", "bytes_per_word", "distinct_words", "distinct_runs", "top_word", "symbols", "shouting", "upper",
    "digits", "stops", "commas", "lines", "bare_marks", "repeated_lines",
)
FEATURES = 256
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
BINS = 1000
SEED = 7


def _class(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(chars.encode(), np.uint8)] = True
    return table


_KINDS = {
    "symbols": _class("#*$%&|<>{}[]=_~^"),
    "shouting": _class("!?"),
    "upper": _class("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "digits": _class("0123456789"),
    "stops": _class("."),
    "commas": _class(",;:"),
    "lines": _class("\n"),
}
_LETTER = _class("abcdefghijklmnopqrstuvwxyz") | _KINDS["upper"] | _KINDS["digits"] | (np.arange(256) >= 128)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; a null, empty or blank text gives the row of no words."""
    words = Words(texts)
    hashes = words.hashes()
    runs, run_bounds = words.shingles(5)

    def per_text(kind: np.ndarray) -> np.ndarray:
        """Characters of a kind in each text."""
        places = np.flatnonzero(kind[words.data])
        return np.diff(np.searchsorted(places, words.text_start))

    def per_word_of(text_values: np.ndarray) -> np.ndarray:
        return text_values / np.maximum(words.counts, 1)

    def share(distinct: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.where(np.diff(bounds) > 0, distinct / np.maximum(np.diff(bounds), 1), 1.0)

    length = np.concatenate([[0], np.cumsum(words.end - words.start)])
    size = np.maximum(np.diff(length[words.first]), 1)
    marks = np.flatnonzero(~_LETTER[words.data])
    bare = np.searchsorted(marks, words.end) - np.searchsorted(marks, words.start) == words.end - words.start
    distinct, top = tally(hashes, words.first)
    # A line begins at the first word of a text or after a line feed; its hash weighs words by place.
    heads = np.unique(np.searchsorted(words.start, np.concatenate([words.text_start[:-1], np.flatnonzero(words.data == 10)])))
    heads = heads[heads < len(hashes)]
    place = np.arange(len(hashes)) - np.repeat(heads, np.diff([*heads, len(hashes)]))
    lines = mix(np.add.reduceat(hashes * (2 * place + 1).astype(np.uint64), heads)) if len(heads) else hashes
    line_bounds = np.searchsorted(heads, words.first)
    return np.stack([
        np.log1p(words.counts), per_word_of(size), share(distinct, words.first), share(tally(runs, run_bounds)[0], run_bounds), per_word_of(top),
        per_word_of(per_text(_KINDS["symbols"])), per_word_of(per_text(_KINDS["shouting"])), per_text(_KINDS["upper"]) / size, per_text(_KINDS["digits"]) / size,
        per_word_of(per_text(_KINDS["stops"])), per_word_of(per_text(_KINDS["commas"])), per_word_of(per_text(_KINDS["lines"])),
        per_word_of(np.diff(np.concatenate([[0], np.cumsum(bare)])[words.first])), 1 - share(tally(lines, line_bounds)[0], line_bounds),
    ], axis=1)


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` (array of doubles) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(list(statistics(piece.column("text"))), pa.list_(pa.float64()))], names=["doc_id", "statistics"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, statistics array<double>")


@dataclass
class QualityModel:
    """Everything a score needs; a few hundred kilobytes at most."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        return _features((rows - self.mean) / self.scale)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.features(rows) @ self.weights, self.steps, self.levels)


def _features(rows: np.ndarray) -> np.ndarray:
    """Random Fourier features: inner products approximate a Gaussian kernel of the rows."""
    rng = np.random.default_rng(SEED)
    directions = rng.normal(0, 1 / KERNEL_WIDTH, (rows.shape[1], FEATURES))
    waves = np.cos(np.clip(rows, -8, 8) @ directions + rng.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES)
    return np.concatenate([waves, np.ones((len(rows), 1))], axis=1)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("statistics")
    return column.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _summed(rows: DataFrame, part) -> np.ndarray:
    """Add up one matrix per task, row by row, and fetch the sum."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(_matrix(batch), batch.column("label").to_numpy().astype(float))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["row", "values"])

    def add(rows: pa.Table) -> pa.Table:
        total = np.sum([np.asarray(x) for x in rows.column("values").to_pylist()], axis=0)
        return pa.table({"row": rows.column("row")[:1], "values": pa.array([total], pa.list_(pa.float64()))})

    schema = "row int, values array<double>"
    found = rows.mapInArrow(parts, schema).groupBy("row").applyInArrow(add, schema).orderBy("row").collect()
    return np.array([r["values"] for r in found])


def isotonic(count: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Rising shares of good rows per bin, by pooling adjacent violators."""
    pools: list[list[float]] = []
    for n, g in zip(count, good, strict=True):
        pools.append([n, g, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            n1, g1, k1 = pools.pop()
            pools[-1] = [pools[-1][0] + n1, pools[-1][1] + g1, pools[-1][2] + k1]
    return np.concatenate([np.full(k, g / n) for n, g, k in pools])


def fit_quality(labelled: DataFrame, calibrates: Column) -> QualityModel:
    """Fit on ``statistics`` and ``label`` (0 or 1); rows where ``calibrates`` holds only calibrate.

    With nothing to fit on, every text scores 0.5; with nothing to calibrate on, raw scores stand.
    """
    labelled = labelled.where("label is not null").select("statistics", "label", calibrates.alias("calibrates"))
    fits, rest = labelled.where("not calibrates").drop("calibrates"), labelled.where("calibrates").drop("calibrates")
    moments = _summed(fits, lambda x, y: np.stack([np.full(x.shape[1], float(len(x))), x.sum(0), (x * x).sum(0)]))
    if not len(moments):
        size = len(STATISTICS)
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    mean = moments[1] / moments[0]
    scale = np.sqrt(np.maximum(moments[2] / moments[0] - mean**2, 1e-6))

    def normal(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        waves = _features((x - mean) / scale)
        return np.concatenate([waves, y[:, None]], axis=1).T @ np.concatenate([waves, y[:, None]], axis=1)

    sums = _summed(fits, normal)
    size = len(sums) - 1
    weights = np.linalg.solve(sums[:size, :size] + RIDGE * np.eye(size), sums[:size, size])
    edges = np.linspace(-0.5, 1.5, BINS + 1)

    def binned(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        at = np.clip(np.searchsorted(edges, _features((x - mean) / scale) @ weights) - 1, 0, BINS - 1)
        return np.stack([np.bincount(at, minlength=BINS), np.bincount(at, y, BINS)])

    counts = _summed(rest, binned)
    if not len(counts):
        return QualityModel(mean, scale, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    filled = counts[0] > 0
    levels = isotonic(counts[0][filled], counts[1][filled])
    return QualityModel(mean, scale, weights, (edges[:-1] + edges[1:])[filled] / 2, levels)


def score_quality(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, for every row of ``with_statistics``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(_matrix(batch)))], names=["doc_id", "score"])

    return stats.select("doc_id", "statistics").mapInArrow(run, "doc_id long, score double")
