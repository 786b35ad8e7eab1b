"""Language of whole texts, by a convolutional network over their bytes.

A text is cut into windows of equally many bytes that overlap a little, so that every
run of ``WIDEST`` bytes lies in one.  In each window, filters of several widths slide over
the embedded bytes; the greatest response of each filter feeds a softmax over the
languages.  A text's language is that of its windows taken together.

The network is small and is trained in numpy on the driver, from a bounded sample
of labelled windows.  Prediction is one pass over the texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.words import pieces
from strata.operators.broadcast import broadcast_if_small

WINDOW = 256
WIDTHS = (2, 3, 5)
WIDEST = max(WIDTHS)
STEP = WINDOW - WIDEST + 1
EMBEDDING = 8
FILTERS = 16  # of each width
TEXTS = 400  # texts to learn from per language, at most
WINDOWS = 6  # windows to learn from per text, at most
EPOCHS = 6
BATCH = 32
RATE = 0.01
UNKNOWN = "und"


def _windows(texts: pa.Array, most: int | None = None, at_once: int = 1024) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All windows of ``texts`` in lower case: the number of the text, the bytes, padded with zeros, and how many are real.

    With ``most``, only so many windows of each text, evenly spread.
    """
    texts = pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string()))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    size = np.diff(offsets)
    whole = np.maximum(-(-(size - WIDEST + 1) // STEP), 1) * (size > 0)
    count = whole if most is None else np.minimum(whole, most)
    text = np.repeat(np.arange(len(size)), count)
    number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    start = offsets[text] + number * whole[text] // np.maximum(count[text], 1) * STEP
    stop = offsets[text + 1]
    for a in range(0, len(text), at_once):
        at = start[a : a + at_once, None] + np.arange(WINDOW)
        real = at < stop[a : a + at_once, None]
        yield text[a : a + at_once], np.where(real, data[np.minimum(at, len(data) - 1)], 0), real.sum(axis=1)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """A trained network; one without ``languages`` knows none."""

    languages: list[str]
    embedding: np.ndarray  # by byte; zero, the padding, stays at the origin
    filters: np.ndarray  # one column each, over the embeddings of WIDEST bytes
    weights: np.ndarray
    offsets: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every filter's response at every place of every window, and the embedded runs of bytes it saw."""
        flat = self.embedding[windows].reshape(len(windows), -1)
        runs = np.lib.stride_tricks.sliding_window_view(flat, WIDEST * EMBEDDING, axis=1)[:, ::EMBEDDING]
        runs = np.ascontiguousarray(runs)
        return runs @ self.filters, runs

    def log_chances(self, windows: np.ndarray) -> np.ndarray:
        """Log probability of each language, per window."""
        pooled = np.concatenate([np.maximum(self.responses(windows[a : a + BATCH])[0].max(axis=1), 0) for a in range(0, len(windows), BATCH)])
        return np.log(_softmax(pooled @ self.weights + self.offsets) + 1e-9)


def fit_network(windows: np.ndarray, label: np.ndarray, languages: list[str], epochs: int = EPOCHS, seed: int = 3) -> LanguageModel:
    """Train on ``windows`` of bytes and the number of each one's language (Adam steps on the cross entropy)."""
    rng = np.random.default_rng(seed)
    width = np.repeat(WIDTHS, FILTERS)
    # A narrow filter has no weights for the bytes beyond its width.
    within = (np.arange(WIDEST * EMBEDDING)[:, None] < width * EMBEDDING).astype(np.float32)
    shapes = {"embedding": (256, EMBEDDING), "filters": within.shape, "weights": (len(width), len(languages)), "offsets": (len(languages),)}
    scale = {"embedding": 0.5, "filters": 0.2, "weights": 0.2, "offsets": 0.0}
    model = LanguageModel(languages, **{k: (rng.standard_normal(s) * scale[k]).astype(np.float32) for k, s in shapes.items()})
    model.filters *= within
    model.embedding[0] = 0
    mean, spread = ({k: np.zeros(s, np.float32) for k, s in shapes.items()} for _ in range(2))
    steps = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for a in range(0, len(order), BATCH):
            batch, truth = windows[order[a : a + BATCH]], label[order[a : a + BATCH]]
            found, runs = model.responses(batch)
            place = found.argmax(axis=1)
            pooled = np.maximum(found.max(axis=1), 0)
            error = _softmax(pooled @ model.weights + model.offsets)
            error[np.arange(len(truth)), truth] -= 1
            error /= len(truth)
            back = (error @ model.weights.T) * (pooled > 0)
            seen = runs[np.arange(len(batch))[:, None], place]
            change = {"weights": pooled.T @ error, "offsets": error.sum(axis=0), "filters": np.einsum("nf,nfk->kf", back, seen) * within, "embedding": np.zeros_like(model.embedding)}
            letters = batch[np.arange(len(batch))[:, None, None], place[:, :, None] + np.arange(WIDEST)]
            np.add.at(change["embedding"], letters, (back[:, :, None] * model.filters.T).reshape(*letters.shape, EMBEDDING))
            change["embedding"][0] = 0
            steps += 1
            for k, c in change.items():
                mean[k] += 0.1 * (c - mean[k])
                spread[k] += 0.01 * (c * c - spread[k])
                setattr(model, k, getattr(model, k) - RATE * (mean[k] / (1 - 0.9**steps)) / (np.sqrt(spread[k] / (1 - 0.99**steps)) + 1e-6))
    return model


def fit_languages(labelled: DataFrame, texts: int = TEXTS, windows: int = WINDOWS) -> LanguageModel:
    """Learn every value of ``lang`` from ``doc_id``, ``text`` and ``lang``.

    Per language, ``texts`` documents count, picked by a hash of ``doc_id``, with up to
    ``windows`` windows spread over each.  Rows without a language or text teach
    nothing; if none is left, the model knows no language.
    """
    known = labelled.where("lang is not null")
    pick = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    picked = broadcast_if_small(known.select("doc_id", "lang", pick.alias("pick")).where(F.col("pick") <= texts).select("doc_id"), row_bytes=16)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            for text, body, real in _windows(piece.column("text"), windows):
                use = real > WIDEST
                rows = pa.array([w.astype(np.uint8).tobytes() for w in body[use]], pa.binary())
                yield pa.RecordBatch.from_arrays([piece.column("doc_id").take(pa.array(text[use])), piece.column("lang").take(pa.array(text[use])), rows], names=["doc_id", "lang", "bytes"])

    # The sample's size is bounded by the two limits, whatever the corpus.
    found = known.select("doc_id", "text", "lang").join(picked, "doc_id", "left_semi").mapInArrow(run, "doc_id long, lang string, bytes binary").collect()
    found = sorted((r["doc_id"], r["lang"], bytes(r["bytes"])) for r in found)
    languages = sorted({lang for _, lang, _ in found})
    number = {lang: i for i, lang in enumerate(languages)}
    body = np.frombuffer(b"".join(w for _, _, w in found), np.uint8).reshape(-1, WINDOW)
    return fit_network(body, np.array([number[lang] for _, lang, _ in found], np.int64), languages)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and its probability ``score`` for every text, judged by all its windows.

    Texts that are null or have no letter get ``und`` and a score of 0, and so does every text
    if the model knows no language.  Other columns of ``docs`` are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            texts = piece.column("text")
            total = np.zeros((piece.num_rows, len(model.languages)))
            size = np.zeros(piece.num_rows)
            if model.languages:
                for text, body, real in _windows(texts):
                    np.add.at(total, text, model.log_chances(body) * real[:, None])
                    np.add.at(size, text, real)
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False) & (size > 0)
            score, best = np.zeros(piece.num_rows), np.full(piece.num_rows, -1)
            if letters.any():
                chance = _softmax(total[letters] / size[letters, None])
                score[letters], best[letters] = chance.max(axis=1), chance.argmax(axis=1)
            names = pa.array([*model.languages, UNKNOWN], pa.string())
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), names.take(pa.array(best % len(names))), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
