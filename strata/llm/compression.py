"""Quality rules: text that compresses too well repeats itself, text that hardly compresses is noise.

zstandard ratios (compressed over plain bytes) of a whole document and of its
fixed chunks must lie inside a band.  Where chunks don't come out even, the last one
is the text's final bytes and overlaps the one before, so that all of a text is judged.
The ratio falls with length, so bands depend on it.  Simple counts come along, for rules of one's own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from strata.llm.words import Words, pieces

LEVEL = 3
CHUNK = 4096
# From so many bytes on: lowest and highest ratio of a whole document.
BANDS = ((0, 0.0, 9.0), (256, 0.30, 0.95), (1024, 0.28, 0.80), (4096, 0.25, 0.72), (16384, 0.22, 0.70))
CHUNK_BAND = (0.20, 0.75)
# How much of a document may lie in chunks outside their band; what two chunks share counts with the first.
BAD_CHUNKS = 1 / 3
WINDOW = 8
BLANK = " \t\n\v\f\r"
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
SCHEMA = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double, bad_chunks double, in_band boolean"


def repeated_words(words: Words, width: int = WINDOW) -> np.ndarray:
    """Per text, the words inside runs of ``width`` words that occur twice or more in it."""
    runs, bounds = words.shingles(width)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((runs, text))
    same = (runs[order][1:] == runs[order][:-1]) & (text[order][1:] == text[order][:-1])
    again = np.zeros(len(runs), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    at = np.flatnonzero(again) - bounds[text[again]] + words.first[text[again]]
    cover = np.bincount(at, minlength=len(words.start) + 1) - np.bincount(at + width, minlength=len(words.start) + 1)[: len(words.start) + 1]
    inside = np.concatenate([[0], np.cumsum(np.cumsum(cover)[:-1] > 0)])
    return np.diff(inside[words.first])


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(BLANK)]
    return len(lines) - len(set(lines))


def ratios(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """Ratio of the whole text, share of it in chunks out of band, and the verdict; an empty text has ratio 1.

    A text shorter than a chunk is judged as a whole only.
    """
    if not text:
        return 1.0, 0.0, True
    ratio = len(compressor.compress(text)) / len(text)
    low, high = next((low, high) for size, low, high in reversed(BANDS) if len(text) >= size)
    ends = [min(i + CHUNK, len(text)) for i in range(0, len(text), CHUNK)] if len(text) >= CHUNK else []
    chunks = [len(compressor.compress(text[end - CHUNK : end])) / CHUNK for end in ends]
    bad = sum(end - start for start, end, r in zip([0, *ends], ends, chunks, strict=False) if not CHUNK_BAND[0] <= r <= CHUNK_BAND[1]) / len(text)
    return ratio, bad, low <= ratio <= high and bad <= BAD_CHUNKS


def compression_rules(docs: DataFrame) -> DataFrame:
    """Counts, ratios and ``in_band`` for every document (``doc_id``, ``text``), in one pass without a shuffle.

    A null text counts as empty: no words, ratio 1, in band.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        for piece in pieces(batches):
            words = Words(piece.column("text"))
            points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
            in_words = np.concatenate([[0], np.cumsum(points[words.end] - points[words.start])])
            symbols = np.searchsorted(np.flatnonzero(_SYMBOL[words.data]), words.text_start)
            found = [ratios(words.data[a:b].tobytes(), compressor) for a, b in zip(words.text_start, words.text_start[1:], strict=False)]
            ratio, bad, in_band = zip(*found, strict=True)
            columns = [
                piece.column("doc_id"), words.counts, np.diff(in_words[words.first]), np.diff(symbols),
                [repeated_lines(x or "") for x in piece.column("text").to_pylist()], repeated_words(words), ratio, bad, in_band,
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[c.split()[0] for c in SCHEMA.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
