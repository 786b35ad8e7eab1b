"""Words, shingles and their hashes for whole Arrow batches of texts.

A word is a run of bytes other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return).  Those bytes
never occur inside a longer UTF-8 character, so the scan works on raw bytes.
Everything here is vectorised over many texts at once; nulls count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at a time; a longer text is handled alone, as a whole.
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
# For words without punctuation: all ASCII characters but letters and digits part them.
_IS_MARK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return table(_BASE), table(pow(_BASE, -1, 1 << 64))


class Words:
    """The words of several texts: byte spans, and which words belong to which text.

    With ``bare``, ASCII punctuation parts words as white space does.
    """

    def __init__(self, texts: pa.Array, bare: bool = False):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        body = texts.buffers()[2]
        data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
        self.data = data[offsets[0] : offsets[-1]]
        self.text_start = offsets - offsets[0]
        word = ~(_IS_MARK if bare else _IS_SPACE)[self.data]
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        ends = word.copy()
        ends[:-1] &= ~word[1:]
        inner = self.text_start[1:-1]
        inner = inner[(inner > 0) & (inner < len(self.data))]
        begins[inner] = word[inner]
        ends[inner - 1] = word[inner - 1]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        # words first[i] to first[i + 1] are those of text i
        self.first = np.searchsorted(self.start, self.text_start)
        self.counts = np.diff(self.first)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; with ``lower``, A-Z count as a-z."""
        data = _LOWER[self.data] if lower else self.data
        size = 1 << max(20, int(len(data) + 1).bit_length())
        power, inverse = _powers(size)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=total[1:])
        return mix((total[self.end] - total[self.start]) * inverse[self.start])

    def shingles(self, width: int, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``width`` words, and the bounds of each text's runs.

        A text with fewer words has its whole sequence as its only run; a text
        without words has none.
        """
        words = np.concatenate([self.hashes(lower), np.zeros(width, np.uint64)])
        runs = np.where(self.counts >= width, self.counts - width + 1, np.minimum(self.counts, 1))
        bounds = np.concatenate([[0], np.cumsum(runs)])
        at = np.arange(bounds[-1]) + np.repeat(self.first[:-1] - bounds[:-1], runs)
        stop = np.repeat(self.first[1:], runs)
        out = np.zeros(bounds[-1], np.uint64)
        for k in range(width):
            out = out * np.uint64(0xD6E8FEB86659FD93) + np.where(at + k < stop, words[at + k], np.uint64(0))
        return mix(out), bounds


def tally(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per group of ``values`` (cut at ``bounds``): how many are distinct, and how often the commonest occurs."""
    groups = len(bounds) - 1
    group = np.repeat(np.arange(groups, dtype=np.uint64), np.diff(bounds))
    low = max(groups - 1, 1).bit_length()
    ordered = np.sort((values >> np.uint64(low)) | (group << np.uint64(64 - low)))
    start = np.flatnonzero(np.concatenate([np.ones(min(len(ordered), 1), bool), ordered[1:] != ordered[:-1]]))
    owner = (ordered[start] >> np.uint64(64 - low)).astype(np.int64)
    most = np.zeros(groups, np.int64)
    np.maximum.at(most, owner, np.diff(np.concatenate([start, [len(ordered)]])))
    return np.bincount(owner, minlength=groups), most


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text, or a single row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)
