"""Token counts of a byte-level BPE vocabulary by a finite-state transducer.

Merging never looks further than the tokens around a place, so reading a word
byte by byte needs a bounded state: the token starts that are still open, each
with the token before it.  Every transition carries the change of the token
count.  States and transitions are compiled when a text first needs them.

A text is cut into chunks.  A chunk maps the state before it to the state after
it and a count; since a white-space run always starts a new word, the map is the
unfinished piece at either end and the count between.  Maps compose
associatively, pair by pair.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from strata.llm.words import pieces

# How byte-level BPE splits text into words before merging.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
RUN_START = regex.compile(r"(?<=\P{White_Space})\p{White_Space}")
CHUNK = 1 << 16
# End of a chunk that is searched for its last word boundary; an earlier one is as right.
TAIL = 1024
# Words, and states, remembered by a Python worker; beyond it a table starts anew.
REMEMBERED = 500_000


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class CountingTransducer:
    """Counts the tokens of texts; ``vocabulary`` is the JSON text of a byte-level BPE tokenizer file."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        letters = _byte_letters()

        def as_bytes(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.rank = {(as_bytes(a), as_bytes(b)): i for i, (a, b) in enumerate(merges)}
        self.tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in self.rank}
        self.prefixes = {t[:i] for t in self.tokens for i in range(1, len(t))}  # of longer tokens
        special = [t["content"] for t in spec.get("added_tokens", []) if t["special"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.words: dict[str, int] = {}
        self._forget_states()

    def _forget_states(self) -> None:
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.moves: dict[int, tuple[int, int]] = {}
        self._number((None, ()))

    def _number(self, state: tuple) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        return self.numbers[state]

    def _stays(self, left: bytes | None, right: bytes) -> bool:
        """Whether merging leaves two neighbouring tokens as they are."""
        if left is None:
            return True
        known = self.pairs.get((left, right))
        if known is None:
            parts = [bytes([b]) for b in left + right]
            while len(parts) > 1:
                best = min(zip(parts, parts[1:], strict=False), key=lambda p: self.rank.get(p, 1 << 60))
                if best not in self.rank:
                    break
                merged, i = [], 0
                while i < len(parts):
                    two = i + 1 < len(parts) and (parts[i], parts[i + 1]) == best
                    merged.append(parts[i] + parts[i + 1] if two else parts[i])
                    i += 1 + two
                parts = merged
            known = self.pairs[left, right] = parts == [left, right]
        return known

    def _compile(self, number: int, byte: int) -> tuple[int, int]:
        """The next state and the change of the count.  Open starts: (bytes since, token before, count there less the count here)."""
        last, starts = self.states[number]
        grown = [(since + bytes([byte]), before, count) for since, before, count in (*starts, (b"", last, 0))]
        token, change = next((since, count + 1) for since, before, count in grown if since in self.tokens and self._stays(before, since))
        return self._number((token, tuple((since, before, count - change) for since, before, count in grown if since in self.prefixes))), change

    def word(self, word: str) -> int:
        state = total = 0
        for byte in word.encode():
            move = self.moves.get(state << 8 | byte)
            if move is None:
                move = self.moves[state << 8 | byte] = self._compile(state, byte)
            state, change = move
            total += change
        return total

    def between(self, text: str) -> int:
        """Tokens of a text that starts and ends between words."""
        total, at = 0, 0
        for found in self.special.finditer(text) if self.special is not None else ():
            total, at = total + self._plain(text[at : found.start()]) + 1, found.end()
        return total + self._plain(text[at:])

    def _plain(self, text: str) -> int:
        total, known = 0, self.words
        for word in WORD.findall(text):
            count = known.get(word)
            if count is None:
                count = known[word] = self.word(word)
            total += count
        return total

    def chunk_map(self, chunk: str) -> tuple[str, int | None, str]:
        """Unfinished start, tokens between, unfinished end; without a word boundary all is unfinished."""
        first = RUN_START.search(chunk)
        if first is None:
            return chunk, None, ""
        last = first.start()
        for found in RUN_START.finditer(chunk, max(last, len(chunk) - TAIL)):
            last = found.start()
        return chunk[: first.start()], self.between(chunk[first.start() : last]), chunk[last:]

    def composed(self, left: tuple, right: tuple) -> tuple:
        if left[1] is None and right[1] is None:
            return left[0] + right[0], None, ""
        if left[1] is None:
            return left[0] + right[0], right[1], right[2]
        if right[1] is None:
            return left[0], left[1], left[2] + right[0]
        return left[0], left[1] + self.between(left[2] + right[0]) + right[1], right[2]

    def count(self, text: str) -> int:
        if len(self.words) > REMEMBERED:
            self.words.clear()
        if len(self.states) > REMEMBERED:
            self._forget_states()
        if len(text) <= CHUNK:
            return self.between(text)
        maps = [self.chunk_map(text[i : i + CHUNK]) for i in range(0, len(text), CHUNK)]
        while len(maps) > 1:
            maps = [self.composed(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        head, middle, tail = maps[0]
        return self.between(head) + (middle or 0) + self.between(tail)


@lru_cache(maxsize=1)
def _compiled(vocabulary: str) -> CountingTransducer:
    """One transducer per Python worker: what it has compiled serves its later tasks."""
    return CountingTransducer(vocabulary)


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every document, without a shuffle.

    The vocabulary file is read once and sent to the executors; its size
    doesn't depend on the documents.  A null text counts as empty and has no tokens.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _compiled(vocabulary.value)
        for piece in pieces(batches):
            texts = [t or "" for t in piece.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array([transducer.count(t) for t in texts], pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
