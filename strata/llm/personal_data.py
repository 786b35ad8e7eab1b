"""Personal data in texts: strict patterns, and a semi-Markov model for what they miss.

Strict patterns find well-formed e-mail addresses, IP addresses, card numbers
and phone numbers.  Around digits and at signs, a semi-Markov conditional random
field then scores whole candidate spans: how many digits they hold, in what
groups, with what separators.  Dynamic programming over spans of bounded length
chooses boundaries and kinds together.  So a card number with a typing error, or a
phone number without its plus sign, is found too.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import written
from strata.llm.words import pieces

KINDS = ("email", "ip", "card", "phone")
# A span has at most so many tokens: runs of letters and digits, or single other characters.
LONGEST = 12
LESSONS = 100  # text stretches the model learns from, for each kind and for none
LESSON = 200  # characters from which a stretch to learn from is cut
REACH = 48  # characters of context on either side of a digit or at sign
STEPS = 60

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"[^\W_]+|[^\w\s]|_")


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their at signs so that long runs of letters cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
            free = found.end()
        at = text.find("@", max(free, at + 1))


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all well-formed items, by kind and start."""
    out = [(0, a, b) for a, b in emails(text)]
    out += [(1, *m.span()) for m in _IP.finditer(text) if all(len(n := p.lstrip("0")) < 4 and int(n or 0) <= 255 for p in m[0].split("."))]
    out += [(2, *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    out += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return out


def zones(text: str) -> Iterator[tuple[int, int]]:
    """Stretches around digits and at signs, cut between words where possible."""
    start = end = -1
    for found in _TRIGGER.finditer(text):
        at = found.start()
        if at > end:
            if end >= 0:
                yield start, end
            start = max(end, at - REACH, 0)
            while start < at and start and not text[start - 1].isspace():
                start += 1
        end = min(len(text), at + REACH)
    if end >= 0:
        yield start, end


@lru_cache(maxsize=50_000)
def _features(span: str) -> tuple[str, ...]:
    """Features of a whole span."""
    digits = _digits(span)
    groups = re.findall(r"[0-9]+", span)
    letters = any(c.isalpha() for c in span)
    marks = "".join(sorted({c for c in span if not c.isalnum()}))[:6]
    out = [f"digits {len(digits) if len(digits) < 20 else 20}", f"groups {min(len(groups), 8)}", f"marks {marks}", f"ends {'d' if span[-1].isdigit() else 'a' if span[-1].isalpha() else 'm'}"]
    out.append(f"starts {'d' if span[0].isdigit() else 'a' if span[0].isalpha() else span[0]}")
    out.append(f"letters {letters} at {span.count('@')}" + (f" dots {min(span.partition('@')[2].count('.'), 3)}" if "@" in span else ""))
    if len(groups) == 4 and marks == ".":
        out.append(f"octets {all(len(g) < 4 and int(g) < 256 for g in groups)}")
    return tuple(out)


def candidates(text: str, start: int, end: int) -> tuple[list[tuple[int, int]], list[tuple[int, int, str]]]:
    """Tokens of a zone, and its spans (first token, token after, text) that may be an item: with a digit or at sign, in one line."""
    tokens = [m.span() for m in _TOKEN.finditer(text, start, end)]
    out = []
    for i, (a, _) in enumerate(tokens):
        if not (text[a].isalnum() or text[a] in "+("):
            continue
        if a and text[a - 1].isalnum():
            continue
        for j in range(i, min(i + LONGEST, len(tokens))):
            if j > i and tokens[j][0] - tokens[j - 1][1] > 1 or "\n" in text[tokens[j - 1][1] : tokens[j][0]] and j > i:
                break
            span = text[a : tokens[j][1]]
            if span[-1].isalnum() and _TRIGGER.search(span) and (" " not in span or not any(c.isalpha() for c in span)):
                out.append((i, j + 1, span))
    return tokens, out


class SpanModel:
    """Weights of span features per kind; a token outside all spans scores 0."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    def scores(self, span: str) -> np.ndarray:
        none = np.zeros(len(KINDS))
        return sum((self.weights.get(f, none) for f in _features(span)), self.weights["any"])

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """The best set of disjoint spans of every zone."""
        out = []
        for start, end in zones(text):
            tokens, found = candidates(text, start, end)
            into: dict[int, list[tuple[int, float, int]]] = {}
            for i, j, span in found:
                scores = self.scores(span)
                kind = int(scores.argmax())
                if scores[kind] > 0:
                    into.setdefault(j, []).append((i, float(scores[kind]), kind))
            if not into:
                continue
            best, back = [0.0] * (len(tokens) + 1), [None] * (len(tokens) + 1)
            for j in range(1, len(tokens) + 1):
                best[j] = best[j - 1]
                for i, score, kind in into.get(j, ()):
                    if best[i] + score > best[j]:
                        best[j], back[j] = best[i] + score, (i, kind)
            j = len(tokens)
            while j:
                if back[j] is None:
                    j -= 1
                else:
                    i, kind = back[j]
                    out.append((kind, tokens[i][0], tokens[j - 1][1]))
                    j = i
        return out


def taught(text: str) -> list[tuple[int, int, int]]:
    """Spans to learn from: the strict ones, and numbers as long as a card's whatever their check sum."""
    found = [s for s in strict_spans(text) if s[0] != 2]
    cards = [(2, *m.span()) for m in _CARD.finditer(text) if 13 <= len(_digits(m[0])) <= 19]
    return found + [c for c in cards if not any(a < c[2] and c[1] < b for _, a, b in found)]


def fit_spans(stretches: list[str], steps: int = STEPS) -> SpanModel:
    """Maximise the likelihood of the taught spans by gradient ascent; sums over all segmentations are exact."""
    names: dict[str, int] = {"any": 0}
    examples = []
    for text in stretches:
        gold = {(a, b): k for k, a, b in taught(text)}
        tokens, found = candidates(text, 0, len(text))
        if found:
            rows = [[0, *(names.setdefault(f, len(names)) for f in _features(span))] for _, _, span in found]
            truth = [gold.get((tokens[i][0], tokens[j - 1][1]), -1) for i, j, _ in found]
            examples.append((len(tokens), [(i, j) for i, j, _ in found], rows, truth))
    weights = np.zeros((len(names), len(KINDS)))
    weights[0] = -1.0
    velocity = np.zeros_like(weights)
    for _ in range(steps if examples else 0):
        gradient = -0.02 * weights * len(examples) / 10
        for size, spans, rows, truth in examples:
            scores = np.exp(np.clip([weights[r].sum(axis=0) for r in rows], -30, 30))
            total = scores.sum(axis=1)
            ahead, behind = np.ones(size + 1), np.ones(size + 1)
            ending: dict[int, list[int]] = {}
            starting: dict[int, list[int]] = {}
            for k, (i, j) in enumerate(spans):
                ending.setdefault(j, []).append(k)
                starting.setdefault(i, []).append(k)
            for j in range(1, size + 1):
                ahead[j] = ahead[j - 1] + sum(ahead[spans[k][0]] * total[k] for k in ending.get(j, ()))
            for i in range(size - 1, -1, -1):
                behind[i] = behind[i + 1] + sum(behind[spans[k][1]] * total[k] for k in starting.get(i, ()))
            for k, (i, j) in enumerate(spans):
                change = -ahead[i] * scores[k] * behind[j] / ahead[size]
                if truth[k] >= 0:
                    change[truth[k]] += 1
                gradient[rows[k]] += change
        velocity = 0.8 * velocity + gradient / len(examples)
        weights += 2.0 * velocity
    return SpanModel({name: weights[i] for name, i in names.items()})


def lessons(text: str) -> Iterator[tuple[str, set[int]]]:
    """All stretches of a text to learn from, each with the kinds taught in it; long ones are cut outside items."""
    for start, end in zones(text):
        stretch, first = text[start:end], 0
        items = taught(stretch)
        if len(stretch) > LESSON:
            inside = bytearray(len(stretch))
            for _, a, b in items:
                inside[a:b] = b"\1" * (b - a)
            for at, char in enumerate(stretch):
                if at - first >= LESSON and not inside[at] and not char.isalnum():
                    yield stretch[first:at], {k for k, a, _ in items if first <= a < at}
                    first = at
        yield stretch[first:], {k for k, a, _ in items if first <= a}


def fit_on(docs: DataFrame, limit: int = LESSONS) -> SpanModel:
    """Learn from ``limit`` stretches of each kind and ``limit`` without any, picked by a hash from all of the documents' text.

    Those of a kind with fewer count several times, so that rare kinds are learnt as well.
    """
    none = len(KINDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task hands on no more than could be picked of it.
        picked: list[list[tuple[int, str]]] = [[] for _ in range(none + 1)]
        for piece in pieces(batches):
            for doc, text in zip(piece.column("doc_id").to_pylist(), piece.column("text").to_pylist(), strict=True):
                for n, (stretch, kinds) in enumerate(lessons(text)):
                    place = zlib.crc32(f"{doc} {n}".encode())
                    for kind in kinds or {none}:
                        heap = picked[kind]
                        if len(heap) < limit:
                            heapq.heappush(heap, (-place, stretch))
                        elif -place > heap[0][0]:
                            heapq.heapreplace(heap, (-place, stretch))
        rows = [(kind, -place, stretch) for kind, heap in enumerate(picked) for place, stretch in heap]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.int64(), pa.string()), strict=True)], names=["kind", "place", "stretch"])

    found = written(docs.where("text rlike '[0-9@]'").select("doc_id", "text").mapInArrow(run, "kind int, place long, stretch string"), "lessons")
    stretches: list[str] = []
    for kind in range(none + 1):
        own = [r["stretch"] for r in found.where(F.col("kind") == kind).orderBy("place", "stretch").limit(limit).collect()]
        stretches += own if kind == none else (own * limit)[:limit]
    return fit_spans(stretches)


def personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Strict and added spans of every document.

    Returns ``doc_id``, ``base`` (strict) and ``added`` spans: kind, start and end in code
    points, end exclusive.  Added spans overlap no strict one.  A null or empty
    text has none.
    """
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            base, added = [], []
            for text in piece.column("text").to_pylist():
                found = strict_spans(text) if text and _TRIGGER.search(text) else []
                more = model.spans(text) if text and _TRIGGER.search(text) else []
                base.append(found)
                added.append(sorted(s for s in more if not any(a < s[2] and s[1] < b for _, a, b in found)))
            columns = [pa.array([[dict(zip(("kind", "start", "stop"), s, strict=True)) for s in row] for row in side], kind) for side in (base, added)]
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *columns], names=["doc_id", "base", "added"])

    spans = "array<struct<kind:int,start:int,stop:int>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, base {spans}, added {spans}")
