"""Find benchmark items inside documents, however long the documents are.

An item's shingles are a tiny part of a long document's, so MinHash on whole
documents would miss them.  Items are partitioned by size instead, and for each
size class documents are seen through overlapping windows about as large as the
items: there an item that is contained also has a fair Jaccard similarity, and
shares one of 64 MinHash values all but surely.  Each hit is then verified by exact
containment of the item's shingles in the document.  Items of fewer than five words are
looked up among the documents' runs of as many words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import Words, pieces

WIDTH = 5
CONTAINED = 0.75
HASHES = 64
# Items sent to the executors at a time (a few kilobytes each); more items mean more passes over the documents.
ITEMS = 20_000

_FACTORS = np.random.default_rng(3).integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Items:
    """Search tables for a block of benchmark items."""

    def __init__(self, ids: list, texts: list[str | None]):
        words = Words(pa.array(texts, pa.string()))
        shingles, bounds = words.shingles(WIDTH, lower=True)
        sets = [(i, np.unique(shingles[a:b])) for i, a, b, n in zip(ids, bounds, bounds[1:], words.counts, strict=False) if n >= WIDTH]
        # By number of words, the short items of each run.
        self.short: dict[int, dict[int, list]] = {}
        for width in set(words.counts[(words.counts > 0) & (words.counts < WIDTH)].tolist()):
            runs, first = words.shingles(width, lower=True)
            for k in np.flatnonzero(words.counts == width):
                self.short.setdefault(width, {}).setdefault(int(runs[first[k]]), []).append(ids[k])
        self.ids, self.sets = [i for i, _ in sets], [s for _, s in sets]
        self.classes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        by_class: dict[int, list[int]] = {}
        for k, own in enumerate(self.sets):
            by_class.setdefault(1 << max(2, (len(own) - 1).bit_length()), []).append(k)
        for size, members in sorted(by_class.items()):
            least = np.array([[(self.sets[k] * f).min() for k in members] for f in _FACTORS])
            order = np.argsort(least, axis=1)
            self.classes[size] = np.take_along_axis(least, order, axis=1), np.array(members)[order]

    def short_in(self, words: Words) -> Iterator[tuple[int, int]]:
        """Number of the text and id of each short item in it."""
        for width, items in self.short.items():
            runs, bounds = words.shingles(width, lower=True)
            hits = np.flatnonzero(np.isin(runs, np.array(list(items), np.uint64)))
            owner = np.searchsorted(bounds, hits, side="right") - 1
            for doc, run in set(zip(owner.tolist(), runs[hits].tolist(), strict=True)):
                for item in items[run]:
                    yield doc, item

    def near(self, shingles: np.ndarray) -> set[int]:
        """Items that share a MinHash value with some window of the text."""
        found: set[int] = set()
        for row, factor in enumerate(_FACTORS):
            hashed = shingles * factor
            least, width = hashed, 1
            for size, (values, members) in self.classes.items():
                least = np.minimum.reduceat(least, np.arange(0, len(least), size // width))
                width = size
                windows = np.minimum(least[:-1], least[1:]) if len(least) > 1 else least
                first = np.searchsorted(values[row], windows, side="left")
                last = np.searchsorted(values[row], windows, side="right")
                for a, b in set(zip(first[last > first].tolist(), last[last > first].tolist(), strict=True)):
                    found.update(members[row, a:b].tolist())
        return found


def contained_items(docs: DataFrame, benchmark: DataFrame, share: float = CONTAINED) -> DataFrame:
    """Items of which a document contains at least ``share`` of the distinct five-word shingles.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.
    Returns ``doc_id``, ``item_id`` and ``containment``.  Items or documents whose text is null
    or has no words match nothing; repeated items match each on its own.  An item of fewer than
    five words is contained where all its words follow each other.
    """
    blocks = max(1, -(-benchmark.count() // ITEMS))
    out = None
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        items = docs.sparkSession.sparkContext.broadcast(Items([r["item_id"] for r in rows], [r["text"] for r in rows]))
        found = docs.select("doc_id", "text").mapInArrow(_search(items, share), "doc_id long, item_id long, containment double")
        out = found if out is None else out.unionByName(found)
    return out


def _search(items, share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = items.value
        for piece in pieces(batches):
            words = Words(piece.column("text"))
            shingles, bounds = words.shingles(WIDTH, lower=True)
            if not len(shingles):
                continue
            ids = piece.column("doc_id").to_pylist()
            rows = [(ids[doc], item, 1.0) for doc, item in own.short_in(words)]
            # All texts of a piece are searched as one; only where that finds items does each text count.
            near = sorted(own.near(shingles)) if own.sets else []
            wanted = np.unique(np.concatenate([own.sets[k] for k in near])) if near else shingles[:0]
            hits = np.flatnonzero(np.isin(shingles, wanted)) if near else wanted
            owner = np.searchsorted(bounds, hits, side="right") - 1
            for doc in np.unique(owner):
                present = np.unique(shingles[hits[owner == doc]])
                for k in near:
                    part = np.isin(own.sets[k], present, assume_unique=True).mean()
                    if part >= share:
                        rows.append((ids[doc], own.ids[k], float(part)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["doc_id", "item_id", "containment"])

    return run
