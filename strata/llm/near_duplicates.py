"""Near-duplicate documents: an exact Jaccard join over word shingles.

The set of a document is its distinct five-word shingles.  Two documents link
when their sets' Jaccard similarity reaches the threshold.  The join never
compares all documents with each other:

1. Each set is XOR-hashed into parity sketches.  In one, every shingle flips one
   bit, so two sketches' Hamming distance is at most the number of shingles in
   which the sets differ.  In the other, every shingle flips bits of one 64-bit
   cell, so the same holds for the number of unequal cells.
2. Similar sets differ in at most ``d``, a third of a set's size.  By the
   pigeonhole principle, of the first ``d + k`` filled cells in an order common
   to all documents they agree on ``k``.  Documents of a size band meet on equal
   cells.  Each leaves out its ``k - 1`` commonest ones, which rules out most
   documents that merely share a passage.
3. A group of documents that meet is first linked to one member only: sketches rule
   out most pairs, and the sets themselves decide the rest.
4. Groups that this leaves apart are gathered with those they overlap, so that no pair
   is looked at twice, and cut into blocks.  Each pair of blocks is one piece of work: it
   compares only documents that no link joins yet, the closest sketches first, and
   returns no more links than it has documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.storage import written
from strata.llm.words import Words, mix, pieces

WIDTH = 5
THRESHOLD = Fraction(3, 4)
# Document ids are broadcast up to this many (16 bytes each); beyond it the join shuffles.
BROADCAST_IDS = 1_000_000
# Shingles in one block of a gathered group, where every document counts for ``DOCUMENT`` more: 32 MB, or 8,192 documents.
BLOCK = 1 << 22
DOCUMENT = 512
# Documents of a block compared with all others at a time.
ROWS = 256


def _band(size: int) -> int:
    """Cells of the sketches in the size band [16^k, 16^(k+1)) of ``size``.

    As many as a band's largest set has shingles: then well over ``d + k`` are
    filled.  Small sets get more, so that their shingles don't share cells.
    """
    return max(4096, 16 << ((size.bit_length() - 1) // 4 * 4))


def _spare(size: int) -> int:
    """Cells, besides those that may differ, on which similar sets agree (``k`` above)."""
    return size // 8 + 1


def _signatures(shingles: np.ndarray, threshold: Fraction) -> np.ndarray:
    """The cells of a sorted shingle set on which it meets similar sets."""
    size = len(shingles)
    larger = int(size / threshold)
    if larger == size:
        return np.zeros(0, np.int64)  # only an equal set is similar
    out = []
    for cells in {_band(size), _band(larger)}:  # a pair meets in the band of its larger set
        cell = ((shingles >> np.uint64(32)) * np.uint64(cells)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
        bits = np.bitwise_xor.reduceat(shingles, starts)
        filled = bits != 0
        values = np.sort(mix(bits[filled] ^ mix(cell[starts][filled] + np.uint64(cells << 32))))
        out.append(values[: larger - size + _spare(size)])
    return np.concatenate(out).view(np.int64)


def _sketch(shingles: np.ndarray) -> bytes:
    """The whole set's parity sketch of two to four bits a shingle, a power of two in all."""
    size = 1 << max(6, (2 * len(shingles) - 1).bit_length())
    at = ((shingles >> np.uint64(6)) & np.uint64(size - 1)).astype(np.int64)
    return np.packbits(np.bincount(at, minlength=size).astype(np.uint8) & 1).tobytes()


def _folded(sketches: np.ndarray, width: int) -> np.ndarray:
    """Shorten sketches (rows of 64-bit words) to ``width`` words by XOR of their halves."""
    while sketches.shape[1] > width:
        half = sketches.shape[1] // 2
        sketches = sketches[:, :half] ^ sketches[:, half:]
    return sketches


def _sets(text: pa.Array) -> Iterator[np.ndarray]:
    shingles, bounds = Words(text).shingles(WIDTH, lower=True)
    for a, b in zip(bounds, bounds[1:], strict=False):
        yield np.unique(shingles[a:b])


def _key(shingles: np.ndarray) -> int:
    """One value for equal sets."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        sets = list(_sets(piece.column("text")))
        key = pa.array([_key(x) if len(x) else None for x in sets], pa.int64())
        sketch = pa.array([_sketch(x) if len(x) else None for x in sets], pa.binary())
        yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()), key, sketch], names=["doc_id", "n_shingles", "key", "sketch"])


def _cell_rows(threshold: Fraction):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # of equal sets in a task, one is enough
        for piece in pieces(batches):
            cells, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for shingles in _sets(piece.column("text")):
                if len(shingles) and (key := _key(shingles)) not in seen:
                    seen.add(key)
                    cells.append(_signatures(shingles, threshold))
                    keys.append(np.full(len(cells[-1]), key))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(cells)), pa.array(np.concatenate(keys))], names=["cell", "key"])

    return run


def _groups(batches: Iterator[pa.RecordBatch], by: str, least: int = 200_000) -> Iterator[pa.Table]:
    """Gather batches that are sorted by ``by`` into tables that cut no group."""
    parts: list[pa.RecordBatch] = []
    for batch in batches:
        parts.append(batch)
        if sum(p.num_rows for p in parts) >= least:
            table = pa.Table.from_batches(parts).combine_chunks()
            values = table.column(by).to_numpy()
            whole = int(np.searchsorted(values, values[-1]))  # the last group may go on
            if whole:
                yield table.slice(0, whole)
            parts = table.slice(whole).to_batches()
    if parts:
        yield pa.Table.from_batches(parts).combine_chunks()


def _shared_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by cell and key, those whose cell has several keys, once each, with their number."""
    for table in _groups(batches, "cell"):
        cell, key = table.column("cell").to_numpy(), table.column("key").to_numpy()
        new = np.concatenate([[True], (cell[1:] != cell[:-1]) | (key[1:] != key[:-1])])
        cell, key = cell[new], key[new]
        same = cell[1:] == cell[:-1]
        shared = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        cell, key = cell[shared], key[shared]
        keys = np.unique(cell, return_inverse=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(key), pa.array(keys[2][keys[1]])], names=["cell", "key", "keys"])


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by cell and key: each group's first key with each of its others.

    ``members`` names a group of three or more by a hash of its keys, so that equal groups merge.
    """
    for table in _groups(batches, "cell"):
        cell, key = table.column("cell").to_numpy(), table.column("key").to_numpy()
        start = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
        size = np.diff(np.concatenate([start, [len(key)]]))
        name = np.add.reduceat(mix(key.view(np.uint64)), start).view(np.int64)
        leader, rest = np.repeat(key[start], size), np.ones(len(key), bool)
        rest[start] = False
        name = np.where(size > 2, name, 0)
        rows = np.unique(np.stack([np.repeat(name, size)[rest], leader[rest], key[rest]], axis=1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(rows[:, 0], mask=rows[:, 0] == 0), pa.array(rows[:, 1]), pa.array(rows[:, 2])], names=["members", "a", "b"])


def _close(size_a: np.ndarray, size_b: np.ndarray, differ: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Whether sets that differ in at least ``differ`` shingles may reach the threshold."""
    t, u = threshold.numerator, threshold.denominator
    return (u + t) * differ <= (u - t) * (size_a + size_b)


def _close_pairs(threshold: Fraction):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n, m, x, y in zip(*(batch.column(c).to_pylist() for c in ("size_a", "size_b", "sketch_a", "sketch_b")), strict=True):
                x, y = (np.frombuffer(s, np.uint64)[None, :] for s in (x, y))
                width = min(x.shape[1], y.shape[1])
                keep.append(bool(_close(n, m, int(np.bitwise_count(_folded(x, width) ^ _folded(y, width)).sum()), threshold)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _similar(x: np.ndarray, y: np.ndarray, threshold: Fraction) -> bool:
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both * threshold.denominator >= threshold.numerator * (len(x) + len(y) - both)


def _joining(sets: list[np.ndarray], component: np.ndarray, block: np.ndarray, threshold: Fraction) -> Iterator[tuple[int, int]]:
    """Links that join all components which similar sets connect, as positions in ``sets``.

    The sets are sorted by size and lie in one block, or in two of which only pairs across count.
    """
    component, across = component.copy(), block.min() != block.max()
    size = np.array([len(s) for s in sets])
    limit = np.searchsorted(size, size * threshold.denominator // threshold.numerator, side="right")
    raw = [np.frombuffer(_sketch(s), np.uint64)[None, :] for s in sets]
    hi = 0
    while (lo := hi) < len(sets):
        width = raw[lo].shape[1]
        while hi < min(lo + ROWS, len(sets)) and raw[hi].shape[1] == width:
            hi += 1
        sketches = np.concatenate([_folded(s, width) for s in raw[lo : limit[hi - 1]]])
        for i in range(lo, hi):
            other = np.arange(i + 1, limit[i])
            other = other[(component[other] != component[i]) & ((block[other] != block[i]) | (not across))]
            differ = np.bitwise_count(sketches[other - lo] ^ sketches[i - lo]).sum(axis=1, dtype=np.int64)
            close = _close(size[i], size[other], differ, threshold)
            other = other[close][np.argsort(differ[close], kind="stable")]
            while len(other):
                j, other = other[0], other[1:]
                if _similar(sets[i], sets[j], threshold):
                    yield i, j
                    component[component == component[j]] = component[i]
                    other = other[component[other] != component[i]]


def _joining_links(threshold: Fraction):
    """From rows sorted by task and size, the links that join each task's components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, "task", 1):
            task, key, component, block = (table.column(c).to_numpy() for c in ("task", "key", "component", "block"))
            starts = [*np.flatnonzero(np.concatenate([[True], task[1:] != task[:-1]])), len(task)]
            links = []
            for a, b in zip(starts, starts[1:], strict=False):
                sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles").slice(a, b - a)]
                links += [(key[a + i], key[a + j]) for i, j in _joining(sets, component[a:b], block[a:b], threshold)]
            pairs = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return run


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        yield pa.RecordBatch.from_arrays([piece.column("key"), pa.array([s.tobytes() for s in _sets(piece.column("text"))], pa.binary())], names=["key", "shingles"])


def _linked(threshold: Fraction):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = ([np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(c)] for c in ("set_a", "set_b"))
            keep = [_similar(x, y, threshold) for x, y in zip(*sets, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _with_both(pairs: DataFrame, table: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Give each pair the ``columns`` (old name: new prefix) of both its keys."""
    for side in ("a", "b"):
        pairs = pairs.join(table.select(F.col("key").alias(side), *[F.col(c).alias(f"{new}_{side}") for c, new in columns.items()]), side)
    return pairs


def near_duplicates(docs: DataFrame, threshold: Fraction = THRESHOLD) -> DataFrame:
    """Group documents by similarity links.

    ``docs`` has ``doc_id`` (unique, never null) and ``text``; other columns are
    ignored.  Returns ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` that links lead to.  A text that is null, empty or without
    words has no shingles and forms its own group; one with fewer than five
    words has one shingle.  An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    profiles = written(docs.mapInArrow(_profiles, "doc_id long, n_shingles long, key long, sketch binary"), "profiles")
    classes = written(
        profiles.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch")),
        "classes",
    )
    cells = docs.mapInArrow(_cell_rows(threshold), "cell long, key long").repartition("cell").sortWithinPartitions("cell", "key")
    shared = written(cells.mapInArrow(_shared_cells, "cell long, key long, keys long"), "shared_cells")
    # A partner is at least three quarters as large, and so is its share of spare cells.  As similar sets agree on that many
    # cells, they still meet on the rarest of these when each leaves out one fewer of its commonest.
    least = F.floor(F.floor(F.col("size") * float(threshold)) / 8) + 1
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("keys"), "cell"))
    telling = shared.join(classes.select("key", "size"), "key").withColumn("rank", rank).where(F.col("rank") >= least).select("cell", "key")
    met = written(telling.repartition("cell").sortWithinPartitions("cell", "key").mapInArrow(_meetings, "members long, a long, b long").distinct(), "meetings")

    def sets_of(keys: DataFrame) -> DataFrame:
        ids = written(classes.join(keys, "key", "left_semi").select("key", F.col("first_id").alias("doc_id")), "compared")
        ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
        return docs.join(ids, "doc_id").select("key", "text").mapInArrow(_shingle_sets, "key long, shingles binary")

    sketched = _with_both(met.select("a", "b").distinct(), classes, {"size": "size", "sketch": "sketch"})
    pairs = written(sketched.mapInArrow(_close_pairs(threshold), "a long, b long"), "pairs")
    sets = written(sets_of(pairs.select(F.col("a").alias("key")).union(pairs.select("b"))), "sets")
    links = written(_with_both(pairs, sets, {"shingles": "set"}).mapInArrow(_linked(threshold), "a long, b long"), "links")
    found = written(components(links), "components")

    # Groups with members in several components, gathered with all groups that share one of these.
    groups = met.where("members is not null")
    for side in ("a", "b"):
        groups = groups.join(found.select(F.col("node").alias(side), F.col("component").alias(f"in_{side}")), side, "left")
    groups = written(groups.select("members", "a", "b", F.coalesce("in_a", "a").alias("in_a"), F.coalesce("in_b", "b").alias("in_b")), "groups")
    apart = groups.join(groups.where("in_a != in_b").select("members").distinct(), "members", "left_semi")
    gathered = components(apart.select(F.col("in_a").alias("a"), F.col("in_b").alias("b"))).select(F.col("node").alias("component"), F.col("component").alias("gathered"))
    members = apart.select(F.col("a").alias("key"), F.col("in_a").alias("component")).union(apart.select("b", "in_b")).distinct()
    members = written(members.join(gathered, "component").join(classes.select("key", "size"), "key"), "members")
    blocks = members.groupBy("gathered").agg(F.ceil(F.sum(F.col("size") + DOCUMENT) / BLOCK).alias("blocks"))
    placed = members.join(blocks, "gathered").withColumn("block", F.pmod(F.xxhash64("key"), "blocks"))
    placed = placed.join(sets_of(members.select("key")), "key").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    placed = placed.select(F.xxhash64("gathered", F.least("block", "other"), F.greatest("block", "other")).alias("task"), "size", "key", "component", "block", "shingles")
    joining = placed.repartition("task").sortWithinPartitions("task", "size").mapInArrow(_joining_links(threshold), "a long, b long")
    # Each component stays joined through its smallest node.
    found = components(written(joining, "joining_links").union(found.select("node", "component")))

    named = classes.join(found.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.select("key", "component").join(lowest, "component").select("key", "component_id")
    return profiles.join(named, "key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
