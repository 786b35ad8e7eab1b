"""Mix sources to target weights: draw blocks of text into shuffled output shards.

Each source is a stream of documents cut into blocks of equally many words.  A
source's target fixes exactly how many blocks the mix takes: whole passes over
the source, then a part of one more.  A splitting tree deals these quotas out:
at every node a multivariate hypergeometric draw says how many blocks of each
source go to the left half of the shards.  Which blocks those are follows from a
pseudo-random permutation of block numbers, so every document finds out by
itself which of its words go where, and draws never overlap.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import written
from strata.llm.words import Words, mix, pieces

BLOCK_WORDS = 64
SHARD_WORDS = 10_000_000
REPEATS = 3
WEIGHTS = (1, 2, 3)
BUCKETS = 1024
SEED = 11
PIECE = (("shard", pa.int32()), ("place", pa.int64()), ("copy", pa.int32()), ("first", pa.int64()), ("words", pa.int64()))
PIECES = "array<struct<shard:int,place:long,copy:int,first:long,words:long>>"


def word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` in words of every document; a null text has size 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("source"), pa.array(Words(piece.column("text")).counts, pa.int64())], names=["doc_id", "source", "size"])

    return docs.select("doc_id", "source", "text").mapInArrow(run, "doc_id long, source string, size long")


def targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, repeats: int = REPEATS) -> dict[str | None, float]:
    """Share all words by weight; no source gets over ``repeats`` times its size, and the others share the excess.

    Sources take the weights in turn, by code point, null last.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, out = float(sum(sizes.values())), list(order), {}
    while open_:
        total = sum(weight[s] for s in open_)
        full = [s for s in open_ if left * weight[s] / total > repeats * sizes[s]]
        if not full:
            return out | {s: left * weight[s] / total for s in open_}
        out |= {s: float(repeats * sizes[s]) for s in full}
        left -= sum(repeats * sizes[s] for s in full)
        open_ = [s for s in open_ if s not in out]
    return out


def split_quotas(quotas: np.ndarray, shards: int, seed: int = SEED) -> np.ndarray:
    """Blocks of each source per shard: rows are shards of nearly equal size, columns sum to ``quotas``."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    part = drawn(np.random.default_rng([seed, shards]), quotas, int(quotas.sum()) * left // shards)
    return np.concatenate([split_quotas(part, left, seed * 2 % (1 << 31)), split_quotas(quotas - part, shards - left, (seed * 2 + 1) % (1 << 31))])


def drawn(rng: np.random.Generator, quotas: np.ndarray, take: int) -> np.ndarray:
    """A multivariate hypergeometric draw: how many of ``take`` blocks, drawn without repetition, are of each source.

    Every block is first drawn or not on its own, which takes one binomial number per source.  The few too many
    or too few in all are then put back or drawn one by one.  This holds for any number of blocks.
    """
    part = rng.binomial(quotas, take / max(int(quotas.sum()), 1))
    over = int(part.sum()) - take
    pool = part if over > 0 else quotas - part
    picks = np.zeros(0, np.int64)
    while len(picks) < abs(over):
        picks = np.unique(np.concatenate([picks, rng.integers(pool.sum(), size=abs(over) - len(picks))]))
    return part - np.sign(over) * np.bincount(np.searchsorted(np.cumsum(pool), picks, side="right"), minlength=len(quotas))


def permuted(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A pseudo-random permutation of 0 .. size - 1, applied to ``numbers``.

    A number is a row and a column of a nearly square table just large enough.  In turns, rows are shifted by a hash of the
    column and columns by a hash of the row.  The few that end beyond ``size`` go on until they are in range.
    """
    across = math.isqrt(max(size - 1, 0)) + 1
    sides = np.uint64(-(-size // across)), np.uint64(across)
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        place = list(np.divmod(out[todo], sides[1]))
        for turn in range(4):
            salt = np.uint64((key * 4 + turn) * 0x9E3779B97F4A7C15 & ((1 << 64) - 1))
            moved = turn % 2
            place[moved] = (place[moved] + (mix(place[1 - moved] + salt) >> np.uint64(1))) % sides[moved]
        out[todo] = place[0] * sides[1] + place[1]
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


class Plan:
    """Per source: size, target and where its blocks go.  Grows with sources and shards, not with documents."""

    def __init__(self, sizes: dict[str | None, int], block: int, shard_words: int, repeats: int):
        self.block, self.sizes, self.targets = block, sizes, targets(sizes, repeats=repeats)
        self.number = {s: i for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
        words = np.array([round(self.targets[s]) for s in self.number], np.int64)
        size = np.array([sizes[s] for s in self.number], np.int64)
        self.blocks = -(-size // block)
        passes = words // np.maximum(size, 1)
        rest = words - passes * size
        self.quotas = passes * self.blocks + -(-rest // block)
        self.last_words = np.where(rest % block > 0, rest % block, block)  # of the last block drawn
        shards = max(1, -(-int(words.sum()) // shard_words))
        dealt = split_quotas(self.quotas, shards)
        self.bounds = np.cumsum(dealt, axis=0)  # a source's draws below bounds[k] go to shards up to k

    def pieces(self, source: list[str | None], start: np.ndarray, size: np.ndarray) -> pa.Array:
        """What the mix takes of documents: each has ``size`` words from ``start`` on in its source's stream."""
        own = np.array([self.number[s] for s in source], np.int64)
        first = start // self.block
        count = np.where(size > 0, (start + size - 1) // self.block + 1 - first, 0)
        doc = np.repeat(np.arange(len(own)), count)
        blocks = first[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
        parts = [np.zeros((0, 6), np.int64)]
        for s in np.unique(own[doc]):
            mine = np.flatnonzero(own[doc] == s)
            total = int(self.blocks[s])
            for copy in range(-(-int(self.quotas[s]) // total)):
                draw = copy * total + permuted(blocks[mine], total, int(s) * 1000 + copy)
                taken = draw < self.quotas[s]
                draw, block, at = draw[taken], blocks[mine[taken]], doc[mine[taken]]
                width = np.where(draw == self.quotas[s] - 1, self.last_words[s], self.block)
                begin = np.maximum(start[at], block * self.block)
                words = np.minimum(start[at] + size[at], block * self.block + width) - begin
                place = (mix((draw + (int(s) << 40)).astype(np.uint64)) >> np.uint64(1)).astype(np.int64)
                shard = np.searchsorted(self.bounds[:, s], draw, side="right")
                parts.append(np.stack([at, shard, place, np.full(len(at), copy), begin - start[at], words], axis=1)[words > 0])
        rows = np.concatenate(parts)
        rows = rows[np.lexsort((rows[:, 4], rows[:, 3], rows[:, 0]))]
        fields = [pa.array(rows[:, k + 1]).cast(kind) for k, (_, kind) in enumerate(PIECE)]
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows[:, 0], np.arange(len(own) + 1)), pa.int32()), pa.StructArray.from_arrays(fields, names=[n for n, _ in PIECE]))


def mix_plan(docs: DataFrame, block: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, repeats: int = REPEATS) -> DataFrame:
    """What a mix takes of each document, as word ranges in shuffled output shards.

    ``docs`` has ``doc_id`` (unique), ``source`` and ``text``.  Returns ``doc_id``,
    ``size`` in words, ``source_size``, ``target`` and ``pieces``: shard, place
    in the shard's order, copy, first word and number of words.  A null source is
    a source of its own; a text without words gives no pieces; an empty table gives an
    empty result.  Equal inputs give equal mixes, in whatever partitions they come.
    """
    counted = written(word_counts(docs).withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS))), "sizes")
    # One number per source and bucket: where the bucket begins in the source's stream.
    sums = counted.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    begins = sums.withColumn("begin", F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words"))
    sizes = {r["source"]: r["words"] for r in sums.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    plan = docs.sparkSession.sparkContext.broadcast(Plan(sizes, block, shard_words, repeats))
    inside = Window.partitionBy("source", "bucket").orderBy(F.xxhash64("doc_id", F.lit(SEED)), "doc_id")
    placed = counted.withColumn("before", F.sum("size").over(inside) - F.col("size")).alias("d").join(
        begins.alias("b"), F.expr("d.source <=> b.source and d.bucket = b.bucket")
    ).select("d.doc_id", "d.source", "d.size", (F.col("begin") + F.col("before")).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = plan.value
        for batch in batches:
            source = batch.column("source").to_pylist()
            taken = own.pieces(source, *(batch.column(c).to_numpy() for c in ("start", "size")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("size"), pa.array([own.sizes[s] for s in source], pa.int64()), pa.array([own.targets[s] for s in source], pa.float64()), taken],
                names=["doc_id", "size", "source_size", "target", "pieces"],
            )

    # The rows are short but the work on them isn't: keep it from being merged into few tasks.
    placed = placed.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "doc_id")
    return placed.mapInArrow(run, f"doc_id long, size long, source_size long, target double, pieces {PIECES}")


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the taken texts, shuffled within their shards.

    Returns ``doc_id``, ``text``, ``source``, ``shard`` and ``place``; options are those of ``mix_plan``.
    Adjoining blocks of a document are separate rows, as they land in different places.
    """
    taken = mix_plan(docs, **options).where("size(pieces) > 0").select("doc_id", "pieces")
    kinds = pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int64()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = Words(piece.column("text"))
            rows = []
            for i, (doc_id, source, own) in enumerate(zip(*(piece.column(c).to_pylist() for c in ("doc_id", "source", "pieces")), strict=True)):
                for p in own:
                    a = words.first[i] + p["first"]
                    rows.append((doc_id, words.data[words.start[a] : words.end[a + p["words"] - 1]].tobytes().decode(), source, p["shard"], p["place"]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=["doc_id", "text", "source", "shard", "place"])

    texts = docs.select("doc_id", "source", "text").join(taken, "doc_id").mapInArrow(run, "doc_id long, text string, source string, shard int, place long")
    return texts.repartition("shard", F.pmod("place", F.lit(64))).sortWithinPartitions("shard", "place")
