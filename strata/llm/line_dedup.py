"""Remove lines that repeat, exactly or nearly, anywhere earlier in a corpus.

An exact set-similarity join over lines in DataFrame functions only.  A line's
tokens are its distinct five-word runs, ordered by how rare they are in the
corpus.  Similar lines must share one of their first, rarest tokens (prefix
filter), be about as long (length filter), and have enough tokens left after the shared
one (positional filter).  Of what passes, sketches of a few bytes rule out most pairs, and only the
rest have their tokens fetched and their Jaccard similarity worked out.

Equal lines are merged before the join, so very common lines cost one row there.
A line of fewer than five words has its whole word sequence as its only token: it
is similar to equal lines alone, which merging finds without the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import written

WIDTH = 5
SIMILAR = 0.75
# White space within a line, besides the space itself.
BLANKS = "\t\v\f\r"
# Token counts are kept per hash bucket, so that their table has one size for any corpus.
BUCKETS = 1 << 16
# Ranked tokens keep so many bits of their hash, below their level.  Equal ones of different runs cost a comparison, no more.
HASH_BITS = 40
# Sketches of lines have so many parts of 64 bits.
SKETCH_PARTS = 4
# Bytes of a column's dictionary in the table of words: a million different words or more are common.
DICTIONARY_BYTES = 8 << 20
# Places of lines to verify are broadcast up to this many (16 bytes each).
BROADCAST_LINES = 1_000_000


def line_words(docs: DataFrame) -> DataFrame:
    """Every line of ``docs`` as hashes of its words: ``doc_id``, ``line_no``, ``words``, and ``line``, one hash of them all.

    Words hash to 32 bits, so that the written table costs a fraction of the text: it repeats few values.
    That is too little to tell lines of a single word apart, so ``line`` comes from the words themselves.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    # Replacing leaves lines without the character as they are, where translate() looks up each character of each line.
    spaced = reduce(lambda line, blank: F.replace(line, F.lit(blank), F.lit(" ")), BLANKS, F.col("line"))
    # Splitting at one plain character avoids regular expressions; what empty words that leaves is taken out.
    lines = lines.select("doc_id", "line_no", F.array_remove(F.split(spaced, " "), "").alias("words"))
    return lines.select("doc_id", "line_no", F.transform("words", lambda w: F.hash(w)).alias("words"), F.xxhash64("words").alias("line"))


def _run(first: Column, at: Column) -> Column:
    """The hash of the ``WIDTH`` words from place ``at``, whose first is ``first``."""
    return F.xxhash64(first, *[F.get("words", at + k) for k in range(1, WIDTH)])


def _runs() -> Column:
    """The runs of ``WIDTH`` of a line's ``words``, repeated ones included."""
    return F.slice(F.transform("words", _run), 1, F.greatest(F.size("words") - (WIDTH - 1), F.lit(0)))


def _tokens() -> Column:
    """The distinct runs of a line."""
    return F.array_distinct(_runs())


def _ranked() -> Column:
    """The distinct runs of a line as numbers whose order is that of ``levels``, rarest first.

    A transform() of its own takes the hashes: within one, each mention of a run would hash it again.
    """
    return F.array_distinct(F.transform(_runs(), lambda t: F.get("levels", F.shiftrightunsigned(t, 48).cast("int")).bitwiseOR(F.shiftrightunsigned(t, 64 - HASH_BITS))))


def _sketches(found: DataFrame) -> DataFrame:
    """For each line (``at``) its number of ``tokens`` and their sketch: bits that say whether an odd number of them falls there.

    A token that only one of two lines has changes one bit, so sketches never differ in more bits than lines do in tokens.
    """
    # A plain explode() would have the optimizer filter by the tokens' number first, and so work them out again.
    # Rows are told apart by a number of their own: two with equal places would cancel each other's bits.
    each = found.withColumn("row", F.monotonically_increasing_id()).select("row", "at", F.size("tokens").alias("size"), F.explode_outer("tokens").alias("t"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("t").bitwiseAND(63).cast("int"))
    part = F.shiftrightunsigned("t", 6).bitwiseAND(SKETCH_PARTS - 1)
    parts = [F.bit_xor(F.when(part == k, bit).otherwise(F.lit(0).cast("long"))).alias(f"bits{k}") for k in range(SKETCH_PARTS)]
    return each.groupBy("row", "at", "size").agg(*parts).drop("row")


def _levels(lines: DataFrame) -> Column:
    """How common tokens are, as an array by bucket of levels (a third of a power of two each) above the bits of a hash.

    The array is read from a table of one row, so that plans don't spell it out.
    """
    runs = lines.select("words", F.posexplode("words").alias("i", "w")).where(F.col("i") + WIDTH <= F.size("words"))
    counts = runs.groupBy(F.shiftrightunsigned(_run(F.col("w"), F.col("i")), 48).alias("bucket")).count()
    every = counts.unionByName(lines.sparkSession.range(BUCKETS).select(F.col("id").alias("bucket"), F.lit(1).cast("long").alias("count")))
    level = F.shiftleft((3 * F.log2(F.max("count"))).cast("long"), HASH_BITS).alias("level")
    ordered = F.array_sort(F.collect_list(F.struct("bucket", "level")))["level"]
    return written(every.groupBy("bucket").agg(level).agg(ordered.alias("levels")), "token_levels").scalar()


def _candidates(later: DataFrame, earlier: DataFrame, similar: float) -> DataFrame:
    """Pairs (``x``, earlier ``y``) with a common prefix token that may be similar by length and by the places of the token."""
    a, b = later.alias("a"), earlier.alias("b")
    needed = F.ceil((F.col("a.size") + F.col("b.size")) * (similar / (1 + similar)) - 1e-9)
    left = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    fits = (F.col("a.size") >= F.col("b.size") * similar) & (F.col("b.size") >= F.col("a.size") * similar) & (left >= needed)
    pairs = a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.at") > F.col("b.at")) & fits)
    return pairs.select(F.col("a.at").alias("x"), F.col("b.at").alias("y")).distinct()


def _tokens_of(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``tokens`` of every line (``at``) that occurs in ``pairs``."""
    near = written(pairs.select("x.*").union(pairs.select("y.*")).distinct(), "near_lines")
    # Finds the words without a shuffle of all lines, as long as the few to be found are a small table.
    near = F.broadcast(near) if near.count() <= BROADCAST_LINES else near
    return lines.join(near, ["doc_id", "line_no"], "left_semi").select(F.struct("doc_id", "line_no").alias("at"), _tokens().alias("tokens"))


def _with_both(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """``pairs`` with the columns of ``found`` for either line, named with ``_x`` and ``_y``."""
    for side in ("x", "y"):
        pairs = pairs.join(found.select(F.col("at").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in found.columns if c != "at"]), side)
    return pairs


def _close_pairs(lines: DataFrame, pairs: DataFrame, similar: float) -> DataFrame:
    """Those ``pairs`` whose sketches don't rule out that the lines are similar."""
    sketches = written(_sketches(_tokens_of(lines, pairs)), "sketches")
    apart = sum((F.bit_count(F.col(f"bits{k}_x").bitwiseXOR(F.col(f"bits{k}_y"))) for k in range(SKETCH_PARTS)), F.lit(0))
    return _with_both(pairs, sketches).where(apart <= (F.col("size_x") + F.col("size_y")) * ((1 - similar) / (1 + similar)) + 1e-9).select("x", "y")


def _similar_earlier(lines: DataFrame, pairs: DataFrame, similar: float) -> DataFrame:
    """Those ``x`` (as ``at``) whose tokens are similar to a ``y``'s."""
    pairs = written(_close_pairs(lines, written(pairs, "line_pairs"), similar), "close_pairs")
    pairs = _with_both(pairs, written(_tokens_of(lines, pairs), "near_tokens"))
    both = F.size(F.array_intersect("tokens_x", "tokens_y"))
    return pairs.where(both >= similar * (F.size("tokens_x") + F.size("tokens_y") - both)).select(F.col("x").alias("at")).distinct()


def repeated_lines(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """Lines (``doc_id``, ``line_no`` from 0) to which an earlier line is similar.

    Lines are ordered by ``doc_id`` and place.  Those of fewer than five words match
    equal lines only, and those without words never match.
    """
    found = written(line_words(docs), "lines", {"parquet.dictionary.page.size": str(DICTIONARY_BYTES)}).where(F.size("words") > 0)
    kinds = written(found.groupBy("line").agg(F.min(F.struct("doc_id", "line_no")).alias("at")), "distinct_lines")

    joined = found.where(F.size("words") >= WIDTH)
    ranked = joined.withColumn("levels", _levels(joined)).select("line", "doc_id", "line_no", _ranked().alias("ranked"))
    size = F.size("ranked")
    first = F.slice(F.sort_array("ranked"), 1, (size - F.ceil(size * similar) + 1).cast("int"))
    # Each task hands on one of several equal lines at most.
    copy = F.row_number().over(Window.partitionBy("line").orderBy("doc_id", "line_no"))
    firsts = ranked.select("line", "doc_id", "line_no", size.alias("size"), first.alias("first")).withColumn("copy", copy).where("copy = 1")
    # A plain posexplode() would have the optimizer filter by the tokens' number first, and so work them out again.
    rows = firsts.select("doc_id", "line_no", "size", F.posexplode_outer("first").alias("place", "token"))
    # Most tokens occur in one line only and can't bring two together.
    rows = rows.withColumn("lines", F.count("*").over(Window.partitionBy("token"))).where("lines > 1")
    rows = written(rows.select(F.struct("doc_id", "line_no").alias("at"), "size", "place", "token"), "shared_tokens")
    # First against the earliest line of each place that a shared token takes: that settles most members of a large group.
    heads = rows.groupBy("token", "place").agg(F.min(F.struct("at", "size")).alias("head")).select("token", "place", "head.*")
    settled = written(_similar_earlier(joined, _candidates(rows, heads, similar), similar), "settled_lines")
    others = _candidates(rows.join(settled, "at", "left_anti"), rows, similar)
    later = settled.union(_similar_earlier(joined, others, similar)).distinct()

    verdict = kinds.join(later.withColumn("again", F.lit(True)), "at", "left")
    return found.select("doc_id", "line_no", "line").join(verdict, "line").where("again or struct(doc_id, line_no) != at").select("doc_id", "line_no")


def dedup_lines(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``removed_lines``, their numbers from 0.

    Needs ``doc_id`` (unique) and ``text``; other columns stay as they are.  A null text stays null.  A
    document all of whose lines repeat earlier ones stays, with an empty text.
    """
    repeated = repeated_lines(docs.select("doc_id", "text"), similar).groupBy("doc_id").agg(F.array_sort(F.collect_list("line_no")).alias("removed_lines"))
    repeated = written(repeated, "removed_lines")
    # Leaves the texts where they are, as long as the lines to take out are a small table.
    removed = repeated.agg(F.sum(F.size("removed_lines"))).first()[0] or 0
    repeated = F.broadcast(repeated) if removed <= BROADCAST_LINES else repeated
    joined = docs.drop("removed_lines").join(repeated, "doc_id", "left").withColumn("removed_lines", F.coalesce("removed_lines", F.array().cast("array<int>")))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("removed_lines", i)), "\n")
    return joined.withColumn("text", F.when(F.size("removed_lines") > 0, kept).otherwise(F.col("text")))
