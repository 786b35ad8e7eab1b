"""Conversations that begin alike, as a trie of shared turns with totals of every subtree.

A node is a distinct sequence of first turns.  It is named by two 64-bit digests: each is the
XOR of its turns' hashes, salted with their places, so one running pass over a
conversation names all of its nodes.

Subtree totals come from a centroid decomposition of the forest of first turns.  A
component's centroid is the deepest node that still has half of the component's weight
below it.  The centroid's part is totalled and added to the nodes on the path from it to
the component's top; what is left falls into components at most half as heavy.  So a node's
total needs few additions however deep or lopsided the trie is.

A node weighs as much as its turns occur in conversations, which makes subtree weights plain
sums over conversations, known before any total.  Components too large for one task are cut at
their centroids by joins; the others are decomposed within tasks, many at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import written

# Nodes of a component that one task decomposes, at most.
TASK_NODES = 50_000
# Ids are joined to text in runs of this many possible values before they are digested in order.
ID_BITS = 12
NODE = ["a", "b"]
TOTALS = ["n_leaves", "saved_tokens"]


def sequences(turns: DataFrame) -> DataFrame:
    """Every turn with its ``depth``, its conversation's ``length``, and the digests of the node it leads to, the one above and the first.

    Turns are light rows here, without their texts, so that a very long conversation can be ordered by
    a task that spills.
    """
    text, role = (F.coalesce(F.col(c), F.lit("")) for c in ("text", "role"))
    light = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(text, F.lit(1), role).alias("y"), F.octet_length(text).cast("long").alias("size"))
    whole = Window.partitionBy("conv_id")
    ordered = whole.orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    light = light.withColumn("depth", F.row_number().over(ordered).cast("long"))
    light = light.withColumns({k: F.xxhash64(k, "depth") for k in ("x", "y")})
    light = light.withColumns({n: F.bit_xor(k).over(ordered.rowsBetween(Window.unboundedPreceding, 0)) for n, k in (("a", "x"), ("b", "y"))})
    light = light.withColumns({"part": F.first("a").over(ordered), "length": F.count("*").over(whole)})
    return light.select("conv_id", "depth", "length", "size", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("up_a"), F.col("b").bitwiseXOR(F.col("y")).alias("up_b"), "part")


def _decompose(up: list[int], weight: list[int], own: list[tuple[int, ...]]) -> list[list[int]]:
    """Subtree totals of ``own`` values in a forest; ``up`` numbers each node's parent, -1 for a top."""
    children: list[list[int]] = [[] for _ in up]
    for node, parent in enumerate(up):
        if parent >= 0:
            children[parent].append(node)
    totals = [[0] * len(own[0]) for _ in up]
    cut = [False] * len(up)

    def component(top: int) -> list[int]:
        """Total of what the component under ``top`` still holds, after adding its parts to all nodes above them."""
        held = [0] * len(own[0])
        while not cut[top]:
            centre = top
            while (heavy := next((n for n in children[centre] if not cut[n] and 2 * weight[n] >= weight[top]), None)) is not None:
                centre = heavy
            cut[centre] = True
            parts = [component(n) for n in children[centre] if not cut[n]]
            below = [sum(v) for v in zip(own[centre], *parts, strict=True)]
            node, light = centre, weight[centre]
            while True:
                totals[node] = [t + v for t, v in zip(totals[node], below, strict=True)]
                weight[node] -= light
                if node == top:
                    break
                node = up[node]
            held = [t + v for t, v in zip(held, below, strict=True)]
        return held

    for node, parent in enumerate(up):
        if parent < 0:
            component(node)
    return totals


def _totals_in_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subtree totals of whole components, which come one after another."""

    def done(rows: list[dict]) -> pa.RecordBatch:
        place = {r["a"]: i for i, r in enumerate(rows)}
        totals = _decompose([place.get(r["up_a"], -1) for r in rows], [r["weight"] for r in rows], [tuple(r[c] for c in TOTALS) for r in rows])
        columns = [[r[c] for r in rows] for c in NODE] + [list(c) for c in zip(*totals, strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=NODE + TOTALS)

    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if len(held) >= TASK_NODES and held[-1]["part"] != row["part"]:
                yield done(held)
                held = []
            held.append(row)
    if held:
        yield done(held)


def _cut_large(nodes: DataFrame, rows: DataFrame, most: int) -> tuple[DataFrame, list[DataFrame]]:
    """Cut components of over ``most`` nodes at their centroids until there is none.

    Returns the nodes that are left, in smaller components, and what the cuts add to the totals of nodes.
    """
    added: list[DataFrame] = []
    while True:
        sizes = nodes.groupBy("part").agg(F.count("*").alias("n"), F.max("weight").alias("all"), F.min("depth").alias("top")).where(F.col("n") > most)
        sizes = written(sizes, "large_components")
        if sizes.isEmpty():
            return nodes, added
        large = nodes.join(sizes, "part")
        centre = F.max_by(F.struct("conv_id", "depth", "a", "b", "weight", "top"), "depth").alias("centre")
        centres = written(large.where("2 * weight >= all").groupBy("part").agg(centre), "centroids")

        # The conversation that a node belongs to tells which node it has just below the centroid's depth.
        step = rows.select("conv_id", F.col("depth").alias("step_depth"), F.col("a").alias("step"), F.struct("up_a", "up_b").alias("above"))
        placed = nodes.join(centres, "part").withColumn("step_depth", F.col("centre.depth") + 1)
        placed = placed.join(step, ["conv_id", "step_depth"], "left")
        is_centre = (F.col("a") == F.col("centre.a")) & (F.col("b") == F.col("centre.b"))
        below = F.coalesce((F.col("depth") > F.col("centre.depth")) & (F.col("above.up_a") == F.col("centre.a")) & (F.col("above.up_b") == F.col("centre.b")), F.lit(False))
        placed = written(placed.select(*nodes.columns, "step", is_centre.alias("is_centre"), below.alias("below")), "placed_nodes")

        sums = placed.where("is_centre or below").groupBy("part").agg(*[F.sum(c).alias(c) for c in TOTALS])
        ends = sums.join(centres, "part").select(F.col("centre.conv_id").alias("conv_id"), "centre", *TOTALS)
        path = rows.select("conv_id", "depth", "a", "b").join(ends, "conv_id").where("depth between centre.top and centre.depth")
        path = written(path.select("a", "b", F.col("centre.weight").alias("less"), *TOTALS), "centroid_paths")
        added.append(path.drop("less"))

        left = placed.where("not is_centre").join(path.select("a", "b", "less"), NODE, "left")
        left = left.withColumns({"part": F.when(F.col("below"), F.col("step")).otherwise(F.col("part")), "weight": F.col("weight") - F.coalesce("less", F.lit(0))})
        nodes = written(nodes.join(sizes, "part", "left_anti").unionByName(left.select(nodes.columns)), "cut_components")


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids (``conv_id``, ascending) per node.  A node's ids stream through one hash, in runs joined beforehand."""
    run = F.array_join(F.array_sort(F.collect_list("conv_id")), ",")
    runs = ends.groupBy(*NODE, F.shiftright("conv_id", ID_BITS).alias("run")).agg(run.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, hashlib.sha256()
        for batch in batches:
            out = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids")), strict=True):
                if (a, b) != now:
                    if now is not None:
                        out.append((*now, state.hexdigest()))
                    now, state = (a, b), hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names=[*NODE, "ends_sha256"])
        if now is not None:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*now, state.hexdigest())], names=[*NODE, "ends_sha256"])

    return runs.repartition(*NODE).sortWithinPartitions(*NODE, "run").mapInArrow(digest, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame, task_nodes: int = TASK_NODES) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id`` (never null), ``turn``, ``role`` and ``text``; a conversation's turns follow
    ``turn``, null first, and a null role or text counts as empty.  Turns of one place follow a
    hash of their content.  ``conversations`` lists every ``conv_id`` once, those without turns
    included.  Other columns are ignored.

    Returns per node: ``conv_id``, the smallest of its conversations; ``depth`` in turns; ``parent_conv_id``,
    that of the node above (null at the root); ``n_convs`` and ``n_children``; ``n_leaves`` and
    ``saved_tokens`` of its subtree, the bytes that need no second reading when each node's last
    text is read once; and ``ends_sha256``, a digest of the ids of conversations that end there.  No
    conversation gives no node.
    """
    rows = written(sequences(turns), "sequences")
    nodes = rows.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), *[F.first(c).alias(c) for c in ("depth", "size", "up_a", "up_b", "part")],
        F.count("*").alias("n_convs"), F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
    )
    nodes = written(nodes, "nodes")
    children = nodes.groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = written(nodes.withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("size")}), "tree")

    light = nodes.select("part", "conv_id", "depth", *NODE, "up_a", "weight", *TOTALS)
    components, added = _cut_large(light, rows, task_nodes)
    totals = components.repartition("part").sortWithinPartitions("part").mapInArrow(_totals_in_tasks, "a long, b long, n_leaves long, saved_tokens long")
    if added:
        for more in added:
            totals = totals.unionByName(more)
        totals = totals.groupBy(*NODE).agg(*[F.sum(c).alias(c) for c in TOTALS])

    # The root is a single row of plain sums.
    every = conversations.agg(F.min("conv_id").alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = every.first()
    summed = nodes.agg(F.count_if(F.col("depth") == 1).alias("n_children"), *[F.sum(c).alias(c) for c in TOTALS]).first()
    leaves = summed["n_leaves"] or 1
    root_row = every.withColumns({"n_children": F.lit(summed["n_children"]).cast("long"), "n_leaves": F.lit(leaves).cast("long"), "saved_tokens": F.lit(summed["saved_tokens"] or 0).cast("long")})

    above = nodes.where("n_children > 0").select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.drop(*TOTALS).where("depth > 1").join(above, ["up_a", "up_b"])
    tops = nodes.drop(*TOTALS).where("depth = 1").withColumn("parent_conv_id", F.lit(root["conv_id"] if root else None).cast("long"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *TOTALS]
    tree = tree.unionByName(tops).join(totals, NODE).select(*NODE, *columns)
    tree = tree.unionByName(root_row.select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), *columns))

    turnless = conversations.join(rows.where("depth = 1").select("conv_id"), "conv_id", "left_anti").select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), "conv_id")
    ends = rows.where("depth = length").select(*NODE, "conv_id").unionByName(turnless)
    empty = hashlib.sha256().hexdigest()
    return tree.join(_end_digests(ends), NODE, "left").select(*columns, F.coalesce("ends_sha256", F.lit(empty)).alias("ends_sha256"))
