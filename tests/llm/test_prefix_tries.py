"""Prefix tries against brute force.  All turns are made up for the tests."""

import hashlib
import random

import pytest

from strata.llm import prefix_tries

SCHEMA = "conv_id long, turn long, role string, text string, depth int, a long"


def brute(rows, ids):
    """Nodes by sequence, in plain Python; turns of one place don't occur twice."""
    convs = {i: [] for i in ids}
    for i, _, role, text, *_ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1])):
        convs[i].append((role or "", text or ""))
    nodes = {}
    for i, turns in convs.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(i)
    out = set()
    for key, members in nodes.items():
        below = [k for k in nodes if k[: len(key)] == key]
        ends = ",".join(str(i) for i in sorted(i for i in members if len(convs[i]) == len(key)))
        out.add((
            min(members), len(key), min(nodes[key[:-1]]) if key else None, len(members), sum(len(k) == len(key) + 1 for k in below),
            sum(not any(len(m) > len(k) and m[: len(k)] == k for m in below) for k in below),
            sum((len(nodes[k]) - 1) * len(k[-1][1].encode()) for k in below if k), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    out = []
    for i in range(150):
        turns = [(rng.choice(["user", None]), rng.choice(["", "é", "abc"])) for _ in range(rng.randrange(1, 7))]
        # A third begins alike, and one conversation is long.
        turns = [("system", "be kind")] * (i % 3 == 0) + turns + [("user", f"more {k}") for k in range(120 * (i == 60))]
        out += [(i * 999 - 5000, None if k == 0 else k, role, text, 1, 2) for k, (role, text) in enumerate(turns)]
    return out


@pytest.mark.parametrize("task_nodes", [prefix_tries.TASK_NODES, 30])
def test_equals_brute_force(spark, rows, task_nodes):
    ids = {r[0] for r in rows} | {-9000, 7}  # two without turns
    turns, convs = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i,) for i in ids], "conv_id long")
    found = prefix_tries.prefix_trie(turns.repartition(5), convs, task_nodes).collect()
    expected = brute(rows, ids)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_odd_tables(spark):
    none, no_ids = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "conv_id long")
    assert prefix_tries.prefix_trie(none, no_ids).collect() == []
    only = prefix_tries.prefix_trie(none, spark.createDataFrame([(4,), (3,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())]
    twice = spark.createDataFrame([(1, 1, "user", "a", 0, 0)] * 2 + [(1, 1, "user", None, 0, 0)], SCHEMA)
    assert prefix_tries.prefix_trie(twice, spark.createDataFrame([(1,)], "conv_id long")).count() == 4
