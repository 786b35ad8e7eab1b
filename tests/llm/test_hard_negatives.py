"""Hard negatives against brute force; vectors are made up for the tests."""

import math
import random

import numpy as np
import pytest

from strata.llm import hard_negatives as h

SCHEMA = "vec_id long, embedding array<float>, label int, score long"


def brute(rows, anchor, positives=5, negatives=10):
    use = {}
    for i, v, label, _ in rows:
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            use[i] = ([math.floor(float(np.float32(x)) * 256) for x in v], label)
    out = set()
    for a, (v, label) in use.items():
        if not anchor(a):
            continue
        score = {i: sum(x * y for x, y in zip(v, w)) for i, (w, _) in use.items()}
        order = sorted(use, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and use[i][1] == label][:positives]:
            near = [i for i in order if use[i][1] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:negatives]
            out |= {(a, p, r, n, score[p], score[n]) for r, n in enumerate(near, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    centres = [[rng.gauss(0, 0.3) for _ in range(13)] for _ in range(4)]
    out = [(i, [rng.choice(centres)[k] + rng.gauss(0, 0.15) for k in range(13)], rng.randrange(3), 0) for i in range(180)]
    out += [(i, list(out[7][1]), i % 3, 0) for i in range(200, 240)]  # a common vector, so that many scores tie
    out += [(300, None, 1, 0), (310, [None] * 13, 1, 0), (320, [float("nan")] * 13, 1, 0), (330, [float("inf")] + [0.0] * 12, 1, 0)]
    out += [(340, [0.5] * 13, None, 0), (350, [], 1, 0), (360, [1.0], 2, 0), (370, [3000.0] * 13, 2, 0), (380, [-0.5] * 20, 0, 0), (390, [0.1] * 13, 9, 0)]
    return out


@pytest.mark.parametrize("at_once", [1000, 8])
def test_equals_brute_force(spark, rows, at_once):
    found = h.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), "vec_id % 10 = 0", at_once=at_once).collect()
    expected = brute(rows, lambda i: i % 10 == 0)
    assert len(found) == len(expected) > 500 and {tuple(r) for r in found} == expected


def test_empty_table(spark):
    assert h.hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id % 10 = 0").collect() == []


def test_lookups_give_inner_products():
    rng = np.random.default_rng(0)
    for top in (1, 200, 1 << 27):
        a, b = rng.integers(-top, top + 1, (20, 16)), rng.integers(-top, top + 1, (30, 16))
        assert (h.scores(h.subset_sums(a), h.bit_planes(b)) == b @ a.T).all()
