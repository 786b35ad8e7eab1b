"""Connected components against a search over the same links."""

from __future__ import annotations

import random

from strata.llm.components import components


def reached(links: list[tuple[int, int]]) -> dict[int, int]:
    """The smallest node that each linked node reaches."""
    lowest = {n: n for a, b in links if a != b for n in (a, b)}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a != b and lowest[a] != lowest[b]:
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
                changed = True
    return lowest


def test_components_equal_a_search(spark):
    rng = random.Random(5)
    chain = [(n, n + 1) for n in range(100, 140)]
    star = [(200, n) for n in range(201, 260)]
    loose = [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    links = chain + star + loose + [(7, 7), (101, 100), (-5, 3)]
    for case in (links, star, [(7, 7)], []):
        found = components(spark.createDataFrame(case, "a long, b long")).collect()
        assert len(found) == len({r["node"] for r in found})
        assert {r["node"]: r["component"] for r in found} == reached(case)
