"""Connected components against a plain search."""

from __future__ import annotations

import random

import pytest

from tactful.llm.components import connected_components


def reached(links):
    group = {}
    for a, b in links:
        one, other = group.setdefault(a, {a}), group.setdefault(b, {b})
        if one is not other:
            one |= other
            for node in other:
                group[node] = one
    return {node: min(nodes) for node, nodes in group.items()}


@pytest.mark.parametrize("at_once", [1_000_000, 40])
def test_components_are_those_of_a_plain_search(spark, at_once):
    """In one task as well as by turns of shuffles: a long path, a large star around its largest node, loose links, repeats."""
    rng = random.Random(4)
    path = list(range(100, 160))
    rng.shuffle(path)
    links = list(zip(path, path[1:], strict=False)) + [(900, i) for i in range(500, 560)] + [(-5, -9), (-5, -9)]
    links += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    links = [(a, b) for a, b in links if a != b]
    found = connected_components(spark.createDataFrame(links, "a long, b long").repartition(4), at_once).collect()
    assert len(found) == len({r.id for r in found})
    assert {r.id: r.component for r in found} == reached(links)


def test_no_links_make_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
