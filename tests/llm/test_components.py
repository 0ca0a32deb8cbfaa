import random

import pytest

from starloom.llm.components import connected_components


def _by_search(links):
    near = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        open_nodes = [start]
        while open_nodes:
            node = open_nodes.pop()
            if node not in found:
                found[node] = start
                open_nodes += near[node]
    return found


CHAIN = [(n, n + 1) for n in range(40)]
STAR = [(7, n) for n in range(20)]
RANDOM = [tuple(random.Random(n).sample(range(150), 2)) for n in range(110)]


@pytest.mark.parametrize("links", [[], [(3, 3)], [(2, 1), (1, 2), (2, 1)], CHAIN, STAR, RANDOM])
def test_components_equal_a_search(spark, links):
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == _by_search(links)
