"""Connected components equal those of a plain search, and the graph shrinks from round to round."""

from __future__ import annotations

import random

import pytest

from starmart.operators.components import connected_components, contracted


def components(edges, vertices=()):
    """Smallest reachable vertex of every vertex, by repeated merging."""
    label = {v: v for e in edges for v in e} | {v: v for v in vertices}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            least = min(label[a], label[b])
            if (label[a], label[b]) != (least, least):
                label[a] = label[b] = least
                changed = True
    return label


def _graphs():
    draw = random.Random(5)
    chain = [(i, i + 1) for i in range(60)]
    star = [(1000, i) for i in range(1001, 1080)]
    loose = [(draw.randrange(2000, 2400), draw.randrange(2000, 2400)) for _ in range(150)]
    return chain + star + loose + [(5000, 5000), (1, 0), (0, 1)]


def test_equals_a_plain_search(spark):
    edges, alone = _graphs(), [7000, 7001, 5, 5000]
    found = connected_components(
        spark.createDataFrame(edges, "src long, dst long"), spark.createDataFrame([(v,) for v in alone], "id long")
    ).collect()
    assert len(found) == len({r.id for r in found})
    assert {r.id: r.label for r in found} == components(edges, alone)


@pytest.mark.parametrize("edges", [[], [("b", "b")], [("b", "a"), ("c", "b")]])
def test_small_graphs_of_text_ids(spark, edges):
    found = connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()
    assert {r.id: r.label for r in found} == components(edges)


def test_links_shrink_in_every_round(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(400)], "src long, dst long")
    sizes = [400]
    while sizes[-1]:
        _, links = contracted(links, len(sizes))
        sizes.append(links.count())
    assert all(after < 0.8 * before for before, after in zip(sizes[:4], sizes[1:5]))
    assert sum(sizes) < 4 * sizes[0]
