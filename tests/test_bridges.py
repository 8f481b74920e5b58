"""Links that alone hold a component together, against taking out each link in turn."""

import random
from collections import defaultdict

import pytest

from graphs import make_graph
from variantgraph.operators import bridges


def brute_force(edges):
    pairs = defaultdict(int)
    for a, b, _ in edges:
        if a != b:
            pairs[min(a, b), max(a, b)] += 1

    def reach(start, without):
        seen, waiting = {start}, [start]
        while waiting:
            at = waiting.pop()
            for pair in pairs:
                if pair != without and at in pair:
                    (other,) = set(pair) - {at}
                    if other not in seen:
                        seen.add(other)
                        waiting.append(other)
        return seen

    found = []
    for (a, b), n in pairs.items():
        side = reach(a, (a, b))
        if b not in side:
            found.append((a, b, n, len(side), len(reach(b, (a, b)))))
    return sorted(found)


def found(spark, edges):
    vertices = [(v, "p", f"c{v}") for v in sorted({v for e in edges for v in e[:2]})]
    return sorted(map(tuple, bridges.bridge_relations(make_graph(spark, vertices, edges)).collect()))


def test_random_multigraph_with_parts_of_every_kind(spark):
    """Sparse and dense parts, a chain, a ring, a star, repeated and reversed edges and self-loops."""
    draw = random.Random(8)
    edges = []
    for part, (size, n) in enumerate([(12, 12), (15, 16), (10, 30), (14, 13), (9, 9), (2, 3), (20, 22)]):
        edges += [(100 * part + draw.randrange(size), 100 * part + draw.randrange(size), "x") for _ in range(n)]
    edges += [(1000 + i, 1001 + i, "x") for i in range(20)]
    edges += [(2000 + i, 2000 + (i + 1) % 9, "x") for i in range(9)] + [(2003, 2100, "x"), (2100, 2003, "x")]
    edges += [(3000, 3001 + i, "x") for i in range(15)]
    edges += draw.sample(edges, 20) + [(b, a, t) for a, b, t in draw.sample(edges, 20)]
    assert found(spark, edges) == brute_force(edges)


def test_labels_that_cancel_out_are_drawn_anew(spark, monkeypatch):
    """With labels that all equal each other at first, a ring with a chord looks as if it had bridges."""
    real = bridges._subtree_sums

    def poor(trees, links, seed):
        sums = real(trees, links, seed)
        return sums.withColumn("x", sums["x"] * 0) if seed == 0 else sums

    monkeypatch.setattr(bridges, "_subtree_sums", poor)
    edges = [(1, 2, "x"), (2, 3, "x"), (3, 4, "x"), (4, 1, "x"), (1, 3, "x"), (4, 5, "x")]
    assert found(spark, edges) == [(4, 5, 1, 4, 1)]


@pytest.mark.parametrize("edges", [[(1, 1, "x")], [(1, 2, "x"), (2, 1, "x")]])
def test_smallest_graphs(spark, edges):
    assert found(spark, edges) == brute_force(edges)
