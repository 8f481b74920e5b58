"""Families of related classes: no single change may lower the cost, and every family is connected."""

import random
from collections import Counter, defaultdict

import pytest

from graphs import make_graph
from variantgraph.operators.families import class_families


def check(families, edges, split_cost=9):
    """Assert what the grouping promises, from its definition."""
    near = defaultdict(set)
    for a, b, _ in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    members = defaultdict(set)
    for v, family in families.items():
        members[family].add(v)
    for family, ids in members.items():
        seen, waiting = {family}, [family]
        assert family == min(ids)
        while waiting:
            new = (near[waiting.pop()] & ids) - seen
            seen |= new
            waiting += new
        assert seen == ids

    def together(v, ids):
        links = len(near[v] & ids)
        return split_cost * links - (len(ids - {v}) - links)

    between = Counter()
    for v, family in families.items():
        stay = together(v, members[family])
        assert stay >= 0
        for other in {families[u] for u in near[v]} - {family}:
            assert together(v, members[other]) <= stay
            between[family, other] += len(near[v] & members[other])
    for (a, b), links in between.items():
        assert (split_cost + 1) * links <= len(members[a]) * len(members[b])


def families_of(spark, vertices, edges):
    return {r["id"]: r["family"] for r in class_families(make_graph(spark, [(v, "p", f"c{v}") for v in vertices], edges)).collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_no_change_lowers_the_cost(spark, seed):
    draw = random.Random(seed)
    edges = []
    for part in range(6):  # dense groups of different sizes
        ids = range(100 * part, 100 * part + draw.randint(3, 12))
        edges += [(a, b, "x") for a in ids for b in ids if a < b and draw.random() < 0.7]
    ids = sorted({v for e in edges for v in e[:2]})
    edges += [(draw.choice(ids), draw.choice(ids), "x") for _ in range(12)]  # and a few wrong links
    edges += [(1000, 1001 + i, "x") for i in range(25)] + [(2000 + i, 2001 + i, "x") for i in range(25)]  # a star and a chain
    ids = sorted({v for e in edges for v in e[:2]} | {5000})
    found = families_of(spark, ids, edges)
    assert set(found) == set(ids) and found[5000] == 5000
    check(found, edges)


def test_one_wrong_link_keeps_two_groups_apart(spark):
    groups = [range(0, 8), range(10, 18)]
    edges = [(a, b, "x") for g in groups for a in g for b in g if a < b] + [(3, 12, "x")]
    assert families_of(spark, [*groups[0], *groups[1]], edges) == {v: 0 if v < 10 else 10 for g in groups for v in g}
