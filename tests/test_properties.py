"""Graph operators against brute force on small random multigraphs.

The graphs have self-loops, parallel and reversed edges, a hub and a long path, the shapes
that break naive implementations.
"""

import itertools
import random

import pytest

from graphs import make_graph
from variantgraph.operators import components as comp
from variantgraph.operators import mining as mine

TYPES = ["parametric", "subtyping", "overloading", "none", None]


def random_graph(seed, n=24, m=40):
    rnd = random.Random(seed)
    ids = rnd.sample(range(-10_000, 10_000), n)
    vertices = [(i, f"P{rnd.randint(1, 4)}", f"c{i}") for i in ids]
    edges = []
    for _ in range(m):
        a, b = rnd.choice(ids), rnd.choice(ids)
        edges.append((a, b, rnd.choice(TYPES)))
    hub = ids[0]
    edges += [(rnd.choice(ids), hub, "parametric") for _ in range(8)]
    path = ids[-8:]
    edges += [(path[i], path[i + 1], "subtyping") for i in range(len(path) - 1)]
    edges += edges[:5]  # parallel copies
    edges.append((ids[1], ids[1], "none"))  # self-loop
    return vertices, edges


def adjacency(edges, directed=False, self_loops=False):
    adj = {}
    for a, b, _ in edges:
        if a == b and not self_loops:
            continue
        adj.setdefault(a, set()).add(b)
        if not directed:
            adj.setdefault(b, set()).add(a)
    return adj


SEEDS = [1, 2, 3]


@pytest.mark.parametrize("seed", SEEDS)
def test_components_against_union_find(spark, seed):
    vertices, edges = random_graph(seed)
    parent = {v[0]: v[0] for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    expected = {v: min(members) for members in groups.values() for v in members}
    got = {r.id: r.component for r in comp.connected_components(make_graph(spark, vertices, edges)).collect()}
    assert got == expected


@pytest.mark.parametrize("seed", SEEDS)
def test_cliques_and_triangles_against_brute_force(spark, seed):
    vertices, edges = random_graph(seed, n=14, m=45)
    g = make_graph(spark, vertices, edges)
    adj = adjacency(edges)
    ids = sorted(v[0] for v in vertices)
    cliques = set()
    for size in range(len(ids), 0, -1):
        for combo in itertools.combinations(ids, size):
            if all(b in adj.get(a, ()) for a, b in itertools.combinations(combo, 2)):
                if not any(set(combo) < set(c) for c in cliques):
                    cliques.add(combo)
    got = {tuple(r.members) for r in mine.maximal_cliques(g).collect()}
    assert got == cliques
    tri = {v: 0 for v in ids}
    for a, b, c in itertools.combinations(ids, 3):
        if b in adj.get(a, ()) and c in adj.get(a, ()) and c in adj.get(b, ()):
            for v in (a, b, c):
                tri[v] += 1
    assert {r.id: r.triangles for r in mine.triangle_count(g).collect()} == tri


@pytest.mark.parametrize("seed", SEEDS)
def test_connected_sets_against_brute_force(spark, seed):
    vertices, edges = random_graph(seed, n=9, m=9)
    edges = [e for e in edges if e[0] in {v[0] for v in vertices}]
    g = make_graph(spark, vertices, edges)
    adj = adjacency(edges)
    ids = sorted(v[0] for v in vertices)

    def connected(s):
        s = set(s)
        start = next(iter(s))
        seen, stack = {start}, [start]
        while stack:
            u = stack.pop()
            for w in adj.get(u, ()):
                if w in s and w not in seen:
                    seen.add(w)
                    stack.append(w)
        return seen == s

    want = {c for k in range(2, len(ids) + 1) for c in itertools.combinations(ids, k) if connected(c)}
    assert {tuple(r.members) for r in mine.connected_sets(g).collect()} == want
