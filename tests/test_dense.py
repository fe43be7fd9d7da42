"""Trusses, triangle cores and triangle-connected components against brute force."""

import itertools
import random

import pytest

from tests import helpers
from trinet.operators import dense, small_graphs
from trinet.operators.dense import triangle_components, triangle_core, truss_communities, truss_numbers
from trinet.operators.edges import simple_edges


@pytest.fixture(autouse=True)
def in_rounds(monkeypatch):
    """Small graphs take the way of large ones here; tests.test_small_graphs compares both."""
    monkeypatch.setattr(small_graphs, "TASK_LINKS", 0)


def graph_rows(seed):
    rnd = random.Random(seed)
    rows = []
    # Two dense blocks, a bridge and some noise, in two graphs.
    for g in ("g1", "g2"):
        block = [f"{g}-{i}" for i in range(7)]
        rows += [(g, a, b) for a, b in itertools.combinations(block, 2) if rnd.random() < 0.8]
        other = [f"{g}-x{i}" for i in range(6)]
        rows += [(g, a, b) for a, b in itertools.combinations(other, 2) if rnd.random() < 0.6]
        rows += [(g, block[0], other[0]), (g, block[1], other[0])]
        rows += [(g, f"{g}-t{i}", f"{g}-t{i + 1}") for i in range(5)]
    return rows


def per_graph(rows):
    graphs = {}
    for g, s, d in rows:
        graphs.setdefault(g, []).append((s, d))
    return {g: helpers.simple(es) for g, es in graphs.items()}


@pytest.mark.parametrize("active_share", [0.0, 0.125, 1.0])
def test_truss_numbers(spark, monkeypatch, active_share):
    # 0 recomputes every edge in every round, 1 only edges near changed ones
    # after the first round; all must reach the same truss numbers.
    monkeypatch.setattr(dense, "ACTIVE_SHARE", active_share)
    rows = graph_rows(3)
    edges = simple_edges(spark.createDataFrame(rows, "graph_id STRING, src STRING, dst STRING"), by=["graph_id"])
    got = {(r.graph_id, r.u, r.v): r.truss for r in truss_numbers(edges, ["graph_id"]).collect()}
    want = {}
    for g, es in per_graph(rows).items():
        t = helpers.truss(es)
        want.update({(g, u, v): t.get((u, v), 2) for u, v in es})
    assert got == want


def random_rows(seed, p=0.3):
    rng = random.Random(seed)
    rows = []
    for g in ("r1", "r2"):
        verts = [f"{g}-{i}" for i in range(18)]
        rows += [(g, s, d) for s, d in itertools.combinations(verts, 2) if rng.random() < p]
    return rows


@pytest.mark.parametrize("k", [1, 3, 5])
@pytest.mark.parametrize("source", ["blocks", "random"])
def test_triangle_core(spark, k, source):
    rows = graph_rows(5) if source == "blocks" else random_rows(11)
    edges = simple_edges(spark.createDataFrame(rows, "graph_id STRING, src STRING, dst STRING"), by=["graph_id"])
    got = {(r.graph_id, r.vertex): r.triangles for r in triangle_core(edges, ["graph_id"], k).collect()}
    want = {}
    for g, es in per_graph(rows).items():
        alive = set(helpers.adjacency(es))
        while True:
            sub = {(u, v) for u, v in es if u in alive and v in alive}
            counts = {x: sum(1 for t in helpers.triangles(sub) if x in t) for x in alive}
            weak = {x for x, c in counts.items() if c < k}
            if not weak:
                break
            alive -= weak
        want.update({(g, x): c for x, c in counts.items()})
    assert got == want


def test_triangle_components(spark):
    rows = graph_rows(7)
    edges = simple_edges(spark.createDataFrame(rows, "graph_id STRING, src STRING, dst STRING"), by=["graph_id"])
    got = {(r.graph_id, r.u, r.v): (r.comp_u, r.comp_v) for r in triangle_components(edges, ["graph_id"]).collect()}
    want = {}
    for g, es in per_graph(rows).items():
        parent = {}

        def find(x):
            while parent.setdefault(x, x) != x:
                x = parent[x]
            return x

        for a, b, c in helpers.triangles(es):
            for e in ((a, c), (b, c)):
                ra, rb = find((a, b)), find(e)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
        want.update({(g,) + e: find(e) for e in parent})
    assert got == want


def components_of(es):
    """Brute-force triangle-connected components: edge -> smallest edge of its component."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b, c in helpers.triangles(es):
        for e in ((a, c), (b, c)):
            ra, rb = find((a, b)), find(e)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    return {e: find(e) for e in parent}


@pytest.mark.parametrize("k", [3, 4, 5])
def test_truss_communities(spark, k):
    rows = graph_rows(7)
    edges = simple_edges(spark.createDataFrame(rows, "graph_id STRING, src STRING, dst STRING"), by=["graph_id"])
    got = {(r.graph_id, r.u, r.v): (r.comp_u, r.comp_v) for r in truss_communities(edges, ["graph_id"], k).collect()}
    want = {}
    for g, es in per_graph(rows).items():
        t = helpers.truss(es)
        core = [e for e in es if t.get(e, 2) >= k]
        want.update({(g,) + e: c for e, c in components_of(core).items()})
    assert got == want
    assert any(c != e[1:] for e, c in got.items())
