"""Components, ranks, distances, spellings and path arguments against brute force."""

import collections
import os
import random

import numpy as np
import pytest

from tests import helpers
from trinet.operators import ranks
from trinet.operators.distances import hops_to_nearest
from trinet.operators.ranks import pagerank
from trinet.operators.spellings import spelling_variants
from trinet.plans.graph_metrics import edge_distinct_by_graph
from trinet.storage import stored


def smallest_reachable(links):
    root = {x: x for link in links for x in link}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def modularity(edges, group):
    inside, ends = collections.Counter(), collections.Counter()
    for u, v in edges:
        inside[group[u]] += group[u] == group[v]
        ends[group[u]] += 1
        ends[group[v]] += 1
    return sum(inside[g] / len(edges) - (ends[g] / (2 * len(edges))) ** 2 for g in ends)


@pytest.mark.parametrize("task_links", [0, 1_000_000])
def test_pagerank_solves_its_equations(spark, task_links):
    rnd = random.Random(2)
    # Links back and forth, a ring, and a graph in which half of the vertices link to none.
    graphs = {"pair": {(0, 1), (1, 0)}, "ring": {(i, (i + 1) % 9) for i in range(9)},
              "mixed": {(rnd.randrange(20), rnd.randrange(40)) for _ in range(90)}}
    links = [(g, str(a), str(b)) for g, pairs in graphs.items() for a, b in pairs if a != b]
    found = pagerank(spark.createDataFrame(links, "graph_id STRING, u STRING, v STRING"), task_links=task_links).collect()
    for g in graphs:
        own = [(a, b) for x, a, b in links if x == g]
        names = sorted({v for link in own for v in link})
        step = np.zeros((len(names), len(names)))
        for a, b in own:
            step[names.index(b), names.index(a)] = 1
        out = step.sum(0)
        step = np.where(out > 0, step / np.maximum(out, 1), 1 / len(names))
        exact = np.linalg.solve(np.eye(len(names)) - 0.85 * step, np.full(len(names), 0.15 / len(names)))
        score = {r.vertex: r.score for r in found if r.graph_id == g}
        assert sorted(score) == names and np.allclose([score[n] for n in names], exact, rtol=1e-3)


def test_pagerank_of_large_graphs_ends_by_the_error_of_each_score(spark, monkeypatch):
    written = []
    monkeypatch.setattr(ranks, "stored", lambda df, name: written.append(name) or stored(df, name))
    links = [("g", str(i), str((i + 1) % 9)) for i in range(9)]
    found = pagerank(spark.createDataFrame(links, "graph_id STRING, u STRING, v STRING"), task_links=0).collect()
    assert np.allclose([r.score for r in found], 1 / 9, rtol=1e-3) and len(written) < 60


def test_hops_to_the_nearest_source(spark):
    rnd = random.Random(3)
    edges = helpers.simple([(str(rnd.randrange(90)), str(rnd.randrange(90))) for _ in range(80)] + [(f"c{i:02}", f"c{i + 1:02}") for i in range(30)])
    sources = {"1", "2", "3", "c00", "no edge"}
    adjacent = helpers.adjacency(edges)
    want, level, k = dict.fromkeys(adjacent), {s for s in sources if s in adjacent}, 0
    while level:
        want.update(dict.fromkeys(level, k))
        level, k = {n for v in level for n in adjacent[v] if want[n] is None}, k + 1
    found = hops_to_nearest(spark.createDataFrame(sorted(edges), "u STRING, v STRING"),
                            spark.createDataFrame([(s,) for s in sources] * 2, "vertex STRING"))
    assert {r.vertex: r.hops for r in found.collect()} == want and max(h or 0 for h in want.values()) == 30


def test_spelling_variants(spark):
    edges = [("g", "Ann", " ann "), ("g", "café", "CAFÉ"), ("g", "ann", "bob"), ("h", "ANN", "Bob"), ("h", "K", "K")]
    found = spelling_variants(spark.createDataFrame(edges, "graph_id STRING, u STRING, v STRING"), ["graph_id"])
    assert {tuple(r) for r in found.collect()} == {
        ("g", "Ann", "ann", 3), ("g", " ann ", "ann", 3), ("g", "ann", "ann", 3),
        ("g", "café", "café", 2), ("g", "CAFÉ", "café", 2), ("h", "K", "k", 2), ("h", "K", "k", 2),
    }
