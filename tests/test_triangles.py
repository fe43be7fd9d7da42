"""Triangle listing and its neighbourhood tables, against hand answers and brute force."""

import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import helpers
from trinet.operators.edges import simple_edges
from trinet.operators.metrics import vertex_profile
from trinet.operators.neighborhoods import closing_edges, forward_adjacency, wedges
from trinet.operators.triangles import (
    edge_triangle_support,
    oriented_edges,
    out_neighbours,
    triangle_counts,
    triangles,
    triangles_of,
)

# Small graphs by what they cover: their edges, in file order.
SAMPLES = {
    "single": "PQ QR PR",
    "repeats": "PQ QP PQ QR RP PS",
    "loops": "PP PQ QQ QR",
    "path": "PQ QR RS ST",
    "ring_with_chord": "PQ QR RS SP PR",
    "dense": "PQ PR PS PT QR QS QT RS RT ST",
    "half": "PQ QT TU",
    "other_half": "PT UQ SP",
}


def brute(name):
    return sorted("".join(t) for t in helpers.triangles(helpers.simple(SAMPLES[name].split())))


def edge_rows(spark, graphs):
    rows = [(g, pair[0], pair[1]) for g in graphs for pair in SAMPLES[g].split()]
    return spark.createDataFrame(rows, "graph_id STRING, src STRING, dst STRING")


def tri_set(rows, with_graph=False):
    if with_graph:
        return sorted((r.graph_id, r.a + r.b + r.c) for r in rows)
    return sorted(r.a + r.b + r.c for r in rows)


@pytest.mark.parametrize("name", sorted(SAMPLES))
def test_sample_graphs(spark, name):
    got = tri_set(triangles(edge_rows(spark, [name])).collect())
    assert got == brute(name)


def test_triangles_that_need_both_graphs(spark):
    df = edge_rows(spark, ["half", "other_half"])
    assert tri_set(triangles(df).collect()) == ["PQT", "QTU"]
    assert triangles(df, by=["graph_id"]).count() == 0


def test_repeated_graph_changes_nothing(spark):
    once = edge_rows(spark, ["single", "dense"])
    twice = once.unionByName(once)
    got = tri_set(triangles(twice, by=["graph_id"]).collect(), with_graph=True)
    assert got == [("dense", t) for t in brute("dense")] + [("single", "PQR")]


def test_empty_and_loop_only_input_keeps_schema(spark):
    df = spark.createDataFrame([("x", "a", "a"), ("x", None, "b")], "graph_id STRING, src STRING, dst STRING")
    out = triangles(df, by=["graph_id"])
    assert out.columns == ["graph_id", "a", "b", "c"]
    assert out.count() == 0
    assert triangle_counts(simple_edges(df)).collect()[0].triangles == 0


def random_graph(seed, n, p):
    rnd = random.Random(seed)
    ids = [str(rnd.choice([i, i * 10, f"v{i}", f"V{i}"])) for i in range(n)]
    rows = []
    for a, b in itertools.combinations(range(n), 2):
        if rnd.random() < p:
            s, d = (ids[a], ids[b]) if rnd.random() < 0.5 else (ids[b], ids[a])
            rows.append((s, d))
            if rnd.random() < 0.2:
                rows.append((d, s))
    rows += [(ids[0], ids[0]), (None, ids[1])]
    return rows


@settings(max_examples=5, deadline=None)
@given(seed=st.integers(0, 10_000), n=st.integers(3, 24), p=st.floats(0.1, 0.9))
def test_matches_brute_force(spark, seed, n, p):
    rows = random_graph(seed, n, p)
    df = spark.createDataFrame(rows, "src STRING, dst STRING")
    edges = simple_edges(df)
    want_edges = helpers.simple(rows)
    assert {(r.u, r.v) for r in edges.collect()} == want_edges
    want = helpers.triangles(want_edges)
    got = [(r.a, r.b, r.c) for r in triangles_of(edges).collect()]
    assert sorted(got) == sorted(want) and len(got) == len(set(got))
    adj = helpers.adjacency(want_edges)
    support = {(r.u, r.v): r.support for r in edge_triangle_support(edges).collect()}
    assert support == {(u, v): len(adj[u] & adj[v]) for u, v in want_edges}
    profile = {r.vertex: (r.degree, r.forward_degree, r.triangles) for r in vertex_profile(edges).collect()}
    assert profile == {
        x: (len(adj[x]), sum(1 for y in adj[x] if y > x), sum(1 for t in want if x in t)) for x in adj
    }
    assert {tuple(r) for r in wedges(edges).collect()} == helpers.wedges(want_edges)
    closing = {(r.b, r.c): list(r.apexes) for r in closing_edges(edges).collect()}
    want_closing = {}
    for a, b, c in sorted(want):
        want_closing.setdefault((b, c), []).append(a)
    assert closing == want_closing
    fwd = {r.u: list(r.neighbors) for r in forward_adjacency(edges).collect()}
    assert fwd == {x: sorted(y for y in adj[x] if y > x) for x in adj if any(y > x for y in adj[x])}


def test_hub_has_short_out_list(spark):
    # A hub with the smallest id joined to every vertex of a path: oriented by
    # id it would own every wedge; oriented by degree it owns almost none.
    n = 400
    path = [(f"p{i:04d}", f"p{i + 1:04d}") for i in range(n - 1)]
    hub = [("a-hub", f"p{i:04d}") for i in range(n)]
    df = spark.createDataFrame(path + hub, "src STRING, dst STRING")
    edges = simple_edges(df)
    m = edges.count()
    longest = out_neighbours(oriented_edges(edges)).select(F.max(F.size("outs"))).first()[0]
    assert longest <= (2 * m) ** 0.5
    assert triangles_of(edges).count() == n - 1


def test_plan_has_no_python_or_cartesian_steps(spark):
    df = spark.createDataFrame(random_graph(1, 12, 0.5), "src STRING, dst STRING")
    plan = triangles(df)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
