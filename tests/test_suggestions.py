"""Friend suggestions against a brute-force count on small graphs built here."""

import collections
import itertools
import random

import pytest

from trinet.operators.edges import simple_edges
from trinet.operators.suggestions import suggestions


def brute_force(rows, max_degree, k=10):
    """Ranked suggestions by direct enumeration of every vertex pair."""
    graphs = collections.defaultdict(lambda: collections.defaultdict(set))
    for g, s, d in rows:
        if s is None or d is None or s == d:
            continue
        graphs[g][s].add(d)
        graphs[g][d].add(s)
    out = set()
    for g, adj in graphs.items():
        counted = {z for z, n in adj.items() if len(n) <= max_degree}
        for x in adj:
            cands = []
            for y in adj:
                if y == x or y in adj[x]:
                    continue
                common = len(adj[x] & adj[y] & counted)
                if common:
                    cands.append((-common, y))
            for rank, (neg, y) in enumerate(sorted(cands)[:k], start=1):
                out.add((g, x, rank, y, -neg))
    return out


def run(spark, rows, max_degree, k=10):
    df = spark.createDataFrame(rows, "graph_id STRING, src STRING, dst STRING")
    got = suggestions(simple_edges(df, by=["graph_id"]), ["graph_id"], max_degree, k)
    assert got.columns == ["graph_id", "vertex", "rank", "suggestion", "common"]
    return {tuple(r) for r in got.collect()}


def hub_graph():
    # A hub joined to 14 leaves, a few leaf-leaf edges, a second tenant that
    # repeats some ids, and odd rows: nulls, a loop, repeats, reversed rows,
    # ids differing only by case.
    rows = [("t1", "hub", f"v{i:02d}") for i in range(14)]
    rows += [("t1", "v00", "v01"), ("t1", "v01", "v02"), ("t1", "v02", "v03"), ("t1", "v03", "v00")]
    rows += [("t1", "v05", "V05"), ("t1", "V05", "v06"), ("t1", "v06", "v05")]
    rows += [("t1", None, "v00"), ("t1", "v07", None), ("t1", "v08", "v08"), ("t1", "v01", "v00")]
    rows += [("t2", "v00", "v01"), ("t2", "v01", "v02"), ("t2", "v02", "v00"), ("t2", "v02", "w")]
    return rows


@pytest.mark.parametrize("max_degree", [1000, 4, 2])
def test_matches_brute_force_with_hub(spark, max_degree):
    rows = hub_graph()
    assert run(spark, rows, max_degree) == brute_force(rows, max_degree)


def test_ties_break_by_id_and_cut_is_not_symmetric(spark):
    rows = hub_graph()
    got = run(spark, rows, 1000)
    # v13 shares only the hub with the other leaves: every candidate has
    # common 1, so its ten suggestions are the ten smallest other leaves.
    v13 = sorted((r[2], r[3], r[4]) for r in got if r[:2] == ("t1", "v13"))
    assert [s for _, s, _ in v13] == [f"v{i:02d}" for i in range(10)]
    assert {c for _, _, c in v13} == {1}
    # V05 (upper case) is a separate vertex that does not touch the hub.
    v05 = {r[3]: r[4] for r in got if r[:2] == ("t1", "V05")}
    assert "v05" not in v05 and v05["hub"] == 2
    # v13 is never suggested to v00, whose ten slots fill with smaller ids.
    assert not any(r[:2] == ("t1", "v00") and r[3] == "v13" for r in got)


def test_random_graphs(spark):
    rng = random.Random(7)
    rows = []
    for g in ("a", "b", "c"):
        verts = [f"{g}{i}" for i in range(25)]
        for s, d in itertools.combinations(verts, 2):
            if rng.random() < 0.18:
                rows.append((g, s, d) if rng.random() < 0.5 else (g, d, s))
    for bound in (1000, 5):
        assert run(spark, rows, bound, k=3) == brute_force(rows, bound, k=3)
