"""Graphs solved within one task and in rounds over joins give the same rows."""

import pytest
from pyspark.sql import functions as F

from tests.test_dense import random_rows
from trinet.operators import dense, small_graphs
from trinet.operators.dense import triangle_components, triangle_core, truss_numbers
from trinet.operators.edges import simple_edges
from trinet.operators.metrics import vertex_profile
from trinet.operators.triangles import edge_triangle_support, triangle_counts, triangles_of

OPERATORS = [vertex_profile, triangle_counts, triangles_of, edge_triangle_support, truss_numbers, triangle_core, triangle_components]


@pytest.mark.parametrize("operator", OPERATORS)
def test_small_and_large_graphs_agree(spark, monkeypatch, operator):
    # Made-up graphs: one of 20 vertices beside two sparser ones, one of them without a triangle.
    rows = random_rows(5) + [("big", f"é{i}", f"Z{j}") for i in range(9) for j in range(9)]
    rows += [("big", "é1", "é2"), ("big", "Z1", "Z2"), ("path", "a", "b"), ("path", "b", "c")]
    edges = simple_edges(spark.createDataFrame(rows, "graph_id STRING, src STRING, dst STRING"), by=["graph_id"]).cache()
    found = {}
    for limit in (60, 1000):  # the largest in rounds, none in rounds
        monkeypatch.setattr(small_graphs, "TASK_LINKS", limit)
        found[limit] = sorted(map(tuple, operator(edges, ["graph_id"]).collect()))
    assert found[60] and found[60] == found[1000]


def test_weak_edges_leave_small_graphs(spark, monkeypatch):
    # Made-up graph: a dense block of 9 vertices with a long tail of triangles and a longer one of single edges.
    rows = [("g", f"a{i}", f"a{j}") for i in range(9) for j in range(i)] + [("g", "a0", "t0"), ("g", "p0", "a1")]
    rows += [("g", f"t{i}", f"t{i + d}") for i in range(30) for d in (1, 2)] + [("g", f"p{i}", f"p{i + 1}") for i in range(80)]
    edges = simple_edges(spark.createDataFrame(rows, "graph_id STRING, src STRING, dst STRING"), by=["graph_id"]).cache()
    full = truss_numbers(edges, ["graph_id"]).where("truss >= 5")
    core = triangle_core(edges, ["graph_id"])
    want = [sorted(map(tuple, df.collect())) for df in (full, core)]
    monkeypatch.setattr(small_graphs, "TASK_LINKS", 150)

    def unwanted(*_):
        raise AssertionError("a small graph takes rounds of joins")

    monkeypatch.setattr(dense, "_truss_in_rounds", unwanted)
    monkeypatch.setattr(dense, "_core_in_rounds", unwanted)
    found = truss_numbers(edges, ["graph_id"], least=5), triangle_core(edges, ["graph_id"])
    assert [sorted(map(tuple, df.collect())) for df in found] == want and len(want[0]) == 36


@pytest.mark.parametrize("limit", [0, 1000])
def test_strong_edges_are_those_of_the_full_decomposition(spark, monkeypatch, limit):
    edges = simple_edges(spark.createDataFrame(random_rows(5), "graph_id STRING, src STRING, dst STRING"), by=["graph_id"]).cache()
    full = sorted(map(tuple, truss_numbers(edges, ["graph_id"]).collect()))
    monkeypatch.setattr(small_graphs, "TASK_LINKS", limit)
    for least in (3, 4):
        found = truss_numbers(edges, ["graph_id"], least).collect()
        assert sorted(map(tuple, found)) == [r for r in full if r[-1] >= least]


def test_small_graphs_shuffle_no_neighbour_arrays(spark):
    edges = spark.createDataFrame([("g", "a", "b"), ("g", "b", "c"), ("g", "a", "c")], "graph_id STRING, u STRING, v STRING")
    plan = triangles_of(edges, ["graph_id"])._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
    assert triangles_of(edges, ["graph_id"]).select(F.concat("a", "b", "c")).first()[0] == "abc"


@pytest.mark.parametrize("operator", [vertex_profile, triangle_counts, edge_triangle_support])
def test_statistics_of_small_graphs_need_no_second_sum(spark, operator):
    rows = [("g", "a", "b"), ("g", "b", "c"), ("g", "a", "c"), ("h", "a", "b"), (None, "a", "b")]
    found = operator(spark.createDataFrame(rows, "graph_id STRING, u STRING, v STRING"), ["graph_id"])
    assert "common" not in found._jdf.queryExecution().optimizedPlan().toString()
    most = {r[0]: r[-1] for r in found.collect()}
    assert most == {"g": 1, "h": 0, None: 0}
