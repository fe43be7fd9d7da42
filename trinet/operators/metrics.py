"""Per-vertex and per-graph triangle statistics.

Everything is derived from :func:`vertex_profile`, which returns degree, forward
degree and triangle count of every vertex.  The edges of a small graph travel once, to
the task that counts all three; large graphs take joins on numbered vertices.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trinet.operators.small_graphs import Graphs, in_no_graph, solve_by_size
from trinet.operators.triangles import profile_in_rounds, vertex_degrees


def vertex_profile(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., vertex, degree, forward_degree, triangles`` for every vertex with an edge."""
    by = list(by)
    if not by:
        return profile_in_rounds(edges)
    found = solve_by_size(
        edges, by, _profile, "vertex STRING, degree BIGINT, forward_degree BIGINT, triangles BIGINT",
        lambda large: profile_in_rounds(large, by),
    )
    unnamed = vertex_degrees(in_no_graph(edges, by), by)
    return found.unionByName(unnamed.withColumn("triangles", F.lit(0).cast("bigint")))


def _profile(graphs: Graphs) -> pa.Table:
    every, (degree, forward) = np.arange(graphs.n), graphs.degrees()
    triangles = np.bincount(graphs.triangles()[0].ravel(), minlength=graphs.n)
    return graphs.rows(every, vertex=graphs.name(every), degree=degree, forward_degree=forward, triangles=triangles)


def pairs(degree) -> "F.Column":
    """Number of neighbour pairs of a vertex: d (d - 1) / 2."""
    return (degree * (degree - 1) / 2).cast("bigint")


def clustering(triangles, degree):
    """Local clustering coefficient; null below degree 2."""
    return F.when(degree >= 2, triangles / (degree * (degree - 1) / 2.0))


def graph_triangle_stats(profile: DataFrame, by: Sequence[str]) -> DataFrame:
    """``by..., vertices, edges, triangles, triples`` from a vertex profile.

    Each triangle is counted at its three vertices and each edge at its two
    ends, so the sums are divided back; the division is exact.
    """
    by = list(by)
    return profile.groupBy(*by).agg(
        F.count(F.lit(1)).alias("vertices"),
        (F.sum("degree") / 2).cast("bigint").alias("edges"),
        (F.sum("triangles") / 3).cast("bigint").alias("triangles"),
        F.sum(pairs(F.col("degree"))).cast("bigint").alias("triples"),
    )
