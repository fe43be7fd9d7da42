"""Id-oriented neighbourhood tables: forward adjacency, wedges, closing edges.

These expose the intermediate structures of triangle listing when edges are
oriented by id (smaller endpoint first).  A wedge ``(a, b, c)`` is a pair of
edges ``a-b`` and ``a-c`` with ``a < b < c``; ``a`` is its apex and ``b-c`` its
closing edge.  All take a simple graph ``(by..., u, v)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trinet.operators.triangles import triangles_of


def forward_adjacency(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., u, neighbors``: the sorted array of ``u``'s larger neighbours."""
    by = list(by)
    return edges.groupBy(*by, "u").agg(F.sort_array(F.collect_list("v")).alias("neighbors"))


def wedges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., a, b, c``: every wedge, once.

    A self-join on the apex; the output itself is quadratic in a vertex's
    forward degree.  Adaptive execution splits the join partition of a hot
    apex across tasks.
    """
    by = list(by)
    x = edges.select(*by, F.col("u").alias("a"), F.col("v").alias("b"))
    y = edges.select(*by, F.col("u").alias("a"), F.col("v").alias("c"))
    return x.join(y, [*by, "a"]).where(F.col("b") < F.col("c")).select(*by, "a", "b", "c")


def closing_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., b, c, apexes``: edges closing at least one wedge, with sorted apexes.

    Built from the triangle list (each triangle ``a < b < c`` is exactly one
    closed wedge with apex ``a``), so no wedge is materialised.
    """
    by = list(by)
    return (
        triangles_of(edges, by)
        .groupBy(*by, "b", "c")
        .agg(F.sort_array(F.collect_list("a")).alias("apexes"))
    )
