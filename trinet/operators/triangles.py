"""Triangle listing and counting.

Plan (Schank and Wagner 2005; Suri and Vassilvitskii 2011):

1. compute every vertex's degree in the simple graph;
2. orient each edge from the lower to the higher ``(degree, id)``; no vertex
   then has more than ``sqrt(2m)`` out-neighbours, however skewed the graph;
3. collect each vertex's out-neighbours into an array;
4. for each oriented edge ``s -> t`` intersect the arrays of ``s`` and ``t``;
   every common out-neighbour ``w`` closes the triangle ``{s, t, w}``, which is
   found exactly once (at its lowest-ranked vertex).

Total work and shuffle volume are ``O(m^1.5)``; a hub adjacent to a third of
all edges is ranked last and so owns a short array.  Only the final rows are
re-sorted into ``a < b < c`` by id.

All functions take a simple graph ``(by..., u, v)`` with ``u < v`` (see
:func:`trinet.operators.edges.simple_edges`) unless stated otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trinet.functions.order import sort3
from trinet.operators.edges import simple_edges
from trinet.operators.small_graphs import Graphs, in_no_graph, solve_by_size
from trinet.storage import stored


def vertex_degrees(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., vertex, degree, forward_degree`` for every vertex with an edge.

    ``forward_degree`` counts neighbours with a larger id.  Partial
    aggregation combines a hub's rows map-side before the shuffle.
    """
    by = list(by)
    ends = F.array(
        F.struct(F.col("u").alias("vertex"), F.lit(1).alias("fwd")),
        F.struct(F.col("v").alias("vertex"), F.lit(0).alias("fwd")),
    )
    return (
        edges.select(*by, F.explode(ends).alias("e"))
        .groupBy(*by, F.col("e.vertex").alias("vertex"))
        .agg(F.count(F.lit(1)).alias("degree"), F.sum("e.fwd").cast("bigint").alias("forward_degree"))
    )


def oriented_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., s, t``: every edge pointed from lower to higher ``(degree, id)``."""
    by = list(by)
    deg = vertex_degrees(edges, by)
    du = deg.select(*by, F.col("vertex").alias("u"), F.col("degree").alias("du"))
    dv = deg.select(*by, F.col("vertex").alias("v"), F.col("degree").alias("dv"))
    # u < v already, so on equal degrees u comes first.
    first = F.col("du") <= F.col("dv")
    return (
        edges.join(du, [*by, "u"])
        .join(dv, [*by, "v"])
        .select(
            *by,
            F.when(first, F.col("u")).otherwise(F.col("v")).alias("s"),
            F.when(first, F.col("v")).otherwise(F.col("u")).alias("t"),
        )
    )


def out_neighbours(oriented: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., s, outs``: the out-neighbour array of every vertex with one."""
    by = list(by)
    return oriented.groupBy(*by, "s").agg(F.collect_list("t").alias("outs"))


def closing_rows(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., s, t, common``: edges with the vertices closing them, every triangle once.

    Small graphs are solved each within one task; see :func:`closing_rows_and_outs` for
    the others, and for edges that belong to no graph of their own.
    """
    if not by:
        return closing_rows_and_outs(edges)[0]
    return solve_by_size(
        edges, by, _closing_rows, "s STRING, t STRING, common ARRAY<STRING>",
        lambda large: closing_rows_and_outs(large, by)[0],
    )


def _closing_rows(graphs: Graphs) -> pa.Table:
    (s, t, w), (edge, _, _) = graphs.triangles()
    first = np.flatnonzero(np.r_[True, edge[1:] != edge[:-1]][: len(edge)])
    common = pa.ListArray.from_arrays(pa.array(np.r_[first, len(edge)], pa.int32()), graphs.name(w))
    return graphs.rows(s[first], s=graphs.name(s[first]), t=graphs.name(t[first]), common=common)


def closing_rows_and_outs(edges: DataFrame, by: Sequence[str] = ()):
    """``by..., s, t, common``: for each oriented edge, the vertices closing it.

    ``common`` holds the out-neighbours shared by ``s`` and ``t``; each element
    is one triangle, so ``sum(size(common))`` counts triangles without listing
    them.  Edges whose head has no out-neighbour have no row.  Runs one job
    to store the out-neighbour arrays.
    """
    by = list(by)
    # The arrays are joined with themselves: materialise them once
    # instead of computing degrees and orientation twice.
    outs = stored(out_neighbours(oriented_edges(edges, by), by), "out_neighbours")
    return _closed(outs, by), outs


def _closed(outs: DataFrame, by: Sequence[str]) -> DataFrame:
    heads = outs.select(*by, "s", "outs", F.explode("outs").alias("t"))
    tails = outs.select(*by, F.col("s").alias("t"), F.col("outs").alias("outs_t"))
    return heads.join(tails, [*by, "t"]).select(
        *by, "s", "t", F.array_intersect("outs", "outs_t").alias("common")
    )


def numbered_graph(edges: DataFrame, by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Vertices, edges and closing rows of large graphs, with numbers in place of names.

    Vertices are ``by..., vertex, degree, forward_degree, id``, edges ``by..., u, v, s, t``
    and closing rows ``s, t, common`` as those of :func:`closing_rows_and_outs`, where
    ``s``, ``t`` and ``common`` hold ids.  So no name travels with a triangle.
    """
    by = list(by)
    vertices = stored(vertex_degrees(edges, by).withColumn("id", F.monotonically_increasing_id()), "vertices")
    ends = [vertices.select(*by, F.col("vertex").alias(x), F.struct("degree", "id").alias(f"_{x}")) for x in "uv"]
    first = F.col("_u.degree") <= F.col("_v.degree")
    s, t = F.when(first, F.col("_u.id")).otherwise(F.col("_v.id")), F.when(first, F.col("_v.id")).otherwise(F.col("_u.id"))
    oriented = edges.join(ends[0], [*by, "u"]).join(ends[1], [*by, "v"]).select(*by, "u", "v", s.alias("s"), t.alias("t"))
    outs = stored(out_neighbours(oriented.select("s", "t")), "out_neighbours")
    return vertices, oriented, _closed(outs, []).where(F.size("common") > 0)


def profile_in_rounds(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., vertex, degree, forward_degree, triangles`` of every vertex, by joins."""
    vertices, _, rows = numbered_graph(edges, by)
    counts = rows.select(F.explode(_corners(F.size("common").cast("bigint"))).alias("c")).groupBy(
        F.col("c.x").alias("id")).agg(F.sum("c.n").alias("triangles"))
    return vertices.join(counts, "id", "left").select(
        *by, "vertex", "degree", "forward_degree", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")
    )


def _corners(n):
    """Each closing row credits its edge's ends with all its triangles and each closing vertex with one."""
    one = F.lit(1).cast("bigint")
    return F.concat(
        F.array(F.struct(F.col("s").alias("x"), n.alias("n")), F.struct(F.col("t").alias("x"), n.alias("n"))),
        F.transform("common", lambda w: F.struct(w.alias("x"), one.alias("n"))),
    )


def triangles_of(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., a, b, c`` with ``a < b < c``: every triangle of a simple graph, once."""
    by = list(by)
    rows = closing_rows(edges, by).where(F.size("common") > 0)
    found = rows.select(*by, "s", "t", F.explode("common").alias("w"))
    a, b, c = sort3(F.col("s"), F.col("t"), F.col("w"))
    return found.select(*by, a.alias("a"), b.alias("b"), c.alias("c"))


def triangles(
    df: DataFrame, src: str = "src", dst: str = "dst", by: Sequence[str] = ()
) -> DataFrame:
    """Every triangle of the undirected graph(s) given by raw edges.

    Loops, null endpoints, repeats and both directions are cleaned first.
    """
    return triangles_of(simple_edges(df, src, dst, by), by)


def triangle_counts(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., triangles`` for every graph with at least one edge (0 allowed).

    Small graphs are counted each within one task.
    """
    by = list(by)
    third = F.coalesce((F.sum("triangles") / 3).cast("bigint"), F.lit(0).cast("bigint")).alias("triangles")
    if not by:
        return profile_in_rounds(edges).agg(third)
    found = solve_by_size(
        edges, by, _counts, "triangles BIGINT", lambda large: profile_in_rounds(large, by).groupBy(*by).agg(third)
    )
    unnamed = in_no_graph(edges, by).select(*by).distinct()
    return found.unionByName(unnamed.withColumn("triangles", F.lit(0).cast("bigint")))


def _counts(graphs: Graphs) -> pa.Table:
    corners, _ = graphs.triangles()
    return graphs.rows(graphs.first, triangles=np.bincount(graphs.graph[corners[0]], minlength=len(graphs.first)))


def vertex_triangle_counts(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., vertex, triangles`` for every vertex with an edge (0 allowed)."""
    by = list(by)
    rows = closing_rows(edges, by).where(F.size("common") > 0)
    n = F.size("common").cast("bigint")
    found = rows.select(*by, F.explode(_corners(n)).alias("c")).select(*by, F.col("c.x").alias("vertex"), "c.n")
    zero = F.lit(0).cast("bigint")
    ends = edges.select(*by, F.explode(F.array("u", "v")).alias("vertex"), zero.alias("n"))
    return found.unionByName(ends).groupBy(*by, "vertex").agg(F.sum("n").alias("triangles"))


def edge_triangle_support(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., u, v, support``: triangles containing each edge (0 allowed)."""
    by = list(by)
    if not by:
        return support_in_rounds(edges, by)
    found = solve_by_size(
        edges, by, _support, "u STRING, v STRING, support BIGINT", lambda large: support_in_rounds(large, by)
    )
    unnamed = in_no_graph(edges, by).select(*by, "u", "v", F.lit(0).cast("bigint").alias("support"))
    return found.unionByName(unnamed)


def _support(graphs: Graphs) -> pa.Table:
    support = np.bincount(graphs.triangles()[1].ravel(), minlength=len(graphs.a))
    return graphs.rows(graphs.a, u=graphs.name(graphs.a), v=graphs.name(graphs.b), support=support)


def support_in_rounds(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The rows of :func:`edge_triangle_support`, by joins."""
    _, oriented, rows = numbered_graph(edges, by)
    one = F.lit(1).cast("bigint")

    def edge(x, y, n):
        return F.struct(x.alias("s"), y.alias("t"), n.alias("n"))

    # The closing edge gets all its triangles; both other sides of each get one.
    s, t = F.col("s"), F.col("t")
    credits = F.concat(
        F.array(edge(s, t, F.size("common").cast("bigint"))),
        F.transform("common", lambda w: edge(s, w, one)),
        F.transform("common", lambda w: edge(t, w, one)),
    )
    found = rows.select(F.explode(credits).alias("c")).groupBy("c.s", "c.t").agg(F.sum("c.n").alias("support"))
    return oriented.join(found, ["s", "t"], "left").select(
        *by, "u", "v", F.coalesce("support", F.lit(0)).cast("bigint").alias("support")
    )


def triangle_lists(tris: DataFrame, by: Sequence[str]) -> DataFrame:
    """``by..., triangles``: one row per graph with its sorted triangle array.

    The whole list of a graph sits in one row, so this suits many small
    graphs; keep the flat rows of :func:`triangles_of` for very large ones.
    """
    by = list(by)
    return tris.groupBy(*by).agg(
        F.sort_array(F.collect_list(F.struct("a", "b", "c"))).alias("triangles")
    )
