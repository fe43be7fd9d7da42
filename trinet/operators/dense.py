"""Dense-subgraph operators built on the triangle list: trusses, triangle cores and
triangle-connected components.

A small graph is solved within one task.  For larger ones the operators are iterative.  Every round is a handful of joins and aggregations over
the triangle table, and its result is checkpointed (reliably, to the session's
checkpoint folder) so that lineage stays short and a lost executor recomputes
at most one round.  Loops stop when a round changes nothing; there is no
round cap.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trinet.operators.small_graphs import Graphs, solve_by_size
from trinet.operators.triangles import numbered_graph, support_in_rounds
from trinet.storage import checkpoint, stored


def _numbered_incidences(edges: DataFrame, by: Sequence[str], in_order: bool = False):
    """Triangles as integer pairs ``(tid, eid)``, plus the edge ids ``by..., u, v, eid``.

    Iterative jobs then shuffle two longs per incidence instead of the vertex
    ids (which may be long strings).  Every edge of the simple graph is
    numbered, including edges in no triangle, on request in the order of
    ``by..., u, v``.  Both tables are checkpointed, so the ids are fixed; incidences
    are partitioned by edge id for the joins that follow.
    """
    keys = [*by, "u", "v"]
    _, oriented, rows = numbered_graph(edges, by)
    oriented = oriented.orderBy(*keys) if in_order else oriented
    ids = checkpoint(oriented.withColumn("eid", F.monotonically_increasing_id()))
    tris = checkpoint(
        rows.select("s", "t", F.explode("common").alias("w")).withColumn("tid", F.monotonically_increasing_id())
    )
    sides = F.array(*(F.struct(F.col(x).alias("s"), F.col(y).alias("t")) for x, y in ("st", "sw", "tw")))
    inc = tris.select("tid", F.explode(sides).alias("e")).select("tid", "e.s", "e.t")
    inc = checkpoint(inc.join(ids.select("s", "t", "eid"), ["s", "t"]).select("tid", "eid").repartition("eid"))
    return inc, ids.select(*keys, "eid")


def _truss_round(inc: DataFrame, inc_by_tid: DataFrame, value: DataFrame, touched) -> DataFrame:
    """One h-index round: new ``eid, k`` for the edges that need it.

    With ``touched`` None every edge is recomputed.  Otherwise only edges in a
    triangle with a ``touched`` edge (one whose value just changed) can change,
    so only they and their triangles are read and shuffled; the semi-joins
    run on the copy of the incidences partitioned by the matching key.
    """
    tris, targets = inc, None
    if touched is not None:
        hot = inc.join(touched, "eid", "left_semi").select("tid")
        targets = inc_by_tid.join(hot, "tid", "left_semi").select("eid").distinct()
        their = inc.join(targets, "eid", "left_semi").select("tid").distinct()
        tris = inc_by_tid.join(their, "tid", "left_semi")
    per_tri = tris.join(value, "eid").groupBy("tid").agg(
        F.sort_array(F.collect_list(F.struct("k", "eid"))).alias("t")
    )
    t = F.col("t")
    # The smallest value of the other two edges of the triangle.
    offers = per_tri.select(
        F.explode(
            F.array(
                F.struct(t[0]["eid"].alias("eid"), t[1]["k"].alias("m")),
                F.struct(t[1]["eid"].alias("eid"), t[0]["k"].alias("m")),
                F.struct(t[2]["eid"].alias("eid"), t[0]["k"].alias("m")),
            )
        ).alias("o")
    ).select("o.eid", "o.m")
    if targets is not None:
        offers = offers.join(targets, "eid", "left_semi")
    hist = offers.groupBy("eid", "m").agg(F.count(F.lit(1)).alias("n"))
    start = F.struct(F.lit(0).cast("bigint").alias("seen"), F.lit(0).cast("bigint").alias("h"))
    h_index = F.aggregate(
        F.sort_array(F.collect_list(F.struct("m", "n")), asc=False),
        start,
        lambda acc, x: F.struct(
            (acc["seen"] + x["n"]).alias("seen"),
            F.greatest(acc["h"], F.least(x["m"], acc["seen"] + x["n"])).alias("h"),
        ),
        lambda acc: acc["h"],
    )
    return hist.groupBy("eid").agg(h_index.alias("k"))


# A round recomputes only the edges near changed ones once fewer than this
# share of the triangle edges changed in the previous round; before that a
# full round is cheaper than the semi-joins that find the active edges.
ACTIVE_SHARE = 0.125


# Large graphs lose their weak edges again as long as at most this share of the edges is left.
WORTH_PEELING = 0.9


def truss_numbers(edges: DataFrame, by: Sequence[str] = (), least: int = 2) -> DataFrame:
    """``by..., u, v, truss`` for every edge of a simple graph with a truss number of at least ``least``.

    The truss number of an edge is the largest ``k`` such that the edge
    belongs to the k-truss (every edge of it in at least ``k - 2`` triangles of
    it).  Computed with the local h-index iteration (Sariyuce, Seshadhri and
    Pinar, VLDB 2018): start from each edge's triangle support and repeatedly
    replace it by the h-index of ``min(other two edges)`` over its triangles.
    Values only decrease, and the fixed point is ``truss - 2``.  Edges in no
    triangle have truss 2.

    A round is: join incidences with edge values, gather the three values of
    each triangle, emit to each edge the smaller value of the other two, count
    per (edge, value) with map-side combining, and take the h-index of each
    edge's small value histogram with an array fold.  Every round updates all
    edges at once from the previous values, and late rounds, where few values
    still change, touch only the triangles around the changed edges.  The loop
    ends when a round changes no value.

    Small graphs are peeled each within one task instead.  With ``least`` above 2, large
    graphs first lose the edges in too few triangles, which often leaves a small graph.
    """
    if not by:
        return _truss_in_rounds(edges, by).where(F.col("truss") >= least)

    def in_rounds(large: DataFrame) -> DataFrame:
        if least < 3:
            return _truss_in_rounds(large, by)
        strong = support_in_rounds(large, by).where(F.col("support") >= least - 2)
        left = stored(strong.select(*by, "u", "v"), "strong_edges")
        if left.count() <= WORTH_PEELING * large.count():
            return truss_numbers(left, by, least)
        return _truss_in_rounds(left, by)

    found = solve_by_size(edges, by, _truss, "u STRING, v STRING, truss INT", in_rounds)
    if least > 2:
        return found.where(F.col("truss") >= least)
    unnamed = edges.where(~F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in by)))
    return found.unionByName(unnamed.select(*by, "u", "v", F.lit(2).alias("truss")))


def _truss(graphs: Graphs) -> pa.Table:
    """Peel edges level by level: those left when every edge is in k - 2 triangles form the k-truss."""
    tris, k = graphs.triangles()[1], 2
    truss = np.full(len(graphs.a), k, np.int32)
    while tris.size:
        support = np.bincount(tris.ravel(), minlength=len(truss))
        left = support > 0
        k = max(k, support[left].min() + 2)
        truss[left] = k
        tris = tris[:, (support[tris] > k - 2).all(0)]
    return graphs.rows(graphs.a, u=graphs.name(graphs.a), v=graphs.name(graphs.b), truss=truss)


def _truss_in_rounds(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    by = list(by)
    keys = [*by, "u", "v"]
    inc, ids = _numbered_incidences(edges, by)
    inc_by_tid = checkpoint(inc.repartition("tid"))
    value = checkpoint(inc.groupBy("eid").agg(F.count(F.lit(1)).alias("k")))
    edge_count = value.count()
    touched = None
    while edge_count:
        fresh = _truss_round(inc, inc_by_tid, value, touched)
        changed = checkpoint(
            fresh.join(value.withColumnRenamed("k", "old"), "eid")
            .where(F.col("k") != F.col("old"))
            .select("eid", "k")
        )
        n_changed = changed.count()
        if not n_changed:
            break
        value = checkpoint(
            value.join(changed.withColumnRenamed("k", "new"), "eid", "left").select(
                "eid", F.coalesce("new", "k").alias("k")
            )
        )
        touched = changed.select("eid") if n_changed < ACTIVE_SHARE * edge_count else None
    return ids.join(value, "eid", "left").select(
        *keys, (F.coalesce("k", F.lit(0)) + 2).cast("int").alias("truss")
    )


def triangle_core(edges: DataFrame, by: Sequence[str] = (), k: int = 3) -> DataFrame:
    """``by..., vertex, triangles``: the largest vertex set whose members each lie
    in at least ``k`` triangles of the subgraph it induces.

    Peels vertices with fewer than ``k`` triangles among the survivors until
    none is left to remove; triangles touching a removed vertex are dropped.

    Peeling is incremental.  Triangles are numbered once and kept twice:
    partitioned by triangle id, and as corners partitioned by vertex.  A
    round reads only the triangles of the vertices it removes, keeps those
    whose corners were all still alive (the others were dropped earlier),
    and subtracts them from the per-vertex counts.  Each vertex is removed
    once, so all rounds together read each triangle at most three times.

    Small graphs are peeled each within one task instead.  Large graphs first lose the edges
    in no triangle and those of vertices in too few, as long as that makes them much smaller.
    """
    if not by:
        return _core_in_rounds(edges, by, k)

    def in_rounds(large: DataFrame) -> DataFrame:
        closed = stored(support_in_rounds(large, by).where(F.col("support") > 0), "closed_edges")
        # Two edges of each triangle of a vertex lead to it.
        ends = closed.select(*by, F.explode(F.array("u", "v")).alias("x"), "support")
        strong = ends.groupBy(*by, "x").agg(F.sum("support").alias("n")).where(F.col("n") >= 2 * k).select(*by, "x")
        left = closed.select(*by, "u", "v")
        for end in "uv":
            left = left.join(strong.withColumnRenamed("x", end), [*by, end], "left_semi")
        left = stored(left, "strong_edges")
        if left.count() <= WORTH_PEELING * large.count():
            return triangle_core(left, by, k)
        return _core_in_rounds(left, by, k)

    return solve_by_size(edges, by, lambda graphs: _core(graphs, k), "vertex STRING, triangles BIGINT", in_rounds)


def _core(graphs: Graphs, k: int) -> pa.Table:
    corners = graphs.triangles()[0]
    while True:
        count = np.bincount(corners.ravel(), minlength=graphs.n)
        kept = (count[corners] >= k).all(0)
        if kept.all():
            found = np.flatnonzero(count)
            return graphs.rows(found, vertex=graphs.name(found), triangles=count[found])
        corners = corners[:, kept]


def _core_in_rounds(edges: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    vertices, _, rows = numbered_graph(edges, by)

    def corners_of(tris):
        return tris.select("tid", F.explode(F.array("s", "t", "w")).alias("id"))

    tris = checkpoint(
        rows.select("s", "t", F.explode("common").alias("w"))
        .withColumn("tid", F.monotonically_increasing_id()).repartition("tid")
    )
    corners = checkpoint(corners_of(tris).repartition("id"))
    count = checkpoint(corners.groupBy("id").agg(F.count(F.lit(1)).alias("triangles")))
    while True:
        # A filter over the checkpointed counts: cheap to read again in both joins.
        weak = count.where(F.col("triangles") < k).select("id")
        if weak.isEmpty():
            break
        hit = corners.join(weak, "id", "left_semi").select("tid").distinct()
        touched = tris.join(hit, "tid", "left_semi")
        gone_before = corners_of(touched).join(count, "id", "left_anti").select("tid")
        lost = touched.join(gone_before, "tid", "left_anti")
        minus = corners_of(lost).groupBy("id").agg(F.count(F.lit(1)).alias("lost"))
        count = checkpoint(
            count.join(weak, "id", "left_anti")
            .join(minus, "id", "left")
            .select("id", (F.col("triangles") - F.coalesce("lost", F.lit(0))).alias("triangles"))
        )
    left = count.where(F.col("triangles") > 0)
    return vertices.drop("degree", "forward_degree").join(left, "id").select(*by, "vertex", "triangles")


def triangle_components(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., u, v, comp_u, comp_v``: triangle-connected components of edges.

    Two triangles are adjacent when they share an edge; every edge lying in a
    triangle gets the smallest edge ``(comp_u, comp_v)`` of its component.

    Edges get numeric ids in ``(by..., u, v)`` order (one sort), so the smallest
    id of a component is its smallest edge.  Rounds of min-label propagation
    over triangles then run on integer pairs: every edge and every label seen
    in a triangle is hooked to the triangle's smallest label, and labels follow
    their own label once more (pointer jumping), so long chains of triangles
    collapse in few rounds.  Labels only decrease; the loop ends when a round
    changes none.  Small graphs take the same rounds each within one task.
    """
    if not by:
        return _components_in_rounds(edges, by)
    return solve_by_size(
        edges, by, _components, "u STRING, v STRING, comp_u STRING, comp_v STRING",
        lambda large: _components_in_rounds(large, by),
    )


def _components(graphs: Graphs) -> pa.Table:
    tris = graphs.triangles()[1]
    label = np.arange(len(graphs.a))
    while True:
        seen = label[tris]
        smallest = np.broadcast_to(seen.min(0), tris.shape)
        after = label.copy()
        np.minimum.at(after, tris, smallest)
        np.minimum.at(after, seen, smallest)
        after = after[after]
        if (after == label).all():
            break
        label = after
    found = np.unique(tris)
    ends = {"u": graphs.a[found], "v": graphs.b[found], "comp_u": graphs.a[label[found]], "comp_v": graphs.b[label[found]]}
    return graphs.rows(graphs.a[found], **{c: graphs.name(x) for c, x in ends.items()})


def _components_in_rounds(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    by = list(by)
    keys = [*by, "u", "v"]
    inc, ids = _numbered_incidences(edges, by, in_order=True)
    label = checkpoint(inc.select("eid").distinct().withColumn("l", F.col("eid")))
    while True:
        seen = inc.join(label, "eid")
        smallest = seen.groupBy("tid").agg(F.min("l").alias("m"))
        offers = seen.join(smallest, "tid")
        hooks = (
            offers.select(F.col("eid").alias("x"), "m")
            .unionByName(offers.select(F.col("l").alias("x"), "m"))
            .groupBy("x")
            .agg(F.min("m").alias("h"))
        )
        own = hooks.select(F.col("x").alias("eid"), F.col("h").alias("h_self"))
        via = hooks.select(F.col("x").alias("l"), F.col("h").alias("h_label"))
        hooked = (
            label.join(own, "eid", "left")
            .join(via, "l", "left")
            .select("eid", F.least("l", F.coalesce("h_self", "l"), F.coalesce("h_label", "l")).alias("l"))
        )
        hop = hooked.select(F.col("eid").alias("l"), F.col("l").alias("l2"))
        jumped = hooked.join(hop, "l", "left").select(
            "eid", F.least("l", F.coalesce("l2", "l")).alias("l")
        )
        nxt = checkpoint(jumped)
        changed = (
            nxt.join(label.withColumnRenamed("l", "old"), "eid")
            .where(F.col("l") != F.col("old"))
            .limit(1)
            .count()
        )
        label = nxt
        if not changed:
            break
    comp = ids.select(F.col("eid").alias("l"), F.col("u").alias("comp_u"), F.col("v").alias("comp_v"))
    return (
        ids.join(label, "eid")
        .join(comp, "l")
        .select(*keys, "comp_u", "comp_v")
    )


def truss_communities(edges: DataFrame, by: Sequence[str] = (), k: int = 5) -> DataFrame:
    """``by..., u, v, comp_u, comp_v``: the k-truss communities of every graph.

    The edges of the k-truss (truss number at least ``k``) are grouped into
    communities of k-truss triangles linked through shared edges (Huang et
    al., SIGMOD 2014), each labelled by its smallest edge.  With ``k >= 3``
    every k-truss edge lies in a triangle of the k-truss, so every one of them
    gets a community; edges outside the k-truss have no row.  The k-truss is
    materialised once, then :func:`triangle_components` runs on it.
    """
    if k < 3:
        raise ValueError("truss communities need k >= 3")
    by = list(by)
    core = stored(truss_numbers(edges, by, least=k).select(*by, "u", "v"), "truss_edges")
    return triangle_components(core, by)
