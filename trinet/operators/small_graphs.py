"""Many small graphs, each solved whole within one task.

A graph with few edges needs no rounds of joins: its edges travel once, to the task that
solves it together with others.  Graphs above that size are left to the distributed
operators, so no task ever holds more than one bounded graph beyond its usual share.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A graph with at most this many edges is solved within one task.
TASK_LINKS = 1_000_000
# Smaller graphs are solved together, about this many edges at a time.
GROUP_LINKS = 50_000
# Pairs of edges looked up at once while triangles are listed.
PAIRS_AT_ONCE = 4_000_000


class Graphs:
    """Some whole graphs as numbers: edge i joins ``a[i] < b[i]``.

    Vertices are numbered in the order of (graph, name) and edges in the order of
    their ends.  The same name in two graphs is two vertices.
    """

    def __init__(self, edges: pa.Table, by: Sequence[str]):
        self.by = list(by)
        graph = np.zeros(len(edges), np.int64)
        for c in self.by:
            codes = edges[c].combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False)
            graph = np.unique(graph * (len(edges) + 1) + codes, return_inverse=True)[1]
        names = pa.concat_arrays([*edges["u"].chunks, *edges["v"].chunks]).dictionary_encode()
        order = pc.sort_indices(names.dictionary).to_numpy()
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        at = np.r_[graph, graph] * len(order) + place[names.indices.to_numpy()]
        vertices, first, ends = np.unique(at, return_index=True, return_inverse=True)
        self.n = len(vertices)
        self._names = names.dictionary.take(pa.array(order[vertices % len(order)]))
        self._graphs = edges.select(self.by).take(pa.array(first % len(edges)))
        # The number of each vertex's graph, from 0 without gaps, and the first vertex of each graph.
        _, self.first, self.graph = np.unique(vertices // len(order), return_index=True, return_inverse=True)
        a, b = ends.reshape(2, -1)
        order = np.lexsort((b, a))
        self.a, self.b = a[order], b[order]

    def rows(self, of: np.ndarray, **columns) -> pa.Table:
        """A table with the graph of each vertex in ``of`` and the given columns."""
        graphs = self._graphs.take(pa.array(of))
        return pa.table({**{c: graphs[c] for c in self.by}, **columns})

    def name(self, vertices: np.ndarray) -> pa.Array:
        return self._names.take(pa.array(vertices))

    def degrees(self) -> tuple[np.ndarray, np.ndarray]:
        """Of every vertex: its neighbours, and those of a larger name."""
        forward = np.bincount(self.a, minlength=self.n)
        return forward + np.bincount(self.b, minlength=self.n), forward

    def triangles(self) -> tuple[np.ndarray, np.ndarray]:
        """Every triangle once: its corners (3, count) and its edges (3, count).

        Edges point from lower to higher degree.  The first two corners are the ends of
        the first edge, and triangles with the same first edge follow each other.
        """
        degree, _ = self.degrees()
        turned = degree[self.a] > degree[self.b]
        s, t = np.where(turned, self.b, self.a), np.where(turned, self.a, self.b)
        edge = np.lexsort((t, s))
        s, t = s[edge], t[edge]
        key = s * self.n + t
        start = np.searchsorted(s, np.arange(self.n + 1))
        pairs = np.r_[0, np.cumsum(np.diff(start)[t])]
        corners, edges, i = [np.empty((3, 0), np.int64)], [np.empty((3, 0), np.int64)], 0
        while i < len(s):
            j = max(i + 1, np.searchsorted(pairs, pairs[i] + PAIRS_AT_ONCE, "right") - 1)
            first = np.repeat(np.arange(i, j), np.diff(pairs[i : j + 1]))
            second = start[t[first]] + np.arange(pairs[i], pairs[j]) - pairs[first]
            wanted = s[first] * self.n + t[second]
            third = np.minimum(np.searchsorted(key, wanted), len(key) - 1)
            closed = key[third] == wanted
            first, second, third = first[closed], second[closed], third[closed]
            corners.append(np.stack([s[first], t[first], t[second]]))
            edges.append(edge[np.stack([first, second, third])])
            i = j
        return np.concatenate(corners, 1), np.concatenate(edges, 1)


def in_no_graph(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """The edges that name no graph, which :func:`solve_by_size` leaves out."""
    return edges.where(~F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in by)))


def solve_by_size(
    edges: DataFrame,
    by: Sequence[str],
    solve: Callable[[Graphs], pa.Table],
    columns: str,
    in_rounds: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """``by...`` and ``columns`` for every graph of the simple graphs ``by..., u, v``.

    ``solve`` gives the rows of some small graphs at once, ``in_rounds`` those of the
    graphs with more than ``TASK_LINKS`` edges.  Edges of no named graph are left out.
    ``edges`` are read more than once.
    """
    by = list(by)
    edges = edges.select(*by, "u", "v").dropna(subset=by)
    sizes = edges.groupBy(*by).agg(F.count(F.lit(1)).alias("links"))
    total, largest = sizes.agg(F.coalesce(F.sum("links"), F.lit(0)), F.coalesce(F.max("links"), F.lit(0))).first()
    small, large = edges, None
    if largest > TASK_LINKS:
        above = sizes.where(F.col("links") > TASK_LINKS).select(*by)
        small, large = edges.join(above, by, "left_anti"), edges.join(above, by, "left_semi")
    group = F.pmod(F.xxhash64(*by), F.lit(total // GROUP_LINKS + 1)).alias("_group")
    schema = ", ".join([*(f"`{c}` {edges.schema[c].dataType.simpleString()}" for c in by), columns])
    found = small.select(group, *by, "u", "v").groupBy("_group").applyInArrow(lambda rows: solve(Graphs(rows, by)), schema)
    return found if large is None else found.unionByName(in_rounds(large).select(*found.columns))
