"""Fewest steps from each vertex to the nearest of many sources."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trinet.operators.components import numbered_vertices
from trinet.storage import stored, work_dir


def hops_to_nearest(edges: DataFrame, sources: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., vertex, hops``: edges on the shortest path to a source; null when no path leads to one.

    ``edges`` is a simple graph, ``sources`` has the columns ``by..., vertex``.  Sources
    without an edge have no row.  All sources start at once and each round adds the
    vertices one step further.  In an undirected graph those neighbour only the last two
    rounds' vertices, so no round reads all that were reached.  Edges are stored by ranges
    of their first vertex, and a round reads only the ranges that hold its frontier.
    """
    by = list(by)
    vertices, links = numbered_vertices(edges, by)
    # Ids come from a sort: their upper bits number its partitions.
    part = F.shiftright("a", 33).cast("int")
    arcs = links.union(links.select("b", "a")).withColumn("part", part)
    path = work_dir(edges.sparkSession, "arcs")
    arcs.repartition("part", F.pmod(F.xxhash64("b"), F.lit(8))).write.partitionBy("part").parquet(path)
    arcs = edges.sparkSession.read.schema("a BIGINT, b BIGINT, part INT").parquet(path)
    frontier = stored(vertices.join(sources.select(*by, "vertex").distinct(), [*by, "vertex"]).select("id"), "frontier")
    levels = [frontier]
    while True:
        parts = [r[0] for r in frontier.select(F.shiftright("id", 33).cast("int")).distinct().collect()]
        if not parts:
            break
        near = arcs.where(F.col("part").isin(parts)).join(frontier.withColumnRenamed("id", "a"), "a", "left_semi")
        near = near.select(F.col("b").alias("id")).distinct()
        for level in levels[-2:]:
            near = near.join(level, "id", "left_anti")
        frontier = stored(near, "frontier")
        levels.append(frontier)
    reached = reduce(DataFrame.union, (level.withColumn("hops", F.lit(k)) for k, level in enumerate(levels)))
    return vertices.join(reached, "id", "left").select(*by, "vertex", "hops")
