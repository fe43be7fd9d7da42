"""Friend-of-friend suggestions: non-neighbours ranked by the neighbours they share.

For a vertex ``x``, a candidate is a vertex ``y <> x`` not joined to ``x`` that
shares at least one counted neighbour with it; adding the edge ``x-y`` would
close one triangle per shared neighbour.  Candidates are ranked by the number
of shared neighbours, descending, then by ``y`` ascending (code point order).

Only neighbours of degree at most ``max_degree`` are counted.  A shared
neighbour ``z`` links every pair of its neighbours, so counting through ``z``
costs ``deg(z)**2`` pair rows; the bound keeps that cost at most
``max_degree**2`` per vertex and ``2 * edges * max_degree`` in total, instead of
the square of the largest hub's degree.  When the bound is at least the
largest degree of the graph, every shared neighbour counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def suggestions(
    edges: DataFrame, by: Sequence[str] = (), max_degree: int = 1000, k: int = 10
) -> DataFrame:
    """``by..., vertex, rank, suggestion, common`` for the first ``k`` candidates of each vertex.

    ``edges`` is a simple graph ``(by..., u, v)``.  Vertices without a
    candidate have no row.

    Plan: both directions of every edge as ``(x, z)`` spokes; the degree of
    each ``z`` by a map-side combined count; spokes of low-degree centres kept
    by a semi-join on ``(by, z)``, whose partitioning the self-join on ``z``
    reuses; pair counts combined map-side on ``(by, x, y)``; existing edges
    removed by an anti-join; and the first ``k`` per vertex by a row-number
    limit, which Spark applies per map partition before the shuffle on
    ``(by, x)`` (so a vertex with many candidates sends at most ``k`` rows
    per map task to the final sort).
    """
    by = list(by)
    spokes = edges.select(*by, F.col("u").alias("x"), F.col("v").alias("z")).unionByName(
        edges.select(*by, F.col("v").alias("x"), F.col("u").alias("z"))
    )
    centres = (
        spokes.groupBy(*by, "z")
        .agg(F.count(F.lit(1)).alias("degree"))
        .where(F.col("degree") <= max_degree)
        .select(*by, "z")
    )
    counted = spokes.join(centres, [*by, "z"], "left_semi")
    pairs = counted.join(counted.withColumnRenamed("x", "y"), [*by, "z"]).where(
        F.col("x") != F.col("y")
    )
    common = pairs.groupBy(*by, "x", "y").agg(F.count(F.lit(1)).alias("common"))
    neighbours = spokes.withColumnRenamed("z", "y")
    open_pairs = common.join(neighbours, [*by, "x", "y"], "left_anti")
    order = Window.partitionBy(*by, "x").orderBy(F.col("common").desc(), F.col("y").asc())
    return (
        open_pairs.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(
            *by,
            F.col("x").alias("vertex"),
            F.col("rank").cast("int").alias("rank"),
            F.col("y").alias("suggestion"),
            F.col("common").cast("bigint").alias("common"),
        )
    )
