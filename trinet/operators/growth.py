"""How graphs with dated edges grow."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trinet.operators.triangles import triangles_of


def growth_by_day(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """New and total edges and triangles of each graph, for every day with a new edge.

    ``edges`` is a simple graph ``by..., u, v`` with the ``day`` each edge appeared; an
    edge without a day was there before the first one.  A triangle appears with
    the last of its edges.  Triangles are listed once for all days, and only the counts
    of each day are then added up in order.

    Returns ``by..., day, new_edges, new_triangles, edges, triangles``.
    """
    by = list(by)
    dated = triangles_of(edges.select(*by, "u", "v"), by)
    for name, (u, v) in {"_ab": "ab", "_ac": "ac", "_bc": "bc"}.items():
        side = edges.select(*by, F.col("u").alias(u), F.col("v").alias(v), F.col("day").alias(name))
        dated = dated.join(side, [*by, u, v])
    # greatest() passes over nulls: only a triangle of three undated edges has no day.
    new_triangles = dated.groupBy(*by, F.greatest("_ab", "_ac", "_bc").alias("day")).agg(F.count(F.lit(1)).alias("t"))
    new_edges = edges.groupBy(*by, "day").agg(F.count(F.lit(1)).alias("e"))
    none = F.lit(0).cast("bigint")
    counts = (
        new_edges.select(*by, "day", "e", none.alias("t"))
        .unionByName(new_triangles.select(*by, "day", none.alias("e"), "t"))
        .groupBy(*by, "day").agg(F.sum("e").alias("new_edges"), F.sum("t").alias("new_triangles"))
    )
    so_far = Window.partitionBy(*by).orderBy(F.asc_nulls_first("day")).rowsBetween(Window.unboundedPreceding, 0)
    return (
        counts.withColumn("edges", F.sum("new_edges").over(so_far))
        .withColumn("triangles", F.sum("new_triangles").over(so_far))
        .where("day IS NOT NULL").select(*by, "day", "new_edges", "new_triangles", "edges", "triangles")
    )
