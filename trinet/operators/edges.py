"""Edge cleaning: loops, direction, repeats.

Edges are undirected.  A simple graph is a set of rows ``(u, v)`` with
``u < v``, compared by Unicode code point (Spark's string order), so
``'10' < '9'`` and ``'B' < 'a'``.  Operators take an optional ``by`` list of
columns (usually ``["graph_id"]``) which is added to every key, so one call
handles any number of independent graphs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_edges(*frames: DataFrame) -> DataFrame:
    """Concatenate edge lists, keeping every row (``UNION ALL``)."""
    if not frames:
        raise ValueError("union_edges needs at least one DataFrame")
    return reduce(lambda a, b: a.unionByName(b), frames)


def drop_loops(df: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Remove self-loops.  Rows with a null endpoint are removed as well."""
    return df.where(F.col(src) != F.col(dst))


def canonicalize(
    df: DataFrame, src: str = "src", dst: str = "dst", by: Sequence[str] = ()
) -> DataFrame:
    """Put the smaller endpoint first: ``by..., u = least, v = greatest``.

    Loops stay as ``u = v`` and repeats stay.  Apply :func:`drop_loops` first
    on data with null endpoints: ``least`` skips nulls.
    """
    s, d = F.col(src), F.col(dst)
    return df.select(*by, F.least(s, d).alias("u"), F.greatest(s, d).alias("v"))


def simple_edges(
    df: DataFrame, src: str = "src", dst: str = "dst", by: Sequence[str] = ()
) -> DataFrame:
    """The simple undirected graph of raw edges: unique ``(by..., u, v)``, ``u < v``.

    Null endpoints and loops are dropped, both directions and repeats collapse
    to one row.  The de-duplication aggregates map-side before its shuffle.
    """
    return canonicalize(drop_loops(df, src, dst), src, dst, by).distinct()
