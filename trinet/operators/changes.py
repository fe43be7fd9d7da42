"""Edge-change logs: replaying add/remove events exactly, whatever their arrival order.

An event changes the undirected edge ``{src, dst}`` of its graph.  Events
apply in order of ``(event_time, event_id)``; an edge is present after an
event when its last event so far is an ``add``.  Replaying is expressed as
presence *intervals*: every effective add (an add while the edge is absent)
opens an interval, the next effective remove closes it.  Intervals are
computed with one window per edge, so late events simply land at their place
in the order, and the history of a hot graph is spread over its edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trinet.operators.triangles import triangles_of

EDGE_KEY = ["graph_id", "u", "v"]


def valid_events(events: DataFrame) -> DataFrame:
    """Rows whose op is exactly 'add' or 'remove' and whose endpoints are both set."""
    return events.where(
        F.col("op").isin("add", "remove") & F.col("src").isNotNull() & F.col("dst").isNotNull()
    )


def invalid_events(events: DataFrame) -> DataFrame:
    """The complement of :func:`valid_events` (rows to quarantine)."""
    ok = F.col("op").isin("add", "remove") & F.col("src").isNotNull() & F.col("dst").isNotNull()
    return events.where(~F.coalesce(ok, F.lit(False)))


def edge_changes(events: DataFrame) -> DataFrame:
    """Valid, de-duplicated, non-loop events keyed by undirected edge.

    Columns: ``event_id, graph_id, u, v, op, event_time, arrival_time``.
    """
    ev = valid_events(events).dropDuplicates(["event_id"]).where(F.col("src") != F.col("dst"))
    return ev.select(
        "event_id",
        "graph_id",
        F.least("src", "dst").alias("u"),
        F.greatest("src", "dst").alias("v"),
        "op",
        "event_time",
        "arrival_time",
    )


def position(time: str = "event_time", event: str = "event_id") -> Column:
    """A comparable position in the replay order."""
    return F.struct(F.col(time).alias("t"), F.col(event).alias("id"))


def presence_intervals(changes: DataFrame) -> DataFrame:
    """``graph_id, u, v, start, end, event_id, event_time`` per effective add.

    ``start`` and ``end`` are replay positions; ``end`` is null while the edge
    is still present.  ``event_id``/``event_time`` are those of the add.
    """
    order = Window.partitionBy(*EDGE_KEY).orderBy("event_time", "event_id")
    marked = changes.select(
        *EDGE_KEY,
        "event_id",
        "event_time",
        "op",
        F.coalesce(F.lag(F.col("op") == "add").over(order), F.lit(False)).alias("before"),
    )
    effective = marked.where((F.col("op") == "add") != F.col("before"))
    # Effective events of an edge alternate add, remove, add...: an add's end
    # is the next effective event.
    ends = Window.partitionBy(*EDGE_KEY).orderBy("event_time", "event_id")
    with_end = effective.select(
        *EDGE_KEY,
        "event_id",
        "event_time",
        "op",
        position().alias("start"),
        F.lead(position()).over(ends).alias("end"),
    )
    return with_end.where(F.col("op") == "add").drop("op")


def current_edges(changes: DataFrame) -> DataFrame:
    """``graph_id, u, v, added_at``: edges present after every event."""
    last = changes.groupBy(*EDGE_KEY).agg(F.max(F.struct("event_time", "event_id", "op")).alias("last"))
    return last.where(F.col("last.op") == "add").select(
        *EDGE_KEY, F.col("last.event_time").alias("added_at")
    )


def _contains(interval_start: Column, interval_end: Column, at: Column) -> Column:
    return (interval_start < at) & (interval_end.isNull() | (interval_end > at))


def triangle_closures(changes: DataFrame) -> DataFrame:
    """Every moment a graph gains a triangle.

    Columns: ``graph_id, a, b, c, event_id, closed_at``.  An effective add of
    one edge closes a triangle when the other two edges are present at that
    moment.  Candidate triangles are those of the graph of all edges ever
    present, listed with the degree-oriented plan; each candidate is then
    checked against the three edges' presence intervals by equi-joins on the
    edge keys.
    """
    intervals = presence_intervals(changes)
    ever = intervals.select(*EDGE_KEY).distinct()
    tris = triangles_of(ever, ["graph_id"])
    sides = F.array(
        F.struct(
            F.col("a").alias("eu"), F.col("b").alias("ev"),
            F.col("a").alias("xu"), F.col("c").alias("xv"),
            F.col("b").alias("yu"), F.col("c").alias("yv"),
        ),
        F.struct(
            F.col("a").alias("eu"), F.col("c").alias("ev"),
            F.col("a").alias("xu"), F.col("b").alias("xv"),
            F.col("b").alias("yu"), F.col("c").alias("yv"),
        ),
        F.struct(
            F.col("b").alias("eu"), F.col("c").alias("ev"),
            F.col("a").alias("xu"), F.col("b").alias("xv"),
            F.col("a").alias("yu"), F.col("c").alias("yv"),
        ),
    )
    cases = tris.select("graph_id", "a", "b", "c", F.explode(sides).alias("s")).select(
        "graph_id", "a", "b", "c", "s.*"
    )
    adds = intervals.select(
        "graph_id",
        F.col("u").alias("eu"),
        F.col("v").alias("ev"),
        F.col("start").alias("p"),
        "event_id",
        F.col("event_time").alias("closed_at"),
    )
    x = intervals.select(
        "graph_id", F.col("u").alias("xu"), F.col("v").alias("xv"),
        F.col("start").alias("xs"), F.col("end").alias("xe"),
    )
    y = intervals.select(
        "graph_id", F.col("u").alias("yu"), F.col("v").alias("yv"),
        F.col("start").alias("ys"), F.col("end").alias("ye"),
    )
    joined = (
        cases.join(adds, ["graph_id", "eu", "ev"])
        .join(x, ["graph_id", "xu", "xv"])
        .where(_contains(F.col("xs"), F.col("xe"), F.col("p")))
        .join(y, ["graph_id", "yu", "yv"])
        .where(_contains(F.col("ys"), F.col("ye"), F.col("p")))
    )
    return joined.select("graph_id", "a", "b", "c", "event_id", "closed_at")


def effective_adds(changes: DataFrame) -> DataFrame:
    """``event_id, graph_id, u, v, event_time`` of every add that found its edge absent."""
    return presence_intervals(changes).select("event_id", "graph_id", "u", "v", "event_time")


def closes_per_add(changes: DataFrame) -> DataFrame:
    """Every effective add with ``closed``, the triangles it closed (0 allowed)."""
    closes = triangle_closures(changes).groupBy("event_id").agg(F.count(F.lit(1)).alias("closed"))
    return effective_adds(changes).join(closes, "event_id", "left").select(
        "event_id", "graph_id", "u", "v", "event_time",
        F.coalesce("closed", F.lit(0)).cast("bigint").alias("closed"),
    )


def late_seconds(events: DataFrame) -> Column:
    """Whole seconds from ``event_time`` to ``arrival_time``, rounded down."""
    micros = F.unix_micros("arrival_time") - F.unix_micros("event_time")
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def is_late(limit_seconds: int) -> Column:
    """Arrival more than ``limit_seconds`` after the event."""
    micros = F.unix_micros("arrival_time") - F.unix_micros("event_time")
    return micros > F.lit(limit_seconds * 1_000_000)
