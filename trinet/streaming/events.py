"""Structured Streaming jobs over the edge-change stream.

The stream is read from a folder of Parquet files with a declared schema
(a path pattern selects them, so that a table may be one file or a folder of parts).  Redelivered changes are dropped by
``event_id`` in Spark's state store; invalid rows go to a quarantine table.
Sinks are ``foreachBatch`` writers that are idempotent per micro-batch (see
:mod:`trinet.streaming.snapshots`), and every stream keeps a checkpoint, so a
restarted job resumes where it stopped.  Each job runs with
``Trigger.AvailableNow`` and returns its result table read back.

Replay order is ``(event_time, event_id)``, not arrival order, so the edge
state keeps the last event of every edge (removals included): a late event is
applied only if it is newer than what the state already holds.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trinet.operators.changes import (
    EDGE_KEY,
    closes_per_add,
    invalid_events,
    is_late,
    late_seconds,
    triangle_closures,
    valid_events,
)
from trinet.operators.triangles import triangle_counts, triangles_of
from trinet.sources.tables import EDGE_EVENTS_SCHEMA
from trinet.storage import work_dir
from trinet.streaming.snapshots import Snapshots

GRAPH = ["graph_id"]
EVENTS_FILE = "edge_events.parquet*"
LATE_AFTER_SECONDS = 2 * 3600


def event_stream(
    spark: SparkSession,
    folder: str,
    glob: str = EVENTS_FILE,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The change stream: new Parquet files of ``folder``, or of folders in it, matching ``glob``."""
    reader = spark.readStream.schema(EDGE_EVENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{glob}")


def run_available(stream: DataFrame, sink: Callable[[DataFrame, int], None], out: str) -> None:
    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _unique(stream: DataFrame) -> DataFrame:
    """Drop redeliveries: rows sharing an ``event_id`` are one event."""
    return stream.dropDuplicates(["event_id"])


def ingest_events(
    spark: SparkSession, folder: str, out: str | None = None, glob: str = EVENTS_FILE
) -> str:
    """Append each change once to ``<out>/events``; invalid rows to ``<out>/quarantine``.

    Returns ``out``.
    """
    out = out or work_dir(spark, "edge_events")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        valid_events(batch).write.mode("overwrite").parquet(f"{out}/events/batch={batch_id}")
        invalid_events(batch).write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
        batch.unpersist()

    run_available(_unique(event_stream(spark, folder, glob)), sink, out)
    return out


def _read_batches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EDGE_EVENTS_SCHEMA + ", batch BIGINT").parquet(path).drop("batch")


def stream_edge_events_ingest(
    spark: SparkSession, folder: str, out: str | None = None, glob: str = EVENTS_FILE
) -> DataFrame:
    """Every valid change once, with all its columns as stored."""
    out = ingest_events(spark, folder, out, glob)
    return _read_batches(spark, f"{out}/events")


def stream_late_events(
    spark: SparkSession, folder: str, out: str | None = None, glob: str = EVENTS_FILE
) -> DataFrame:
    """Valid changes that arrived more than two hours after they happened, as a side table."""
    out = out or work_dir(spark, "late_events")

    def sink(batch: DataFrame, batch_id: int) -> None:
        late = valid_events(batch).where(is_late(LATE_AFTER_SECONDS))
        late.select(
            "event_id", "graph_id", "event_time", "arrival_time",
            late_seconds(late).alias("lateness_seconds"),
        ).write.mode("overwrite").parquet(f"{out}/late/batch={batch_id}")

    run_available(_unique(event_stream(spark, folder, glob)), sink, out)
    return spark.read.schema(
        "event_id BIGINT, graph_id STRING, event_time TIMESTAMP, arrival_time TIMESTAMP, "
        "lateness_seconds BIGINT, batch BIGINT"
    ).parquet(f"{out}/late").drop("batch")


def canonical_changes(batch: DataFrame) -> DataFrame:
    ev = valid_events(batch).where(F.col("src") != F.col("dst"))
    return ev.select(
        "event_id", "graph_id",
        F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"),
        "op", "event_time",
    )


def _last_events(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*EDGE_KEY).agg(
        F.max(F.struct("event_time", "event_id", "op")).alias("last")
    )


def _present(state: DataFrame) -> DataFrame:
    return state.where(F.col("last.op") == "add").select(
        *EDGE_KEY, F.col("last.event_time").alias("added_at")
    )


def maintain_edges(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    derived: dict[str, Callable[[DataFrame, DataFrame, DataFrame | None], DataFrame]] | None = None,
    glob: str = EVENTS_FILE,
) -> tuple[Snapshots, int | None]:
    """Keep the last change of every edge, upserted per micro-batch.

    ``derived`` maps table names to functions ``(present_edges_of_changed_graphs,
    changed_graphs, previous_table_or_None) -> new_table``; they are written in
    the same snapshot as the edge state, so derived tables only recompute the
    graphs a micro-batch touched.  Redelivered changes need no state of their
    own, because only the last change of an edge counts.
    """
    out = out or work_dir(spark, "edge_state")
    snaps = Snapshots(spark, out)
    derived = derived or {}

    def sink(batch: DataFrame, batch_id: int) -> None:
        if snaps.committed(batch_id):
            return
        batch.persist()
        prev = snaps.latest(before=batch_id)
        changes = canonical_changes(batch)
        latest = _last_events(changes)
        if prev is None:
            state = latest
        else:
            state = (
                snaps.read("state", prev)
                .unionByName(latest)
                .groupBy(*EDGE_KEY)
                .agg(F.max("last").alias("last"))
            )
        tables = {"state": state}
        if derived:
            changed = changes.select("graph_id").distinct()
            present = _present(state).join(changed, GRAPH, "left_semi")
            for name, fn in derived.items():
                before = snaps.read(name, prev) if prev is not None else None
                tables[name] = fn(present, changed, before)
        snaps.write(batch_id, tables)
        batch.unpersist()

    run_available(event_stream(spark, folder, glob), sink, out)
    return snaps, snaps.latest()


def stream_current_edges(
    spark: SparkSession, folder: str, out: str | None = None, glob: str = EVENTS_FILE
) -> DataFrame:
    """The current edge set of every live graph: ``graph_id, u, v, added_at``.

    The edge table holds present edges only: each micro-batch replaces the
    rows of the graphs it touched, so removed edges are deleted from it (the
    state snapshot keeps their last change to order late events).
    """
    snaps, last = maintain_edges(spark, folder, out, {"edges": _replace_graphs}, glob)
    if last is None:
        return spark.createDataFrame([], "graph_id STRING, u STRING, v STRING, added_at TIMESTAMP")
    return snaps.read("edges", last)


def _replace_graphs(fresh: DataFrame, changed: DataFrame, before: DataFrame | None) -> DataFrame:
    if before is None:
        return fresh
    return before.join(changed, GRAPH, "left_anti").unionByName(fresh)


def _triangles(present: DataFrame, changed: DataFrame, before: DataFrame | None) -> DataFrame:
    fresh = triangles_of(present.select(*EDGE_KEY), GRAPH)
    return _replace_graphs(fresh, changed, before)


def _counts(present: DataFrame, changed: DataFrame, before: DataFrame | None) -> DataFrame:
    counts = triangle_counts(present.select(*EDGE_KEY), GRAPH)
    fresh = counts.select(*GRAPH, F.col("triangles").cast("double").alias("triangles_est"))
    return _replace_graphs(fresh, changed, before)


def stream_triangles_current(
    spark: SparkSession, folder: str, out: str | None = None, glob: str = EVENTS_FILE
) -> DataFrame:
    """Triangles of every live graph's current edges, kept in step per micro-batch."""
    snaps, last = maintain_edges(spark, folder, out, {"triangles": _triangles}, glob)
    if last is None:
        return spark.createDataFrame([], "graph_id STRING, a STRING, b STRING, c STRING")
    return snaps.read("triangles", last)


def approx_stream_triangle_count(
    spark: SparkSession, folder: str, out: str | None = None, glob: str = EVENTS_FILE
) -> DataFrame:
    """Triangle count of every live graph with a present edge."""
    snaps, last = maintain_edges(spark, folder, out, {"counts": _counts}, glob)
    if last is None:
        return spark.createDataFrame([], "graph_id STRING, triangles_est DOUBLE")
    return snaps.read("counts", last)


def _ingested_changes(spark: SparkSession, folder: str, glob: str = EVENTS_FILE) -> DataFrame:
    out = ingest_events(spark, folder, glob=glob)
    ev = _read_batches(spark, f"{out}/events")
    return canonical_changes(ev)


def stream_triangle_closures(spark: SparkSession, folder: str, glob: str = EVENTS_FILE) -> DataFrame:
    """Every triangle closing: ``graph_id, a, b, c, event_id, closed_at``."""
    return triangle_closures(_ingested_changes(spark, folder, glob))


def stream_event_triangle_closes(spark: SparkSession, folder: str, glob: str = EVENTS_FILE) -> DataFrame:
    """Every effective add with the number of triangles it closed."""
    return closes_per_add(_ingested_changes(spark, folder, glob))


def stream_triangle_counts_hourly(
    spark: SparkSession, folder: str, out: str | None = None, glob: str = EVENTS_FILE
) -> DataFrame:
    """Triangle closings per graph and UTC hour, ignoring changes more than two hours late.

    Changes arrive in arrival order, so once the stream has seen event time
    ``M`` every on-time change older than ``M - 2h`` has arrived: closings of
    hours ending by then can no longer change and are stored, once.  Hours that
    may still change are counted anew whenever the result is read.
    """
    out = out or work_dir(spark, "hourly_closings")
    snaps = Snapshots(spark, out)

    def log() -> DataFrame:
        return _read_batches(spark, f"{out}/log")

    def hours(since) -> DataFrame:
        """Closings of the hours that end after ``since``."""
        closings = triangle_closures(canonical_changes(log()))
        counts = closings.groupBy("graph_id", F.window("closed_at", "1 hour").alias("w")).agg(
            F.count(F.lit(1)).alias("closings")
        ).select("graph_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "closings")
        return counts if since is None else counts.where(F.col("window_end") > F.lit(since))

    def closed_until(version: int | None):
        return None if version is None else snaps.read("watermark", version).first()[0]

    def sink(batch: DataFrame, batch_id: int) -> None:
        if snaps.committed(batch_id):
            # The de-duplication state is only kept if the batch is read.
            batch.write.format("noop").mode("overwrite").save()
            return
        on_time = valid_events(batch).where(~is_late(LATE_AFTER_SECONDS))
        on_time.write.mode("overwrite").parquet(f"{out}/log/batch={batch_id}")
        newest = log().agg(F.max("event_time")).first()[0]
        if newest is None:
            return
        upto = newest - datetime.timedelta(seconds=LATE_AFTER_SECONDS)
        closed = hours(closed_until(snaps.latest(before=batch_id))).where(F.col("window_end") <= F.lit(upto))
        mark = spark.range(1).select(F.lit(upto).cast("timestamp").alias("watermark"))
        snaps.write(batch_id, {"hours": closed, "watermark": mark})

    run_available(_unique(event_stream(spark, folder, glob)), sink, out)
    last = snaps.latest()
    if last is None:
        return spark.createDataFrame(
            [], "graph_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, closings BIGINT"
        )
    stored = spark.read.schema(
        "graph_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, closings BIGINT, v BIGINT"
    ).parquet(f"{out}/hours").where(F.col("v") <= last).drop("v")
    return stored.unionByName(hours(closed_until(last)))


# DuckDB statements stating what the stream jobs return once the stream is drained.
_VALID_EVENTS_SQL = """
WITH ev AS (
  SELECT DISTINCT * FROM edge_events
  WHERE op IN ('add', 'remove') AND src IS NOT NULL AND dst IS NOT NULL),
ce AS (
  SELECT event_id, graph_id, least(src, dst) AS u, greatest(src, dst) AS v, op, event_time
  FROM ev WHERE src <> dst),
cur AS (
  SELECT graph_id, u, v, event_time AS added_at FROM (
    SELECT *, row_number() OVER (PARTITION BY graph_id, u, v ORDER BY event_time DESC, event_id DESC) AS rn
    FROM ce) WHERE rn = 1 AND op = 'add')
"""
STREAM_EDGE_EVENTS_INGEST_SQL = _VALID_EVENTS_SQL + """
SELECT event_id, graph_id, src, dst, op, event_time, arrival_time FROM ev"""
STREAM_LATE_EVENTS_SQL = _VALID_EVENTS_SQL + """
SELECT event_id, graph_id, event_time, arrival_time,
       CAST(floor((epoch_us(arrival_time) - epoch_us(event_time)) / 1000000.0) AS BIGINT) AS lateness_seconds
FROM ev WHERE epoch_us(arrival_time) - epoch_us(event_time) > 7200000000"""
STREAM_CURRENT_EDGES_SQL = _VALID_EVENTS_SQL + "SELECT graph_id, u, v, added_at FROM cur"
STREAM_TRIANGLES_CURRENT_SQL = _VALID_EVENTS_SQL + """
SELECT x.graph_id, x.u AS a, x.v AS b, y.v AS c FROM cur x
JOIN cur y ON y.graph_id = x.graph_id AND y.u = x.u AND x.v < y.v
JOIN cur z ON z.graph_id = x.graph_id AND z.u = x.v AND z.v = y.v"""
