"""Every period in which each edge of a changing graph was present.

A micro-batch appends its changes to a log, kept in buckets of edges, and works out the
periods of the edges that it touched from all their changes so far.  A late change
thus corrects earlier periods.  The result goes to the history table as a new version of
those edges; other edges are neither read nor written.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trinet.operators.changes import EDGE_KEY
from trinet.storage import work_dir
from trinet.streaming.events import EVENTS_FILE, canonical_changes, event_stream, run_available

BUCKETS = 64
_CHANGES = "event_id BIGINT, graph_id STRING, u STRING, v STRING, op STRING, event_time TIMESTAMP, batch BIGINT, bucket INT"
_PERIODS = "graph_id STRING, u STRING, v STRING, valid_from TIMESTAMP, valid_to TIMESTAMP, batch BIGINT"


def presence_periods(changes: DataFrame) -> DataFrame:
    """``graph_id, u, v, valid_from, valid_to`` of edges from all their changes, each listed once.

    An add of an absent edge starts a period and the next remove ends it; the other
    changes have no effect.  ``valid_to`` is null while the edge is present.  Changes
    apply in order of ``event_time``, then ``event_id``; periods without length are left out.
    """
    order = Window.partitionBy(*EDGE_KEY).orderBy("event_time", "event_id")
    turns = changes.withColumn("before", F.lag("op", 1, "remove").over(order)).where("op <> before")
    return (
        turns.withColumn("valid_to", F.lead("event_time").over(order))
        .where((F.col("op") == "add") & ~F.col("event_time").eqNullSafe(F.col("valid_to")))
        .select(*EDGE_KEY, F.col("event_time").alias("valid_from"), "valid_to")
    )


def read_edge_history(spark: SparkSession, out: str) -> DataFrame:
    """The current version of the history below ``out``: ``graph_id, u, v, valid_from, valid_to``."""
    versions = spark.read.schema(_PERIODS).parquet(f"{out}/history")
    newest = F.max("batch").over(Window.partitionBy(*EDGE_KEY))
    # An edge whose periods were all taken back has a version without times.
    return versions.withColumn("newest", newest).where("batch = newest AND valid_from IS NOT NULL").drop("batch", "newest")


def edges_at(history: DataFrame, moment: datetime.datetime) -> DataFrame:
    """The edges that were present after all changes up to ``moment``."""
    at = F.lit(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*EDGE_KEY)


def stream_edge_history(
    spark: SparkSession, folder: str, out: str | None = None, glob: str = EVENTS_FILE, max_files_per_trigger: int | None = None
) -> DataFrame:
    """All periods of every edge of the live graphs: ``graph_id, u, v, valid_from, valid_to``.

    Running it again with the same ``out`` goes on after the last finished micro-batch;
    one that was cut short is written anew as a whole.
    """
    out = out or work_dir(spark, "edge_history")

    def sink(batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64(*EDGE_KEY), F.lit(BUCKETS)).cast("int")
        log = f"{out}/changes/batch={batch_id}"
        new = canonical_changes(batch).dropDuplicates(["event_id"]).withColumn("bucket", bucket)
        new.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(log)
        changes = spark.read.schema(_CHANGES).option("basePath", f"{out}/changes").parquet(f"{out}/changes")
        touched = changes.where(F.col("batch") == batch_id).select(*EDGE_KEY, "bucket").distinct()
        buckets = [r[0] for r in touched.select("bucket").distinct().collect()]  # at most BUCKETS
        touched = touched.drop("bucket")
        known = changes.where((F.col("batch") <= batch_id) & F.col("bucket").isin(buckets)).drop("batch", "bucket")
        known = known.join(touched, EDGE_KEY, "left_semi").dropDuplicates([*EDGE_KEY, "event_id"])
        periods = touched.join(presence_periods(known), EDGE_KEY, "left")
        periods.write.mode("overwrite").parquet(f"{out}/history/batch={batch_id}")

    run_available(event_stream(spark, folder, glob, max_files_per_trigger), sink, out)
    return read_edge_history(spark, out)


# DuckDB statement over the table of changes, without any stream.
STREAM_EDGE_HISTORY_SQL = """
WITH valid AS (
  SELECT DISTINCT event_id, graph_id, least(src, dst) AS u, greatest(src, dst) AS v, op, event_time FROM edge_events
  WHERE event_id IS NOT NULL AND graph_id IS NOT NULL AND src IS NOT NULL AND dst IS NOT NULL
    AND event_time IS NOT NULL AND op IN ('add', 'remove') AND src <> dst),
turns AS (
  SELECT *, lag(op, 1, 'remove') OVER w AS before FROM valid
  WINDOW w AS (PARTITION BY graph_id, u, v ORDER BY event_time, event_id)),
periods AS (
  SELECT graph_id, u, v, op, event_time AS valid_from, lead(event_time) OVER w AS valid_to FROM turns WHERE op <> before
  WINDOW w AS (PARTITION BY graph_id, u, v ORDER BY event_time, event_id))
SELECT graph_id, u, v, valid_from, valid_to FROM periods
WHERE op = 'add' AND valid_from IS DISTINCT FROM valid_to"""
