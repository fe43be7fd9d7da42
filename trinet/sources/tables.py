"""Declared schemas of the tables the jobs read, and a reader for them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# One text line of an edge file, with its file and 1-based line number.
EDGE_LINES_SCHEMA = "source_path STRING, line_no BIGINT, value STRING"
# Manifest of edge files: which graph each file belongs to.
GRAPH_FILES_SCHEMA = (
    "source_path STRING, graph_id STRING, collection STRING, shard INT, "
    "registered_at TIMESTAMP"
)
# Edges kept as table rows, one graph per tenant.
EDGE_ROWS_SCHEMA = "graph_id STRING, src STRING, dst STRING, created_at TIMESTAMP"
# Stream of edge changes.
EDGE_EVENTS_SCHEMA = (
    "event_id BIGINT, graph_id STRING, src STRING, dst STRING, op STRING, "
    "event_time TIMESTAMP, arrival_time TIMESTAMP"
)
# Review labels on vertices of file graphs.
VERTEX_FLAGS_SCHEMA = "graph_id STRING, vertex STRING, is_spam INT, flagged_at TIMESTAMP"

# Tables that grow with the data (the others are small manifests or labels).
_LARGE = {"edge_lines", "edge_rows", "edge_events"}

_SCHEMAS = {
    "edge_lines": EDGE_LINES_SCHEMA,
    "graph_files": GRAPH_FILES_SCHEMA,
    "edge_rows": EDGE_ROWS_SCHEMA,
    "edge_events": EDGE_EVENTS_SCHEMA,
    "vertex_flags": VERTEX_FLAGS_SCHEMA,
}


def spread(df: DataFrame) -> DataFrame:
    """Spread a table stored in fewer splits than the cluster has cores.

    A Parquet file with a single row group is read by one task, which would
    then parse and pre-aggregate the whole table alone.  Such an input is
    redistributed round-robin once; an input that already has enough splits
    (any large table) is left as it is, so no extra shuffle happens at scale.
    Only the scan is planned to count its splits; no job runs.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``.

    Known tables are read with their declared schema, so a missing or renamed
    column fails at planning time rather than deep inside a job.  Large
    tables stored in too few splits are spread (see :func:`spread`).
    """
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    df = reader.parquet(os.path.join(folder, f"{name}.parquet"))
    return spread(df) if name in _LARGE else df
