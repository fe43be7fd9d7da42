"""Group edge lines into graphs with the file manifest.

A graph is either one file or the set of shards a manifest registers under the
same ``graph_id``.  The same vertex name in two graphs is two vertices, so every
later operator carries ``graph_id`` in its keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_graphs(rows: DataFrame, manifest: DataFrame, path: str = "source_path") -> DataFrame:
    """Add ``graph_id`` (first column) to rows carrying a file path.

    Rows of files missing from the manifest are dropped.  The manifest has one
    row per file, so the join never multiplies rows; Spark broadcasts it when
    its measured size is small and shuffles otherwise (adaptive execution also
    splits the partition of a very large file).
    """
    files = manifest.select(F.col("source_path").alias(path), "graph_id")
    joined = rows.join(files, path)
    return joined.select("graph_id", *[c for c in rows.columns])


def graph_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Edge lines tagged with their graph: ``graph_id, source_path, line_no, value``."""
    return attach_graphs(lines, manifest)
