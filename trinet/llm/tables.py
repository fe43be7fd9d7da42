"""Small helpers for jobs of several steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trinet.storage import checkpoint, work_dir

# A table of keys or short rows with at most this many rows is sent to every executor.
BROADCAST_ROWS = 500_000


def join_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Materialise one side of a join, to be broadcast only if it has at most ``rows`` rows."""
    df = checkpoint(df)
    return F.broadcast(df) if df.count() <= rows else df


def with_fields(df: DataFrame, more: str) -> StructType:
    """The schema of ``df`` with the fields of a DDL string after its own."""
    return StructType([*df.schema.fields, *StructType.fromDDL(more).fields])


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back."""
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of the links (a, b) can reach: columns node, component.

    Every round takes the smallest label among a node's neighbours and then that
    label's own label, so the number of rounds grows with the logarithm of the
    longest chain.
    """
    links = links.select("a", "b")
    edges = checkpoint(links.union(links.select("b", "a")).distinct())
    labels = checkpoint(
        edges.groupBy("a").agg(F.min("b").alias("b"))
        .select(F.col("a").alias("node"), F.least("a", "b").alias("component"))
    )
    while True:
        near = (
            edges.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        moved = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("via")
        )
        further = labels.select(F.col("node").alias("via"), F.col("component").alias("further"))
        found = checkpoint(
            moved.join(further, "via").select("node", "old", F.least("via", "further").alias("component"))
        )
        labels = found.select("node", "component")
        if found.where("old <> component").isEmpty():
            return labels
