"""Where jobs keep the tables they write: the session's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_COMMITS = "seq BIGINT, bucket INT, part STRING"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, where jobs keep intermediate tables.

    This is the shared storage the cluster names in ``spark.checkpoint.dir``.
    When the session has none, one is made below the SQL warehouse folder (the
    cluster's table storage), never in a machine-local temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(f"{warehouse.rstrip('/')}/_checkpoints")
        root = sc.getCheckpointDir()
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for tables a job writes, below the session's checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/trinet/{name}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the checkpoint folder and read it back.

    This cuts the lineage like :func:`checkpoint`, and Spark also knows the size of
    the table when it plans the joins of the next round.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing is there; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _current_parts(spark: SparkSession, path: str) -> tuple[int, dict[int, str]]:
    """The last commit's number and, for each bucket, the part that holds its rows."""
    commits = read_if_exists(spark, f"{path}/commits", _COMMITS)
    if commits is None:
        return 0, {}
    newest = commits.groupBy("bucket").agg(F.max(F.struct("seq", "part")).alias("last")).select("bucket", "last.*")
    rows = newest.collect()  # one row per bucket
    return max((r["seq"] for r in rows), default=0), {r["bucket"]: r["part"] for r in rows}


def _read_parts(spark: SparkSession, path: str, schema: StructType, parts: dict[int, str]) -> DataFrame:
    stored = StructType([*schema.fields]).add("part", "string").add("bucket", "integer")
    wanted = F.concat_ws("/", "part", F.col("bucket").cast("string")).isin([f"{p}/{b}" for b, p in parts.items()])
    return spark.read.schema(stored).parquet(f"{path}/rows").where(wanted).drop("part", "bucket")


def replace_graph_rows(
    fresh: DataFrame,
    changed: DataFrame,
    path: str,
    buckets: int = 64,
    key: str = "graph_id",
) -> None:
    """Replace, in the table at ``path``, all rows of the ``changed`` graphs by ``fresh``.

    The table is kept in ``buckets`` hash buckets of the graph id, a number that must
    stay the same for one table.  Buckets holding a changed graph are written
    anew beside the old ones, and one commit file then makes them current, so a
    stop at any point leaves either the old or the new table.  Applying the same
    change twice leaves the table unchanged.
    """
    spark = fresh.sparkSession
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
    changed = changed.select(key).distinct()
    touched = [r[0] for r in changed.select(bucket).distinct().collect()]  # at most ``buckets``
    if not touched:
        return
    seq, parts = _current_parts(spark, path)
    rows = fresh
    old = {b: p for b, p in parts.items() if b in touched}
    if old:
        rows = _read_parts(spark, path, fresh.schema, old).join(changed, key, "left_anti").unionByName(fresh)
    part = f"p{uuid.uuid4().hex}"
    rows.withColumn("bucket", bucket).write.partitionBy("bucket").parquet(f"{path}/rows/part={part}")
    commit = spark.createDataFrame([(seq + 1, b, part) for b in touched], _COMMITS)
    commit.coalesce(1).write.mode("append").parquet(f"{path}/commits")


def read_graph_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The current rows of the table written by :func:`replace_graph_rows`."""
    parts = _current_parts(spark, path)[1]
    if not parts:
        return spark.createDataFrame([], schema)
    return _read_parts(spark, path, StructType.fromDDL(schema), parts)
