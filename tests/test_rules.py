"""Tie-breaking rules and input handling."""

import datetime
import os

from pyspark.sql import functions as F

from trinet.operators.edges import simple_edges
from trinet.operators.metrics import vertex_profile
from trinet.plans.graph_metrics import latest_labels
from trinet.sources.tables import read_table, spread


def test_latest_review_wins_and_ties_mean_spam(spark):
    t1, t2 = datetime.datetime(2026, 11, 1), datetime.datetime(2026, 11, 2)
    flags = spark.createDataFrame(
        [
            ("g", "a", 1, t1), ("g", "a", 0, t2),   # later verdict wins
            ("g", "b", 0, t2), ("g", "b", 1, t2),   # same instant: spam wins
            ("g", "c", 0, t1),
        ],
        "graph_id STRING, vertex STRING, is_spam INT, flagged_at TIMESTAMP",
    )
    got = {r.vertex: (r.reviews, r.is_spam) for r in latest_labels(flags).collect()}
    assert got == {"a": (2, 0), "b": (2, 1), "c": (1, 0)}
    before = {r.vertex: r.is_spam for r in latest_labels(flags, before=t2).collect()}
    assert before == {"a": 1, "c": 0}


def test_ids_are_case_and_form_sensitive(spark):
    # 'Ab' and 'ab' are different vertices, and so are the composed and
    # decomposed forms of the same accented letter.
    rows = [("Ab", "x"), ("ab", "x"), ("Ab", "ab"), ("\u00e9", "x"), ("e\u0301", "x"), ("\u00e9", "e\u0301")]
    edges = simple_edges(spark.createDataFrame(rows, "src STRING, dst STRING"))
    profile = {r.vertex: r.triangles for r in vertex_profile(edges).collect()}
    assert profile == {"Ab": 1, "ab": 1, "\u00e9": 1, "e\u0301": 1, "x": 2}
    assert sorted(r.u for r in edges.collect())[:2] == ["Ab", "Ab"]


def test_spread_leaves_well_split_inputs_alone(spark):
    cores = spark.sparkContext.defaultParallelism
    many = spark.range(100).repartition(cores * 2)
    assert spread(many) is many
    few = spark.range(100).coalesce(1)
    assert spread(few).rdd.getNumPartitions() == cores


def test_tables_are_read_with_declared_schema(spark, small_dir):
    lines = read_table(spark, small_dir, "edge_lines")
    assert [f.name for f in lines.schema.fields] == ["source_path", "line_no", "value"]
    assert dict(lines.dtypes)["line_no"] == "bigint"
    flags = read_table(spark, small_dir, "vertex_flags")
    assert flags.where(F.col("vertex").isNull()).count() == 0
    assert os.path.isdir(small_dir)
