"""Estimates against exact values, and learned scores against held-out labels."""

import datetime
import itertools
import os
import random

import pandas as pd
from pyspark.sql import functions as F

from trinet.operators.edges import simple_edges
from trinet.operators.triangles import triangle_counts
from trinet.plans import models


def auc(labels, scores):
    ranks = pd.Series(scores, dtype=float).rank().values
    pos = [i for i, y in enumerate(labels) if y == 1]
    n1, n0 = len(pos), len(labels) - len(pos)
    return (sum(ranks[i] for i in pos) - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_spam_scores_rank_held_out_reviews(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scores = models.spam_vertex_scores(spark, folder)
    flags = spark.read.parquet(os.path.join(folder, "vertex_flags.parquet"))
    latest = flags.groupBy("graph_id", "vertex").agg(F.max(F.struct("flagged_at", "is_spam")).alias("l"))
    held_out = latest.where(F.col("l.flagged_at") >= F.lit(models.SPAM_CUTOFF)).select(
        "graph_id", "vertex", F.col("l.is_spam").alias("y")
    )
    rows = scores.join(held_out, ["graph_id", "vertex"]).collect()
    assert len(rows) > 20
    assert all(0.0 <= r.spam_score <= 1.0 for r in rows)
    assert auc([r.y for r in rows], [r.spam_score for r in rows]) >= 0.85


def test_closure_scores_rank_future_edges(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scores = models.wedge_closure_scores(spark, folder)
    ev = spark.read.parquet(os.path.join(folder, "edge_events.parquet")).where(
        (F.col("op") == "add") & F.col("src").isNotNull()
        & (F.col("event_time") >= F.lit(models.CLOSURE_CUTOFF))
    )
    later = ev.select("graph_id", F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).distinct()
    rows = scores.join(later.withColumn("y", F.lit(1)), ["graph_id", "u", "v"], "left").fillna(0, ["y"]).collect()
    assert sum(r.y for r in rows) > 10
    assert auc([r.y for r in rows], [r.score for r in rows]) >= 0.6
    assert models.CLOSURE_CUTOFF == datetime.datetime(2026, 11, 20, tzinfo=datetime.timezone.utc)
