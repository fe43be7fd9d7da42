"""Learned scores on triangle neighbourhoods: spam vertices and future edges.

Both train a logistic regression with Spark ML (distributed L-BFGS over the
feature rows) and use only information available before a cutoff time.
"""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trinet.operators.changes import EDGE_KEY, current_edges, edge_changes, valid_events
from trinet.operators.metrics import clustering, vertex_profile
from trinet.operators.triangles import vertex_degrees
from trinet.plans.common import GRAPH, graph_edges, lines_table, manifest_table
from trinet.plans.graph_metrics import latest_labels
from trinet.sources.tables import read_table
from trinet.storage import checkpoint

# Reviews before this instant may be used for training the spam model.
SPAM_CUTOFF = datetime.datetime(2026, 11, 21, tzinfo=datetime.timezone.utc)
# The edge stream before this instant may be used by the closure model.
CLOSURE_CUTOFF = datetime.datetime(2026, 11, 20, tzinfo=datetime.timezone.utc)
# The closure model learns from the week before its cutoff.
CLOSURE_TRAINING_WINDOW = datetime.timedelta(days=7)
# Common neighbours above this degree do not make a candidate pair.
CLOSURE_MAX_MIDDLE_DEGREE = 100


def _fit_and_score(train: DataFrame, rows: DataFrame, features: list[str], label: str) -> DataFrame:
    """Fit a scaled logistic regression on ``train``; add ``score`` (P(label = 1)) to ``rows``."""
    assemble = VectorAssembler(inputCols=features, outputCol="raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    train_vec = assemble.transform(train)
    scale = scaler.fit(train_vec)
    model = LogisticRegression(featuresCol="features", labelCol=label, maxIter=100, regParam=0.01).fit(
        scale.transform(train_vec)
    )
    scored = model.transform(scale.transform(assemble.transform(rows)))
    return scored.withColumn("score", vector_to_array("probability")[1])


def vertex_features(edges: DataFrame) -> DataFrame:
    """Per vertex: log degree, log triangles, clustering and degree relative to its graph."""
    profile = vertex_profile(edges, GRAPH)
    graph_mean = profile.groupBy("graph_id").agg(F.avg("degree").alias("mean_degree"))
    return profile.join(graph_mean, GRAPH).select(
        "graph_id",
        "vertex",
        F.log1p("degree").alias("f_degree"),
        F.log1p("triangles").alias("f_triangles"),
        F.coalesce(clustering(F.col("triangles"), F.col("degree")), F.lit(0.0)).alias("f_clustering"),
        F.log(F.col("degree") / F.col("mean_degree")).alias("f_relative_degree"),
    )


SPAM_FEATURES = ["f_degree", "f_triangles", "f_clustering", "f_relative_degree"]


def spam_scores(edges: DataFrame, flags: DataFrame, cutoff=SPAM_CUTOFF) -> DataFrame:
    """``graph_id, vertex, spam_score`` for every vertex with an edge in a reviewed graph.

    Trains on the latest review before ``cutoff`` of each reviewed vertex.
    """
    reviewed = flags.select("graph_id").distinct()
    # Features feed several passes (scaling, L-BFGS, scoring): materialise them once.
    feats = checkpoint(vertex_features(edges.join(reviewed, GRAPH, "left_semi")))
    labels = latest_labels(flags, before=cutoff).select(
        "graph_id", "vertex", F.col("is_spam").cast("double").alias("label")
    )
    train = feats.join(labels, ["graph_id", "vertex"])
    scored = _fit_and_score(train, feats, SPAM_FEATURES, "label")
    return scored.select("graph_id", "vertex", F.col("score").alias("spam_score"))


def spam_vertex_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Spam likelihood of every vertex of the reviewed file graphs."""
    edges = graph_edges(lines_table(spark, folder), manifest_table(spark, folder))
    return spam_scores(edges, read_table(spark, folder, "vertex_flags"))


def _state_at(changes: DataFrame, at: datetime.datetime) -> DataFrame:
    return current_edges(changes.where(F.col("event_time") < F.lit(at))).select(*EDGE_KEY)


def closure_candidates(edges: DataFrame, max_middle_degree: int) -> DataFrame:
    """Open pairs ``graph_id, u, v`` with features, joined through low-degree middles.

    Only middles of degree <= ``max_middle_degree`` are expanded, so each
    middle emits at most ``max_middle_degree^2 / 2`` pairs: the work is bounded
    by ``m * max_middle_degree`` however skewed the graph.
    """
    degrees = vertex_degrees(edges, GRAPH).select("graph_id", "vertex", "degree")
    both = edges.select("graph_id", F.col("u").alias("w"), F.col("v").alias("x")).unionByName(
        edges.select("graph_id", F.col("v").alias("w"), F.col("u").alias("x"))
    )
    light = degrees.where(F.col("degree") <= max_middle_degree).select(
        "graph_id", F.col("vertex").alias("w"), F.col("degree").alias("dw")
    )
    spokes = both.join(light, ["graph_id", "w"])
    pairs = (
        spokes.alias("p")
        .join(spokes.select("graph_id", "w", F.col("x").alias("y")), ["graph_id", "w"])
        .where(F.col("x") < F.col("y"))
        .groupBy("graph_id", F.col("x").alias("u"), F.col("y").alias("v"))
        .agg(
            F.count(F.lit(1)).alias("common"),
            F.sum(1.0 / F.log(F.greatest(F.col("dw"), F.lit(2)))).alias("adamic_adar"),
        )
    )
    open_pairs = pairs.join(edges, EDGE_KEY, "left_anti")
    du = degrees.select("graph_id", F.col("vertex").alias("u"), F.col("degree").alias("du"))
    dv = degrees.select("graph_id", F.col("vertex").alias("v"), F.col("degree").alias("dv"))
    return open_pairs.join(du, ["graph_id", "u"]).join(dv, ["graph_id", "v"]).select(
        *EDGE_KEY,
        F.log1p("common").alias("f_common"),
        F.col("adamic_adar").alias("f_adamic_adar"),
        F.log1p(F.least("du", "dv")).alias("f_min_degree"),
        F.log1p(F.greatest("du", "dv")).alias("f_max_degree"),
    )


CLOSURE_FEATURES = ["f_common", "f_adamic_adar", "f_min_degree", "f_max_degree"]


def closure_scores(
    events: DataFrame,
    cutoff: datetime.datetime = CLOSURE_CUTOFF,
    window: datetime.timedelta = CLOSURE_TRAINING_WINDOW,
    max_middle_degree: int = CLOSURE_MAX_MIDDLE_DEGREE,
) -> DataFrame:
    """``graph_id, u, v, score`` for every open pair at ``cutoff``.

    The model is trained on the pairs open at ``cutoff - window``, labelled by
    whether they were added before ``cutoff``; nothing at or after the cutoff
    is used.
    """
    changes = edge_changes(events)
    start = cutoff - window
    adds = changes.where(F.col("op") == "add")
    learned = (
        adds.where((F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(cutoff)))
        .select(*EDGE_KEY)
        .distinct()
        .withColumn("label", F.lit(1.0))
    )
    train = checkpoint(
        closure_candidates(_state_at(changes, start), max_middle_degree)
        .join(learned, EDGE_KEY, "left")
        .withColumn("label", F.coalesce("label", F.lit(0.0)))
    )
    rows = checkpoint(closure_candidates(_state_at(changes, cutoff), max_middle_degree))
    return _fit_and_score(train, rows, CLOSURE_FEATURES, "label").select(*EDGE_KEY, "score")


def wedge_closure_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of open friend-of-friend pairs of the live graphs at the cutoff."""
    return closure_scores(valid_events(read_table(spark, folder, "edge_events")))
