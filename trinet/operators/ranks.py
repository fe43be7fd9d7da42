"""PageRank of the vertices of many directed graphs."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trinet.operators.components import numbered_vertices
from trinet.storage import checkpoint, stored

DAMPING = 0.85
# Largest relative error of a score.
ERROR = 5e-4
# A graph with at most this many links is solved within one task.
TASK_LINKS = 1_000_000
# In larger graphs, steps are compared with those this many before.
COMPARED_EVERY = 4


def _solve(links: pd.DataFrame) -> pd.DataFrame:
    """Weights of one small graph's vertices: w = 1 + damping * sum of w(u) / out(u) over links u -> v."""
    ids, ends = np.unique(links[["a", "b"]].to_numpy(), return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    passed = DAMPING / np.bincount(a, minlength=len(ids))[a]
    weight = step = np.ones(len(ids))
    # What is still to come adds up to at most the last step's sum times damping / (1 - damping).
    while step.sum() * DAMPING > ERROR * (1 - DAMPING):
        step = np.bincount(b, step[a] * passed, minlength=len(ids))
        weight = weight + step
    return pd.DataFrame({"id": ids, "weight": weight})


def _solve_in_rounds(links: DataFrame) -> DataFrame:
    """The same weights for graphs of any size: one join and one aggregation for each step.

    If no vertex gets more than a share c of what it got some steps ago, then what is still
    to come for it is at most c / (1 - c) of what it got since, as steps are linear and
    never negative.  So steps end long before their sum over all vertices is small.
    """
    out = links.groupBy("a").agg((DAMPING / F.count(F.lit(1))).alias("passed"))
    links = checkpoint(links.join(out, "a").select("a", "b", "passed").repartition("a"))
    ids = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    one, steps = F.lit(1.0), 0
    weight = stored(ids.select("id", *(one.alias(c) for c in ("weight", "step", "old_weight", "old_step"))), "weights")
    while True:
        compared = steps % COMPARED_EVERY == 0
        if compared:
            left, share, grown = weight.agg(
                F.sum("step"), F.max(F.when(F.col("step") > 0, F.col("step") / F.col("old_step"))),
                F.max(1 - F.col("old_weight") / F.col("weight")),
            ).first()
            if (left or 0) * DAMPING <= ERROR * (1 - DAMPING) or steps and share < 1 and share * grown <= ERROR * (1 - share):
                return weight.select("id", "weight")
        step = (
            links.join(weight.where("step > 0").select(F.col("id").alias("a"), "step"), "a")
            .groupBy(F.col("b").alias("id")).agg(F.sum(F.col("step") * F.col("passed")).alias("new"))
        )
        new = F.coalesce("new", F.lit(0.0))
        old = ("weight", "step") if compared else ("old_weight", "old_step")
        weight = stored(
            weight.join(step, "id", "left").select(
                "id", (F.col("weight") + new).alias("weight"), new.alias("step"),
                F.col(old[0]).alias("old_weight"), F.col(old[1]).alias("old_step"),
            ),
            "weights",
        )
        steps += 1


def pagerank(links: DataFrame, by: Sequence[str] = ("graph_id",), task_links: int = TASK_LINKS) -> DataFrame:
    """``by..., vertex, score`` of the graphs given by different links ``by..., u, v`` from u to v, without loops.

    A vertex without links of its own passes its score on to all vertices alike.  That
    and the constant part give every vertex of a graph the same amount, so the scores
    are those without it, divided by their sum.  Scores of a graph add up to 1, and each is
    within 0.1 % of the exact solution: steps end when all that later ones could add is
    too small, not after a set number.

    Small graphs are solved each in one task, so that any number of them takes one pass;
    a graph with more than ``task_links`` links is solved in rounds over its links.
    """
    by = list(by)
    vertices, numbered = numbered_vertices(links, by)
    # The graph of each link is that of its first vertex.
    sizes = links.groupBy(*by).agg(F.count(F.lit(1)).alias("links"))
    graphs = vertices.join(sizes, by).select(F.col("id").alias("a"), F.struct(*by).alias("graph"), "links")
    numbered = stored(numbered.join(graphs, "a"), "graph_links")
    small = (
        numbered.where(F.col("links") <= task_links).groupBy("graph")
        .applyInPandas(_solve, "id BIGINT, weight DOUBLE")
    )
    large = numbered.where(F.col("links") > task_links).select("a", "b")
    weights = small if large.isEmpty() else small.union(_solve_in_rounds(large))
    weights = stored(vertices.join(weights, "id"), "weights")
    totals = weights.groupBy(*by).agg(F.sum("weight").alias("total"))
    return weights.join(totals, by).select(*by, "vertex", (F.col("weight") / F.col("total")).alias("score"))
