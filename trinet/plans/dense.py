"""Dense-subgraph jobs over the registered file graphs: trusses, truss communities, cores, components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trinet.operators.dense import triangle_components, triangle_core, truss_numbers
from trinet.operators.dense import truss_communities as communities_of
from trinet.plans.common import GRAPH, graph_edge_table
from trinet.storage import stored


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return graph_edge_table(spark, folder)


def truss_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Every edge's trussness: ``graph_id, u, v, truss`` (2 when in no triangle)."""
    return truss_numbers(_edges(spark, folder), GRAPH)


def k_truss_edges(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The edges of each graph's k-truss (default the 5-truss): ``graph_id, u, v``."""
    return truss_numbers(_edges(spark, folder), GRAPH, least=k).select("graph_id", "u", "v")


def max_truss_by_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Per graph, the highest trussness and the number of edges reaching it."""
    edges = _edges(spark, folder)

    def levels(numbers: DataFrame) -> DataFrame:
        return numbers.groupBy("graph_id", "truss").agg(F.count(F.lit(1)).alias("edges"))

    # Where some edges are strong, the weak ones need no number.
    strong = stored(levels(truss_numbers(edges, GRAPH, least=5)), "levels")
    others = edges.join(strong.select("graph_id").distinct(), "graph_id", "left_anti")
    per_level = strong.unionByName(levels(truss_numbers(others, GRAPH)))
    best = F.max(F.struct("truss", "edges"))
    return per_level.groupBy("graph_id").agg(best.alias("best")).select(
        "graph_id",
        F.col("best.truss").cast("int").alias("max_truss"),
        F.col("best.edges").alias("edges_at_max"),
    )


def vertex_triangle_core(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Per graph, the largest vertex set where each member lies in >= k triangles among them."""
    return triangle_core(_edges(spark, folder), GRAPH, k)


def triangle_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Edges grouped into communities of triangles sharing edges, labelled by their smallest edge."""
    return triangle_components(_edges(spark, folder), GRAPH)


def truss_communities(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The dense communities of each graph: its k-truss (default the 5-truss) split
    into triangle-connected communities, ``graph_id, u, v, comp_u, comp_v``."""
    return communities_of(_edges(spark, folder), GRAPH, k)
