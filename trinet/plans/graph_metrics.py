"""Jobs over the registered file graphs: triangle listings, counts and statistics.

A registered graph is a ``graph_id`` of the file manifest; its edges are the
readable lines of its files, cleaned into a simple undirected graph (see
:func:`trinet.plans.common.graph_edges`).  Every job takes the folder holding
the ``edge_lines`` and ``graph_files`` tables and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trinet.operators.edges import simple_edges
from trinet.functions.text import has_comma
from trinet.operators.metrics import clustering, graph_triangle_stats, vertex_profile
from trinet.operators.triangles import (
    closing_rows_and_outs,
    triangle_counts,
    triangle_lists,
    triangles_of,
    vertex_degrees,
)
from trinet.operators.triangles import edge_triangle_support as support_of
from trinet.plans.common import (
    GRAPH,
    GRAPH_EDGES_SQL,
    graph_edge_table,
    graph_edges,
    lines_table,
    manifest_table,
    merged_edges,
)
from trinet.sources.graphs import attach_graphs
from trinet.sources.parse import parse_edges
from trinet.sources.tables import read_table
from trinet.storage import stored


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return graph_edge_table(spark, folder)


def _graph_ids(spark: SparkSession, folder: str) -> DataFrame:
    return manifest_table(spark, folder).select("graph_id").distinct()


def edge_distinct_by_graph(spark: SparkSession, folder: str) -> DataFrame:
    """The simple graph of every registered graph: ``graph_id, u, v``."""
    return graph_edges(lines_table(spark, folder), manifest_table(spark, folder))


def triangles_by_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Every triangle inside every registered graph: ``graph_id, a, b, c``."""
    return triangles_of(_edges(spark, folder), GRAPH)


def triangle_lists_from_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per graph with triangles: its sorted ``triangles`` array."""
    return triangle_lists(triangles_by_graph(spark, folder), GRAPH)


def triangle_count_by_graph(spark: SparkSession, folder: str) -> DataFrame:
    """``graph_id, triangles`` for every registered graph, 0 for empty ones."""
    counts = triangle_counts(_edges(spark, folder), GRAPH)
    return _graph_ids(spark, folder).join(counts, GRAPH, "left").select(
        "graph_id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")
    )


def triangle_count_merged(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the triangle count of all edge lines taken as one graph."""
    return triangle_counts(stored(merged_edges(lines_table(spark, folder)), "edges"))


def vertex_degrees_by_graph(spark: SparkSession, folder: str) -> DataFrame:
    """``graph_id, vertex, degree, forward_degree`` for every vertex with an edge."""
    return vertex_degrees(_edges(spark, folder), GRAPH)


def degree_distribution_by_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of degrees per graph: ``graph_id, degree, vertices``."""
    return (
        vertex_degrees(_edges(spark, folder), GRAPH)
        .groupBy("graph_id", "degree")
        .agg(F.count(F.lit(1)).alias("vertices"))
    )


def vertex_triangle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``graph_id, vertex, triangles`` for every vertex with an edge (0 allowed)."""
    return vertex_profile(_edges(spark, folder), GRAPH).select("graph_id", "vertex", "triangles")


def edge_triangle_support(spark: SparkSession, folder: str) -> DataFrame:
    """``graph_id, u, v, support``: the triangles containing each edge."""
    return support_of(_edges(spark, folder), GRAPH)


def local_clustering_coefficient(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each vertex's neighbour pairs that are joined (degree >= 2 only)."""
    profile = vertex_profile(_edges(spark, folder), GRAPH).where(F.col("degree") >= 2)
    return profile.select(
        "graph_id",
        "vertex",
        "degree",
        "triangles",
        clustering(F.col("triangles"), F.col("degree")).alias("clustering"),
    )


def average_clustering_by_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Mean local clustering over vertices of degree >= 2, per graph."""
    local = local_clustering_coefficient(spark, folder)
    return local.groupBy("graph_id").agg(
        F.count(F.lit(1)).alias("vertices"), F.avg("clustering").alias("avg_clustering")
    )


def _graph_stats(spark: SparkSession, folder: str) -> DataFrame:
    return graph_triangle_stats(vertex_profile(_edges(spark, folder), GRAPH), GRAPH)


def transitivity_by_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Global clustering per graph: ``3 * triangles / triples`` (graphs with triples)."""
    stats = _graph_stats(spark, folder).where(F.col("triples") > 0)
    return stats.select(
        "graph_id",
        "triangles",
        "triples",
        (3.0 * F.col("triangles") / F.col("triples")).alias("transitivity"),
    )


def _total(column: str):
    """The sum of ``column`` as a long, 0 over no values."""
    return F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias(column)


def triangles_by_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Per manifest collection: ``collection, graphs, edges, triangles, triples, transitivity``.

    Compares graph families: the per-graph counts of the registered graphs
    are summed over each collection, and transitivity is ``3 * triangles /
    triples`` of the sums (null without triples).  A graph whose files name
    several collections counts in each; graphs without edges count as graphs
    with zero edges.  The graph-to-collection table has one row per graph and
    collection, so its join with the per-graph counts is small.
    """
    members = manifest_table(spark, folder).select("collection", "graph_id").distinct()
    stats = _graph_stats(spark, folder)
    sums = (
        members.join(stats, GRAPH, "left")
        .groupBy("collection")
        .agg(
            F.count(F.lit(1)).alias("graphs"),
            _total("edges"),
            _total("triangles"),
            _total("triples"),
        )
    )
    return sums.withColumn(
        "transitivity",
        F.when(F.col("triples") > 0, 3.0 * F.col("triangles") / F.col("triples")),
    )


def triple_counts_by_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Connected triples per graph, split into closed (in triangles) and open ones."""
    stats = _graph_stats(spark, folder)
    closed = (3 * F.col("triangles")).cast("bigint")
    return stats.select(
        "graph_id",
        "triples",
        closed.alias("closed_triples"),
        (F.col("triples") - closed).alias("open_triples"),
    )


def triangle_participation_by_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each graph's vertices lying in at least one triangle."""
    profile = vertex_profile(_edges(spark, folder), GRAPH)
    return (
        profile.groupBy("graph_id")
        .agg(
            F.count(F.lit(1)).alias("vertices"),
            F.count(F.when(F.col("triangles") > 0, 1)).alias("in_triangles"),
        )
        .withColumn("participation", F.col("in_triangles") / F.col("vertices"))
    )


def top_triangle_vertices(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per graph, the ``k`` vertices in the most triangles (ties by id).

    The rank filter lets Spark keep a per-partition top ``k`` before the
    shuffle (window group limit), so a huge graph never sends all its
    vertices to one task.
    """
    profile = vertex_profile(_edges(spark, folder), GRAPH).where(F.col("triangles") > 0)
    order = Window.partitionBy("graph_id").orderBy(F.desc("triangles"), F.asc("vertex"))
    return (
        profile.select("graph_id", "vertex", "triangles", F.row_number().over(order).alias("rank"))
        .where(F.col("rank") <= k)
        .select("graph_id", F.col("rank").cast("int").alias("rank"), "vertex", "triangles")
    )


def top_graphs_by_triangles(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` graphs with the most triangles, with collection and edge count."""
    stats = _graph_stats(spark, folder).where(F.col("triangles") > 0)
    collections = manifest_table(spark, folder).groupBy("graph_id").agg(
        F.min("collection").alias("collection")
    )
    top = stats.orderBy(F.desc("triangles"), F.asc("graph_id")).limit(k)
    ranked = top.select(
        "graph_id",
        "triangles",
        "edges",
        F.row_number().over(Window.orderBy(F.desc("triangles"), F.asc("graph_id"))).alias("rank"),
    )
    return ranked.join(collections, GRAPH, "left").select(
        F.col("rank").cast("int").alias("rank"), "graph_id", "collection", "triangles", "edges"
    )


def triangles_shared_by_graphs(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles (by vertex ids) found in two or more graphs, with the graph count."""
    tris = triangles_by_graph(spark, folder)
    return (
        tris.groupBy("a", "b", "c")
        .agg(F.count(F.lit(1)).alias("graphs"))
        .where(F.col("graphs") >= 2)
    )


def triangles_only_when_merged(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles of the merged graph that are a triangle of no single registered graph."""
    merged = triangles_of(stored(merged_edges(lines_table(spark, folder)), "edges"))
    per_graph = triangles_by_graph(spark, folder).select("a", "b", "c")
    return merged.join(per_graph, ["a", "b", "c"], "left_anti")


def _multi_file_graphs(spark: SparkSession, folder: str) -> DataFrame:
    return (
        manifest_table(spark, folder)
        .groupBy("graph_id")
        .agg(F.count(F.lit(1)).alias("files"))
        .where(F.col("files") >= 2)
        .select("graph_id")
    )


def triangles_spanning_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles of sharded graphs that no single shard contains entirely."""
    manifest = manifest_table(spark, folder).join(_multi_file_graphs(spark, folder), GRAPH, "left_semi")
    parsed = attach_graphs(parse_edges(lines_table(spark, folder), keep=["source_path"]), manifest)
    whole = triangles_of(simple_edges(parsed.drop("source_path"), by=GRAPH), GRAPH)
    per_file = triangles_of(simple_edges(parsed, by=["graph_id", "source_path"]), ["graph_id", "source_path"])
    return whole.join(per_file.select("graph_id", "a", "b", "c"), ["graph_id", "a", "b", "c"], "left_anti")


def four_cliques_by_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Every 4-clique ``a < b < c < d`` of every graph, once.

    Uses the triangle plan's orientation: a 4-clique is found at its three
    lowest-ranked vertices ``s -> t -> w`` plus a common out-neighbour of all
    three, so the extra work is one join of triangle rows with out-arrays.
    """
    rows, outs = closing_rows_and_outs(_edges(spark, folder), GRAPH)
    tri = rows.where(F.size("common") > 1).select(
        "graph_id", "s", "t", "common", F.explode("common").alias("w")
    )
    outs_w = outs.select("graph_id", F.col("s").alias("w"), F.col("outs").alias("outs_w"))
    found = tri.join(outs_w, ["graph_id", "w"]).select(
        "graph_id", "s", "t", "w", F.explode(F.array_intersect("common", "outs_w")).alias("q")
    )
    ids = F.sort_array(F.array("s", "t", "w", "q"))
    return found.select(
        "graph_id",
        ids[0].alias("a"),
        ids[1].alias("b"),
        ids[2].alias("c"),
        ids[3].alias("d"),
    )


def latest_labels(flags: DataFrame, before=None) -> DataFrame:
    """``graph_id, vertex, reviews, is_spam``: the latest verdict per reviewed vertex.

    Ties on ``flagged_at`` resolve to spam (1).  ``before`` keeps only reviews
    flagged earlier than that timestamp.
    """
    if before is not None:
        flags = flags.where(F.col("flagged_at") < F.lit(before).cast("timestamp"))
    latest = F.max(F.struct("flagged_at", "is_spam"))
    return flags.groupBy("graph_id", "vertex").agg(
        F.count(F.lit(1)).alias("reviews"),
        latest["is_spam"].alias("is_spam"),
        latest["flagged_at"].alias("last_flagged_at"),
    )


def labeled_vertex_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each reviewed vertex's latest verdict joined with its degree, triangles and clustering.

    Only graphs that have reviews are profiled.
    """
    flags = read_table(spark, folder, "vertex_flags")
    labels = latest_labels(flags)
    reviewed = flags.select("graph_id").distinct()
    edges = _edges(spark, folder).join(reviewed, GRAPH, "left_semi")
    profile = vertex_profile(edges, GRAPH)
    joined = labels.join(profile, ["graph_id", "vertex"], "left")
    degree = F.coalesce("degree", F.lit(0)).cast("bigint")
    tris = F.coalesce("triangles", F.lit(0)).cast("bigint")
    return joined.select(
        "graph_id",
        "vertex",
        "reviews",
        F.col("is_spam").cast("int").alias("is_spam"),
        degree.alias("degree"),
        tris.alias("triangles"),
        clustering(tris, degree).alias("clustering"),
    )


def graph_summary_by_graph(spark: SparkSession, folder: str) -> DataFrame:
    """One row per registered graph: files, lines, malformed lines, vertices, edges, triangles."""
    manifest = manifest_table(spark, folder)
    lines = lines_table(spark, folder)
    per_file = lines.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~has_comma(F.col("value")), 1)).alias("malformed_lines"),
    )
    files = (
        manifest.join(per_file, "source_path", "left")
        .groupBy("graph_id")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce(F.sum("malformed_lines"), F.lit(0)).cast("bigint").alias("malformed_lines"),
        )
    )
    stats = _graph_stats(spark, folder)
    zero = F.lit(0).cast("bigint")
    return files.join(stats, GRAPH, "left").select(
        "graph_id",
        "files",
        "lines",
        "malformed_lines",
        F.coalesce("vertices", zero).alias("vertices"),
        F.coalesce("edges", zero).alias("edges"),
        F.coalesce("triangles", zero).alias("triangles"),
    )


# DuckDB statements stating by brute force what the jobs above return
# (see trinet.plans.common.GRAPH_EDGES_SQL for the shared prefix).
EDGE_DISTINCT_BY_GRAPH_SQL = GRAPH_EDGES_SQL + "SELECT graph_id, u, v FROM ge"
TRIANGLES_BY_GRAPH_SQL = GRAPH_EDGES_SQL + "SELECT graph_id, a, b, c FROM gt"
TRIANGLE_COUNT_BY_GRAPH_SQL = GRAPH_EDGES_SQL + """
SELECT g.graph_id, count(t.a) AS triangles
FROM (SELECT DISTINCT graph_id FROM graph_files) g LEFT JOIN gt t USING (graph_id)
GROUP BY g.graph_id"""
TRIANGLE_COUNT_MERGED_SQL = GRAPH_EDGES_SQL + """
SELECT count(*) AS triangles FROM me x
JOIN me y ON y.u = x.u AND x.v < y.v JOIN me z ON z.u = x.v AND z.v = y.v"""
VERTEX_DEGREES_BY_GRAPH_SQL = GRAPH_EDGES_SQL + """
SELECT d.graph_id, d.vertex, d.degree, count(g.v) AS forward_degree
FROM deg d LEFT JOIN ge g ON g.graph_id = d.graph_id AND g.u = d.vertex
GROUP BY d.graph_id, d.vertex, d.degree"""
DEGREE_DISTRIBUTION_BY_GRAPH_SQL = GRAPH_EDGES_SQL + """
SELECT graph_id, degree, count(*) AS vertices FROM deg GROUP BY graph_id, degree"""
VERTEX_TRIANGLE_COUNTS_SQL = GRAPH_EDGES_SQL + "SELECT graph_id, vertex, triangles FROM prof"
EDGE_TRIANGLE_SUPPORT_SQL = GRAPH_EDGES_SQL + """
SELECT e.graph_id, e.u, e.v, count(t.graph_id) AS support
FROM ge e LEFT JOIN (
  SELECT graph_id, a AS u, b AS v FROM gt UNION ALL SELECT graph_id, a, c FROM gt
  UNION ALL SELECT graph_id, b, c FROM gt) t USING (graph_id, u, v)
GROUP BY e.graph_id, e.u, e.v"""
LOCAL_CLUSTERING_COEFFICIENT_SQL = GRAPH_EDGES_SQL + """
SELECT graph_id, vertex, degree, triangles,
       triangles / (degree * (degree - 1) / 2.0) AS clustering
FROM prof WHERE degree >= 2"""
AVERAGE_CLUSTERING_BY_GRAPH_SQL = GRAPH_EDGES_SQL + """
SELECT graph_id, count(*) AS vertices,
       avg(triangles / (degree * (degree - 1) / 2.0)) AS avg_clustering
FROM prof WHERE degree >= 2 GROUP BY graph_id"""
_GRAPH_STATS_SQL = """
stats AS (
  SELECT graph_id, count(*) AS vertices, sum(degree) // 2 AS edges,
         sum(triangles) // 3 AS triangles, sum(degree * (degree - 1) // 2) AS triples
  FROM prof GROUP BY graph_id)
"""
TRANSITIVITY_BY_GRAPH_SQL = GRAPH_EDGES_SQL + ", " + _GRAPH_STATS_SQL + """
SELECT graph_id, CAST(triangles AS BIGINT) AS triangles, CAST(triples AS BIGINT) AS triples,
       3.0 * triangles / triples AS transitivity
FROM stats WHERE triples > 0"""
TRIPLE_COUNTS_BY_GRAPH_SQL = GRAPH_EDGES_SQL + ", " + _GRAPH_STATS_SQL + """
SELECT graph_id, CAST(triples AS BIGINT) AS triples,
       CAST(3 * triangles AS BIGINT) AS closed_triples,
       CAST(triples - 3 * triangles AS BIGINT) AS open_triples
FROM stats"""
TRIANGLE_PARTICIPATION_BY_GRAPH_SQL = GRAPH_EDGES_SQL + """
SELECT graph_id, count(*) AS vertices, count(*) FILTER (WHERE triangles > 0) AS in_triangles,
       count(*) FILTER (WHERE triangles > 0) / count(*) AS participation
FROM prof GROUP BY graph_id"""
TOP_TRIANGLE_VERTICES_SQL = GRAPH_EDGES_SQL + """
SELECT graph_id, CAST(rank AS INTEGER) AS rank, vertex, triangles FROM (
  SELECT graph_id, vertex, triangles,
         row_number() OVER (PARTITION BY graph_id ORDER BY triangles DESC, vertex) AS rank
  FROM prof WHERE triangles > 0)
WHERE rank <= 10"""
TOP_GRAPHS_BY_TRIANGLES_SQL = GRAPH_EDGES_SQL + ", " + _GRAPH_STATS_SQL + """
SELECT CAST(rank AS INTEGER) AS rank, graph_id, collection,
       CAST(triangles AS BIGINT) AS triangles, CAST(edges AS BIGINT) AS edges
FROM (
  SELECT s.*, c.collection,
         row_number() OVER (ORDER BY s.triangles DESC, s.graph_id) AS rank
  FROM stats s JOIN (SELECT graph_id, min(collection) AS collection FROM graph_files GROUP BY graph_id) c
  USING (graph_id)
  WHERE s.triangles > 0)
WHERE rank <= 20"""
TRIANGLES_SHARED_BY_GRAPHS_SQL = GRAPH_EDGES_SQL + """
SELECT a, b, c, count(*) AS graphs FROM gt GROUP BY a, b, c HAVING count(*) >= 2"""
TRIANGLES_ONLY_WHEN_MERGED_SQL = GRAPH_EDGES_SQL + """,
mt AS (
  SELECT x.u AS a, x.v AS b, y.v AS c FROM me x
  JOIN me y ON y.u = x.u AND x.v < y.v JOIN me z ON z.u = x.v AND z.v = y.v)
SELECT a, b, c FROM mt
WHERE NOT EXISTS (SELECT 1 FROM gt WHERE gt.a = mt.a AND gt.b = mt.b AND gt.c = mt.c)"""
TRIANGLES_SPANNING_SHARDS_SQL = GRAPH_EDGES_SQL + """,
multi AS (SELECT graph_id FROM graph_files GROUP BY graph_id HAVING count(*) >= 2),
fe AS (
  SELECT DISTINCT p.source_path, least(src, dst) AS u, greatest(src, dst) AS v
  FROM parsed p WHERE src <> dst),
ft AS (
  SELECT DISTINCT x.source_path, x.u AS a, x.v AS b, y.v AS c
  FROM fe x JOIN fe y ON y.source_path = x.source_path AND y.u = x.u AND x.v < y.v
  JOIN fe z ON z.source_path = x.source_path AND z.u = x.v AND z.v = y.v)
SELECT t.graph_id, t.a, t.b, t.c FROM gt t JOIN multi USING (graph_id)
WHERE NOT EXISTS (
  SELECT 1 FROM ft JOIN graph_files f ON f.source_path = ft.source_path
  WHERE f.graph_id = t.graph_id AND ft.a = t.a AND ft.b = t.b AND ft.c = t.c)"""
FOUR_CLIQUES_BY_GRAPH_SQL = GRAPH_EDGES_SQL + """
SELECT t.graph_id, t.a, t.b, t.c, d.v AS d
FROM gt t
JOIN ge d ON d.graph_id = t.graph_id AND d.u = t.c
JOIN ge e1 ON e1.graph_id = t.graph_id AND e1.u = t.a AND e1.v = d.v
JOIN ge e2 ON e2.graph_id = t.graph_id AND e2.u = t.b AND e2.v = d.v"""
LABELED_VERTEX_PROFILE_SQL = GRAPH_EDGES_SQL + """,
lab AS (
  SELECT graph_id, vertex, count(*) AS reviews,
         arg_max(is_spam, (flagged_at, is_spam)) AS is_spam
  FROM vertex_flags GROUP BY graph_id, vertex)
SELECT l.graph_id, l.vertex, l.reviews, CAST(l.is_spam AS INTEGER) AS is_spam,
       coalesce(p.degree, 0) AS degree, coalesce(p.triangles, 0) AS triangles,
       CASE WHEN coalesce(p.degree, 0) >= 2
            THEN p.triangles / (p.degree * (p.degree - 1) / 2.0) END AS clustering
FROM lab l LEFT JOIN prof p USING (graph_id, vertex)"""
GRAPH_SUMMARY_BY_GRAPH_SQL = GRAPH_EDGES_SQL + ", " + _GRAPH_STATS_SQL + """,
fl AS (
  SELECT source_path, count(*) AS lines,
         count(*) FILTER (WHERE NOT contains(value, ',')) AS malformed_lines
  FROM edge_lines GROUP BY source_path),
gf AS (
  SELECT f.graph_id, count(*) AS files, coalesce(sum(fl.lines), 0) AS lines,
         coalesce(sum(fl.malformed_lines), 0) AS malformed_lines
  FROM graph_files f LEFT JOIN fl USING (source_path) GROUP BY f.graph_id)
SELECT gf.graph_id, gf.files, CAST(gf.lines AS BIGINT) AS lines,
       CAST(gf.malformed_lines AS BIGINT) AS malformed_lines,
       coalesce(s.vertices, 0) AS vertices, CAST(coalesce(s.edges, 0) AS BIGINT) AS edges,
       CAST(coalesce(s.triangles, 0) AS BIGINT) AS triangles
FROM gf LEFT JOIN stats s USING (graph_id)"""
TRIANGLES_BY_COLLECTION_SQL = GRAPH_EDGES_SQL + ", " + _GRAPH_STATS_SQL + """
SELECT c.collection, count(*) AS graphs,
       CAST(coalesce(sum(s.edges), 0) AS BIGINT) AS edges,
       CAST(coalesce(sum(s.triangles), 0) AS BIGINT) AS triangles,
       CAST(coalesce(sum(s.triples), 0) AS BIGINT) AS triples,
       CASE WHEN coalesce(sum(s.triples), 0) > 0 THEN 3.0 * sum(s.triangles) / sum(s.triples) END AS transitivity
FROM (SELECT DISTINCT collection, graph_id FROM graph_files) c LEFT JOIN stats s USING (graph_id)
GROUP BY c.collection"""
