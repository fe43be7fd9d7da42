"""Jobs over edges kept as table rows (``edge_rows``: one graph per tenant).

Values are used exactly as stored: no trimming or case folding, so
``' acct-5'``, ``'ACCT-5'`` and ``'acct-5'`` are three vertices.  Rows with a null
endpoint and loops are dropped; repeats and both directions collapse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trinet.operators.edges import canonicalize, drop_loops, simple_edges
from trinet.operators.growth import growth_by_day
from trinet.operators.neighborhoods import closing_edges as closing_edges_of
from trinet.operators.neighborhoods import forward_adjacency as forward_adjacency_of
from trinet.operators.neighborhoods import wedges as wedges_of
from trinet.operators.suggestions import suggestions
from trinet.operators.triangles import triangle_counts, triangles_of
from trinet.plans.common import GRAPH, TABLE_EDGES_SQL
from trinet.sources.tables import read_table
from trinet.storage import stored


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "edge_rows")


def _merged(spark: SparkSession, folder: str, reused: bool = False) -> DataFrame:
    edges = simple_edges(_rows(spark, folder))
    return stored(edges, "edges") if reused else edges


def _per_tenant(spark: SparkSession, folder: str, reused: bool = False) -> DataFrame:
    """The tenant graphs; ``reused`` materialises them for plans that read them often."""
    edges = simple_edges(_rows(spark, folder), by=GRAPH)
    return stored(edges, "edges") if reused else edges


def table_simple_edges(spark: SparkSession, folder: str) -> DataFrame:
    """One simple undirected graph per tenant: ``graph_id, u, v``."""
    return _per_tenant(spark, folder)


def table_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Every triangle of all table rows taken as one graph: ``a, b, c``."""
    return triangles_of(_merged(spark, folder, reused=True))


def table_triangles_by_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Every triangle of every tenant graph: ``graph_id, a, b, c``."""
    return triangles_of(_per_tenant(spark, folder, reused=True), GRAPH)


def table_triangle_count_by_graph(spark: SparkSession, folder: str) -> DataFrame:
    """``graph_id, triangles`` for every tenant, 0 when it has no edge or triangle."""
    tenants = _rows(spark, folder).select("graph_id").distinct()
    counts = triangle_counts(_per_tenant(spark, folder, reused=True), GRAPH)
    return tenants.join(counts, GRAPH, "left").select(
        "graph_id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")
    )


def tenant_growth_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """New and total edges and triangles of each tenant graph, for every UTC day with a new edge.

    An edge appears on the day of the earliest row that has a date.
    """
    rows = drop_loops(_rows(spark, folder)).withColumn("second", F.unix_seconds("created_at"))
    edges = canonicalize(rows, by=["graph_id", "second"]).groupBy("graph_id", "u", "v").agg(
        F.date_from_unix_date(F.floor(F.min("second") / 86400).cast("int")).alias("day")
    )
    return growth_by_day(stored(edges, "dated_edges"), GRAPH)


def forward_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Each vertex's sorted larger neighbours, all tenants as one graph."""
    return forward_adjacency_of(_merged(spark, folder))


def forward_adjacency_by_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Each vertex's sorted larger neighbours, per tenant graph."""
    return forward_adjacency_of(_per_tenant(spark, folder), GRAPH)


def wedges(spark: SparkSession, folder: str) -> DataFrame:
    """Every wedge ``a < b < c`` (edges a-b and a-c), all tenants as one graph."""
    return wedges_of(_merged(spark, folder))


def wedges_by_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Every wedge of every tenant graph."""
    return wedges_of(_per_tenant(spark, folder), GRAPH)


def closing_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Edges closing at least one wedge, with sorted apexes; all tenants as one graph."""
    return closing_edges_of(_merged(spark, folder, reused=True))


def closing_edges_by_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Edges closing at least one wedge, with sorted apexes; per tenant graph."""
    return closing_edges_of(_per_tenant(spark, folder, reused=True), GRAPH)


# Shared neighbours of larger degree are not counted by friend suggestions; see
# trinet.operators.suggestions for why the bound keeps the job's cost linear in
# the edges.
FRIEND_DEGREE_BOUND = 1000


def friend_suggestions_bounded(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant and account, up to ten non-neighbours sharing the most neighbours.

    ``graph_id, vertex, rank, suggestion, common``: the edges that would close
    the most triangles.  Shared neighbours with more than
    ``FRIEND_DEGREE_BOUND`` neighbours of their own are not counted, so a hub
    account adds no quadratic pair expansion.
    """
    return suggestions(_per_tenant(spark, folder, reused=True), GRAPH, FRIEND_DEGREE_BOUND)


def table_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant: rows, null endpoints, loops, usable rows and distinct edges."""
    rows = _rows(spark, folder)
    src, dst = F.col("src"), F.col("dst")
    null_row = src.isNull() | dst.isNull()
    counts = rows.groupBy("graph_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(null_row, 1)).alias("null_rows"),
        F.count(F.when(~null_row & (src == dst), 1)).alias("loop_rows"),
        F.count(F.when(~null_row & (src != dst), 1)).alias("edge_rows"),
    )
    distinct = _per_tenant(spark, folder).groupBy("graph_id").agg(
        F.count(F.lit(1)).alias("distinct_edges")
    )
    return counts.join(distinct, GRAPH, "left").select(
        "graph_id",
        "rows",
        "null_rows",
        "loop_rows",
        "edge_rows",
        F.coalesce("distinct_edges", F.lit(0)).cast("bigint").alias("distinct_edges"),
    )


# DuckDB statements stating by brute force what the jobs above return
# (see trinet.plans.common.TABLE_EDGES_SQL for the shared prefix).
TABLE_SIMPLE_EDGES_SQL = TABLE_EDGES_SQL + "SELECT graph_id, u, v FROM te"
TABLE_TRIANGLES_SQL = TABLE_EDGES_SQL + "SELECT a, b, c FROM tmt"
TABLE_TRIANGLES_BY_GRAPH_SQL = TABLE_EDGES_SQL + "SELECT graph_id, a, b, c FROM tt"
TABLE_TRIANGLE_COUNT_BY_GRAPH_SQL = TABLE_EDGES_SQL + """
SELECT g.graph_id, count(t.a) AS triangles
FROM (SELECT DISTINCT graph_id FROM edge_rows) g LEFT JOIN tt t USING (graph_id)
GROUP BY g.graph_id"""
FORWARD_ADJACENCY_SQL = TABLE_EDGES_SQL + "SELECT u, list(v ORDER BY v) AS neighbors FROM tm GROUP BY u"
FORWARD_ADJACENCY_BY_GRAPH_SQL = TABLE_EDGES_SQL + """
SELECT graph_id, u, list(v ORDER BY v) AS neighbors FROM te GROUP BY graph_id, u"""
WEDGES_SQL = TABLE_EDGES_SQL + """
SELECT x.u AS a, x.v AS b, y.v AS c FROM tm x JOIN tm y ON y.u = x.u AND x.v < y.v"""
WEDGES_BY_GRAPH_SQL = TABLE_EDGES_SQL + """
SELECT x.graph_id, x.u AS a, x.v AS b, y.v AS c
FROM te x JOIN te y ON y.graph_id = x.graph_id AND y.u = x.u AND x.v < y.v"""
CLOSING_EDGES_SQL = TABLE_EDGES_SQL + """
SELECT b, c, list(a ORDER BY a) AS apexes FROM tmt GROUP BY b, c"""
CLOSING_EDGES_BY_GRAPH_SQL = TABLE_EDGES_SQL + """
SELECT graph_id, b, c, list(a ORDER BY a) AS apexes FROM tt GROUP BY graph_id, b, c"""
TABLE_QUALITY_REPORT_SQL = TABLE_EDGES_SQL + """
SELECT r.graph_id, count(*) AS rows,
       count(*) FILTER (WHERE src IS NULL OR dst IS NULL) AS null_rows,
       count(*) FILTER (WHERE src = dst) AS loop_rows,
       count(*) FILTER (WHERE src <> dst) AS edge_rows,
       coalesce(max(d.n), 0) AS distinct_edges
FROM edge_rows r LEFT JOIN (SELECT graph_id, count(*) AS n FROM te GROUP BY graph_id) d USING (graph_id)
GROUP BY r.graph_id"""
FRIEND_SUGGESTIONS_BOUNDED_SQL = TABLE_EDGES_SQL + """,
spokes AS (SELECT graph_id, u AS x, v AS z FROM te UNION ALL SELECT graph_id, v, u FROM te),
centres AS (SELECT graph_id, z FROM spokes GROUP BY graph_id, z HAVING count(*) <= """ + str(FRIEND_DEGREE_BOUND) + """),
pairs AS (
  SELECT a.graph_id, a.x, b.x AS y, count(*) AS common
  FROM spokes a JOIN centres c USING (graph_id, z)
  JOIN spokes b ON b.graph_id = a.graph_id AND b.z = a.z AND b.x <> a.x
  GROUP BY a.graph_id, a.x, b.x),
ranked AS (
  SELECT p.*, row_number() OVER (PARTITION BY graph_id, x ORDER BY common DESC, y) AS rank
  FROM pairs p
  WHERE NOT EXISTS (SELECT 1 FROM spokes n WHERE n.graph_id = p.graph_id AND n.x = p.x AND n.z = p.y))
SELECT graph_id, x AS vertex, CAST(rank AS INTEGER) AS rank, y AS suggestion, common
FROM ranked WHERE rank <= 10"""
TENANT_GROWTH_BY_DAY_SQL = TABLE_EDGES_SQL + """,
dated AS (
  SELECT graph_id, least(src, dst) AS u, greatest(src, dst) AS v, min(created_at)::DATE AS day
  FROM edge_rows WHERE src <> dst GROUP BY ALL),
counts AS (
  SELECT graph_id, day, count(*) AS e, 0 AS t FROM dated GROUP BY ALL
  UNION ALL
  SELECT tt.graph_id, greatest(x.day, y.day, z.day), 0, count(*) FROM tt
  JOIN dated x ON x.graph_id = tt.graph_id AND x.u = a AND x.v = b
  JOIN dated y ON y.graph_id = tt.graph_id AND y.u = a AND y.v = c
  JOIN dated z ON z.graph_id = tt.graph_id AND z.u = b AND z.v = c GROUP BY ALL),
days AS (SELECT graph_id, day, sum(e) AS e, sum(t) AS t FROM counts GROUP BY ALL)
SELECT graph_id, day, new_edges, new_triangles, edges, triangles FROM (
  SELECT graph_id, day, e::BIGINT AS new_edges, t::BIGINT AS new_triangles,
         (sum(e) OVER w)::BIGINT AS edges, (sum(t) OVER w)::BIGINT AS triangles
  FROM days WINDOW w AS (PARTITION BY graph_id ORDER BY day NULLS FIRST))
WHERE day IS NOT NULL"""
