"""Shared building blocks of the jobs: loading and cleaning the project tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trinet.operators.edges import simple_edges
from trinet.sources.graphs import attach_graphs
from trinet.sources.parse import parse_edges
from trinet.sources.tables import read_table
from trinet.storage import stored

GRAPH = ["graph_id"]


def lines_table(spark: SparkSession, folder: str) -> DataFrame:
    """``source_path, line_no, value`` rows of the edge-line table."""
    return read_table(spark, folder, "edge_lines")


def manifest_table(spark: SparkSession, folder: str) -> DataFrame:
    """The file manifest: ``source_path, graph_id, collection, shard, registered_at``."""
    return read_table(spark, folder, "graph_files")


def parsed_graph_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """``graph_id, source_path, line_no, src, dst`` for every readable line."""
    return attach_graphs(parse_edges(lines), manifest)


def graph_edges(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """The simple graph of every registered graph: ``graph_id, u, v``.

    Parsing is narrow; the manifest join adds ``graph_id`` (broadcast while
    the manifest is small) and one de-duplicating shuffle on
    ``(graph_id, u, v)`` follows, combined map-side first.
    """
    parsed = parse_edges(lines, keep=["source_path"])
    return simple_edges(attach_graphs(parsed, manifest).drop("source_path"), by=GRAPH)


def graph_edge_table(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`graph_edges` of the project tables, materialised once.

    Triangle jobs read the simple graph several times (degrees, orientation,
    zero rows); storing it computes the parse and de-duplication
    once and cuts the lineage.
    """
    return stored(graph_edges(lines_table(spark, folder), manifest_table(spark, folder)), "edges")


def merged_edges(lines: DataFrame) -> DataFrame:
    """The simple graph of all lines together: ``u, v``."""
    return simple_edges(parse_edges(lines, keep=[]))


def table_edges(rows: DataFrame, per_graph: bool = True) -> DataFrame:
    """The simple graph(s) of an edge table: ``[graph_id,] u, v``."""
    return simple_edges(rows, by=GRAPH if per_graph else ())


# DuckDB SQL over the project tables (registered as views under their names),
# stating by brute force what the jobs compute.  Used to test the jobs.

# Edge lines parsed as the jobs parse them: strip Python-whitespace from the
# line, split at commas, strip double quotes from the first two fields.
PARSED_LINES_SQL = r"""
parsed AS (
  SELECT source_path, line_no,
         trim(split_part(s, ',', 1), '"') AS src,
         trim(split_part(s, ',', 2), '"') AS dst
  FROM (
    SELECT source_path, line_no,
           regexp_replace(value,
             '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
             '', 'g') AS s
    FROM edge_lines WHERE contains(value, ',')))
"""

# The simple graph of every registered graph (ge) and of all lines merged (me).
GRAPH_EDGES_SQL = (
    "WITH "
    + PARSED_LINES_SQL
    + r""",
ge AS (
  SELECT DISTINCT f.graph_id, least(src, dst) AS u, greatest(src, dst) AS v
  FROM parsed p JOIN graph_files f ON f.source_path = p.source_path
  WHERE src <> dst),
me AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM parsed WHERE src <> dst),
gt AS (
  SELECT x.graph_id, x.u AS a, x.v AS b, y.v AS c
  FROM ge x
  JOIN ge y ON y.graph_id = x.graph_id AND y.u = x.u AND x.v < y.v
  JOIN ge z ON z.graph_id = x.graph_id AND z.u = x.v AND z.v = y.v),
ends AS (SELECT graph_id, u AS vertex FROM ge UNION ALL SELECT graph_id, v FROM ge),
deg AS (SELECT graph_id, vertex, count(*) AS degree FROM ends GROUP BY ALL),
vt AS (
  SELECT graph_id, vertex, count(*) AS triangles FROM (
    SELECT graph_id, a AS vertex FROM gt UNION ALL SELECT graph_id, b FROM gt
    UNION ALL SELECT graph_id, c FROM gt) GROUP BY ALL),
prof AS (
  SELECT d.graph_id, d.vertex, d.degree, coalesce(t.triangles, 0) AS triangles
  FROM deg d LEFT JOIN vt t USING (graph_id, vertex))
"""
)

# The simple graph of the edge table, per tenant (te) and merged (tm).
TABLE_EDGES_SQL = r"""
WITH te AS (
  SELECT DISTINCT graph_id, least(src, dst) AS u, greatest(src, dst) AS v
  FROM edge_rows WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
tm AS (SELECT DISTINCT u, v FROM te),
tt AS (
  SELECT x.graph_id, x.u AS a, x.v AS b, y.v AS c
  FROM te x
  JOIN te y ON y.graph_id = x.graph_id AND y.u = x.u AND x.v < y.v
  JOIN te z ON z.graph_id = x.graph_id AND z.u = x.v AND z.v = y.v),
tmt AS (
  SELECT x.u AS a, x.v AS b, y.v AS c
  FROM tm x JOIN tm y ON y.u = x.u AND x.v < y.v
  JOIN tm z ON z.u = x.v AND z.v = y.v)
"""
