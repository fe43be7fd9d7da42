"""Jobs that read and clean edge lines: parsing, rejects, tagging and quality reports.

They work on the ``edge_lines`` table (``source_path, line_no, value``), whose
rows are the lines of the edge files, and the ``graph_files`` manifest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trinet.functions.text import field, has_comma, strip_line, strip_quotes
from trinet.operators.edges import canonicalize, drop_loops, simple_edges
from trinet.plans.common import (
    GRAPH,
    GRAPH_EDGES_SQL,
    PARSED_LINES_SQL,
    graph_edges,
    lines_table,
    manifest_table,
    merged_edges,
)
from trinet.sources.graphs import attach_graphs
from trinet.sources.parse import malformed_lines, parse_edges, require_well_formed


def edge_parse(spark: SparkSession, folder: str) -> DataFrame:
    """``source_path, line_no, src, dst`` for every readable line."""
    return parse_edges(lines_table(spark, folder), keep=["source_path", "line_no"])


def edge_parse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The lines :func:`edge_parse` sets aside, with their reason."""
    return malformed_lines(lines_table(spark, folder))


def edge_lines_validate(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Every unreadable line: ``source_path, line_no, value, reason``.

    With ``strict=True`` the call fails instead when any such line exists,
    naming its file and line number.
    """
    lines = lines_table(spark, folder)
    if strict:
        require_well_formed(lines)
    return malformed_lines(lines).select("source_path", "line_no", "value", "reason")


def edge_canonicalize(spark: SparkSession, folder: str) -> DataFrame:
    """Every parsed line as ``u = least, v = greatest``; loops and repeats stay."""
    return canonicalize(parse_edges(lines_table(spark, folder), keep=[]))


def edge_drop_loops(spark: SparkSession, folder: str) -> DataFrame:
    """Every parsed line whose endpoints differ, as parsed (``src, dst``)."""
    return drop_loops(parse_edges(lines_table(spark, folder), keep=[]))


def edge_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """The simple graph of all lines together: ``u, v``."""
    return merged_edges(lines_table(spark, folder))


def edge_tag_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Every parsed line tagged with its graph: ``graph_id, src, dst`` (a multiset)."""
    parsed = parse_edges(lines_table(spark, folder), keep=["source_path"])
    return attach_graphs(parsed, manifest_table(spark, folder)).select("graph_id", "src", "dst")


def edge_union(spark: SparkSession, folder: str) -> DataFrame:
    """For sharded graphs, all parsed lines of all shards: ``graph_id, src, dst``."""
    manifest = manifest_table(spark, folder)
    sharded = (
        manifest.groupBy("graph_id")
        .agg(F.count(F.lit(1)).alias("files"))
        .where(F.col("files") >= 2)
    )
    files = manifest.join(sharded, GRAPH, "left_semi")
    parsed = parse_edges(lines_table(spark, folder), keep=["source_path"])
    return attach_graphs(parsed, files).select("graph_id", "src", "dst")


def file_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per registered file: lines, malformed, loops, usable edge lines, distinct edges.

    Line kinds are counted in one aggregation over the lines; distinct edges
    need their own de-duplication.
    """
    manifest = manifest_table(spark, folder)
    lines = lines_table(spark, folder)
    readable = has_comma(F.col("value"))
    stripped = strip_line(F.col("value"))
    src, dst = strip_quotes(field(stripped, 0)), strip_quotes(field(stripped, 1))
    kinds = lines.select(
        "source_path",
        readable.alias("ok"),
        F.when(readable, src == dst).alias("loop"),
    ).groupBy("source_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~F.col("ok"), 1)).alias("malformed_lines"),
        F.count(F.when(F.col("loop"), 1)).alias("loop_lines"),
        F.count(F.when(~F.col("loop"), 1)).alias("edge_lines"),
    )
    parsed = parse_edges(lines, keep=["source_path"])
    distinct = simple_edges(parsed, by=["source_path"]).groupBy("source_path").agg(
        F.count(F.lit(1)).alias("distinct_edges")
    )
    zero = F.lit(0).cast("bigint")
    return (
        manifest.select("source_path", "graph_id")
        .join(kinds, "source_path", "left")
        .join(distinct, "source_path", "left")
        .select(
            "source_path",
            "graph_id",
            F.coalesce("lines", zero).alias("lines"),
            F.coalesce("malformed_lines", zero).alias("malformed_lines"),
            F.coalesce("loop_lines", zero).alias("loop_lines"),
            F.coalesce("edge_lines", zero).alias("edge_lines"),
            F.coalesce("distinct_edges", zero).alias("distinct_edges"),
        )
    )


def edge_distinct_by_graph(spark: SparkSession, folder: str) -> DataFrame:
    """The simple graph of every registered graph: ``graph_id, u, v``."""
    return graph_edges(lines_table(spark, folder), manifest_table(spark, folder))


# DuckDB statements stating by brute force what the jobs above return.
EDGE_PARSE_SQL = "WITH " + PARSED_LINES_SQL + "SELECT source_path, line_no, src, dst FROM parsed"
EDGE_CANONICALIZE_SQL = (
    "WITH " + PARSED_LINES_SQL + "SELECT least(src, dst) AS u, greatest(src, dst) AS v FROM parsed"
)
EDGE_DROP_LOOPS_SQL = "WITH " + PARSED_LINES_SQL + "SELECT src, dst FROM parsed WHERE src <> dst"
EDGE_DISTINCT_SQL = GRAPH_EDGES_SQL + "SELECT u, v FROM me"
EDGE_TAG_GRAPH_SQL = (
    "WITH " + PARSED_LINES_SQL
    + "SELECT f.graph_id, p.src, p.dst FROM parsed p JOIN graph_files f USING (source_path)"
)
EDGE_UNION_SQL = (
    "WITH " + PARSED_LINES_SQL
    + """, multi AS (SELECT graph_id FROM graph_files GROUP BY graph_id HAVING count(*) >= 2)
SELECT f.graph_id, p.src, p.dst FROM parsed p JOIN graph_files f USING (source_path)
WHERE f.graph_id IN (SELECT graph_id FROM multi)"""
)
EDGE_LINES_VALIDATE_SQL = r"""
SELECT source_path, line_no, value,
       CASE WHEN regexp_replace(value,
              '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
              '', 'g') = '' THEN 'blank' ELSE 'no_comma' END AS reason
FROM edge_lines WHERE NOT contains(value, ',')"""
FILE_QUALITY_REPORT_SQL = (
    "WITH " + PARSED_LINES_SQL
    + """,
fl AS (
  SELECT source_path, count(*) AS lines,
         count(*) FILTER (WHERE NOT contains(value, ',')) AS malformed_lines
  FROM edge_lines GROUP BY source_path),
fp AS (
  SELECT source_path, count(*) FILTER (WHERE src = dst) AS loop_lines,
         count(*) FILTER (WHERE src <> dst) AS edge_lines,
         count(DISTINCT CASE WHEN src <> dst THEN least(src, dst) || chr(0) || greatest(src, dst) END)
           AS distinct_edges
  FROM parsed GROUP BY source_path)
SELECT f.source_path, f.graph_id, coalesce(fl.lines, 0) AS lines,
       coalesce(fl.malformed_lines, 0) AS malformed_lines, coalesce(fp.loop_lines, 0) AS loop_lines,
       coalesce(fp.edge_lines, 0) AS edge_lines, coalesce(fp.distinct_edges, 0) AS distinct_edges
FROM graph_files f LEFT JOIN fl USING (source_path) LEFT JOIN fp USING (source_path)"""
)
