"""Sources: edge lines from text files or tables, parsed into endpoint columns."""
from trinet.sources.parse import malformed_lines, parse_edges, require_well_formed
from trinet.sources.tables import (
    EDGE_EVENTS_SCHEMA,
    EDGE_LINES_SCHEMA,
    EDGE_ROWS_SCHEMA,
    GRAPH_FILES_SCHEMA,
    VERTEX_FLAGS_SCHEMA,
    read_table,
)
from trinet.sources.graphs import attach_graphs, graph_lines

__all__ = [
    "malformed_lines",
    "parse_edges",
    "require_well_formed",
    "EDGE_EVENTS_SCHEMA",
    "EDGE_LINES_SCHEMA",
    "EDGE_ROWS_SCHEMA",
    "GRAPH_FILES_SCHEMA",
    "VERTEX_FLAGS_SCHEMA",
    "read_table",
    "attach_graphs",
    "graph_lines",
]
