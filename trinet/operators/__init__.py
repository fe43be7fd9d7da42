"""Graph operators: lazy DataFrame transformations."""

from trinet.operators.edges import canonicalize, drop_loops, simple_edges, union_edges
from trinet.operators.neighborhoods import closing_edges, forward_adjacency, wedges
from trinet.operators.suggestions import suggestions
from trinet.operators.triangles import (
    closing_rows,
    edge_triangle_support,
    oriented_edges,
    out_neighbours,
    triangle_counts,
    triangle_lists,
    triangles,
    triangles_of,
    vertex_degrees,
    vertex_triangle_counts,
)

__all__ = [
    "canonicalize",
    "drop_loops",
    "simple_edges",
    "union_edges",
    "closing_edges",
    "forward_adjacency",
    "wedges",
    "suggestions",
    "closing_rows",
    "edge_triangle_support",
    "oriented_edges",
    "out_neighbours",
    "triangle_counts",
    "triangle_lists",
    "triangles",
    "triangles_of",
    "vertex_degrees",
    "vertex_triangle_counts",
]
