"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from trinet.functions.text import (
    MALFORMED_BLANK,
    MALFORMED_NO_COMMA,
    WHITESPACE,
    field,
    has_comma,
    malformed_reason,
    strip_line,
    strip_quotes,
)
from trinet.functions.order import sort3

__all__ = [
    "MALFORMED_BLANK",
    "MALFORMED_NO_COMMA",
    "WHITESPACE",
    "field",
    "has_comma",
    "malformed_reason",
    "strip_line",
    "strip_quotes",
    "sort3",
]
