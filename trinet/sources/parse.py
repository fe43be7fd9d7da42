"""Parse edge-list lines into ``src``/``dst`` columns.

The parsing rules are those of :mod:`trinet.functions.text`.  A line without a
comma cannot be read: by default such lines are set aside (see
:func:`malformed_lines` for the reject output), or the job can be made strict
so that the first such line fails it with its file and line number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trinet.functions.text import field, has_comma, malformed_reason, strip_line, strip_quotes


def parse_edges(
    lines: DataFrame,
    value: str = "value",
    keep: Sequence[str] | None = None,
    on_malformed: str = "drop",
) -> DataFrame:
    """One row per readable line: the ``keep`` columns, then ``src`` and ``dst``.

    ``keep`` defaults to every column of ``lines`` except ``value``.
    ``on_malformed`` is ``"drop"`` (set unreadable lines aside) or ``"fail"``
    (raise an error naming the file and line of an unreadable line).
    """
    if keep is None:
        keep = [c for c in lines.columns if c != value]
    if on_malformed == "drop":
        readable = lines.where(has_comma(F.col(value)))
        stripped_col = strip_line(F.col(value))
    elif on_malformed == "fail":
        where = _location(lines)
        readable = lines.withColumn(
            "__checked",
            F.when(
                ~has_comma(F.col(value)),
                F.raise_error(F.concat(F.lit("edge line without a comma at "), where)),
            ).otherwise(strip_line(F.col(value))),
        )
        stripped_col = F.col("__checked")
    else:
        raise ValueError("on_malformed must be 'drop' or 'fail'")
    return readable.select(
        *keep,
        strip_quotes(field(stripped_col, 0)).alias("src"),
        strip_quotes(field(stripped_col, 1)).alias("dst"),
    )


def _location(lines: DataFrame):
    parts = []
    if "source_path" in lines.columns:
        parts.append(F.coalesce(F.col("source_path"), F.lit("?")))
    if "line_no" in lines.columns:
        parts += [F.lit(":"), F.coalesce(F.col("line_no").cast("string"), F.lit("?"))]
    return F.concat(*parts) if parts else F.lit("an input line")


def malformed_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """The reject output: every unreadable line with its ``reason``.

    ``reason`` is ``'blank'`` when nothing is left after whitespace stripping,
    otherwise ``'no_comma'``.  A comma never occurs in whitespace, so the test
    for a comma is made on the raw line and the strip runs on rejects only.
    """
    return (
        lines.where(~has_comma(F.col(value)))
        .withColumn("reason", malformed_reason(F.col(value)))
    )


def require_well_formed(lines: DataFrame, value: str = "value") -> None:
    """Fail when any line is unreadable, naming the first one found.

    This is the strict mode of a job: it runs one small action (at most one
    row reaches the driver).
    """
    bad = malformed_lines(lines, value).limit(1).collect()
    if bad:
        row = bad[0].asDict()
        where = f"{row.get('source_path', '?')}:{row.get('line_no', '?')}"
        raise ValueError(f"edge line without a comma at {where}: {row[value]!r}")
