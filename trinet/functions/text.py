"""Text expressions for edge-list lines.

An edge line is ``src,dst`` with loose formatting.  The rules implemented here:

* whitespace is stripped from both ends of the *line* (not from each field);
  whitespace means Python's ``str.strip()`` set: Unicode white space plus the
  information separators U+001C..U+001F;
* the line is split at every comma: the first field is the text before the
  first comma, the second the text between the first and the second comma,
  later fields are ignored;
* every leading and trailing double quote is stripped from a field, and
  nothing else (this is not CSV: a quoted comma still splits);
* a line without a comma cannot be read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes by default: tab, LF, VT, FF, CR, the
# separators U+001C..U+001F, space, NEL, no-break space, ogham space mark, the spaces
# U+2000..U+200A, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

MALFORMED_BLANK = "blank"
MALFORMED_NO_COMMA = "no_comma"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line(line: Column | str) -> Column:
    """Remove leading and trailing whitespace from a line."""
    return F.btrim(_col(line), F.lit(WHITESPACE))


def has_comma(line: Column | str) -> Column:
    """True when the line can be split into two fields."""
    return F.instr(_col(line), ",") > 0


def field(stripped: Column | str, index: int) -> Column:
    """Field ``index`` (0 or 1) of a stripped line, before quote stripping."""
    s = _col(stripped)
    if index == 0:
        return F.substring_index(s, ",", 1)
    if index == 1:
        return F.substring_index(F.substring_index(s, ",", 2), ",", -1)
    raise ValueError("only the first two fields of an edge line are used")


def strip_quotes(value: Column | str) -> Column:
    """Remove every leading and trailing double quote."""
    return F.btrim(_col(value), F.lit('"'))


def malformed_reason(line: Column | str) -> Column:
    """'blank', 'no_comma' or null (the line is readable)."""
    stripped = strip_line(line)
    return (
        F.when(stripped == "", F.lit(MALFORMED_BLANK))
        .when(~has_comma(stripped), F.lit(MALFORMED_NO_COMMA))
    )
