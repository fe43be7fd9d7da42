"""Ordering helpers: ids compare as strings by Unicode code point.

Spark compares strings byte-wise in UTF-8, which is code-point order, so
``least``/``greatest`` and ``<`` on string columns follow the same order as
Python's ``str`` comparison.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sort3(x: Column, y: Column, z: Column) -> tuple[Column, Column, Column]:
    """The three values in ascending order, as (smallest, middle, largest)."""
    lo = F.least(x, y, z)
    hi = F.greatest(x, y, z)
    mid = (
        F.when((x != lo) & (x != hi), x)
        .when((y != lo) & (y != hi), y)
        .otherwise(z)
    )
    return lo, mid, hi
