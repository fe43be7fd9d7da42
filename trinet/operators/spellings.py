"""Vertex ids that are probably one vertex in several spellings."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from trinet.functions.text import strip_line
from trinet.storage import stored


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Unicode normalization form C."""
    return text.str.normalize("NFC")


def spelling_variants(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., vertex, plain_form, variants``: ids that share their plain form with another id of their graph.

    The plain form has no white space at either end, is in lower case, and holds
    letters with accents as single characters.  ``variants`` counts the ids of the graph with that form.
    Ids are reported, not merged.  Only different ids with characters beyond
    ASCII leave the JVM to be composed.
    """
    by = list(by)
    vertices = stored(edges.select(*by, F.explode(F.array("u", "v")).alias("vertex")).distinct(), "vertices")
    plain = F.lower(strip_line("vertex"))
    beyond = F.octet_length("vertex") > F.char_length("vertex")
    accented = vertices.where(beyond).select("vertex").distinct().select("vertex", composed(plain).alias("plain_form"))
    # An accent never joins an ASCII letter across ids, so the others are in form C already.
    forms = vertices.where(~beyond).withColumn("plain_form", plain).unionByName(
        vertices.where(beyond).join(accented, "vertex").select(*by, "vertex", "plain_form")
    )
    forms = stored(forms, "plain_forms")
    shared = forms.groupBy(*by, "plain_form").agg(F.count(F.lit(1)).alias("variants")).where("variants > 1")
    return forms.join(shared, [*by, "plain_form"]).select(*by, "vertex", "plain_form", "variants")
