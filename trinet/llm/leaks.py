"""Find benchmark items inside documents by MinHash containment search.

An item is short and a document may be long, so their similarity says nothing;
what counts is the share of the item's shingles that the document contains.
Items are partitioned by size.  Each partition keeps so many of an item's
smallest shingle hashes that a document with the wanted share of the shingles
must have at least one of them, and every document that has one is then checked
shingle by shingle.  Everything here is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trinet.llm.tables import join_side

SHINGLE_WORDS = 5
CONTAINMENT = 80  # per cent


def _words(text: str) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingles(width: int, make: Callable[..., Column], kind: str) -> Column:
    """``make`` of every ``width`` words in a row of the column ``words``."""
    count = F.size("words") - width + 1
    runs = F.transform(
        F.sequence(F.lit(0), count - 1), lambda i: make(*[F.get("words", i + k) for k in range(width)])
    )
    return F.when(count > 0, runs).otherwise(F.array().cast(f"array<{kind}>"))


def _hashes(width: int) -> Column:
    return _shingles(width, F.xxhash64, "bigint")


def _spelled(width: int) -> Column:
    return _shingles(width, lambda *words: F.concat_ws(" ", *words), "string")


def find_leaks(documents: DataFrame, items: DataFrame, text: str = "text",
               containment: int = CONTAINMENT) -> DataFrame:
    """Pairs of a document and an item of which it contains ``containment`` per cent or more.

    ``items`` has item_id and text.  Returns the columns of ``documents`` but the
    text, and item_id, item_shingles, shared_shingles; existing columns of these
    names are replaced.  Shingles are distinct runs of five words, compared without
    case and punctuation.  An item of fewer words is one shingle.  An item or
    document that is null or without words matches nothing.  Repeated documents
    each have their own rows; equal rows of ``items`` count once.
    """
    items = items.select("item_id", _words("text").alias("words")).where(F.size("words") > 0).distinct()
    items = items.withColumn("width", F.least(F.size("words"), F.lit(SHINGLE_WORDS)))
    widths = sorted(r["width"] for r in items.select("width").distinct().collect())  # five values at most

    def by_width(make: Callable[[int], Column]) -> Column:
        return F.array_distinct(F.coalesce(*[F.when(F.col("width") == w, make(w)) for w in widths or [1]]))

    items = items.withColumns({"hashes": by_width(_hashes), "item": by_width(_spelled)})
    items = join_side(items.withColumn("item_key", F.xxhash64("item_id", "words")).drop("words", "width"))

    # Partition p holds the items of 2**p to 2**(p+1) - 1 shingles; the largest sets the sketch's length.
    largest = F.pow(F.lit(2), F.length(F.bin(F.size("hashes")))) - 1
    sketch = F.slice(F.array_sort("hashes"), F.lit(1), (largest - F.ceil(largest * containment / 100) + 1).cast("int"))
    sketches = join_side(items.select("item_key", F.explode(sketch).alias("hash")))

    own = [c for c in documents.columns if c not in (text, "item_id", "item_shingles", "shared_shingles")]
    documents = documents.select(F.struct(*own).alias("own"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))
    shingles = F.concat(*[_hashes(w) for w in widths]) if widths else F.array().cast("array<bigint>")
    candidates = join_side(
        documents.select("text_key", _words("text").alias("words"))
        .select("text_key", F.explode(shingles).alias("hash"))
        .join(sketches, "hash").groupBy("text_key").agg(F.collect_set("item_key").alias("item_keys"))
    )
    spelled = F.concat(*[_spelled(w) for w in widths]) if widths else F.array().cast("array<string>")
    shared = F.size(F.array_intersect("item", "shingles"))
    return (
        documents.join(candidates, "text_key")
        .select("own", "item_keys", _words("text").alias("words"))
        .select("own", spelled.alias("shingles"), F.explode("item_keys").alias("item_key"))
        .join(items, "item_key")
        .select("own.*", "item_id", F.size("item").alias("item_shingles"), shared.alias("shared_shingles"))
        .where(F.col("shared_shingles") * 100 >= F.col("item_shingles") * containment)
    )
