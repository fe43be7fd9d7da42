"""How the vocabulary of each source differs from that of its language's other sources.

Terms are counted task by task in numpy.  A term of up to 8 bytes is one 64-bit
word and one of up to 16 bytes is two, so that equal terms meet by a radix sort of
numbers; longer terms lie in buckets of like length and are sorted as bytes.  Only
distinct terms leave a task, and Spark adds up their counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trinet.llm.batches import row_slices, utf8
from trinet.llm.tables import write_table

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
# Shares of a vocabulary are whole numbers of this unit.
SCALE = 1_000_000_000
SLICE_BYTES = 4 << 20

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[0x41:0x5B] += 0x20
# Keeps the first k bytes of a big-endian word.
_FIRST = np.array([0] + [(2**64 - 1) ^ (2 ** (64 - 8 * k) - 1) for k in range(1, 9)], np.uint64)


def _radix_order(keys: list[np.ndarray], order: np.ndarray) -> np.ndarray:
    """Sort ``order`` stably by several keys, the last key first, 16 bits at a time."""
    for key in reversed(keys):
        top = int(key.max()) if len(key) else 0
        for shift in range(0, top.bit_length(), 16):
            digit = (key[order] >> np.uint64(shift)).astype(np.uint16)
            order = order[np.argsort(digit, kind="stable")]
    return order


def _term_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each term starts and ends; no term reaches into the next text."""
    letter = _LETTER[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = letter.copy()
    starts[1:] &= ~letter[:-1] | edge[1:-1]
    ends = letter
    ends[:-1] &= ~letter[1:] | edge[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def count_terms(data: np.ndarray, offsets: np.ndarray, group: np.ndarray):
    """Distinct terms of each group of texts: group, first place, length, occurrences and texts.

    ``group`` numbers the group of each text.  Places refer to ``data``.
    """
    starts, ends = _term_bounds(data, offsets)
    size = ends - starts
    text = np.searchsorted(offsets, starts, side="right") - 1
    owner = group[text].astype(np.uint64)
    folded = np.concatenate([_FOLDED[data], np.zeros(16, np.uint8)])
    # The eight bytes from every place on, as one number.
    words = np.ndarray(len(folded) - 7, ">u8", folded, strides=(1,))
    found = []

    def runs(at: np.ndarray, keys: list[np.ndarray]) -> None:
        """``at`` lists terms so that equal ones of a group follow each other, in order of their texts."""
        new = np.ones(len(at), bool)
        new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
        first = np.flatnonzero(new)
        new[1:] |= text[at][1:] != text[at][:-1]
        lead = at[first]
        found.append((owner[lead].astype(np.int64), starts[lead], size[lead],
                      np.diff(np.r_[first, len(at)]), np.add.reduceat(new, first, dtype=np.int64)))

    for low, high in ((0, 8), (8, 16)):
        at = np.flatnonzero((size > low) & (size <= high))
        if len(at):
            s, left = starts[at], size[at]
            keys = [owner[at]]
            for k in range(0, high, 8):
                keys.append(words[s + k].astype(np.uint64) & _FIRST[np.clip(left - k, 0, 8)])
            order = _radix_order(keys, np.arange(len(at)))
            runs(at[order], [k[order] for k in keys])
    low = 16
    while (size > low).any():
        at = np.flatnonzero((size > low) & (size <= 2 * low))
        low *= 2
        if len(at):
            terms = np.array([folded[starts[i] : ends[i]].tobytes() for i in at])
            keys = [np.unique(terms, return_inverse=True)[1].astype(np.uint64), owner[at]]
            order = _radix_order(keys, np.arange(len(at)))
            runs(at[order], [k[order] for k in keys])
    if not found:
        return folded, *(np.zeros(0, np.int64) for _ in range(5))
    return folded, *(np.concatenate(x) for x in zip(*found, strict=True))


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in row_slices(batch, "text", SLICE_BYTES):
            names = pa.table({"lang": rows.column("lang"), "source": rows.column("source")})
            groups = names.group_by(["lang", "source"], use_threads=False).aggregate([([], "count_all")])
            known = {pair: i for i, pair in enumerate(zip(*map(pa.ChunkedArray.to_pylist, groups.select([0, 1])), strict=True))}
            group = np.array([known[pair] for pair in zip(*map(pa.ChunkedArray.to_pylist, names), strict=True)])
            folded, owner, start, size, n, texts = count_terms(*utf8(rows, "text"), group)
            # One row without a term for each group, so that groups without terms are known.
            everyone = np.arange(len(known))
            owner, size = np.r_[everyone, owner], np.r_[0 * everyone, size]
            start, n = np.r_[0 * everyone, start], np.r_[0 * everyone, n]
            texts = np.r_[np.bincount(group, minlength=len(known)), texts]
            offsets = np.r_[0, np.cumsum(size)]
            letters = folded[np.repeat(start - offsets[:-1], size) + np.arange(offsets[-1])]
            terms = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(size), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)]
            )
            yield pa.RecordBatch.from_arrays(
                [*(groups.column(c).combine_chunks().take(pa.array(owner)) for c in ("lang", "source")),
                 pc.cast(pc.cast(terms, pa.large_string()), pa.string()), pa.array(n), pa.array(texts)],
                ["lang", "source", "term", "n", "texts"],
            )


def _share(n: str, total: str) -> Column:
    """Smoothed share of a term with ``n`` of ``total`` occurrences among V terms, in whole units."""
    return F.expr(f"1 + (cast({n} + 2 as decimal(20)) * {SCALE}) div greatest({total} + 2 * V, 1)")


def _distance(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})"


def source_divergence(documents: DataFrame) -> DataFrame:
    """Compare the vocabularies of the sources of each language.

    Terms are runs of letters and of characters beyond ASCII, A-Z as a-z.  A
    language keeps the terms that at least ten of its documents use.  Every source
    gives each of them a smoothed share p in units of one in a thousand million.
    Two shares are (p - q)^2 / (p + q) apart, rounded down.

    Returns ``lang, source, part, item, value, rank``.  Rows of part ``pair`` name
    every other source of the language and the summed distance to it, the furthest
    first; rows of part ``term`` name the ten terms that the source uses most in
    excess of its language.  Equal values are ordered by item.  Null texts, languages
    and sources count as empty ones.  A source without terms is compared like any
    other; a language that keeps no term has distances of 0.  An empty table gives no
    rows, other columns are ignored, and repeated rows count each time.  A long text is
    counted as a whole and takes some tens of times its size in memory.
    """
    blank = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    counts = write_table(
        documents.select(*blank)
        .mapInArrow(_count_batches, "lang string, source string, term string, n bigint, texts bigint")
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")),
        "term_counts",
    )
    terms = (
        counts.where("term <> ''").groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("texts").alias("texts")).where(F.col("texts") >= LEAST_DOCUMENTS)
        .drop("texts")
    )
    present = write_table(counts.drop("texts").join(terms, ["lang", "term"]), "kept_terms")
    sizes = present.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = present.select("lang", "term", "lang_n").distinct().groupBy("lang").agg(
        F.sum("lang_n").alias("lang_total"), F.count(F.lit(1)).alias("V")
    )
    groups = write_table(
        counts.where("term = ''").select("lang", "source")
        .join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
        .na.fill(0, ["total", "lang_total", "V"])
        .withColumn("absent", _share("0", "total")),  # the share of a term that the source does not use
        "term_groups",
    )
    shares = write_table(
        present.join(groups, ["lang", "source"]).select(
            "lang", "source", "term", "absent", _share("n", "total").alias("p"), _share("lang_n", "lang_total").alias("q")
        ),
        "term_shares",
    )
    return _pairs(groups, shares).unionByName(_terms(shares))


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Summed distances of every two sources.

    Terms that one source or both lack need no row: they are summed as if the other
    source lacked all of its terms, and those that both use are put right.
    """
    a, b = "a.p", "b.p"
    other = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("other_absent"))
    levels = shares.groupBy("lang", "source", "absent", "p").agg(F.count(F.lit(1)).alias("times"))
    alone = (
        levels.join(other, "lang").where("source <> item")
        .groupBy("lang", "source", "item")
        .agg(F.expr(f"sum(times * ({_distance('p', 'other_absent')} - {_distance('absent', 'other_absent')}))").alias("value"))
    )
    none = (
        groups.select("lang", "source", "absent", "V").join(other, "lang").where("source <> item")
        .select("lang", "source", "item", F.expr(f"V * ({_distance('absent', 'other_absent')})").alias("value"))
    )
    both = (
        shares.alias("a").join(shares.alias("b"), F.expr("a.lang = b.lang AND a.term = b.term AND a.source < b.source"))
        .groupBy("a.lang", "a.source", F.col("b.source").alias("item"))
        .agg(F.expr(
            f"sum({_distance(a, b)} - {_distance(a, 'b.absent')} - {_distance('a.absent', b)}"
            f" + {_distance('a.absent', 'b.absent')})"
        ).alias("value"))
    )

    def turned(df: DataFrame) -> DataFrame:
        return df.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")

    parts = none.union(alone).union(turned(alone)).union(both).union(turned(both))
    summed = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return _ranked(summed, "pair")


def _terms(shares: DataFrame) -> DataFrame:
    excess = shares.where("p > q").select(
        "lang", "source", F.col("term").alias("item"), F.expr(_distance("p", "q")).alias("value")
    )
    return _ranked(excess, "term").where(F.col("rank") <= TOP_TERMS)


def _ranked(df: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return df.select(
        "lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank")
    )


# DuckDB SQL over the table ``documents``, stating the same result by brute force.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS r, coalesce(lang,'') AS lang, coalesce(source,'') AS source,
 translate(coalesce(text,''),'ABCDEFGHIJKLMNOPQRSTUVWXYZ','abcdefghijklmnopqrstuvwxyz') AS t FROM documents),
w AS (SELECT r, lang, source, unnest(regexp_extract_all(t, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d),
k AS (SELECT lang, term, count(*)::hugeint AS ln FROM w GROUP BY ALL HAVING count(DISTINCT r) >= 10),
v AS (SELECT lang, count(*)::hugeint AS v, sum(ln)::hugeint AS n FROM k GROUP BY lang),
g AS (SELECT DISTINCT lang, source FROM d),
c AS (SELECT g.lang, g.source, k.term, k.ln, count(w.term)::hugeint AS n FROM g JOIN k USING (lang)
      LEFT JOIN w ON w.lang=g.lang AND w.source=g.source AND w.term=k.term GROUP BY ALL),
p AS (SELECT c.*, 1 + (1000000000*(c.n+2)) // (sum(c.n) OVER (PARTITION BY c.lang, c.source)::hugeint + 2*v.v) AS p,
      1 + (1000000000*(c.ln+2)) // (v.n + 2*v.v) AS q FROM c JOIN v USING (lang)),
pr AS (SELECT a.lang, a.source, b.source AS item, coalesce(sum((x.p-y.p)*(x.p-y.p)//(x.p+y.p)),0)::bigint AS value
       FROM g a JOIN g b ON a.lang=b.lang AND a.source<>b.source
       LEFT JOIN p x ON x.lang=a.lang AND x.source=a.source
       LEFT JOIN p y ON y.lang=b.lang AND y.source=b.source AND y.term=x.term
       WHERE x.term IS NULL OR y.term IS NOT NULL GROUP BY ALL),
u AS (SELECT lang, source, 'pair' AS part, item, value FROM pr
      UNION ALL SELECT lang, source, 'term', term, ((p-q)*(p-q)//(p+q))::bigint FROM p WHERE n>0 AND p>q)
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM u)
WHERE part='pair' OR rank<=10
"""
