"""Exact top-k search by inner product on a bit-sliced index.

A block of vectors is kept as bitmaps: one for each binary digit of each
component, with a bit for each vector.  A query adds the bitmaps, weighted by
its own digits, to the binary digits of all scores at once, and then picks the
best rows from the highest digit downward.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors in a block of the index, and the most and fewest queries sent to it at once.
BLOCK_ROWS = 16_384
QUERY_ROWS, FEWEST_QUERIES = 4_096, 128
_COUNT = np.array([bin(i).count("1") for i in range(256)], np.int64)


def _add(columns: dict[int, list[np.ndarray]]) -> list[np.ndarray]:
    """Sum bitmaps of the weights 2**column by full adders; one bitmap is left for each digit."""
    digits, column = [], min(columns, default=0)
    digits += [None] * column
    while columns:
        parts = columns.pop(column, [])
        stack = np.concatenate(parts) if parts else None
        carried = []
        while stack is not None and len(stack) > 1:
            third = len(stack) // 3
            if third:
                a, b, c = stack[:third], stack[third : 2 * third], stack[2 * third : 3 * third]
                half = a ^ b
                carried.append((a & b) | (half & c))
                stack = np.concatenate([half ^ c, stack[3 * third :]])
            else:
                carried.append(stack[:1] & stack[1:])
                stack = stack[:1] ^ stack[1:]
        digits.append(None if stack is None else stack[0])
        if carried:
            columns.setdefault(column + 1, []).extend(carried)
        column += 1
    return digits


class BitSlicedIndex:
    """Bitmaps of the binary digits of every component of a block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, vectors = ids[order], vectors[order]
        self.low, self.high = vectors.min(0), vectors.max(0)
        width = int((self.high - self.low).max()).bit_length()
        # Counted from the lowest value up, and from the highest down for negative query components.
        self.up = self._slices(vectors - self.low, width)
        self.down = self._slices(self.high - vectors, width)
        self.all = np.packbits(np.ones(len(ids), bool))

    @staticmethod
    def _slices(values: np.ndarray, width: int) -> np.ndarray:
        """Bitmaps by digit, component."""
        return np.stack([np.packbits((values >> j) & 1 == 1, axis=0).T for j in range(width)]) if width else \
            np.zeros((0, values.shape[1], (len(values) + 7) // 8), np.uint8)

    def top(self, query: np.ndarray, k: int, leave_out: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows; of equal scores those with the smaller id."""
        size, negative = np.abs(query), query < 0
        columns: dict[int, list[np.ndarray]] = {}
        for weight in range(int(size.max(initial=0)).bit_length()):
            has = (size >> weight) & 1 == 1
            for j in range(len(self.up)):
                maps = np.concatenate([self.up[j, has & ~negative], self.down[j, has & negative]])
                if len(maps):
                    columns.setdefault(weight + j, []).append(maps)
        digits = _add(columns)
        sure, open_ = np.zeros_like(self.all), self.all.copy()
        if leave_out is not None:
            own = np.flatnonzero(self.ids == leave_out)
            for i in own:
                open_[i >> 3] &= 255 ^ (128 >> (i & 7))
        for digit in reversed(digits):
            if digit is None:
                continue
            with_digit = open_ & digit
            found = int(_COUNT[sure].sum() + _COUNT[with_digit].sum())
            if found > k:
                open_ = with_digit
            else:
                sure, open_ = sure | with_digit, open_ & ~digit
                if found == k:
                    open_ = np.zeros_like(open_)
                    break
        rows = np.flatnonzero(np.unpackbits(sure)[: len(self.ids)])
        # The rows still open have equal scores: the first by id fill what is left.
        tied = np.flatnonzero(np.unpackbits(open_)[: len(self.ids)])[: k - len(rows)]
        rows = np.concatenate([rows, tied])
        score = np.full(len(rows), int((np.where(negative, self.high, self.low) * query).sum()), np.int64)
        for weight, digit in enumerate(digits):
            if digit is not None:
                score += ((digit[rows >> 3] >> (7 - (rows & 7))) & 1).astype(np.int64) << weight
        return self.ids[rows], score


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids, and vectors of equal length as the rows of a matrix."""
    vectors = rows["v"].combine_chunks()
    return rows["vec_id"].to_numpy(), vectors.flatten().to_numpy().reshape(len(rows), -1)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both have vec_id and v, an array of integers; the scores must fit 64 bits.
    Returns query_id, rank from 1, vec_id, score.  Equal scores go to the smaller
    vec_id.  A query does not find rows of its own vec_id, and only vectors as
    long as the query.  Rows with a null id or vector, or a null in it, take no part.
    Repeated rows are searched once.  A task holds one block of vectors and one part of
    the queries at a time, whatever the size of the tables.
    """
    whole = "vec_id IS NOT NULL AND v IS NOT NULL AND size(v) > 0 AND NOT exists(v, x -> x IS NULL)"
    vectors, queries = (x.select("vec_id", "v").where(whole).distinct() for x in (vectors, queries))
    n_queries, tasks = queries.count(), int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = -(-vectors.count() // BLOCK_ROWS) or 1
    # Each part of the queries meets each block.  With few blocks more parts keep all tasks busy.
    parts = max(-(-n_queries // QUERY_ROWS), min(-(-n_queries // FEWEST_QUERIES), -(-tasks // blocks)), 1)

    def dealt(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        """Rows with their length and hash group ``own``, once for each group ``other`` of the other side."""
        everywhere = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        mine = F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(own)
        rows = df.select("vec_id", "v", F.size("v").alias("size"), mine, everywhere)
        # Few bytes, much work: a stated number of partitions keeps the tasks apart.
        return rows.repartition(tasks, "size", "block", "part")

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(block):
            (query_ids, query), (ids, vector) = _matrix(asked), _matrix(block)
            index = BitSlicedIndex(ids, vector)
            found = [(np.full(len(best[0]), own), *best) for own, q in zip(query_ids, query) for best in [index.top(q, k, own)]]
        columns = (np.concatenate([np.zeros(0, np.int64), *c]) for c in (zip(*found) if found else ([], [], [])))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    asked = dealt(queries, "part", parts, "block", blocks).groupBy("size", "block", "part")
    pairs = asked.cogroup(dealt(vectors, "block", blocks, "part", parts).groupBy("size", "block", "part"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
