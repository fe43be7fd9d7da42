"""Exact token counts for a sentencepiece BPE model by merging many words at once.

The distinct words of a batch lie in one ragged numpy array of symbols.  In
each round every word merges its best-ranked pair, all words together, until
no word has a pair left; the symbols that survive are its tokens.

A long word, such as a text without blanks, merges in many places at once.  What a
merge sets off stays within one piece, so two places further apart than two of the longest
pieces never meet, and each may merge as soon as no better pair is near.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from trinet.llm.batches import row_slices, texts
from trinet.llm.tables import with_fields

SPACE = "▁"
# A word with the blanks before it.  No piece of the model continues past a word's end.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
WORDS_KEPT = 200_000
# Words of more symbols merge in many places at once; for shorter ones the search costs more than it saves.
LONG_WORD = 256
_NONE = np.iinfo(np.int64).max


class PieceModel:
    """Merge table of a sentencepiece BPE model with identity normalisation."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        if model.normalizer_spec.name != "identity" or model.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that leave the text as it is are supported")
        normal = {p.piece: p.score for p in model.pieces if p.type == p.NORMAL}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in normal):
            raise ValueError("a piece that reaches into the next word is not supported")
        self.dummy_prefix = model.normalizer_spec.add_dummy_prefix
        # Characters first, so that a character which is no piece can still be part of one.
        chars = sorted({c for piece in normal for c in piece})
        pieces = chars + [p for p in normal if len(p) > 1]
        ids = {piece: i for i, piece in enumerate(pieces)}
        self.chars = np.array([ord(c) for c in chars])
        # A character outside the vocabulary is spelled in bytes, one token each.
        self.char_tokens = np.array([1 if c in normal else len(c.encode()) for c in chars])
        ranks = {p: r for r, p in enumerate(sorted(normal, key=lambda p: -normal[p]))}
        self.n = len(pieces) + 1
        pairs = sorted(
            (ids[p[:k]] * self.n + ids[p[k:]], ranks[p], ids[p])
            for p in normal
            for k in range(1, len(p))
            if p[:k] in ids and p[k:] in ids
        )
        self.pairs, self.ranks, self.merged = (np.array(x, np.int64) for x in zip(*pairs, strict=True))
        # Merges this many symbols apart do not influence each other; a power of two.
        self.reach = 1 << (2 * max(map(len, normal)) - 1).bit_length()

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = left * self.n + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        found = self.pairs[at] == key
        return np.where(found, self.ranks[at], _NONE), self.merged[at]

    def _best_nearby(self, rank: np.ndarray) -> np.ndarray:
        """Where a pair ranks before all others less than ``reach`` away; of equal ones the left comes first."""
        order = np.where(rank == _NONE, _NONE, rank * len(rank) + np.arange(len(rank)))
        least, width = order.copy(), 1
        while width < self.reach:
            least[:-width] = np.minimum(least[:-width], least[width:])
            width *= 2
        before = np.r_[np.full(width - 1, least[0]), least][: len(least)]
        return (order == np.minimum(least, before)) & (rank != _NONE)

    def _calm(self, hit: np.ndarray, symbol: np.ndarray, owner: np.ndarray, rank: np.ndarray, merged: np.ndarray) -> np.ndarray:
        """Which of these merges, made from the left, do not give rise to a better-ranked pair."""
        new, last = merged[hit], len(symbol) - 1
        left, right = np.maximum(hit - 1, 0), np.minimum(hit + 2, last)
        # The left neighbour may be the piece that the merge before has just made.
        joined = np.r_[False, np.diff(hit) == 2]
        left_symbol = np.where(joined, np.r_[new[:1], new[:-1]], symbol[left])
        worse_left = (self._pair_ranks(left_symbol, new)[0] > rank[hit]) | (hit == 0) | (owner[left] != owner[hit])
        worse_right = (self._pair_ranks(new, symbol[right])[0] > rank[hit]) | (hit + 2 > last) | (owner[right] != owner[hit])
        return worse_left & worse_right

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of each word; words are not empty."""
        lengths = np.array([len(w) for w in words])
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        at = np.minimum(np.searchsorted(self.chars, points), len(self.chars) - 1)
        known = self.chars[at] == points
        utf8_bytes = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
        # Symbols that can never merge share the id n - 1.
        symbol = np.where(known, at, self.n - 1)
        tokens = np.where(known, self.char_tokens[at], utf8_bytes)
        owner = np.repeat(np.arange(len(words)), lengths)
        totals = np.zeros(len(words), np.int64)
        while len(symbol):
            rank, merged = self._pair_ranks(symbol[:-1], symbol[1:])
            rank[owner[:-1] != owner[1:]] = _NONE
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[starts, len(owner)])
            best = np.minimum.reduceat(np.r_[rank, _NONE], starts)
            # Words without a pair are done; only the others stay in the array.
            open_symbol = np.repeat(best != _NONE, sizes)
            np.add.at(totals, owner[~open_symbol], tokens[~open_symbol])
            hit = np.flatnonzero((rank == np.repeat(best, sizes)[:-1]) & (rank != _NONE))
            if not len(hit):
                break
            # In a chain of overlapping hits every other one merges, from the left.
            chain = np.r_[True, np.diff(hit) != 1]
            first = np.maximum.accumulate(np.where(chain, np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - first) % 2 == 0]
            # Where a word merges in several places, one that gives rise to a better-ranked pair is the last.
            leads = np.r_[True, owner[hit][1:] != owner[hit][:-1]]
            several = np.flatnonzero(~leads | ~np.r_[leads[1:], True])
            if len(several):
                stirred = np.cumsum(~self._calm(hit[several], symbol, owner, rank, merged))
                before = np.r_[0, stirred[:-1]]
                late = before > np.maximum.accumulate(np.where(leads[several], before, 0))
                hit = np.delete(hit, several[late])
            if sizes.max() > LONG_WORD:
                long = np.flatnonzero(np.repeat(sizes > LONG_WORD, sizes)[:-1])
                hit = np.union1d(hit, long[self._best_nearby(rank[long])])
            symbol[hit], tokens[hit] = merged[hit], 1
            open_symbol[hit + 1] = False
            symbol, tokens, owner = symbol[open_symbol], tokens[open_symbol], owner[open_symbol]
        return totals


def with_token_counts(df: DataFrame, model_path: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of every whole text under a sentencepiece BPE model.

    Null and empty texts have 0 tokens.  Very long texts and words are counted whole, in time about
    in proportion to their length.  Begin, end and other control pieces are
    not added, and their strings inside a text count as ordinary text.  An
    existing column ``name`` is replaced.  ``model_path`` is sent to the executors.
    """
    df.sparkSession.sparkContext.addFile(model_path)
    file = os.path.basename(model_path)
    df = df.drop(name) if name != text else df

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(SparkFiles.get(file))
        known: dict[str, int] = {}
        for batch in batches:
            for rows in row_slices(batch, text):
                split = []
                for value in texts(rows, text):
                    marked = value.replace(" ", SPACE)
                    split.append(WORD.findall(SPACE + marked if value and model.dummy_prefix else marked))
                new = list({w for words in split for w in words if w not in known})
                if len(known) + len(new) > WORDS_KEPT:
                    known.clear()
                    new = list({w for words in split for w in words})
                if new:
                    known.update(zip(new, model.count(new).tolist(), strict=True))
                counts = [sum(map(known.__getitem__, words)) for words in split]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(counts, pa.int64())], [*rows.schema.names, name]
                )

    return df.mapInArrow(count, with_fields(df, f"`{name}` bigint"))
