"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to three bytes.  A context
predicts the next byte from what followed it in the training texts and gives
the rest of its probability, the escape, to the next shorter context.  The
trees are frozen after training, so a text's code length under a language is
exact, and the language with the shortest code wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trinet.llm.batches import map_batches, row_slices, texts
from trinet.llm.tables import with_fields

UNKNOWN = "und"
# Bytes scored at once, each with a number for every language.
SLICE_BYTES = 1 << 18
# Training texts per language, on average; whole texts, drawn at random with a fixed seed.
TRAINING_TEXTS = 400
# A context seen less often than this in every language is left to its shorter one.
LEAST_SEEN = 12
_LETTER = re.compile(r"[^\W\d_]")
_EDGE = b"\n\n\n"


@dataclass
class LanguageModel:
    """Frozen context trees of several languages, flattened for table look-up."""

    languages: list[str]
    symbols: np.ndarray  # byte -> symbol; 0 is every byte that no training text has
    context: np.ndarray  # three symbols -> longest known context
    bits: np.ndarray  # (context * symbols + next symbol, language) -> code length

    def code_lengths(self, documents: list[str]) -> np.ndarray:
        """Bits that each text takes under each language, case ignored."""
        encoded = [t.lower().encode() for t in documents]
        size = np.array([len(t) for t in encoded])
        starts = np.cumsum(size + len(_EDGE)) - size
        symbol = self.symbols[np.frombuffer(_EDGE + _EDGE.join(encoded), np.uint8)]
        n = int(self.symbols.max()) + 1
        node = self.context[(symbol[:-3] * n + symbol[1:-2]) * n + symbol[2:-1]]
        total = np.zeros((len(symbol) + 1, len(self.languages)))
        np.cumsum(self.bits[node * n + symbol[3:]], axis=0, out=total[4:], dtype=np.float64)
        return total[starts + size] - total[starts]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in row_slices(batch, "text"):
            languages = np.array(rows.column("lang").to_pylist(), dtype=object)
            documents = np.array([*texts(rows, "text"), None], dtype=object)[:-1]
            for language in sorted(set(languages)):
                joined = _EDGE + _EDGE.join(t.lower().encode() for t in documents[languages == language])
                data = np.frombuffer(joined, np.uint8).astype(np.int64)
                gram, n = np.unique(
                    (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:], return_counts=True
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(gram)), pa.array(gram), pa.array(n)], ["lang", "gram", "n"]
                )


def fit_language_model(labelled: DataFrame, training_texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``; rows with a null in either teach nothing.

    About ``training_texts`` whole texts of each language are read, however many
    there are, which bounds the model and what reaches the driver.
    """
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(256, np.int64), np.zeros(1, np.int32), np.zeros((1, 0), np.float32))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, training_texts / sizes[k]))])
    counts = (
        labelled.where(F.rand(seed=7) < share[F.col("lang")])
        .transform(map_batches, _count_grams, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    )
    gram, n = counts.column("gram").to_numpy(), counts.column("n").to_numpy()
    language = np.searchsorted(languages, counts.column("lang").to_numpy(zero_copy_only=False).astype(str))
    return _build(languages, gram, n, language)


def _build(languages: list[str], gram: np.ndarray, n: np.ndarray, language: np.ndarray) -> LanguageModel:
    parts = [(gram >> shift) & 255 for shift in (24, 16, 8, 0)]
    seen = np.unique(np.r_[parts[3], np.frombuffer(_EDGE, np.uint8)])
    symbols = np.zeros(256, np.int64)
    symbols[seen] = np.arange(1, len(seen) + 1)
    parts = [symbols[p] for p in parts]
    size, count = len(seen) + 1, len(languages)
    # Order 0 rests on a uniform byte, so that any text has a finite code length.
    tables = [np.full((1, size, count), 1 / 256)]
    context = np.zeros(size**3, np.int32)
    for order in range(4):
        key = np.zeros(len(gram), np.int64)
        for p in parts[3 - order : 3]:
            key = key * size + p
        totals = np.bincount(key, n, minlength=size**order)
        kept = np.flatnonzero(totals >= (LEAST_SEEN if order else 0))
        at = np.searchsorted(kept, key)
        known = kept[np.minimum(at, len(kept) - 1)] == key if len(kept) else np.zeros(len(key), bool)
        follows = np.zeros((len(kept), size, count))
        np.add.at(follows, (at[known], parts[3][known], language[known]), n[known])
        shorter = np.concatenate(tables)[context[kept] if order else [0]]
        total, kinds = follows.sum(1, keepdims=True), (follows > 0).sum(1, keepdims=True)
        escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
        left = np.where(follows > 0, 0, shorter)
        left *= escape / np.maximum(left.sum(1, keepdims=True), 1e-12)
        base = sum(map(len, tables))
        tables.append(np.where(follows > 0, follows / np.maximum(total + kinds, 1), left))
        # Every longer context that ends in a kept one now points to it.
        if order == 0:
            context[:] = base
        else:
            context.reshape(-1, size**order)[:, kept] = np.arange(base, base + len(kept))
    bits = -np.log2(np.maximum(np.concatenate(tables), 1e-9)).astype(np.float32)
    return LanguageModel(languages, symbols, context, bits.reshape(-1, count))


def with_language(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` of every whole text; existing columns of these names are replaced.

    ``score`` is the posterior probability of the language, all being equally
    likely beforehand.  A text that is null or has no letter is ``und`` with score 0,
    as is every text when the model knows no language.  Equal code lengths go to the
    language that comes first in the alphabet.
    """
    df = df.drop(*({"lang_pred", "score"} - {text}))
    shared = df.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for rows in row_slices(batch, text, SLICE_BYTES):
                documents = texts(rows, text)
                names, scores = [UNKNOWN] * len(documents), [0.0] * len(documents)
                if model.languages:
                    bits = model.code_lengths(documents)
                    best = bits.argmin(1)
                    odds = np.exp2(bits.min(1, keepdims=True) - bits).sum(1)
                    for i, t in enumerate(documents):
                        if _LETTER.search(t):
                            names[i], scores[i] = model.languages[best[i]], 1 / odds[i]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    [*rows.schema.names, "lang_pred", "score"],
                )

    return df.transform(map_batches, predict, with_fields(df, "lang_pred string, score double"))
