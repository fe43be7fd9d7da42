"""Remove long strings that occur more than once in a corpus, by bucket-pointer refinement.

Every string of ``length`` bytes is a suffix cut at that length, and the task is
to find the buckets of equal ones.  A bucket of longer strings is named by the
buckets of two shorter ones, the second at a later offset, and each refinement
reuses the names of the one before.

Neighbouring strings whose smallest short substring is the same one are named
together, as one stretch; no two of them can be equal.  Across the cluster, the substring is the initial
bucket.  Where all stretches of a bucket are equal, or there is only one, the
bucket is settled; the others are cut into shorter stretches, and in the end into
single strings, which sorts their buckets out.

Strings are made of bytes or, to find passages of so many words, of word codes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trinet.llm.batches import map_batches, row_slices, texts, utf8
from trinet.llm.tables import with_fields, write_table

LENGTH = 400  # bytes
# Strings in a stretch, from the second refinement on.
STEPS = (16, 1)
_PIECE = 1 << 18
_BYTE = np.random.default_rng(20261103).integers(0, 2**64, 256, dtype=np.uint64)
# Bytes of a word's code.
_CODE = 4
_BLANK = np.isin(np.arange(256), list(b" \t\n\r\f\v"))
_WORD = re.compile(rb"\S+")
_PLACE = ["doc_id", "text_key", "start"]


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The bucket of strings whose parts lie in these two buckets."""
    x = left * np.uint64(0xD6E8FEB86659FD93)
    x += right
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xE7037ED1A0B428DB)
    return x


def _word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of the texts, and where each text's words start and end."""
    blank = _BLANK[data]
    new = ~blank
    new[1:] &= blank[:-1]
    edges = offsets[offsets < len(data)]
    new[edges] = ~blank[edges]
    start = np.flatnonzero(new)
    if not len(start):
        return np.zeros(0, np.uint32), np.zeros_like(offsets)
    nth = np.maximum(np.arange(len(data)) - start[np.cumsum(new) - 1], 0)
    values = _BYTE[data] * np.multiply.accumulate(np.full(nth.max() + 1, 0x9E3779B97F4A7C15, np.uint64))[nth]
    values[blank] = 0
    codes = _pair(np.add.reduceat(values, start), np.uint64(0)) >> np.uint64(32)
    return codes.astype(np.uint32), np.searchsorted(start, offsets)


def _with_word_codes(documents: DataFrame) -> DataFrame:
    """Replace the bytes in ``data`` by the codes of their words."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "data"):
                codes, offsets = _word_codes(*utf8(rows, "data"))
                data = pa.array([codes[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary())
                yield rows.set_column(rows.schema.get_field_index("data"), "data", data)

    return documents.transform(map_batches, code, documents.schema)


def _depth(length: int) -> int:
    """Length of the longest named strings: a power of two that all strings of a stretch share."""
    return 1 << ((length - STEPS[0] + 1).bit_length() - 1)


def _buckets(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the strings of lengths ``_depth(length) // 2`` and ``_depth(length)`` at every offset."""
    bucket = _BYTE[data] if data.dtype == np.uint8 else _pair(data.astype(np.uint64), np.uint64(0))
    depth, full = 1, _depth(length)
    short = bucket
    while depth < full:
        bucket = _pair(bucket[:-depth], bucket[depth:])
        depth *= 2
        if depth == full // 2:
            short = bucket
    return short, bucket


def _whole(bucket: np.ndarray, start: np.ndarray, end: np.ndarray, depth: int) -> np.ndarray:
    """Buckets of the strings from ``start`` to ``end``, of one to four times the length ``depth``."""
    last = end - depth
    third = (last - start + 2) // 3
    front = _pair(bucket[start], bucket[start + third])
    back = _pair(bucket[last - third], bucket[last])
    return _pair(_pair(front, back), (end - start).astype(np.uint64))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _runs(starts_new: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of the runs that begin where ``starts_new``, none longer than ``longest``."""
    start = np.flatnonzero(starts_new)
    size = np.diff(np.r_[start, len(starts_new)])
    parts = -(-size // longest)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start, size = np.repeat(start, parts) + nth * longest, np.repeat(size, parts) - nth * longest
    return start, np.minimum(size, longest)


def _first_stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Text number, offset in the text, size, bucket and whole content of every stretch."""
    depth = _depth(length)
    # A text's last bytes start no string.
    ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    breaks = np.unique(np.r_[offsets, ends])
    for at in range(0, len(data) - length + 1, _PIECE):
        short, bucket = _buckets(data[at : at + _PIECE + length - 1], length)
        # The low bits hold the offset, so that of equal substrings the first counts.
        offset = np.uint64(2 * _PIECE - 1)
        anchor = _smallest(short & ~offset | np.arange(len(short), dtype=np.uint64), length - depth // 2 + 1) & offset
        new = np.r_[True, anchor[1:] != anchor[:-1]]
        new[breaks[np.searchsorted(breaks, at) : np.searchsorted(breaks, at + len(new))] - at] = True
        start, size = _runs(new, 4 * depth - length + 1)
        text = np.searchsorted(offsets, start + at, side="right") - 1
        inside = start + at < ends[text]
        text, start, size = text[inside], start[inside], size[inside]
        whole = _whole(bucket, start, start + size + length - 1, depth)
        yield text, start + at - offsets[text], size, short[anchor[start]], whole


def _finer_stretches(data: np.ndarray, offsets: np.ndarray, cores: np.ndarray, length: int,
                     step: int) -> tuple[np.ndarray, ...]:
    """As :func:`_first_stretches` for stretches of up to ``step`` strings; ``cores`` are the buckets of the texts.

    Strings belong to a stretch by their distance to the bucket's substring, so
    equal strings meet in stretches that are cut alike.
    """
    depth = _depth(length)
    short, bucket = _buckets(data, length)
    sizes = np.diff(offsets) - length + 1
    text = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(text)) + np.repeat(offsets[:-1] - np.cumsum(sizes) + sizes, sizes)
    if step == 1:
        whole = _whole(bucket, at, at + length, depth)
        return text, at - offsets[text], np.ones(len(at), np.int64), whole, whole
    found = np.flatnonzero(short == np.repeat(cores, np.diff(offsets))[: len(short)])
    anchor = found[np.searchsorted(found, at)]
    # All strings of a stretch contain what lies between the start of the last and the end of the first.
    last = anchor - (anchor - at) // step * step
    new = np.r_[True, (last[1:] != last[:-1]) | (text[1:] != text[:-1])]
    start, size = _runs(new, step)
    text, at, last, anchor = text[start], at[start], last[start], anchor[start]
    core = _pair(_whole(bucket, last, last + length - step + 1, depth), (anchor - last).astype(np.uint64))
    return text, at - offsets[text], size, core, _whole(bucket, at, at + size + length - 1, depth)


def _list_stretches(holders: DataFrame, length: int, step: int | None, unit: int) -> DataFrame:
    """Stretches of the texts in ``data``; without ``step``, of whole documents."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "data"):
                data, offsets = utf8(rows, "data")
                if unit == _CODE:
                    data, offsets = data.view(np.uint32), offsets // unit
                if step is None:
                    found = _first_stretches(data, offsets, length)
                else:
                    cores = rows.column("core").to_numpy().view(np.uint64)
                    found = [_finer_stretches(data, offsets, cores, length, step)]
                for text, at, size, core, whole in found:
                    own = rows.select(_PLACE).take(pa.array(text))
                    named = [at, size, core.view(np.int64), whole.view(np.int64)]
                    yield pa.RecordBatch.from_arrays(
                        [*own.columns, *map(pa.array, named)], [*_PLACE, "at", "size", "core", "whole"]
                    )

    schema = with_fields(holders.select(*_PLACE), "at bigint, size bigint, core bigint, whole bigint")
    return holders.transform(map_batches, find, schema)


def _settle(stretches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stretches that occur more than once, and one of each kind from buckets that hold several kinds."""
    place = [*_PLACE, "at", "size"]
    kinds = write_table(
        stretches.groupBy("core", "whole").agg(F.count("*").alias("n"), *[F.first(c).alias(c) for c in place]), "kinds"
    )
    repeated = stretches.join(kinds.where("n > 1").select("core", "whole"), ["core", "whole"], "left_semi")
    mixed = kinds.groupBy("core").count().where("count > 1").select("core")
    return repeated.select(*place), kinds.join(mixed, "core", "left_semi").select("core", *place)


def _cut_out(holders: DataFrame, stretches: DataFrame, length: int, unit: int) -> DataFrame:
    """The content of each stretch, as texts of their own."""
    wanted = stretches.groupBy(*_PLACE).agg(F.collect_list(F.struct("at", "size", "core")).alias("wanted"))
    cut = F.transform("wanted", lambda w: F.struct(
        (F.col("start") + w["at"]).alias("start"), w["core"].alias("core"),
        F.substring("data", (w["at"] * unit + 1).cast("int"), ((w["size"] + length - 1) * unit).cast("int")).alias("data"),
    ))
    return (
        holders.join(wanted.withColumnsRenamed({c: f"wanted_{c}" for c in _PLACE}), F.expr(
            " AND ".join(f"{c} <=> wanted_{c}" for c in _PLACE)
        )).select("doc_id", "text_key", F.explode(cut).alias("cut")).select("doc_id", "text_key", "cut.*")
    )


def find_repeats(documents: DataFrame, length: int = LENGTH, unit: int = 1) -> DataFrame:
    """Places where strings of ``length`` units start that also start elsewhere in ``documents``.

    ``documents`` has doc_id, text_key (a hash of the text) and data (units of ``unit`` bytes).  Gives
    doc_id, text_key, and the start and size of each run of such places.
    """
    holders = documents.withColumn("start", F.lit(0).cast("bigint"))
    found = []
    for step in (None, *STEPS):
        stretches = write_table(_list_stretches(holders, length, step, unit), "stretches")
        repeated, mixed = _settle(stretches)
        found.append(repeated.select("doc_id", "text_key", (F.col("start") + F.col("at")).alias("start"), "size"))
        if step != STEPS[-1]:
            holders = write_table(_cut_out(holders, mixed, length, unit), "contexts")
    repeats = found[0]
    for more in found[1:]:
        repeats = repeats.union(more)
    return repeats


def _cut_away(data: bytes, runs: list[dict], length: int, whole_characters: bool, words: bool) -> tuple[bytes, int]:
    """What is left of a text, and how many pieces were taken out."""
    kept, spans, done = [], 0, 0
    places = [m.span() for m in _WORD.finditer(data)] if words else []
    for run in sorted(runs, key=lambda r: r["start"]):
        start, end = run["start"], run["start"] + run["size"] + length - 1
        if words:
            start, end = places[start][0], places[end - 1][1]
        if whole_characters:
            while data[start] & 0xC0 == 0x80:
                start -= 1
            while end < len(data) and data[end] & 0xC0 == 0x80:
                end += 1
        if start > done or not spans:
            kept.append(data[done:start])
            spans += 1
        done = max(done, end)
    return b"".join([*kept, data[done:]]), spans


def remove_repeats(df: DataFrame, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text",
                   whole_characters: bool = False, words: bool = False) -> DataFrame:
    """Cut every string of ``length`` bytes out of the texts that also starts anywhere else.

    Texts are UTF-8 bytes, null as empty.  Matches may overlap, even within a text,
    but never cross from one to the next; all occurrences go.  Returns the columns
    of ``df`` with kept (the remaining bytes), n_removed (bytes) and n_spans (removed
    runs); existing columns of these names are replaced.  ``whole_characters`` also
    removes characters that a cut would split.  Rows that repeat an id and text each
    count as an occurrence.  ``length`` must be at least 80.

    With ``words``, ``length`` counts words instead, at least 40, and strings are equal if
    their words are, whatever white space lies between them.
    """
    least = 40 if words else 80
    if not least <= length <= _PIECE:
        raise ValueError(f"length must be from {least} to {_PIECE}")
    df = df.drop(*({"kept", "n_removed", "n_spans"} - {doc_id, text}))
    data = F.coalesce(text, F.lit(""))
    key = F.xxhash64(data)
    documents = df.select(F.col(doc_id).alias("doc_id"), key.alias("text_key"), data.cast("binary").alias("data"))
    # So many words and the blanks between them take twice as many bytes.
    documents = documents.where(F.octet_length("data") >= (2 * length - 1 if words else length))
    unit = _CODE if words else 1
    runs = (
        find_repeats(_with_word_codes(documents) if words else documents, length, unit)
        .groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "size")).alias("runs"))
        .select(F.col("doc_id").alias("run_id"), F.col("text_key").alias("run_key"), "runs")
    )
    rows = df.select(F.struct(*df.columns).alias("row"), key.alias("text_key"))
    same = F.col(f"row.{doc_id}").eqNullSafe(F.col("run_id")) & (F.col("text_key") == F.col("run_key"))
    joined = rows.join(runs, same, "left").select("row", "runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch.append_column("data", batch.column("row").field(text)), "data"):
                before = [value.encode() for value in texts(rows, "data")]
                after = [
                    _cut_away(data, runs, length, whole_characters, words) if runs else (data, 0)
                    for data, runs in zip(before, rows.column("runs").to_pylist())
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("row"), pa.array([a[0] for a in after], pa.binary()),
                        pa.array([len(b) - len(a[0]) for a, b in zip(after, before)], pa.int64()),
                        pa.array([a[1] for a in after], pa.int64()),
                    ],
                    ["row", "kept", "n_removed", "n_spans"],
                )

    schema = with_fields(joined.select("row"), "kept binary, n_removed bigint, n_spans bigint")
    return joined.transform(map_batches, cut, schema).select("row.*", "kept", "n_removed", "n_spans")
