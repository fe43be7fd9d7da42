"""Byte-level BPE encoding and decoding with shared prefixes.

The encoding of a word's prefix is fixed by its last token: what stands before
that token is the encoding of a shorter prefix.  The distinct words of a batch
are walked as a trie, in sorted order, so the last tokens of a prefix that
several words share are found once.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from trinet.llm.batches import map_batches, row_slices, texts
from trinet.llm.tables import with_fields

# How the byte-level pre-tokeniser splits a text into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Words and pairs of neighbours that a task remembers.
WORDS_KEPT = 200_000
PAIRS_KEPT = 200_000


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder for a byte-level BPE ``tokenizer.json``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec["pre_tokenizer"] or {}
        if split.get("type") != "ByteLevel" or split["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("only plain byte-level BPE files are supported")
        letters = _byte_letters()
        vocab = spec["model"]["vocab"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = added
        self.special_split = (
            regex.compile("(" + "|".join(regex.escape(t) for t in sorted(added, key=len, reverse=True)) + ")")
            if added else None
        )
        plain = {t: i for t, i in vocab.items() if t not in added}
        self.ids = {bytes(letters[c] for c in t): i for t, i in plain.items()}
        self.bytes: dict[int, bytes] = {i: b for b, i in self.ids.items()}
        self.bytes |= {i: t.encode() for t, i in added.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}  # token: rank of its merge, left, right
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b, whole = vocab[left], vocab[right], vocab[left + right]
            self.rank.setdefault((a, b), rank)
            self.made.setdefault(whole, (rank, a, b))
        self.reachable: dict[int, bool] = {}
        # Every token that its own bytes give, and the lengths of those that end in the same three bytes.
        self.usable = {b: i for b, i in self.ids.items() if self._is_reached(i)}
        ends: dict[bytes, set[int]] = {}
        for token in self.usable:
            if len(token) > 2:
                ends.setdefault(token[-3:], {1, 2}).add(len(token))
        self.lengths = {end: tuple(sorted(sizes, reverse=True)) for end, sizes in ends.items()}
        self.neighbours: dict[int, bool] = {}

    def _stay_apart(self, left: int, right: int, limit: float) -> bool:
        """No merge of a rank below ``limit`` joins the end of ``left`` to the start of ``right``.

        Both tokens are taken apart, latest merge first, and at each state the
        two parts that meet are looked up.  Of equal ranks the left one merges first.
        """
        while True:
            if self.rank.get((left, right), limit) < limit:
                return False
            a, b = self.made.get(left), self.made.get(right)
            if a and (not b or a[0] >= b[0]):
                limit, left = min(limit, a[0]), a[2]
            elif b:
                limit, right = min(limit, b[0] + 1), b[1]
            else:
                return True

    def _is_reached(self, token: int) -> bool:
        """Encoding the token's own bytes gives the token."""
        known = self.reachable.get(token)
        if known is None:
            made = self.made.get(token)
            known = made is None or (
                self._is_reached(made[1]) and self._is_reached(made[2])
                and self._stay_apart(made[1], made[2], made[0])
            )
            self.reachable[token] = known
        return known

    def _follows(self, left: int, token: int) -> bool:
        """``token`` can stand after ``left`` in an encoding."""
        pair = left << 32 | token
        apart = self.neighbours.get(pair)
        if apart is None:
            if len(self.neighbours) >= PAIRS_KEPT:
                self.neighbours.clear()
            apart = self.neighbours[pair] = self._stay_apart(left, token, float("inf"))
        return apart

    def _extend(self, word: bytes, last: list[int]) -> None:
        """Add the last token of every further prefix of ``word`` to those of the shorter ones.

        The longest token that can follow the encoding before it is the one.  Only
        lengths are tried at which some token ends in the same bytes.
        """
        lengths, usable, neighbours = self.lengths, self.usable, self.neighbours
        for end in range(len(last), len(word) + 1):
            for size in lengths.get(word[end - 3 : end], (2, 1)) if end > 2 else (2, 1):
                start = end - size
                if start < 0:
                    continue
                token = usable.get(word[start:end])
                if token is None:
                    continue
                if start == 0 or neighbours.get(last[start] << 32 | token) or self._follows(last[start], token):
                    last.append(token)
                    break
            else:
                raise ValueError("the vocabulary lacks a byte")

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """Ids of each word as little-endian unsigned 32-bit integers."""
        out, before, last = {}, b"", [-1]
        for word in sorted(words):  # code-point order is the order of the UTF-8 bytes
            data = word.encode()
            size = min(len(before), len(data))
            unlike = int.from_bytes(before[:size]) ^ int.from_bytes(data[:size])
            shared = size - (unlike.bit_length() + 7) // 8
            del last[shared + 1 :]
            self._extend(data, last)
            ids, end = [], len(data)
            while end:
                ids.append(last[end])
                end -= len(self.bytes[last[end]])
            out[word], before = struct.pack(f"<{len(ids)}I", *reversed(ids)), data
        return out

    def pieces(self, text: str) -> list[str | int]:
        """The words of a text; an added token's string gives its id."""
        parts = self.special_split.split(text) if self.special_split else [text]
        if len(parts) == 1:
            return WORD.findall(text)
        found: list[str | int] = []
        for part in parts:
            found += [self.special[part]] if part in self.special else WORD.findall(part)
        return found

    def decode(self, ids: bytes) -> bytes:
        """The bytes that a sequence of ids stands for."""
        return b"".join([self.bytes[i] for i in struct.unpack(f"<{len(ids) // 4}I", ids)])


def with_token_ids(df: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "token_ids",
                   decoded: str = "decoded") -> DataFrame:
    """Add the token ids of every whole text, and the text they decode to.

    ``ids`` is binary, four bytes a token (little-endian, unsigned); ``decoded``
    is a string.  Null and empty texts have no ids and decode to the empty text.
    Existing columns of these names are replaced.
    """
    df.sparkSession.sparkContext.addFile(tokenizer_path)
    file = os.path.basename(tokenizer_path)
    df = df.drop(*({ids, decoded} - {text}))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(SparkFiles.get(file))
        known: dict[str | int, bytes] = {}
        back: dict[str | int, bytes] = {}
        for batch in batches:
            for rows in row_slices(batch, text):
                split = [bpe.pieces(value) for value in texts(rows, text)]
                words = {w for pieces in split for w in pieces}
                if len(known) + len(words) > WORDS_KEPT:
                    known.clear()
                    back.clear()
                new = words - known.keys()
                known.update(bpe.encode_words({w for w in new if isinstance(w, str)}))
                known.update((w, struct.pack("<I", w)) for w in new if isinstance(w, int))
                back.update((w, bpe.decode(known[w])) for w in new)
                encoded = [b"".join(map(known.__getitem__, pieces)) for pieces in split]
                # A character may be cut by a word's end: only the whole text is read as UTF-8.
                texts_back = [b"".join(map(back.__getitem__, pieces)).decode("utf-8", "replace") for pieces in split]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(encoded, pa.binary()), pa.array(texts_back, pa.string())],
                    [*rows.schema.names, ids, decoded],
                )

    return df.transform(map_batches, encode, with_fields(df, f"`{ids}` binary, `{decoded}` string"))
