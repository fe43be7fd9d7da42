"""Format conversations with a chat template that is only known by its output.

The template is called with successive prefixes of a conversation.  What a
prefix adds to the output of the one before is the span of its last turn, and
a template that changes earlier output when a turn is added is found out.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trinet.llm.batches import row_slices

Turn = tuple[str, str]  # role, text
Template = Callable[[list[Turn]], str]
# Earlier turns that a template gets to see if it formats each turn on its own.
CONTEXT_TURNS = 8

_CONTROL = re.compile(r"\\|<(?=/?s>)|\[(?=/?(?:INST|ROLE)\b)")


def escape(text: str) -> str:
    r"""Put ``\`` before whatever could start a control string, and before ``\`` itself."""
    return _CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def instruct_template(turns: list[Turn]) -> str:
    """``[INST] … [/INST]`` around user turns, ``</s>`` after assistant turns, other roles by name."""
    parts = ["<s>"]
    for role, text in turns:
        if role == "user":
            parts.append(f"[INST] {text} [/INST]")
        elif role == "assistant":
            parts.append(f" {text}</s>")
        else:
            parts.append(f"[ROLE {role}] {text} [/ROLE]")
    return "".join(parts)


def _added(before: str, after: str) -> tuple[str, bool]:
    """What a turn adds to the output, and whether the template changed what stood there."""
    return (after[len(before) :], False) if after.startswith(before) else (after, True)


def turn_span(template: Template, context: list[Turn], role: str, text: str) -> tuple[str, int, int, bool]:
    """Output of one more turn, where the text lies in it, and whether earlier output changed.

    The text is found by two more renderings, in which single different
    characters stand for it: what they share before and after frames the text.
    """
    before = template([*context]) if context else ""
    piece, rewrites = _added(before, template([*context, (role, text)]))
    one, two = (_added(before, template([*context, (role, mark)]))[0] for mark in "\x01\x02")
    start = next((i for i, (a, b) in enumerate(zip(one, two)) if a != b), len(one))
    end = len(piece) - (len(one) - start - 1)
    if piece[start:end] != text:
        raise ValueError(f"the template changes the text of a turn of {role!r}")
    return piece, start, end, rewrites


def format_turns(conversations: DataFrame, template: Template = instruct_template,
                 trained_role: str = "assistant", turns_alone: bool = False) -> DataFrame:
    """The formatted output of each turn, in the order in which the output is joined.

    Takes conv_id, turn, role, text, and returns conv_id, turn, output, the
    loss span [loss_start, loss_end) within it (empty for other roles than
    ``trained_role``), and rewrites_history.  Null texts and roles are empty; rows of one
    conversation are ordered by turn, then role and text.  The rows of a
    conversation stay together and are worked on one after the other.

    The template is given all earlier turns each time, so the work grows with the
    square of a conversation's length.  ``turns_alone`` declares that it formats each
    turn on its own, whatever comes before, as :func:`instruct_template` does; it then
    gets only the last few, and a conversation of any length needs little memory.
    """
    seen = CONTEXT_TURNS if turns_alone or template is instruct_template else None
    rows = (
        conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                             F.coalesce("text", F.lit("")).alias("text"))
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    )

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, context = object(), []
        for batch in batches:
            for part in row_slices(batch, "text"):
                out = []
                for row in part.to_pylist():
                    if row["conv_id"] != at:
                        at, context = row["conv_id"], []
                    role, text = escape(row["role"]), escape(row["text"])
                    piece, start, end, rewrites = turn_span(template, context, role, text)
                    if row["role"] != trained_role:
                        start = end = 0
                    out.append((at, row["turn"], piece, start, end, rewrites))
                    context.append((role, text))
                    if seen:
                        del context[:-seen]
                kinds = [part.schema.field("conv_id").type, part.schema.field("turn").type, pa.string(),
                         pa.int32(), pa.int32(), pa.bool_()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                    ["conv_id", "turn", "output", "loss_start", "loss_end", "rewrites_history"],
                )

    ids = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    return rows.mapInArrow(render, f"conv_id {ids['conv_id']}, turn {ids['turn']}, output string, "
                                   "loss_start int, loss_end int, rewrites_history boolean")


_TURN = re.compile(
    r"(?:<s>)?(?:\[INST\] (?P<user>.*) \[/INST\]|\[ROLE (?P<role>.*?(?<!\\)(?:\\\\)*)\] (?P<other>.*) \[/ROLE\]"
    r"| (?P<assistant>.*)</s>)", re.S
)


def read_turn(output: str) -> Turn:
    """Role and text of one turn in the output of :func:`instruct_template`."""
    m = _TURN.fullmatch(output)
    if not m:
        raise ValueError("not the output of a turn")
    if m["role"] is not None:
        return unescape(m["role"]), unescape(m["other"])
    return ("user", unescape(m["user"])) if m["user"] is not None else ("assistant", unescape(m["assistant"]))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read back from the output of :func:`format_turns`.

    Counts the turns and the characters of the output and under the loss mask,
    and hashes the turns (role, newline, text, newline) and the text under the
    mask.  Takes the rows as :func:`format_turns` gives them, without a shuffle.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        at, state = object(), None
        done: list[tuple] = []

        def close() -> None:
            if state:
                done.append((at, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]))

        def take(kind: pa.DataType) -> pa.RecordBatch:
            kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = [pa.array(c, k) for c, k in zip(zip(*done), kinds)]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        kind = pa.int64()
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for row in batch.to_pylist():
                if row["conv_id"] != at:
                    close()
                    at, state = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_turn(row["output"])
                learnt = unescape(row["output"][row["loss_start"] : row["loss_end"]])
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learnt)
                state[3].update(learnt.encode())
                state[4] += len(row["output"])
            if done:
                yield take(kind)
        close()
        if done:
            yield take(kind)

    kind = dict(formatted.dtypes)["conv_id"]
    return formatted.mapInArrow(digest, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                        "loss_sha256 string, formatted_chars bigint")
