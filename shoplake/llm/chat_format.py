"""Formatting conversations with a chat template that is treated as a black box.

The template is a function from a list of turns to one text.  Rendering the
first turn, the first two, and so on shows where each turn lands: its span is
what the output has more than the one before.  A template that changes what it
had rendered before rewrites history; that is reported, and such a
conversation gets no spans.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.batches import runs

Turns = list[tuple[str, str]]
TRAINED_ROLE = "assistant"

# Strings that chat templates give a meaning: <|role|>, <s>, </s>, [INST] and [/INST].
_CONTROL = r"(?=\||/?s>|/?INST\])"
_PLAIN = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)


def escape(text: str) -> str:
    """Put a backslash into every control string of a text; :func:`unescape` takes it out again."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def render_turns(turns: Turns) -> str:
    """The library's own template: ``<|role|>``, a line break, the escaped text, ``</s>`` and a line break."""
    return "".join([f"<|{escape(role)}|>\n{escape(text)}</s>\n" for role, text in turns])


class Span(NamedTuple):
    """Where a turn and its text stand in the output, in characters."""

    start: int
    text_start: int
    text_end: int
    end: int


def _common(a: str, b: str, start: int) -> int:
    """Length of the common beginning of two texts that agree up to ``start``."""
    end = min(len(a), len(b))
    while start < end:
        middle = (start + end + 1) // 2
        if a[start:middle] == b[start:middle]:
            start = middle
        else:
            end = middle - 1
    return start


def locate_turns(render: Callable[[Turns], str], turns: Turns) -> tuple[str, list[Span] | None]:
    """The whole conversation's output and each turn's span; no spans if the template rewrites history.

    Two one-letter texts in a turn's place show where its text begins, and an
    empty one how long the text is in the output.  Prefixes are rendered anew
    for every turn, so the work grows with the square of a conversation's length.
    """
    spans: list[Span] = []
    before = render([])
    for k, (role, text) in enumerate(turns):
        earlier = turns[:k]
        output = render(turns[: k + 1])
        if not output.startswith(before):
            return render(turns), None
        start = len(before)
        probe = render([*earlier, (role, "a")])
        text_start = _common(probe, render([*earlier, (role, "b")]), min(start, len(probe)))
        length = len(output) - (len(probe) - 1)
        spans.append(Span(start, text_start, text_start + length, len(output)))
        before = output
    return before, spans


_FORMATTED = (
    "conv_id long, formatted string, rewrites_history boolean, "
    "spans array<struct<start: long, text_start: long, text_end: long, end: long, trained: boolean>>"
)
_FORMATTED_ARROW = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("formatted", pa.string()),
        ("rewrites_history", pa.bool_()),
        (
            "spans",
            pa.list_(pa.struct([(n, pa.int64()) for n in Span._fields] + [("trained", pa.bool_())])),
        ),
    ]
)


def _format(render: Callable[[Turns], str], trained_role: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "conv_id"):
            turns = [(role or "", text or "") for role, text in zip(*(table[c].to_pylist() for c in ("role", "text")), strict=True)]
            output, spans = locate_turns(render, turns)
            marked = spans and [
                {**s._asdict(), "trained": role == trained_role} for s, (role, _) in zip(spans, turns, strict=True)
            ]
            row = {"conv_id": table["conv_id"][0].as_py(), "formatted": output, "rewrites_history": spans is None, "spans": marked}
            yield pa.RecordBatch.from_pylist([row], schema=_FORMATTED_ARROW)

    return run


def format_conversations(
    turns: DataFrame, render: Callable[[Turns], str] = render_turns, trained_role: str = TRAINED_ROLE
) -> DataFrame:
    """Render every conversation of a table with a row per turn (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``formatted``, ``rewrites_history`` and ``spans``: for
    each turn where it and its text stand in ``formatted``, and whether the
    text is trained on (the loss mask).  Turns are in the order of ``turn``,
    null first; equal numbers are ordered by role and text, and repeated rows
    are repeated turns.  Null roles and texts count as empty.  An empty table
    gives no rows; other columns are not read.
    """
    ordered = (
        turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.select("conv_id", "role", "text").mapInArrow(_format(render, trained_role), _FORMATTED)


def _read_back(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            output, turns, trained = row["formatted"], [], []
            for span in row["spans"] or []:
                role = re.fullmatch(r"<\|(.*)\|>\n", output[span["start"] : span["text_start"]], re.DOTALL)[1]
                text = unescape(output[span["text_start"] : span["text_end"]])
                turns.append(f"{unescape(role)}\n{text}\n")
                trained += [text] * span["trained"]
            loss = "".join(trained)
            out.append((row["conv_id"], len(turns), sha("".join(turns)), len(loss), sha(loss), len(output)))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names=_DIGESTS_NAMES)


_DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_DIGESTS_NAMES = [field.split()[0] for field in _DIGESTS.split(", ")]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Turns and trained text read back from conversations in the library's own template, as digests."""
    return formatted.mapInArrow(_read_back, _DIGESTS)
