"""Chat turns as training text, with a loss mask and a check of the turn order.

A template declares the marks around a turn, which roles are learned, and
which role may follow which. A finite-state machine walks each conversation in
turn order and emits text segments, each with its own loss flag. Marks that
occur inside a text are escaped, so the conversation can be read back from the
output.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = ""


@dataclass(frozen=True)
class Template:
    """Marks, learned roles and allowed successions (``START`` is the state before the first turn)."""

    open_mark: str = "<turn {role}>\n"
    close_mark: str = "</turn>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


INSIDE = re.compile(r"<(\\*)(/?turn)")
ESCAPED = re.compile(r"<\\(\\*)(/?turn)")
TURN = re.compile(r"<turn ([^>]*)>\n(.*)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` with one more backslash in everything that looks like a mark."""
    return INSIDE.sub(r"<\\\1\2", text)


def unescape(text: str) -> str:
    """The inverse of :func:`escape`."""
    return ESCAPED.sub(r"<\1\2", text)


def format_turns(conversations: DataFrame, template: Template | None = None) -> DataFrame:
    """Segments (conv_id, part, segment, loss, in_order) of all conversations.

    Parts count from 0; the segments of a conversation joined by part are its
    training text. Each conversation stands in one partition in part order, and
    passes through its task turn by turn, however long it is. ``in_order``
    turns false at the first turn whose role may not follow the one before;
    such conversations are formatted all the same. Null texts and roles count
    as empty. Turns with the same number are ordered by role and text, and
    repeated rows are repeated turns.
    """
    template = template or Template()
    id_type = conversations.schema["conv_id"].dataType.simpleString()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state, part, in_order = object(), START, 0, True
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if conv_id != conversation:
                    conversation, state, part, in_order = conv_id, START, 0, True
                in_order = in_order and role in template.follows.get(state, ())
                state = role
                pieces = ((template.open_mark.format(role=quote(role, safe="")), False),
                          (escape(text), role in template.learned), (template.close_mark, False))
                for segment, loss in pieces:
                    rows.append((conv_id, part, segment, loss, in_order))
                    part += 1
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (batch["conv_id"].type, pa.int64(), pa.string(), pa.bool_(), pa.bool_()), strict=True)],
                ["conv_id", "part", "segment", "loss", "in_order"])

    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(segments, f"conv_id {id_type}, part long, segment string, loss boolean, in_order boolean"))


class _Reader:
    """Reads one conversation back from its segments, turn by turn."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id, self.turns, self.loss_chars, self.formatted_chars = conv_id, 0, 0, 0
        self.all_turns, self.learned, self.turn, self.in_order = hashlib.sha256(), hashlib.sha256(), [], True

    def take(self, segment: str, loss: bool, in_order: bool) -> None:
        self.formatted_chars += len(segment)
        self.in_order = in_order
        self.turn.append(segment)
        if loss:
            text = unescape(segment)
            self.loss_chars += len(text)
            self.learned.update(text.encode())
        if turn := segment.endswith("</turn>\n") and TURN.fullmatch("".join(self.turn)):
            self.turns += 1
            self.all_turns.update(f"{unquote(turn[1])}\n{unescape(turn[2])}\n".encode())
            self.turn = []

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.all_turns.hexdigest(), self.loss_chars,
                self.learned.hexdigest(), self.formatted_chars, self.in_order)


def read_back(segments: DataFrame) -> DataFrame:
    """One row per conversation with counts and digests of what its training text says.

    ``segments`` is the output of :func:`format_turns` with the default marks,
    with each conversation in one partition in part order, as made there.
    """
    id_type = segments.schema["conv_id"].dataType.simpleString()
    names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, kind = None, None

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            types = (kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_())
            columns = list(zip(*rows, strict=True)) or [()] * len(types)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], list(names))

        for batch in batches:
            kind, done = batch["conv_id"].type, []
            for conv_id, *piece in zip(*(batch[c].to_pylist() for c in ("conv_id", "segment", "loss", "in_order")), strict=True):
                if reader is None or conv_id != reader.conv_id:
                    if reader:
                        done.append(reader.row())
                    reader = _Reader(conv_id)
                reader.take(*piece)
            yield batch_of(done)
        if reader:
            yield batch_of([reader.row()])

    return segments.mapInArrow(digests, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, "
                                        "loss_sha256 string, formatted_chars long, in_order boolean")
