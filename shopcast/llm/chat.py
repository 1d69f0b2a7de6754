"""Formatting conversations of typed content parts for training, and reading them back.

A turn's parts are texts and attached images, sounds and documents. A visitor writes texts with
their control strings escaped and puts an ordered placeholder for each attachment, whose
reference and number of tokens it records. Only what assistants say is under the loss mask.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import re
from collections.abc import Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A part has a `type` and, by type, its text or the attachment's address and extent.
PARTS = (
    "array<struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>>"
)

START, END = "<|im_start|>", "<|im_end|>"

IMAGE_PATCH = 28
SOUND_TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 512

_FORMATTED = (
    "conv_id long, turn long, role string, formatted string, loss_start int, loss_end int, "
    "attachments array<struct<type: string, uri: string, place: int, tokens: int>>"
)


def escape(text: str) -> str:
    """Part every '<|' by a backslash, and those already parted by one more."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class Attachment(NamedTuple):
    type: str
    uri: str | None
    place: int
    tokens: int


class PartVisitor:
    """Writes the parts of one turn in order. A part of an unknown type raises an error."""

    def __init__(self) -> None:
        self.written: list[str] = []
        self.length = 0
        self.attachments: list[Attachment] = []

    def visit(self, part: dict[str, Any]) -> None:
        method = getattr(self, f"visit_{part['type']}", None)
        if method is None:
            raise ValueError(f"unknown type of content part: {part['type']!r}")
        method(part)

    def visit_text(self, part: dict[str, Any]) -> None:
        self._write(escape(part["text"] or ""))

    def visit_image(self, part: dict[str, Any]) -> None:
        across, down = (max(1, math.ceil((part[side] or 0) / IMAGE_PATCH)) for side in ("width", "height"))
        self._attach(part, across * down)

    def visit_audio(self, part: dict[str, Any]) -> None:
        self._attach(part, max(1, math.ceil((part["seconds"] or 0) * SOUND_TOKENS_PER_SECOND)))

    def visit_document(self, part: dict[str, Any]) -> None:
        self._attach(part, max(1, part["pages"] or 0) * TOKENS_PER_PAGE)

    def _attach(self, part: dict[str, Any], tokens: int) -> None:
        self.attachments.append(Attachment(part["type"], part["uri"], self.length, tokens))
        self._write(f"<|{part['type']}|>")

    def _write(self, text: str) -> None:
        self.written.append(text)
        self.length += len(text)


def format_turns(turns: DataFrame) -> DataFrame:
    """Each turn of `turns` (conv_id, turn, role, parts) as it stands in the training text.

    A conversation's text is its turns' `formatted` in order. loss_start and loss_end bound what
    is trained on within `formatted` (both 0 unless the role is assistant); `attachments` lists
    what the placeholders stand for, with the place of each in `formatted` and its tokens. A NULL
    role is written as an empty one, NULL parts and texts as nothing. Other columns are dropped.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_formatted(**row) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, schema=_arrow_schema())

    return turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        "role",
        F.col("parts").cast(PARTS).alias("parts"),
    ).mapInArrow(write, _FORMATTED)


def text_parts(text: str = "text"):
    """A column of one text part, for turns that are plain text."""
    return F.expr(f"array(named_struct('type', 'text', 'text', {text}, 'uri', NULL, 'width', NULL, 'height', NULL, "
                  "'seconds', NULL, 'pages', NULL))")


def _arrow_schema() -> pa.Schema:
    attachment = pa.struct([("type", pa.string()), ("uri", pa.string()), ("place", pa.int32()), ("tokens", pa.int32())])
    return pa.schema(
        [("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("formatted", pa.string())]
        + [("loss_start", pa.int32()), ("loss_end", pa.int32()), ("attachments", pa.list_(attachment))]
    )


def _formatted(conv_id: int, turn: int, role: str | None, parts: list[dict] | None) -> dict[str, Any]:
    header = f"{START}{_line(role or '')}\n"
    visitor = PartVisitor()
    for kind, group in itertools.groupby(parts or (), key=lambda part: part["type"]):
        # Neighbouring texts are one text, lest a control string be put together from several.
        texts = [{"type": kind, "text": "".join(part["text"] or "" for part in group)}] if kind == "text" else group
        for part in texts:
            visitor.visit(part)
    body = "".join(visitor.written)
    trained = role == "assistant"
    return {
        "conv_id": conv_id,
        "turn": turn,
        "role": role,
        "formatted": f"{header}{body}{END}\n",
        "loss_start": len(header) if trained else 0,
        "loss_end": len(header) + len(body) if trained else 0,
        "attachments": [a._replace(place=len(header) + a.place)._asdict() for a in visitor.attachments],
    }


def _line(role: str) -> str:
    """A role as one line without control strings."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


def read_back(formatted: DataFrame) -> DataFrame:
    """What the formatted turns of each conversation say, as counts and digests.

    Columns: conv_id, n_turns; turns_sha256 over role, newline, text, newline of all turns;
    loss_chars and loss_sha256 over all text under the loss mask; formatted_chars. Texts are
    unescaped, placeholders stay. Equal turn numbers are read by role and text, a NULL one first.

    Conversations are sorted and read as a stream, so one of any length needs little memory.
    """
    streams = (
        formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "formatted")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if digest is None or digest.conv_id != row["conv_id"]:
                    if digest:
                        done.append(digest.row())
                    digest = _Digest(row["conv_id"])
                digest.add(row["formatted"], row["loss_start"], row["loss_end"])
            yield pa.RecordBatch.from_pylist(done, schema=_DIGEST)
        if digest:
            yield pa.RecordBatch.from_pylist([digest.row()], schema=_DIGEST)

    return streams.mapInArrow(
        read,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


_DIGEST = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string())]
    + [("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)


class _Digest:
    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.n_turns = self.loss_chars = self.formatted_chars = 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss_start: int, loss_end: int) -> None:
        line, _, rest = formatted.removeprefix(START).partition("\n")
        text = unescape(rest.removesuffix(f"{END}\n"))
        self.turns.update(f"{_role(line)}\n{text}\n".encode())
        trained = unescape(formatted[loss_start:loss_end])
        self.loss.update(trained.encode())
        self.n_turns += 1
        self.loss_chars += len(trained)
        self.formatted_chars += len(formatted)

    def row(self) -> dict[str, Any]:
        return {
            "conv_id": self.conv_id,
            "n_turns": self.n_turns,
            "turns_sha256": self.turns.hexdigest(),
            "loss_chars": self.loss_chars,
            "loss_sha256": self.loss.hexdigest(),
            "formatted_chars": self.formatted_chars,
        }
