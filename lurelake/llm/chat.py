"""Chat formatting: a state machine over roles, and a declarative template.

Conversations pass turn by turn. The machine's state is the last role; it says
which role may follow. Each turn becomes a few text segments with a loss flag:
a model is trained on flagged segments only. Texts can't imitate the
template's markers, since a backslash is put into any ``<|`` in them and taken
out when the output is read.

Turns stream through the tasks in order and only a small state is kept, so a
conversation of any length fits. Turns are ordered by number (null first), then
by role and text. A null text or role is empty. Conversations that break the
order of roles are formatted too and marked.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame


class Template(NamedTuple):
    """Markers around a turn, and the roles whose texts are learned."""

    begin: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>\n"
    learned: frozenset[str] = frozenset({"assistant"})


# Which roles may follow a role; a conversation starts at None.
FOLLOWERS = {
    None: {"system", "user"},
    "system": {"user"},
    "user": {"assistant"},
    "assistant": {"user"},
}
FORMATTED = "conv_id long, position long, order_ok boolean, segments array<struct<text: string, loss: boolean>>"
SEGMENTS = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))


def escape(text: str) -> str:
    """Put one more backslash between ``<`` and ``|``."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """As ``escape``, and without line ends, which end a role in the template."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def format_turn(role: str, text: str, template: Template) -> list[tuple[str, bool]]:
    """A turn's segments with their loss flags."""
    return [
        (template.begin + escape_role(role) + template.after_role, False),
        (escape(text), role in template.learned),
        (template.end, False),
    ]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[dict]]]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            yield part, part.to_pylist()


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """A row of text segments for each turn of ``turns`` (conv_id, turn, role, text).

    The segments of a conversation, in order of ``position``, are its formatted
    text. ``order_ok`` is false from the first turn on whose role may not
    follow the one before.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, ok, position = object(), None, True, 0
        for part, rows in _rows(batches):
            positions, flags, segments = [], [], []
            for row in rows:
                if row["conv_id"] != current:
                    current, state, ok, position = row["conv_id"], None, True, 0
                role = row["role"] or ""
                ok = ok and role in FOLLOWERS.get(state, ())
                segments.append([{"text": t, "loss": f} for t, f in format_turn(role, row["text"] or "", template)])
                positions.append(position)
                flags.append(ok)
                state, position = role, position + 1
            yield pa.RecordBatch.from_arrays(
                [part["conv_id"].cast(pa.int64()), pa.array(positions, pa.int64()), pa.array(flags, pa.bool_()),
                 pa.array(segments, SEGMENTS)],
                names=["conv_id", "position", "order_ok", "segments"],
            )

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, FORMATTED)


class _Digest:
    """What a formatted conversation says when it's read back, gathered turn by turn."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.chars, self.ok = conv_id, 0, 0, 0, True
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, row: dict, template: Template) -> None:
        text = "".join(s["text"] for s in row["segments"])
        role, _, content = text.removeprefix(template.begin).removesuffix(template.end).partition(template.after_role)
        self.all.update(f"{unescape_role(role)}\n{unescape(content)}\n".encode())
        learned = unescape("".join(s["text"] for s in row["segments"] if s["loss"]))
        self.loss.update(learned.encode())
        self.turns += 1
        self.loss_chars += len(learned)
        self.chars += len(text)
        self.ok = row["order_ok"]

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars, self.ok)


def digest_conversations(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Read formatted conversations back: turns, texts under the loss mask and sizes, one row each."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "order_ok"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]

    def pack(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for _, rows in _rows(batches):
            done = []
            for row in rows:
                if current is None or row["conv_id"] != current.conv_id:
                    done += [current.row()] if current else []
                    current = _Digest(row["conv_id"])
                current.add(row, template)
            yield pack(done)
        yield pack([current.row()] if current else [])

    return (
        formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position")
        .mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                         "formatted_chars long, order_ok boolean")
    )
