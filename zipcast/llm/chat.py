"""Chat transcripts cut into training windows of a token budget.

Turns are never split. Running totals of their tokens choose how many new turns
fit into a window, and how much history is repeated before them. The system
turn opens every window. Only the new assistant turns of a window are under
the loss mask, so each target is learned once.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from zipcast.llm.pieces import PieceCodec
from zipcast.llm.words import BoundedCache

# Control strings of this template and of common tokenizers. One inside a text
# gets a backslash after its first character, and one more if it has some there.
CONTROL = r"<(?={0}\\*(?:\||/?s>))|\[(?={0}\\*/?INST\])|\|(?={0}\\*>)"
PLAIN = re.compile(CONTROL.format(""))
ESCAPED = re.compile("(" + CONTROL.format(r"\\") + r")\\")
TURN = re.compile(r"<\|turn (.*?)\|>(.*?)<\|done\|>", re.S)


def escape(text: str) -> str:
    return PLAIN.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


@dataclass
class Turn:
    role: str
    shown: str  # as the template writes it
    target: tuple[int, int]  # where its text is in `shown`
    tokens: int


def render_turn(role: str | None, text: str | None, count: Callable[[str], int]) -> Turn:
    head, body = f"<|turn {escape(role or '')}|>", escape(text or "")
    shown = head + body + "<|done|>"
    return Turn(role or "", shown, (len(head), len(head) + len(body)), count(shown))


@dataclass
class Transcript:
    """The open window of one conversation, and the history that may be repeated."""

    budget: int
    history: int
    system: Turn | None = None
    context: list[Turn] = field(default_factory=list)  # repeated turns of the open window
    new: list[Turn] = field(default_factory=list)
    past: list[Turn] = field(default_factory=list)  # recent turns, of `history` tokens at most
    totals: list[int] = field(default_factory=list)  # running token totals before and after `past`
    window: int = 0
    used: int = 0

    def add(self, turn: Turn) -> tuple | None:
        """Takes the next turn. Returns the window that it closes, if any."""
        closed = None
        if self.new and self.used + turn.tokens > self.budget:
            closed = self.close()
            # The longest run of recent turns that fits beside the new turn.
            free = min(self.history, self.budget - turn.tokens - (self.system.tokens if self.system else 0))
            start = bisect_left(self.totals, self.totals[-1] - free) if free > 0 else len(self.past)
            self.context = ([self.system] if self.system else []) + self.past[start:]
            self.used = sum(t.tokens for t in self.context)
        if turn.role == "system" and not self.system and not self.window and not self.new:
            self.system = turn
        else:
            self.remember(turn)
        self.new.append(turn)
        self.used += turn.tokens
        return closed

    def remember(self, turn: Turn) -> None:
        if not self.totals:
            self.totals = [0]
        self.past.append(turn)
        self.totals.append(self.totals[-1] + turn.tokens)
        old = bisect_left(self.totals, self.totals[-1] - self.history)
        del self.past[:old], self.totals[:old]

    def close(self) -> tuple:
        """window, text, new_from, loss (start, end, start, end, ...), n_tokens."""
        new_from = at = sum(len(t.shown) for t in self.context)
        loss: list[int] = []
        for turn in self.new:
            if turn.role == "assistant":
                loss += [at + turn.target[0], at + turn.target[1]]
            at += len(turn.shown)
        row = self.window, "".join(t.shown for t in self.context + self.new), new_from, loss, self.used
        self.window, self.context, self.new, self.used = self.window + 1, [], [], 0
        return row


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    part: list[tuple] = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), schema.types)], schema.names)
            part = []
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), schema.types)], schema.names)


def in_order(frame: DataFrame, key: str, *then: str) -> DataFrame:
    """All rows of a key in one partition, in order. They stream, so none is too large."""
    return frame.repartition(F.col(key)).sortWithinPartitions(key, *then)


def format_conversations(
    conversations: DataFrame, model_file: str, budget: int = 2048, history: int = 512, key: str = "conv_id"
) -> DataFrame:
    """Windows of at most `budget` tokens, with up to `history` tokens repeated.

    Takes key, turn, role and text. Returns key, window (from 0), text, new_from
    (where the new turns start in it), loss (character ranges of the new
    assistant texts: start, end, start, end, ...) and n_tokens. A turn above the
    budget gets a window of its own, with the system turn only. Null roles and
    texts are empty; turns with equal numbers go by role, then text; rows with a
    null key form one conversation. Other columns are ignored.
    """
    rows = in_order(conversations.select(key, "turn", "role", "text"), key, "turn", "role", "text")
    added = "window long, text string, new_from long, loss array<long>, n_tokens long"
    schema = T.StructType([rows.schema[0], *T.StructType.fromDDL(added).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model_file)
        lengths = BoundedCache(lambda unit: len(codec.encode_unit(unit)))
        count = lambda text: sum([lengths[u] for u in codec.split(text)])
        turns = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))

        def windows() -> Iterator[tuple]:
            for conversation, own in groupby(turns, key=lambda row: row[0]):
                transcript = Transcript(budget, history)
                for _, _, role, text in own:
                    if closed := transcript.add(render_turn(role, text, count)):
                        yield conversation, *closed
                yield conversation, *transcript.close()

        yield from in_batches(windows(), to_arrow_schema(schema))

    return rows.mapInArrow(run, schema)


def read_back(windows: DataFrame, key: str = "conv_id") -> DataFrame:
    """Digests of each conversation, read from its formatted windows.

    Returns key, n_turns, turns_sha256 (role, line end, text, line end for every
    turn), loss_chars and loss_sha256 (all text under the loss mask, without
    escapes) and formatted_chars.
    """
    rows = in_order(windows.select(key, "window", "text", "new_from", "loss"), key, "window")
    added = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    schema = T.StructType([rows.schema[0], *T.StructType.fromDDL(added).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))

        def digests() -> Iterator[tuple]:
            for conversation, own in groupby(parts, key=lambda row: row[0]):
                turns, targets = hashlib.sha256(), hashlib.sha256()
                n_turns = loss_chars = formatted = 0
                for _, _, text, new_from, loss in own:
                    for role, body in TURN.findall(text, new_from):
                        turns.update(f"{unescape(role)}\n{unescape(body)}\n".encode())
                        n_turns += 1
                    for start, end in zip(loss[::2], loss[1::2]):
                        target = unescape(text[start:end])
                        targets.update(target.encode())
                        loss_chars += len(target)
                    formatted += len(text)
                yield conversation, n_turns, turns.hexdigest(), loss_chars, targets.hexdigest(), formatted

        yield from in_batches(digests(), to_arrow_schema(schema))

    return rows.mapInArrow(run, schema)
