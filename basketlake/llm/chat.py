"""Rebuilding conversations from event logs and rendering them for training.

A log has one row per event of a message: ``start`` opens it with a role, ``delta`` adds
streamed text, ``edit`` replaces its text, ``restart`` discards the text because the answer
is generated again, and ``delete`` removes it.  Logs are partitioned by conversation and
sorted by sequence; folding the events in that order leaves the final messages, in the
order in which they were started.

Rendering marks turns with control strings.  A control string inside a text gets one
backslash before its last character (and one that already has backslashes gets one more),
so texts can neither pose as turns nor lose anything on the way back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

TRAINED_ROLE = "assistant"
FORMATTED = ("conv_id bigint, n_turns bigint, formatted string, "
             "loss_spans array<struct<start: bigint, end: bigint>>")

_CONTROL = re.compile(r"(</?s|\[/?(?:INST|TURN|TEXT))(\\*)([>\]])")
_ESCAPED = re.compile(r"(</?s|\[/?(?:INST|TURN|TEXT))\\(\\*)([>\]])")
#: A user turn, an assistant turn, or a turn of any other role.
_TURN = re.compile(r"\[INST\](?P<user>.*?)\[/INST\]|\[TURN\](?P<role>.*?)\[TEXT\]"
                   r"(?P<text>.*?)\[/TURN\]|(?P<assistant>.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and the spans (in code points) that loss is taken on."""
    parts, spans, size = ["<s>"], [], 3
    for role, text in turns:
        text = escape(text)
        if role == TRAINED_ROLE:
            spans.append((size, size + len(text)))
            part = f"{text}</s>"
        elif role == "user":
            part = f"[INST]{text}[/INST]"
        else:
            part = f"[TURN]{escape(role)}[TEXT]{text}[/TURN]"
        parts.append(part)
        size += len(part)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    turns = []
    for m in _TURN.finditer(formatted, 3):
        if m["role"] is not None:
            turns.append((unescape(m["role"]), unescape(m["text"])))
        elif m["user"] is not None:
            turns.append(("user", unescape(m["user"])))
        else:
            turns.append((TRAINED_ROLE, unescape(m["assistant"])))
    return turns


class Fold:
    """The messages of one conversation, as its events so far leave them."""

    def __init__(self) -> None:
        self.roles: dict[object, str] = {}
        self.texts: dict[object, list[str]] = {}

    def apply(self, message: object, event: str, role: str | None, text: str | None) -> None:
        """An event of a message that was never started starts it, with an empty role."""
        if event == "delete":
            self.roles.pop(message, None)
            self.texts.pop(message, None)
            return
        if event == "start" or message not in self.roles:
            self.roles[message] = role or ""
            self.texts.setdefault(message, [])
        if event in ("edit", "restart"):
            self.texts[message] = []
        if text:
            self.texts[message].append(text)

    def turns(self) -> list[tuple[str, str]]:
        return [(role, "".join(self.texts[message])) for message, role in self.roles.items()]


def format_conversations(events: DataFrame) -> DataFrame:
    """Fold event logs into conversations and render them, one row each.

    ``events`` has ``conv_id``, ``seq`` (any sortable type, unique within a conversation),
    ``message_id``, ``event``, ``role`` and ``text``; other columns are ignored.  Null roles
    and texts count as empty, unknown events as ``delta``.  Rows stream through a task in
    order, which holds the final messages of one conversation at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, fold, done, held = None, Fold(), [], 0

        def finished() -> pa.RecordBatch:
            ids, turns = zip(*done)
            texts = [render(x) for x in turns]
            spans = [[{"start": a, "end": b} for a, b in own] for _, own in texts]
            done.clear()
            return pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array(map(len, turns), pa.int64()),
                pa.array([text for text, _ in texts]),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ], ["conv_id", "n_turns", "formatted", "loss_spans"])

        started = False
        for batch in batches:
            for conv, message, event, role, text in zip(*(x.to_pylist() for x in batch.columns)):
                if started and conv != current:
                    done.append((current, fold.turns()))
                    fold = Fold()
                started, current = True, conv
                fold.apply(message, event, role, text)
                held += len(text or "")
            if done and held > 1_000_000:
                yield finished()
                held = 0
        if started:
            done.append((current, fold.turns()))
            yield finished()

    rows = events.select("conv_id", "message_id", "event", "role", "text", "seq")
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "seq").drop("seq")
    return rows.mapInArrow(run, FORMATTED)


def read_back(formatted: DataFrame) -> DataFrame:
    """Digest what can be read back from formatted conversations.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed.
    ``loss_sha256`` covers the unescaped text under the loss spans, in order.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, text, spans in zip(*(x.to_pylist() for x in batch.columns)):
                turns = read_turns(text)
                loss = "".join(unescape(text[x["start"]:x["end"]]) for x in spans)
                said = "".join(f"{role}\n{own}\n" for role, own in turns)
                rows.append((conv, len(turns), hashlib.sha256(said.encode()).hexdigest(),
                             len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.string() if i in (2, 4) else pa.int64())
                     for i, x in enumerate(zip(*rows))],
                    ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                     "formatted_chars"])

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
             "loss_sha256 string, formatted_chars bigint")
