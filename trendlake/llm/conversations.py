r"""Chat formatting from event logs.

A log holds messages, streamed deltas, edits and regenerations.  Each conversation's events are
folded in order into its final messages, which are then written with a template and a loss mask.

The template is ``<turn ROLE>TEXT</turn>`` and a line break for each message.  Inside roles and texts
a backslash stands before every backslash, ``<`` and ``>``, so no text can end its turn or begin
another, and the formatted conversation can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ESCAPED = re.compile(r"[\\<>]")
UNESCAPED = re.compile(r"\\(.)", re.DOTALL)
TURN = re.compile(r"<turn ((?:[^\\<>]|\\.)*+)>((?:[^\\<>]|\\.)*+)</turn>\n", re.DOTALL)
#: The model learns from the texts of this role.
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    return ESCAPED.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return UNESCAPED.sub(r"\1", text)


def fold(events: Iterable[tuple]) -> list[tuple[str, str]]:
    """Final messages, as role and text, of one conversation's ordered events.

    An event is ``(seq, event, target, role, text)``.  ``message`` (also null) begins a message.  ``delta``
    adds to a message's text, ``edit`` replaces it, and ``regenerate`` empties it and drops all later
    messages.  ``target`` is the ``seq`` of the message that an event changes, by default the last one.
    Events of other kinds, or without a message to change, do nothing.
    """
    messages: list[list] = []  # seq, role, pieces of text
    for seq, event, target, role, text in events:
        if event in (None, "message"):
            messages.append([seq, role or "", [text or ""]])
            continue
        at = next((i for i in reversed(range(len(messages))) if target is None or messages[i][0] == target), None)
        if at is None:
            continue
        if event == "delta":
            messages[at][2].append(text or "")
        elif event == "edit":
            messages[at][2] = [text or ""]
        elif event == "regenerate":
            messages[at][2] = [text or ""]
            del messages[at + 1:]
    return [(role, "".join(pieces)) for _, role, pieces in messages]


def render(messages: list[tuple[str, str]]) -> tuple[str, list[dict]]:
    """The formatted conversation and the spans of it, in code points, that the loss covers."""
    parts, spans, at = [], [], 0
    for role, text in messages:
        before, body = f"<turn {escape(role)}>", escape(text)
        if role == LEARNED_ROLE:
            spans.append({"start": at + len(before), "end": at + len(before) + len(body)})
        parts.append(f"{before}{body}</turn>\n")
        at += len(parts[-1])
    return "".join(parts), spans


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The messages of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def format_conversations(events: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``events`` has ``conv_id``, ``seq``, ``event``, ``target``, ``role`` and ``text`` (see ``fold``).  Events without a ``seq``
    come last; those with the same ``seq`` follow one another by role and text, and repeated rows
    are events of their own.  A null role or text is empty.  Tasks stream their sorted
    conversations and hold one at a time.
    """
    kind = events.schema["conv_id"].dataType.simpleString()

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, log, done = None, [], []

        def pack() -> pa.RecordBatch:
            ids, texts, spans = zip(*done, strict=True) if done else ((), (), ())
            spans = pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            return pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(texts, pa.string()), spans], ["conv_id", "formatted", "loss_spans"])

        id_type = None
        for batch in batches:
            id_type = batch.column(0).type
            for conv_id, *event in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if log and conv_id != current:
                    done.append((current, *render(fold(log))))
                    log = []
                current = conv_id
                log.append(event)
            if done:
                yield pack()
                done = []
        if log:
            done.append((current, *render(fold(log))))
            yield pack()

    ordered = (events.select("conv_id", "seq", "event", "target", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", F.col("seq").asc_nulls_last(), "role", "text"))
    return ordered.mapInArrow(formatted, f"conv_id {kind}, formatted string, loss_spans array<struct<start: long, end: long>>")


def conversation_digests(events: DataFrame) -> DataFrame:
    """Digests of each formatted conversation, read back from its text and its loss spans."""
    kind = events.schema["conv_id"].dataType.simpleString()

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, turns, losses = [], [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                messages = read_back(text)
                counts.append(len(messages))
                turns.append("".join(f"{role}\n{body}\n" for role, body in messages))
                losses.append("".join(unescape(text[s["start"]:s["end"]]) for s in spans))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(turns, pa.string()), pa.array(losses, pa.string()),
                 pa.array([len(t) for t in batch.column(1).to_pylist()], pa.int64())],
                ["conv_id", "n_turns", "turns", "loss", "formatted_chars"])

    return (format_conversations(events)
            .mapInArrow(parsed, f"conv_id {kind}, n_turns long, turns string, loss string, formatted_chars long")
            .select("conv_id", "n_turns", F.sha2(F.encode("turns", "UTF-8"), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2(F.encode("loss", "UTF-8"), 256).alias("loss_sha256"), "formatted_chars"))
