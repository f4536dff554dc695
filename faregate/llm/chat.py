"""Format conversations with a chat template, and find in the result which characters to train on.

A template is taken as a black box that turns a list of turns into text. To find out where
a turn stands, the conversation is rendered up to every turn: what each output adds to the
one before is that turn. If an output changes what was there before, the template rewrites
history, and no place in the final text can be trusted to be what the model saw. The text
of an assistant turn within its span is found by rendering it once more as a single mark.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]  # role and text
Template = Callable[[Sequence[Turn]], str]

# Stands in for a turn's text; a template has no reason to write it itself.
MARK = "\ue000"
# Turns rendered from the start of a conversation; longer ones are rendered in runs of so many.
RUN_TURNS = 32
ASSISTANT = "assistant"

# Strings that separate turns. Inside texts they get a backslash after their first character,
# and those that have backslashes there already get one more.
_CONTROL = r"(/?s>|/?INST\])"
_RAW, _ESCAPED = re.compile(rf"([<\[])(\\*){_CONTROL}"), re.compile(rf"([<\[])\\(\\*){_CONTROL}")
_TURN = re.compile(r"\[INST\](.*?)<s>(.*?)\[/INST\]|(.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    return _RAW.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def instruction_template(turns: Sequence[Turn]) -> str:
    """Assistant turns end with ``</s>``; others are ``[INST]role<s>text[/INST]``."""
    return "".join(
        f"{escape(text)}</s>" if role == ASSISTANT else f"[INST]{escape(role)}<s>{escape(text)}[/INST]" for role, text in turns
    )


def read_turns(formatted: str) -> list[Turn]:
    """The turns that :func:`instruction_template` was given."""
    return [(ASSISTANT, unescape(m[3])) if m[3] is not None else (unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


class Rendering(NamedTuple):
    """A formatted conversation; spans are start and end in code points."""

    text: str
    turns: list[tuple[int, int]]
    loss: list[tuple[int, int]]
    rewritten_turn: int | None


def _render_prefixes(template: Template, turns: Sequence[Turn], known: int) -> Rendering:
    """Render up to every turn after the first ``known`` ones."""
    before, spans, loss = template(turns[:known]) if known else "", [], []
    for i in range(known, len(turns)):
        text = template(turns[: i + 1])
        if not text.startswith(before):
            return Rendering(template(turns), [], [], i)
        if turns[i][0] == ASSISTANT:
            marked = template([*turns[:i], (ASSISTANT, MARK)])
            start = marked.rindex(MARK)
            loss.append((start, len(text) - (len(marked) - start - 1)))
        spans.append((len(before), len(text)))
        before = text
    return Rendering(before, spans, loss, None)


def render(template: Template, turns: Sequence[Turn]) -> Rendering:
    """Format a conversation and find its turns and the assistant's texts.

    A long conversation is rendered in runs, each behind the last turn of the run before,
    so that the work grows with its length. If the runs don't add up to the whole, the
    template looks further back, and every prefix is rendered from the start.
    """
    if len(turns) <= RUN_TURNS:
        return _render_prefixes(template, turns, 0)
    whole, parts, at, spans, loss = template(turns), [], 0, [], []
    for first in range(0, len(turns), RUN_TURNS):
        known = min(first, 1)
        run = _render_prefixes(template, turns[first - known : first + RUN_TURNS], known)
        if run.rewritten_turn is not None:
            break
        start = run.turns[0][0]
        parts.append(run.text[start:])
        spans += [(at + a - start, at + b - start) for a, b in run.turns]
        loss += [(at + a - start, at + b - start) for a, b in run.loss]
        at += len(parts[-1])
    if "".join(parts) == whole and len(spans) == len(turns):
        return Rendering(whole, spans, loss, None)
    return _render_prefixes(template, turns, 0)


def format_conversations(conversations: DataFrame, template: Template = instruction_template) -> DataFrame:
    """One row per conversation: its formatted text, the span of each turn, and the spans to train on.

    ``conversations`` has conv_id, turn, role and text, one row per turn. Turns with equal
    numbers are ordered by role and text, repeated rows are turns of their own, and a null
    role or text is empty. Rows without a conv_id are left out, other columns are ignored,
    and an empty table gives no rows. Where the template rewrites history, rewritten_turn
    is the first turn (from 0) that does so, and there are no spans.

    A conversation is one training example, so a single task holds all of it.
    """
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    fields = [("conv_id", pa.int64()), ("formatted", pa.string()), ("turns", span), ("loss", span), ("rewritten_turn", pa.int32())]

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch.slice(start, 256).to_pylist()
                made = [render(template, [(t["role"], t["text"]) for t in row["said"]]) for row in rows]
                spans = lambda of: [[{"start": a, "end": b} for a, b in s] for s in of]
                columns = [r["conv_id"] for r in rows], [m.text for m in made], spans(m.turns for m in made), spans(m.loss for m in made), [m.rewritten_turn for m in made]
                yield pa.record_batch([pa.array(c, kind) for c, (_, kind) in zip(columns, fields, strict=True)], schema=pa.schema(fields))

    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    turns = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.struct("turn", text("role"), text("text")).alias("said"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
    spans = "array<struct<start: long, end: long>>"
    return whole.mapInArrow(form, f"conv_id long, formatted string, turns {spans}, loss {spans}, rewritten_turn int")
