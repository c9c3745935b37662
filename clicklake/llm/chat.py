"""Conversations as training text, with the part that the loss covers.

The chat template is a function from a list of turns to text, and nothing else is known of it. Each
turn's place is found by rendering the conversation up to it and comparing that with the text of one
turn less; its content is found by rendering it once more with a marker as its text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

#: Turns before the current one that are rendered with it, besides the conversation's first, if the
#: template is known to format each turn by itself.
CONTEXT_TURNS = 16
_MARKER = "\ue000"  # a private-use character


def escape(text: str) -> str:
    """Break up control strings such as ``<|im_end|>``: each ``<|`` gets a backslash inside."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def each_turn_alone(template: Template) -> Template:
    """Declare that a template's text for a turn depends on that turn only, so long histories may be shortened."""
    template.each_turn_alone = True
    return template


@each_turn_alone
def marked_turns(turns: list[Turn]) -> str:
    """The standard template: each turn between ``<|im_start|>`` with its role and ``<|im_end|>``."""
    return "".join(f"<|im_start|>{escape(role)}\n{escape(text)}<|im_end|>\n" for role, text in turns)


def _check_each_turn_alone(template: Template, turns: list[Turn]) -> None:
    """Hold a template's declaration against its output for the first turns of a long conversation."""
    first, second, whole = template(turns[:1]), template(turns[:2]), template(turns)
    if template([turns[0], *turns[2:]]) != first + whole[len(second) :]:
        raise ValueError("the template is marked with each_turn_alone, but a turn's text depends on other turns")


class Rendered(NamedTuple):
    text: str  # what this turn adds to the conversation's text
    start: int  # where its content starts and ends in that, in code points
    end: int
    rewrites: bool  # whether this turn changes the text of earlier ones


def render_turn(template: Template, history: list[Turn], turn: Turn, before: str, trained: bool = True) -> tuple[Rendered, str]:
    """Locate one turn by comparing the rendered conversation with it to ``before``, the one without it.

    Returns the new rendering, too, which the next turn is compared with. The content's place is only
    looked for in ``trained`` turns; in others it is empty.
    """
    after = template([*history, turn])
    rewrites = not after.startswith(before)
    kept = len(before)
    if rewrites:
        kept = next((i for i, (a, b) in enumerate(zip(before, after, strict=False)) if a != b), min(len(before), len(after)))
    marked = template([*history, (turn[0], _MARKER)]) if trained else ""
    at = marked.rfind(_MARKER)
    if at < kept:  # not looked for, or the template leaves this turn's content out
        return Rendered(after[kept:], 0, 0, rewrites), after
    return Rendered(after[kept:], at - kept, len(after) - kept - (len(marked) - at - 1), rewrites), after


def _conversations(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[int | None, Iterator]]:
    """Rows by conversation, read as they come; no conversation is held in memory.

    ``conv_id`` comes as text: beside nulls, pandas turns numbers into floats, which can't tell large ids
    apart, and whose nulls aren't equal.
    """
    rows = (row for frame in frames for row in frame.itertuples(index=False))
    return groupby(rows, key=lambda row: None if pd.isna(row.conv_id) else int(row.conv_id))


def format_conversations(conversations: DataFrame, template: Template = marked_turns, trained_role: str = "assistant") -> DataFrame:
    """Every turn's training text, one row a turn: (conv_id, position, role, text, loss_start, loss_end, rewrites).

    The texts of a conversation, joined by ``position``, are its formatted text. The loss covers the
    code points from ``loss_start`` to ``loss_end`` of a turn; both are 0 outside ``trained_role``.
    ``rewrites`` marks turns at which the template changed what it had written of earlier turns. Turns
    are ordered by ``turn``, then role and text; null texts and roles are empty; repeated rows are
    turns of their own; null conv_ids form a conversation. Each turn is rendered with all turns before
    it, which takes time with the square of a conversation's length. For templates marked with
    ``each_turn_alone`` it is the first turn and the last 16, so a very long one needs no more memory.
    """
    shorten = getattr(template, "each_turn_alone", False)

    def render(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for conv, rows in _conversations(frames):
            history: list[Turn] = []
            before = ""
            for position, row in enumerate(rows):
                turn = (row.role, row.text)
                done, before = render_turn(template, history, turn, before, row.role == trained_role)
                out.append((conv, position, row.role, *done))
                history.append(turn)
                if shorten and len(history) > CONTEXT_TURNS + 1:
                    if position == CONTEXT_TURNS + 1:
                        _check_each_turn_alone(template, history)
                    del history[1]
                    before = template(history)
                if len(out) >= 2000:
                    yield _frame(out, FORMATTED)
                    out = []
        yield _frame(out, FORMATTED)

    return _ids_as_text(_ordered(conversations)).mapInPandas(render, _schema(FORMATTED))


FORMATTED = {"conv_id": "long", "position": "long", "role": "string", "text": "string", "loss_start": "long", "loss_end": "long", "rewrites": "boolean"}
DIGESTS = {"conv_id": "long", "n_turns": "long", "turns_sha256": "string", "loss_chars": "long", "loss_sha256": "string", "formatted_chars": "long", "rewrites_history": "boolean"}


def _schema(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


def _frame(rows: list[tuple], columns: dict[str, str]) -> pd.DataFrame:
    values = zip(*rows, strict=True) if rows else [()] * len(columns)
    return pd.DataFrame({name: pd.array(v, "Int64") if kind == "long" else list(v) for (name, kind), v in zip(columns.items(), values, strict=True)})


def _ids_as_text(rows: DataFrame) -> DataFrame:
    return rows.withColumn("conv_id", F.col("conv_id").cast("string"))


def _ordered(conversations: DataFrame) -> DataFrame:
    empty = F.lit("")
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """One row a conversation, read back from the standard template's text, to check what was written.

    ``formatted`` is the result of ``format_conversations`` as it is. ``turns_sha256`` covers each
    turn's role and text, each with a line break after it; ``loss_sha256`` the text under the loss.
    """

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for conv, rows in _conversations(frames):
            turns, loss, n, loss_chars, chars, rewrites = hashlib.sha256(), hashlib.sha256(), 0, 0, 0, False
            for row in rows:
                role, text = re.fullmatch(r"<\|im_start\|>(.*?)\n(.*)<\|im_end\|>\n", row.text, re.S).groups()
                turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                trained = unescape(row.text[row.loss_start : row.loss_end])
                loss.update(trained.encode())
                n, loss_chars, chars = n + 1, loss_chars + len(trained), chars + len(row.text)
                rewrites |= bool(row.rewrites)
            out.append((conv, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars, rewrites))
            if len(out) >= 2000:
                yield _frame(out, DIGESTS)
                out = []
        yield _frame(out, DIGESTS)

    return _ids_as_text(formatted).mapInPandas(digest, _schema(DIGESTS))
