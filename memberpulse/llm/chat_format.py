"""Chat formatting: conversations to training text with a loss mask.

A declarative template names the control strings around a turn, the roles whose text
is trained on, and which role may follow which. Conversations come out as segments,
in order, each flagged as counting towards the loss or not.

Control strings that occur inside a text are escaped by a backslash after their first
character; any backslashes already there are kept, so unescaping gives the exact text
back and a text can never open or close a turn.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """``moves`` lists the roles that may follow each role; ``""`` is the start."""

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "<|end|>"
    trained: tuple[str, ...] = ("assistant",)
    moves: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    last: tuple[str, ...] = ("assistant",)
    #: Control strings of other formats that a tokenizer may know as well.
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        controls = self.controls()
        starts = {c[0] for c in controls}
        if any(starts & {*c[1:], "\\"} for c in controls):
            raise ValueError("a control string may hold no other's first character, nor a backslash")

    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def _at_controls(self, before: str) -> str:
        """Pattern of what ``before`` gives for each first character, ahead of a control's rest."""
        rests: dict[str, list[str]] = {}
        for control in self.controls():
            rests.setdefault(re.escape(control[0]), []).append(re.escape(control[1:]))
        return "|".join(
            before.replace("FIRST", first) + rf"(?=\\*(?:{'|'.join(own)}))" for first, own in rests.items()
        )

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._at_controls("FIRST"), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._at_controls(r"(?<=FIRST)\\"), "")


def _order_is_valid(template: ChatTemplate, roles: Column) -> Column:
    """Runs the template's state machine over the roles; a wrong turn ends in no state."""
    moves = F.array(*(F.lit(f"{a}>{b}") for a, follow in template.moves.items() for b in follow))
    state = F.aggregate(
        roles,
        F.lit(""),
        lambda at, role: F.when(F.array_contains(moves, F.concat(at, F.lit(">"), role)), role),
    )
    return F.coalesce(state.isin(*template.last), F.lit(False))


def format_conversations(conversations: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per ``conv_id``: its ``segments`` (text, loss) and whether its order is valid.

    Turns go by ``turn``; rows that share one go by role and text, and repeated rows are
    repeated turns. A NULL role or text counts as an empty one. Roles that the template
    does not know are formatted like the others, never trained on, and make the order
    invalid. Texts are escaped before the rows of a conversation meet; a conversation
    itself is one value, as its training text must be.
    """
    template = template or ChatTemplate()
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", role.alias("role"), text.alias("text"))
    escaped = F.struct(
        turn.alias("order"), template.escape(role).alias("role"), template.escape(text).alias("text")
    )
    if not {"conv_id", "turn", "role", "text"} <= set(conversations.columns):
        raise ValueError("conversations need conv_id, turn, role and text")

    def segments(t: Column) -> Column:
        def plain(value: Column, loss: Column) -> Column:
            return F.struct(value.alias("text"), loss.alias("loss"))

        header = F.concat(F.lit(template.turn_start), t["role"], F.lit(template.text_start))
        return F.array(
            plain(header, F.lit(False)),
            plain(t["text"], t["order"]["role"].isin(*template.trained)),
            plain(F.lit(template.turn_end), F.lit(False)),
        )

    turns = F.sort_array(F.collect_list(escaped))
    return conversations.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id",
        F.flatten(F.transform("turns", segments)).alias("segments"),
        _order_is_valid(template, F.transform("turns", lambda t: t["order"]["role"])).alias("order_valid"),
    )


def read_back(formatted: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Recovers roles and texts from the joined training text, and the trained text from the mask.

    Adds ``formatted`` (the whole training text), ``turns`` (role, text) and ``trained``
    (all text under the loss mask, unescaped) to the rows of ``format_conversations``.
    """
    template = template or ChatTemplate()

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, template.text_start, 1)
        text = F.substring_index(F.substring_index(piece, template.text_start, -1), template.turn_end, 1)
        return F.struct(template.unescape(role).alias("role"), template.unescape(text).alias("text"))

    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"]))
    joined = formatted.withColumn("formatted", F.array_join("segments.text", ""))
    pieces = F.split("formatted", re.escape(template.turn_start))
    return joined.select(
        "*",
        F.transform(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))), turn).alias("turns"),
        F.array_join(trained, "").alias("trained"),
    )


def conversation_digests(conversations: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Formats every conversation and digests what can be read back from the result."""
    found = read_back(format_conversations(conversations, template), template)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "order_valid",
    )
