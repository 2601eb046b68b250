"""Formats conversations for training and reads the formatted text back.

A template declares the control strings, which roles may follow which, and which roles a
model learns from. Turns pass through a finite-state machine whose state is the role that
spoke last. Each turn becomes one text with the span under the loss mask. Control strings
inside texts are escaped, so the formatted text can always be read back.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.texts import map_rows

START = ""  # state before the first turn


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings, order of roles and roles under the loss mask."""

    open_turn: str = "<|im_start|>"
    close_turn: str = "<|im_end|>"
    # Roles that may speak after each role.
    follows: dict = field(default_factory=lambda: {
        START: {"system", "user"}, "system": {"user"}, "user": {"assistant"}, "assistant": {"user"}})
    closing: frozenset = frozenset({"assistant"})
    trained: frozenset = frozenset({"assistant"})
    # Beginnings of other control strings that a model knows; texts must not hold them either.
    reserved: tuple = ("<|",)

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls()):
            raise ValueError("control strings have at least two characters and no backslash")

    def controls(self) -> tuple[str, ...]:
        return self.open_turn, self.close_turn, *self.reserved

    def turn_text(self, role: str, text: str) -> tuple[str, int, int]:
        """The formatted turn and the span of the (escaped) text in it."""
        head = f"{self.open_turn}{escape(role, self.controls(), line=True)}\n"
        body = escape(text, self.controls())
        return f"{head}{body}{self.close_turn}\n", len(head), len(head) + len(body)

    def read_turn(self, formatted: str) -> tuple[str, str]:
        """Role and text of a formatted turn."""
        pattern = (re.escape(self.open_turn) + r"((?:[^\\\n]|\\.)*)\n(.*)" + re.escape(self.close_turn) + r"\n")
        role, text = re.fullmatch(pattern, formatted, re.DOTALL).groups()
        return unescape(role), unescape(text)


@lru_cache
def starts(controls: tuple[str, ...]) -> re.Pattern:
    """Matches the first character of each of the given strings."""
    shortest = [c for c in set(controls) if not any(c != other and c.startswith(other) for other in controls)]
    return re.compile("|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in sorted(shortest)))


def escape(text: str, controls: tuple[str, ...], line: bool = False) -> str:
    """Breaks up every control string with a backslash; with ``line`` also escapes line feeds."""
    text = starts(controls).sub(r"\g<0>\\", text.replace("\\", "\\\\"))
    return text.replace("\n", "\\\n") if line else text


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """One row per turn, in order within each partition: conv_id, formatted, loss_start,
    loss_end, accepted.

    The loss span is in code points of ``formatted`` and empty for roles that are not
    trained. ``accepted`` tells whether the role may follow the one before it. Turns with
    an unexpected role are formatted all the same. A null role or text counts as empty;
    turns with the same number follow by role and text; turns without a conversation id form
    one conversation. Very long texts are formatted whole. Other columns are ignored; an empty
    table gives an empty result.
    """
    ordered = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))

    def convert(rows):
        for key, conversation in itertools.groupby(rows, key=lambda row: row[0]):
            state = START
            for _, _, role, text in conversation:
                formatted, start, end = template.turn_text(role, text)
                yield (key, formatted, start, end if role in template.trained else start,
                       role in template.follows.get(state, ()))
                state = role

    kind = turns.schema["conv_id"].dataType.simpleString()
    return map_rows(ordered, convert, f"conv_id {kind}, formatted string, loss_start long, loss_end long, "
                                      "accepted boolean", chunk=256)


def read_back(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Reads the output of :func:`format_turns` turn by turn; one row per conversation.

    n_turns; turns_sha256 of role, line feed, text, line feed of each turn; loss_chars and
    loss_sha256 of the unescaped text under the loss mask; formatted_chars; valid_order,
    whether every turn was accepted and the last role may close a conversation.
    """
    def convert(rows):
        for key, conversation in itertools.groupby(rows, key=lambda row: row[0]):
            turns, learned = hashlib.sha256(), hashlib.sha256()
            count = loss_chars = chars = 0
            valid, role = True, START
            for _, text, start, end, accepted in conversation:
                role, content = template.read_turn(text)
                turns.update(f"{role}\n{content}\n".encode())
                under_loss = unescape(text[start:end])
                learned.update(under_loss.encode())
                count += 1
                loss_chars += len(under_loss)
                chars += len(text)
                valid = valid and accepted
            yield (key, count, turns.hexdigest(), loss_chars, learned.hexdigest(), chars,
                   valid and role in template.closing)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return map_rows(formatted, convert, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                        "loss_sha256 string, formatted_chars long, valid_order boolean")
