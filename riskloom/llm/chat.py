"""Render conversations as training text that is guaranteed to parse back into the same turns.

    conversation = { "<|im_start|>" role "\\n" content "<|im_end|>" "\\n" }

Neither role nor content may contain ``<|``, which starts every control token, and a role may not
contain a newline. In both fields, the parser unescapes ``&lt;``, ``&#10;`` and ``&amp;``.

Each turn is first rendered unescaped, parsed and compared with its source. It is escaped only if
this round trip fails, first minimally and then fully, so ordinary text reaches the model unchanged.
The check runs before turns are grouped by conversation, so long conversations do not skew it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.arrays import bind_once, prefix_scan
from riskloom.llm.expressions import extract_spans, find_all_matches, text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# \G anchors each turn to the end of the previous one; possessive quantifiers prevent backtracking.
_TURN_PATTERN = (
    rf"\G{re.escape(TURN_START)}((?:[^<\n]++|<(?!\|))*+)\n"
    rf"((?:[^<]++|<(?!\|))*+){re.escape(TURN_END)}"
)
_UNESCAPED, _CONTROLS_ESCAPED, _FULLY_ESCAPED = range(3)


@dataclass(frozen=True)
class ChatFormat:
    """A chat template that converts a DataFrame of turns into training texts.

    Turns are sorted by turn number (nulls last), then by role and text as rendered. Duplicate rows
    are kept. A null role or text is treated as empty, and rows with a null ID form one conversation.

    Each rendered text must fit in a single task. If a conversation may be too large, set
    ``turns_per_part`` to split it by turn number into parts, with one output row per part.
    """

    trained_roles: Sequence[str] = ("assistant",)
    turns_per_part: int | None = None
    id_column: str = "conv_id"
    turn_column: str = "turn"
    role_column: str = "role"
    text_column: str = "text"

    def render(self, turns: DataFrame) -> DataFrame:
        """Return ``text``, ``loss_spans`` and ``n_escaped`` (turns) per conversation and ``part``.

        The spans are end-exclusive code point ranges covering the content of the trained roles.
        """
        turn_number = F.col(self.turn_column)
        part = (
            F.floor(turn_number / self.turns_per_part)
            if self.turns_per_part
            else F.lit(0)
        )
        role = text_or_empty(self.role_column)
        content = text_or_empty(self.text_column)
        raw_turn = F.struct(role.alias("role"), content.alias("content"))
        turn = bind_once(raw_turn, _escape_losslessly).alias("turn")
        row = F.struct(
            turn_number.isNull().alias("last"), turn_number.alias("number"), turn
        )
        conversations = (
            turns.select(
                F.col(self.id_column).alias("id"), part.alias("part"), row.alias("row")
            )
            .groupBy("id", "part")
            .agg(F.sort_array(F.collect_list("row"))["turn"].alias("turns"))
        )
        return conversations.select(
            F.col("id").alias(self.id_column),
            F.col("part").cast("long"),
            *self._assembled(F.col("turns")),
        )

    def _assembled(self, turns: Column) -> list[Column]:
        def loss_span(turn: Column, turn_end: Column) -> Column:
            end = turn_end - len(TURN_END)
            span = F.struct(
                (end - F.length(turn.content)).alias("start"), end.alias("end")
            )
            return F.when(_unescape(turn.role).isin(*self.trained_roles), span)

        lengths = F.transform(turns, lambda turn: F.length(_render_turn(turn)))
        end_offsets = prefix_scan(lengths, lambda acc, length: acc + length)
        return [
            F.concat_ws("", F.transform(turns, _render_turn)).alias("text"),
            F.array_compact(F.zip_with(turns, end_offsets, loss_span)).alias(
                "loss_spans"
            ),
            F.size(F.filter(turns, lambda turn: turn.escaped))
            .cast("long")
            .alias("n_escaped"),
        ]


def parse(text: Column) -> Column:
    """Parse rendered text into an array of ``role``/``content`` structs, or null if malformed."""
    turns = F.zip_with(
        find_all_matches(text, _TURN_PATTERN, 1),
        find_all_matches(text, _TURN_PATTERN, 2),
        lambda role, content: F.struct(
            _unescape(role).alias("role"), _unescape(content).alias("content")
        ),
    )
    return F.when(F.regexp_replace(text, _TURN_PATTERN, "") == "", turns)


def extract_trained_text(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of the loss spans, concatenated without a separator."""
    return F.concat_ws("", F.transform(extract_spans(text, loss_spans), _unescape))


def _render_turn(turn: Column) -> Column:
    return F.concat(
        F.lit(TURN_START), turn.role, F.lit("\n"), turn.content, F.lit(TURN_END)
    )


def _escape_losslessly(turn: Column) -> Column:
    """Escape a turn at the lowest level that round-trips through rendering and parsing."""

    def try_escape(level: int) -> Column:
        role = _escape(turn.role, level)
        content = _escape(turn.content, level)
        if level != _UNESCAPED:
            role = _replace(role, "\n", "&#10;")
        candidate = F.struct(
            role.alias("role"),
            content.alias("content"),
            F.lit(level > _UNESCAPED).alias("escaped"),
        )
        return bind_once(
            candidate,
            lambda c: F.when(bind_once(_render_turn(c), parse) == F.array(turn), c),
        )

    return F.coalesce(
        *map(try_escape, (_UNESCAPED, _CONTROLS_ESCAPED, _FULLY_ESCAPED)),
        F.raise_error("a fully escaped turn did not parse back to its source"),
    )


def _escape(text: Column, level: int) -> Column:
    if level == _FULLY_ESCAPED:
        text = _replace(text, "&", "&amp;")
    return text if level == _UNESCAPED else _replace(text, "<|", "&lt;|")


def _unescape(text: Column) -> Column:
    return _replace(_replace(_replace(text, "&lt;", "<"), "&#10;", "\n"), "&amp;", "&")


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))
