"""Format conversations for training from a declarative template, using only built-in Spark functions.

The template is a finite-state machine whose input symbols are roles. Each turn triggers a transition, which
validates the turn order, and emits the role's segments, each with a loss mask flag. The emitted segments depend
on the role and not on the state, so turns can also be formatted without a shuffle, with only their roles
shuffled for validation.

*Turns* are (conv_id, turn, role, text) rows, ordered by `turn`, then by role and text. A null turn sorts first,
a null role or text is treated as empty, rows with a null conv_id form one conversation, and duplicate rows
count as separate turns.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alongside.llm.documents import text_or_empty
from alongside.operators.skew import broadcast_if_small
from alongside.sources.scratch import materialize

TURNS_PER_BLOCK = 1024
# A conversation is long if it exceeds TURNS_PER_BLOCK turns or this many bytes of text.
LONG_CONVERSATION_BYTES = 1 << 20


@dataclass(frozen=True)
class Role:
    opening: str
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    roles: Mapping[str, Role]
    #: Transition table: state -> allowed role -> next state. The first key is the initial state.
    transitions: Mapping[str, Mapping[str, str]]
    accepting: frozenset[str]
    closing: str
    #: Prefix and suffix around the name of a role that is not defined in `roles`.
    unknown_role: tuple[str, str]
    #: Reserved strings. In text, these and the escape character are each encoded as the escape character plus a digit.
    controls: tuple[str, ...]
    escape_character: str = "\\"

    def __post_init__(self) -> None:
        openings = [
            self.unknown_role[0],
            *(role.opening for role in self.roles.values()),
        ]
        closings = [self.closing, self.unknown_role[1]]
        transitions = [
            transition
            for targets in self.transitions.values()
            for transition in targets.items()
        ]
        if any(
            role not in self.roles or state not in self.transitions
            for role, state in transitions
        ):
            raise ValueError(
                "a transition names a role or a state that is not declared"
            )
        if not all(
            any(control in delimiter for control in self.controls)
            for delimiter in [*openings, *closings]
        ):
            raise ValueError(
                "every mark must hold a control string, or a text could imitate it"
            )
        if sum(
            other.startswith(opening) for opening in openings for other in openings
        ) > len(openings):
            raise ValueError("no opening may be the start of another")
        if any(
            delimiter.endswith(delimiter[:length])
            for delimiter in closings
            for length in range(1, len(delimiter))
        ):
            raise ValueError("a mark that ends a text must not end as it begins")
        if len(self.controls) > 9 or any(
            self.escape_character in text or text[0].isdigit() for text in self.controls
        ):
            raise ValueError(
                "at most nine control strings, without the escape character or a leading digit"
            )

    def escape(self, text: Column) -> Column:
        for literal, escaped in self._codes():
            text = F.replace(text, F.lit(literal), F.lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        for literal, escaped in reversed(self._codes()):
            text = F.replace(text, F.lit(escaped), F.lit(literal))
        return text

    def _codes(self) -> list[tuple[str, str]]:
        literals = [self.escape_character, *self.controls]
        return [
            (text, f"{self.escape_character}{digit}")
            for digit, text in enumerate(literals)
        ]


HEADINGS_TEMPLATE = ChatTemplate(
    roles={
        "system": Role("### System: "),
        "user": Role("### User: "),
        "assistant": Role("### Assistant: ", loss_on_text=True),
        "tool": Role("### Tool: "),
    },
    transitions={
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    accepting=frozenset({"answered"}),
    closing="</turn>\n",
    unknown_role=("### Role ", "</role> "),
    controls=("###", "</turn>", "</role>"),
)


def split_by_length(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split turns into (short, long) conversations without shuffling text. A short one easily fits in a single row."""
    is_long = (F.count("*") > TURNS_PER_BLOCK) | (
        F.sum(F.octet_length(text_or_empty())) > LONG_CONVERSATION_BYTES
    )
    length_flags = turns.groupBy(F.col("conv_id").alias("_long_id")).agg(
        is_long.alias("is_long")
    )
    long_ids = broadcast_if_small(
        materialize(length_flags.filter("is_long").select("_long_id"))
    )
    join_condition = F.col("conv_id").eqNullSafe(F.col("_long_id"))
    if long_ids.isEmpty():
        return turns, turns.limit(0)
    return turns.join(long_ids, join_condition, "left_anti"), turns.join(
        long_ids, join_condition, "left_semi"
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = HEADINGS_TEMPLATE
) -> DataFrame:
    """Return one row per conversation: conv_id, status (see `validate_order`), segments and their concatenated text.

    All conversations are formatted regardless of status, in one scan and one shuffle of the unformatted turns. If
    a conversation may be too large for a single row, use `emit_segments` and `validate_order`, which never collect
    its turns into one. Use `split_by_length` to separate short conversations from long ones.
    """
    sorted_turns = F.sort_array(
        F.collect_list(
            F.struct("turn", _normalized_role(), text_or_empty().alias("text"))
        )
    )
    turn_segments = F.transform(
        "turns", lambda turn: _build_segments(turn["role"], turn["text"], template)
    )
    return (
        turns.groupBy("conv_id")
        .agg(sorted_turns.alias("turns"))
        .withColumn("state", _run_state_machine(F.col("turns"), F.lit(0), template))
        .select(
            "conv_id",
            _status(F.col("state"), template),
            F.flatten(turn_segments).alias("segments"),
        )
        .withColumn("text", F.array_join("segments.text", ""))
    )


def emit_segments(
    turns: DataFrame, template: ChatTemplate = HEADINGS_TEMPLATE
) -> DataFrame:
    """Return (conv_id, turn, role, segments), with each turn's opening, escaped text and closing as (text, loss) structs."""
    return turns.select(
        "conv_id",
        "turn",
        _normalized_role(),
        _build_segments(_normalized_role(), text_or_empty(), template).alias(
            "segments"
        ),
    )


def validate_order(
    turns: DataFrame, template: ChatTemplate = HEADINGS_TEMPLATE
) -> DataFrame:
    """Validate the role order of each conversation and return (conv_id, status).

    The status is 'complete', 'unfinished' (ends in a non-accepting state) or 'out_of_order' (invalid transition).
    The state machine runs over each block of turn numbers from every possible state, producing a small lookup
    table from start state to end state. These tables are then composed in order for each conversation.
    """
    all_states = F.lit(list(range(len(template.transitions))))
    final_state = F.aggregate(
        "blocks", F.lit(0), lambda state, block: block["outcomes"][state]
    )
    return (
        turns.groupBy(
            "conv_id", F.floor(F.col("turn") / TURNS_PER_BLOCK).alias("block")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("turn", _normalized_role()))).alias(
                "turns"
            )
        )
        .withColumn(
            "outcomes",
            F.transform(
                all_states,
                lambda start: _run_state_machine(F.col("turns"), start, template),
            ),
        )
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("block", "outcomes"))).alias("blocks")
        )
        .select("conv_id", _status(final_state, template))
    )


def parse_turns(text: Column, template: ChatTemplate = HEADINGS_TEMPLATE) -> Column:
    """Parse formatted text into (role, text) structs. This is the exact inverse of formatting."""
    prefix, suffix = template.unknown_role

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(prefix) + 1)), re.escape(suffix), 2)
        role = template.unescape(F.get(parts, 0))
        body = F.get(parts, 1)
        for name, role_spec in template.roles.items():
            has_opening = turn.startswith(role_spec.opening)
            role = F.when(has_opening, name).otherwise(role)
            body = F.when(
                has_opening, F.substr(turn, F.lit(len(role_spec.opening) + 1))
            ).otherwise(body)
        return F.struct(role.alias("role"), template.unescape(body).alias("text"))

    return F.transform(
        F.array_remove(F.split(text, re.escape(template.closing)), ""), parse_turn
    )


def extract_loss_text(
    segments: Column, template: ChatTemplate = HEADINGS_TEMPLATE
) -> Column:
    """Concatenate the segments that contribute to the loss, with no separator, and unescape the result."""
    return template.unescape(
        F.array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )


def _normalized_role() -> Column:
    return F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role")


def _build_segments(role: Column, text: Column, template: ChatTemplate) -> Column:
    def build_role_segments(opening: Column, role_spec: Role) -> Column:
        body = template.escape(text)
        closing = F.lit(template.closing)
        parts = [
            (opening, False),
            (body, role_spec.loss_on_text),
            (closing, role_spec.loss_on_closing),
        ]
        return F.array(
            [
                F.struct(part.alias("text"), F.lit(loss).alias("loss"))
                for part, loss in parts
            ]
        )

    prefix, suffix = map(F.lit, template.unknown_role)
    segments = build_role_segments(
        F.concat(prefix, template.escape(role), suffix), Role("")
    )
    for name, role_spec in template.roles.items():
        segments = F.when(
            role == name, build_role_segments(F.lit(role_spec.opening), role_spec)
        ).otherwise(segments)
    return segments


def _run_state_machine(turns: Column, start: Column, template: ChatTemplate) -> Column:
    """Return the state index reached by applying `turns` from state index `start`, or null on an invalid transition."""
    states = list(template.transitions)
    transition_table = F.array(
        [
            F.map_from_arrays(
                F.lit(list(targets)),
                F.lit([states.index(state) for state in targets.values()]),
            )
            for targets in template.transitions.values()
        ]
    )
    return F.aggregate(
        turns,
        start,
        lambda state, turn: F.try_element_at(transition_table[state], turn["role"]),
    )


def _status(state: Column, template: ChatTemplate) -> Column:
    is_accepting = state.isin(
        [list(template.transitions).index(name) for name in template.accepting]
    )
    return (
        F.when(is_accepting, "complete")
        .when(~is_accepting, "unfinished")
        .otherwise("out_of_order")
        .alias("status")
    )
