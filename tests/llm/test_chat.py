"""Tests for chat formatting. All chat turns are synthetic."""

from __future__ import annotations

import itertools
import random
import re
from dataclasses import replace

import pytest

from alongside.llm import chat
from alongside.llm.chat import (
    HEADINGS_TEMPLATE,
    Role,
    format_conversations,
    extract_loss_text,
    parse_turns,
    validate_order,
)
from tests.llm.support import assert_no_python_udfs, get_physical_plan
from tests.support import make_df, collect_dicts, collect_sorted_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_formats_conversation_as_segments_with_loss_flags(spark):
    turns_df = make_df(
        spark, [(1, 1, "assistant", "a\\b"), (1, 0, "user", "### Hi")], TURNS_SCHEMA
    )
    (row,) = collect_dicts(
        format_conversations(
            turns_df.selectExpr("*", "1 AS segments", "2 AS body", "3 AS block")
        )
    )
    assert (row["status"], row["text"]) == (
        "complete",
        "### User: \\1 Hi</turn>\n### Assistant: a\\0b</turn>\n",
    )
    assert [segment["text"] for segment in row["segments"] if segment["loss"]] == [
        "a\\0b"
    ]


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "\\",
        "0",
        "1",
        "2",
        "#",
        "###",
        "### Assistant: ",
        "</turn>",
        "</turn>\n",
        "</tu",
        "</role> ",
        "\n",
        "😀",
    ]

    def generate_adversarial_text():
        return rng.choice(
            [
                None,
                "",
                *("".join(rng.choices(fragments, k=count)) for count in range(1, 9)),
            ]
        )

    roles = ["user", "assistant", "assistant", "system"]
    turn_keys = itertools.product([None, *range(150)], range(5))
    rows = [
        (
            *key,
            rng.choice([*roles, generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for key in turn_keys
    ]
    rows += [
        (200, None, "user", "first"),
        (200, 0, "assistant", "x" * 2_000_000),
        (200, 0, "user", "tie"),
    ]
    rows += [(200, 1, "user", "again"), (200, 1, "user", "again")]
    formatted_df = format_conversations(
        make_df(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA)
    )
    parsed_df = formatted_df.select(
        "conv_id",
        parse_turns(formatted_df.text),
        extract_loss_text(formatted_df.segments),
    )
    expected = []
    for conv_id, conv_rows in itertools.groupby(rows, lambda row: row[0]):
        turns = [
            {"role": role or "", "text": text or ""} for _, _, role, text in conv_rows
        ]
        expected.append(
            (
                conv_id,
                turns,
                "".join(turn["text"] for turn in turns if turn["role"] == "assistant"),
            )
        )
    assert collect_sorted_tuples(parsed_df) == expected
    assert_no_python_udfs(parsed_df)


def test_state_machine_matches_regex_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(chat, "TURNS_PER_BLOCK", 2)
    role_by_code = {
        "s": "system",
        "u": "user",
        "a": "assistant",
        "t": "tool",
        "x": None,
    }
    sequences = [
        "".join(seq)
        for length in range(1, 6)
        for seq in itertools.product(role_by_code, repeat=length)
    ]
    rows = [
        (i, turn - 1, role_by_code[code], "")
        for i, seq in enumerate(sequences)
        for turn, code in enumerate(seq)
    ]

    def get_expected_status(seq):
        matches = [
            bool(re.fullmatch("s?ua([ut]a)*", seq + suffix))
            for suffix in ("", "a", "ua")
        ]
        return (
            "complete"
            if matches[0]
            else "unfinished" if any(matches) else "out_of_order"
        )

    turns_df = make_df(spark, rows, TURNS_SCHEMA)
    expected = list(enumerate(map(get_expected_status, sequences)))
    assert collect_sorted_tuples(validate_order(turns_df)) == expected
    assert (
        collect_sorted_tuples(format_conversations(turns_df), "conv_id", "status")
        == expected
    )


def test_tied_turns_are_ordered_by_unescaped_text(spark):
    formatted_df = format_conversations(
        make_df(spark, [(1, 0, "user", "A"), (1, 0, "user", "###")], TURNS_SCHEMA)
    )
    assert collect_sorted_tuples(
        formatted_df.select(parse_turns(formatted_df.text)["text"])
    ) == [(["###", "A"],)]


def test_format_conversations_shuffles_once_and_emit_segments_does_not_shuffle(spark):
    turns_df = make_df(
        spark,
        [(1, 0, "user", "### a"), (1, 1, "assistant", None), (1, 2, None, "c")],
        TURNS_SCHEMA,
    )
    formatted_df = format_conversations(turns_df)
    segments_df = chat.emit_segments(turns_df)
    assert [
        get_physical_plan(df).count("Exchange") for df in (formatted_df, segments_df)
    ] == [1, 0]
    ordered_segments = [
        segment
        for _, segments in collect_sorted_tuples(segments_df, "turn", "segments")
        for segment in segments
    ]
    assert collect_sorted_tuples(formatted_df, "segments") == [(ordered_segments,)]


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(make_df(spark, [], TURNS_SCHEMA)).isEmpty()


@pytest.mark.parametrize(
    "change",
    [
        {"closing": "\n\n"},
        {"closing": "###"},
        {"transitions": {"start": {"user": "nowhere"}}},
        {"roles": {**HEADINGS_TEMPLATE.roles, "critic": Role("### ")}},
        {"escape_character": "#"},
    ],
)
def test_rejects_templates_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        replace(HEADINGS_TEMPLATE, **change)
