"""Tests for preference pair formatting. All conversations are synthetic."""

import random

import pytest
from tokenizers import Tokenizer

from corate.llm.preferences import format_preferences
from corate.sources.tables import create_small_df
from tests.llm.made_up import with_conflicting_columns
from tests.support import rows

EOS_TOKEN = "<|endoftext|>"


def create_conversations_df(spark, turns):
    return with_conflicting_columns(
        create_small_df(
            spark, turns, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def render_conversation(turns: list[tuple]) -> str:
    return "".join(f"<|{role}|>\n{text}{EOS_TOKEN}" for role, text in turns)


def test_handles_edge_case_rows(spark, byte_tokenizer):
    prompt_turns = [(1, 0, None, None)] * 2 + [
        (1, 1, "user", f"b {EOS_TOKEN}"),
        (1, 1, "user", "a"),
        (None, 0, "user", "x"),
    ]
    chosen_df = create_conversations_df(
        spark,
        [
            *prompt_turns,
            (1, None, "assistant", "long " * 20_000),
            (2, 0, "assistant", "alone"),
        ],
    )
    pairs_df = format_preferences(
        chosen_df,
        create_conversations_df(spark, [*prompt_turns, (1, None, "assistant", "")]),
        byte_tokenizer,
    )
    prompt = render_conversation(
        [("unknown", ""), ("user", "a"), ("user", f"b {EOS_TOKEN}")]
    )
    actual = rows(
        pairs_df, "conv_id", "usable", "prompt", "chosen", "rejected", "prompt_ids"
    )
    assert [row[:-1] for row in actual] == [
        (
            1,
            True,
            prompt,
            render_conversation([("assistant", "long " * 20_000)]),
            render_conversation([("assistant", "")]),
        ),
        (2, False, "", render_conversation([("assistant", "alone")]), ""),
    ]
    assert (
        actual[0][-1].count(Tokenizer.from_file(byte_tokenizer).token_to_id(EOS_TOKEN))
        == 3
    )


def test_empty_tables_return_no_rows(spark, byte_tokenizer):
    assert format_preferences(
        create_conversations_df(spark, []),
        create_conversations_df(spark, []),
        byte_tokenizer,
    ).isEmpty()
