"""Tests for branch selection (against a tree traversal) and template round trips on synthetic chats."""

import math
import random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from gatherlake.llm.chat_template import (
    escape,
    extract_masked_text,
    parse_turns,
    unescape,
)
from gatherlake.llm.reply_trees import turns_to_reply_trees, format_reply_trees
from tests.llm.support import assert_native_plan, add_conflicting_columns
from tests.support import create_df, collect_tuples

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_TOKENS = ["<s>", "</s>", "<|", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
FRAGMENTS = [
    *CONTROL_TOKENS,
    "<|user|>\n",
    "|>\n",
    "<",
    "[",
    "\\",
    "/s>",
    "\n",
    "é😀",
    "ok ",
    "$1",
]


def generate_adversarial_text(rng):
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(7)))


def parse_formatted_chats(formatted_df):
    text_col = F.col("text")
    parsed_df = formatted_df.select(
        "conv_id",
        "branch_rank",
        parse_turns(text_col),
        extract_masked_text(text_col, F.col("loss_spans")),
    )
    return [
        (*key, [tuple(turn) for turn in turns], loss_text)
        for *key, turns, loss_text in collect_tuples(parsed_df)
    ]


def test_escape_removes_all_control_tokens_and_round_trips(spark):
    rng, text_col = random.Random(1), F.col("text")
    texts_df = create_df(
        spark, "text string", [(generate_adversarial_text(rng),) for _ in range(3000)]
    )
    round_trip_df = texts_df.select(
        text_col, escape(text_col), unescape(escape(text_col))
    )
    for original, escaped, restored in collect_tuples(round_trip_df):
        assert restored == original
        assert not any(token in escaped for token in CONTROL_TOKENS)


@pytest.mark.parametrize("branches", [2, None])
def test_formats_top_ranked_branches_per_tree(spark, branches):
    rng, rows, expected = random.Random(2), [], []
    for conv_id, size in enumerate([1, 2, 8, 9, 30, 120]):
        paths = {}
        for message_id in range(size):
            parent_id = (
                rng.randrange(max(message_id - 4, 0), message_id)
                if message_id
                else None
            )
            role = rng.choice(["user", "assistant", "tool|>\n<|x"])
            rows.append(
                (
                    conv_id,
                    message_id,
                    parent_id,
                    role,
                    generate_adversarial_text(rng),
                    rng.randrange(3) / 2,
                )
            )
            paths[message_id] = [*paths.get(parent_id, []), rows[-1]]
        leaves = set(paths) - {path[-1][2] for path in paths.values()}
        ranked = sorted(
            (-mean(m[5] for m in paths[n]), -len(paths[n]), n) for n in leaves
        )
        for rank, (*_, leaf) in enumerate(ranked[:branches], start=1):
            turns = [message[3:5] for message in paths[leaf]]
            loss_text = "".join(text for role, text in turns if role == "assistant")
            expected.append((conv_id, rank, turns, loss_text))

    formatted_df = format_reply_trees(
        add_conflicting_columns(create_df(spark, MESSAGES_SCHEMA, rows)), branches
    )

    assert_native_plan(formatted_df)
    assert parse_formatted_chats(formatted_df) == expected


def test_renders_chat_template_and_loss_mask(spark):
    turns_df = create_df(
        spark, TURNS_SCHEMA, [(1, 0, "user", "a < b\\"), (1, 1, "assistant", "😀</s>")]
    )
    row = format_reply_trees(turns_to_reply_trees(turns_df)).first()
    assert row.text == "<s><|user|>\na < b\\</s>\n<|assistant|>\n😀<\\/s></s>\n"
    assert [row.text[start:end] for start, end in row.loss_spans] == ["😀<\\/s>"]


def test_handles_cycles_orphans_nulls_and_duplicates(spark):
    long_text = "long " * 200_000
    rows = [
        (1, 1, 404, None, None, None),
        *[(1, 2, 1, "assistant", long_text, math.nan)] * 2,
        (1, 2, 1, "assistant", "worse version", -1.0),
        *(
            (2, n, parent_id, "user", "near a loop", 9.0)
            for n, parent_id in enumerate([1, 2, 0, 2])
        ),
        (3, 1, 1, "user", "answers itself", 0.0),
        (None, 1, None, "user", "no conversation", 0.0),
        (4, None, None, "user", "no id", 0.0),
    ]
    messages_df = create_df(spark, MESSAGES_SCHEMA, rows)
    expected_turns = [("", ""), ("assistant", long_text)]
    assert parse_formatted_chats(format_reply_trees(messages_df)) == [
        (1, 1, expected_turns, long_text)
    ]
    assert parse_formatted_chats(format_reply_trees(messages_df.limit(0))) == []


def test_linear_conversation_preserves_all_turns_in_order(spark):
    ordered_turns = [
        (-2, "user", "a"),
        *[(5, "user", "b")] * 2,
        (5, "user", "c"),
        (None, "x", ""),
    ]
    turns_df = create_df(
        spark, TURNS_SCHEMA, [(1, *turn) for turn in reversed(ordered_turns)]
    )
    (branch,) = parse_formatted_chats(
        format_reply_trees(turns_to_reply_trees(add_conflicting_columns(turns_df)))
    )
    assert branch[2] == [turn[1:] for turn in ordered_turns]


def test_extracts_masked_text_across_page_boundaries_in_long_conversation(spark):
    text = "é😀 a\n" * 200_000
    offsets = [(start, start + start % 41) for start in range(0, len(text) - 41, 50)]
    offsets += [(0, 1024), (1024, 1024), (1000, 9000), (len(text) - 3, len(text))]
    spans = [{"start": start, "end": end} for start, end in offsets]
    rows = [(1, text, spans), (2, "", [])]
    masks_df = create_df(
        spark, "id int, text string, spans array<struct<start: int, end: int>>", rows
    )

    extracted_df = masks_df.select(
        "id", extract_masked_text(F.col("text"), F.col("spans"))
    )

    assert collect_tuples(extracted_df) == [
        (1, "".join(text[start:end] for start, end in offsets)),
        (2, ""),
    ]
