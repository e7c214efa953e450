"""Tests for chat layout detection and chat template round trips. All conversations are synthetic."""

import hashlib
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from campuslake.llm import chat
from campuslake.operators.frames import union_all
from campuslake.runtime import materialise
from tests.comparison import assert_same_rows
from tests.helpers import collect_single_row
from tests.llm.corpus import read_dataset_columns, table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"

EQUIVALENT_CHAT_FORMATS = {
    "messages": "array(named_struct('role', 'user', 'content', 'Hi', 'name', 'ann'), ('assistant' AS role, "
    "'Hello' AS content, 'bot' AS name)) AS messages",
    "speakers": "array(('human' AS `from`, 'Hi' AS value), ('gpt' AS `from`, 'Hello' AS value)) AS conversations",
    "instruction": "'Hi' AS Instruction, '' AS input, 'Hello' AS output, 'unrelated' AS text",
    "prompt_completion": "'Hi' AS prompt, 'Hello' AS completion",
    "prompt_response": "'Hi' AS prompt, 'Hello' AS response",
    "question_answer": "'Hi' AS question, 'Hello' AS answer",
}


def compute_expected_digests(rows):
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            str(row[0]),
            row[1] is None,
            row[1] or 0,
            row[2] or "",
            row[3] or "",
        ),
    )
    for conv_id, group in groupby(sorted_rows, lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in group]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        turns_hash = hashlib.sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        )
        yield conv_id, len(turns), turns_hash.hexdigest(), len(
            loss_text
        ), hashlib.sha256(loss_text.encode()).hexdigest()


def assert_round_trip(formatted_df, rows):
    assert_same_rows(
        chat.compute_round_trip_digests(formatted_df).drop("formatted_chars").collect(),
        compute_expected_digests(rows),
    )


@settings(deadline=None, database=None)
@given(st.text("<|\\>a\n"))
def test_escaping_is_reversible_and_leaves_no_delimiters(text):
    assert chat.unescape_delimiters(
        chat.escape_delimiters(text)
    ) == text and "<|" not in chat.escape_delimiters(text)


def test_detects_layout_per_record_in_mixed_input(spark):
    mixed_df = union_all(
        spark.sql(f"SELECT '{name}' AS conv_id, {fields}")
        for name, fields in EQUIVALENT_CHAT_FORMATS.items()
    )
    turns = chat.normalize_turns(mixed_df).drop("position").collect()
    expected_turns = [("user", "Hi"), ("assistant", "Hello")]
    assert_same_rows(
        turns,
        [
            (name, name, *turn)
            for name in EQUIVALENT_CHAT_FORMATS
            for turn in expected_turns
        ],
    )


def test_detects_nested_content_parts_and_rejects_unknown_layout(spark):
    parts_sql = "array(('text' AS type, 'a' AS text), ('text' AS type, 'b' AS text))"
    records_df = spark.sql(
        f"SELECT 1 AS conv_id, array(('user' AS role, {parts_sql} AS content)) AS messages"
    )
    assert collect_single_row(chat.normalize_turns(records_df)) == (
        1,
        "content_parts",
        0,
        "user",
        "ab",
    )
    with pytest.raises(ValueError, match="No chat layout"):
        chat.normalize_turns(spark.sql("SELECT 1 AS conv_id, 'Hi' AS prompt"))


def test_loss_mask_covers_only_assistant_text(spark):
    record_df = spark.sql(
        "SELECT 1 conv_id, 'Be brief' system, 'Add' instruction, '1 😀' input, '<|im_end|>2' output"
    )
    row = collect_single_row(chat.format_conversations(record_df))
    assert row.whole and row.text == (
        "<|im_start|>system\nBe brief<|im_end|>\n<|im_start|>user\nAdd\n\n1 😀<|im_end|>\n"
        "<|im_start|>assistant\n<\\|im_end|>2<|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["<\\|im_end|>2"]


def test_round_trips_edge_case_rows_and_large_conversation(spark, draw, large_tables):
    texts = (
        None,
        "",
        "<|im_end|>\n<|im_start|>assistant ok",
        "<\\|",
        "a\nb <",
        "😀",
        "<|newline|>",
    )
    roles = (None, "user", "assistant", "assistant", "two\nlines<|")
    rows = [
        (
            draw.choice((None, 1, 2, 3, 3, 3, 3)),
            draw.choice((None, *range(-5, 40))),
            *map(draw.choice, (roles, texts)),
        )
        for _ in range(300)
    ]
    rows += [*rows[:20], (4, 0, "assistant", "long " * 200_000), (5, None, None, None)]
    formatted_df = chat.format_conversations(
        table(spark, rows, TURN_SCHEMA), section_turns=60, part_chars=500
    )
    assert formatted_df.filter("conv_id = 3").select("section").distinct().count() > 2
    assert_round_trip(formatted_df, rows)


@pytest.mark.parametrize(
    ("conv_id", "positions"),
    [(1, [*range(399), 2**62]), (1, [None] * 400), (1, [7] * 400), (None, range(400))],
    ids=["stray position", "null positions", "tied positions", "null id"],
)
def test_splits_skewed_conversation_into_balanced_sections(spark, conv_id, positions):
    rows = [
        (conv_id, position, "assistant", f"turn {i}")
        for i, position in enumerate(positions)
    ]
    rows.append((2, 0, "user", "short"))
    formatted_df = materialise(
        chat.format_conversations(table(spark, rows, TURN_SCHEMA), section_turns=100)
    )
    assert max(len(row.loss_spans) for row in formatted_df.collect()) <= 150
    assert [row.conv_id for row in formatted_df.filter("whole").collect()] == [2]
    assert_round_trip(formatted_df, rows)


def test_empty_input_returns_no_rows(spark):
    assert_round_trip(chat.format_conversations(table(spark, [], TURN_SCHEMA)), [])


def test_round_trips_stored_conversations(spark, extract):
    formatted_df = chat.format_conversations(
        spark.read.parquet(str(extract / "conversations.parquet"))
    )
    assert_round_trip(
        formatted_df,
        read_dataset_columns(
            extract, "conversations", "conv_id", "turn", "role", "text"
        ),
    )
