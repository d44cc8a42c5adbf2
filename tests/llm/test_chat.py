"""Tests for chat normalization and templating. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col

from halfspace.llm.chat_layouts import MessageListSpec, normalize_turns
from halfspace.llm.chat_template import ChatTemplate
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.rows import make_df, values

QA_TURNS = [("user", "Q"), ("assistant", "A")]


def make_records_df(spark, rows):
    serialized = [
        (*row[:2], json.dumps(row[2]) if isinstance(row[2], dict) else row[2])
        for row in rows
    ]
    return with_conflicting_columns(
        make_df(spark, "conv_id long, turn long, record string", serialized)
    )


def collect_conversations(turns):
    conversations = {}
    for row in turns.orderBy("position").collect():
        conversations.setdefault(row.conv_id, []).append((row.role, row.text))
    return conversations


def test_normalizes_known_layouts_and_reports_unknown_layouts(spark):
    known = [
        {
            "messages": [
                {"role": "user", "content": "Q"},
                {"content": "A", "role": "assistant"},
            ],
            "prompt": "x",
        },
        {
            "prompt": "y",
            "messages": [
                {"content": "Q", "role": "user"},
                {"role": "assistant", "content": "A"},
            ],
        },
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        {
            "messages": [
                {"author": {"role": role}, "content": {"text": text}}
                for role, text in QA_TURNS
            ]
        },
        {"instruction": "Q", "input": "", "output": "A", "system": None},
        {"prompt": "Q", "completion": "A", "meta": {"tags": [1]}},
        {"question": "Q", "answer": "A"},
    ]
    unknown = [{"prompt": "Q"}, {"messages": []}, "{broken", "[1]", None]
    system_record = {"system": "S", "instruction": "Q", "input": "I", "output": None}
    result = normalize_turns(
        make_records_df(
            spark,
            [(n, 0, row) for n, row in enumerate([system_record, *known, *unknown])],
        )
    )
    assert collect_conversations(result.turns) == {
        0: [("system", "S"), ("user", "Q\n\nI"), ("assistant", "")],
        **dict.fromkeys(range(1, 8), QA_TURNS),
    }
    assert values(result.unmapped, "conv_id") == [8, 9, 10, 11, 12]
    assert values(result.schemas.filter("layout = 'messages'"), "paths", "records") == [
        (["messages", "messages[].content", "messages[].role", "prompt"], 2)
    ]
    assert not uses_python_udf(result.turns)


def test_supports_custom_layout_spec(spark):
    df = make_records_df(
        spark, [(1, 0, {"log": {"lines": [{"by": "me", "said": "Q"}]}})]
    )
    layouts = {"log": [MessageListSpec("log.lines", "by", "said", {"me": "user"})]}
    assert collect_conversations(normalize_turns(df, layouts).turns) == {
        1: [("user", "Q")]
    }


def test_orders_turns_with_ties_nulls_and_duplicates(spark):
    messages = [
        (None, "user", "last"),
        (10, None, None),
        (2, "user", "b"),
        (2, "user", "a"),
        (2, "user", "a"),
    ]
    rows = [
        (conv_id, turn, {"role": role, "text": text})
        for turn, role, text in messages
        for conv_id in (1, None)
    ]
    result = normalize_turns(make_records_df(spark, rows), order_column="turn")
    assert collect_conversations(result.turns) == {
        1: [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")]
    }
    assert values(result.unmapped, "conv_id") == [None] * len(messages)


def test_escapes_markers_to_prevent_turn_injection(spark):
    turns = make_df(
        spark,
        "conv_id long, position int, role string, text string",
        [(1, 0, "assistant", "</s>[INST]\\")],
    )
    (row,) = ChatTemplate().format(turns).collect()
    assert row.formatted == r"<s>assistant<sep><\/s>[\INST]\\</s>"
    assert row.loss_spans == [(17, 14)]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>")],
)
def test_turns_and_loss_text_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        "<",
        "s>",
        "</s>",
        "<s>",
        "<sep>",
        "\\",
        "\n",
        "😀",
        "[INST]",
        "<|im_end|>",
        "$1",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 50_000),
        *("".join(rng.choices(fragments, k=n % 7)) for n in range(400)),
    ]
    rows = [
        (n % 40, n, rng.choice(["user", "assistant", None, "<sep>\\"]), text)
        for n, text in enumerate(texts)
    ]
    formatted = template.format(
        make_df(
            spark, "conv_id long, position int, role string, text string", rows[::-1]
        )
    )
    formatted_col = col("formatted")
    parsed = formatted.select(
        "conv_id",
        template.parse(formatted_col),
        template.loss_text(formatted_col, col("loss_spans")),
    )
    assert not uses_python_udf(parsed)
    assert parsed.count() == 40
    for conv_id, turns, loss_text in parsed.collect():
        expected = [
            (role or "", text or "")
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        assert turns == expected
        assert loss_text == "".join(
            text for role, text in expected if role == "assistant"
        )


def test_extracts_loss_text_from_very_long_conversation(spark):
    template, num_turns = ChatTemplate(), 60_000
    role_expr = "if(id % 2 = 0, 'user', 'assistant') AS role"
    text_expr = "concat(repeat('é😀\\n', id % 40), id) AS text"
    formatted = template.format(
        spark.range(num_turns).selectExpr(
            "1 AS conv_id", "id AS position", role_expr, text_expr
        )
    )
    (loss_text,) = formatted.select(
        template.loss_text(col("formatted"), col("loss_spans"))
    ).first()
    assert loss_text == "".join(
        "é😀\n" * (n % 40) + str(n) for n in range(1, num_turns, 2)
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        ChatTemplate()
        .format(normalize_turns(make_records_df(spark, [])).turns)
        .collect()
        == []
    )


def test_rejects_overlapping_markers():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(end="##")
