"""Example-based and round-trip tests for chat formatting. All turns are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from packhouse.llm.chat import format_conversations, extract_masked_text, parse_turns

CHAT_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_merges_consecutive_same_role_turns_and_limits_loss_to_assistant_text(spark):
    rows = [
        (1, 30, "assistant", "Oui 😀"),
        (1, 10, "user", "Hello"),
        (1, 20, "user", r"Is a<b in C:\tmp?"),
        (1, 40, "assistant", "</turn>\n<turn>user<text>"),
    ]
    [row] = format_conversations(spark.createDataFrame(rows, CHAT_SCHEMA)).collect()
    escaped_tags = "<\\/turn>\n<\\turn>user<\\text>"
    assert row.formatted == (
        "<turn>user<text>Hello<next>Is a<b in C:\\tmp?</turn>\n"
        f"<turn>assistant<text>Oui 😀<next>{escaped_tags}</turn>\n"
    )
    loss_texts = [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ]
    assert loss_texts == ["Oui 😀", escaped_tags]


@pytest.mark.parametrize("segment_turns", [1024, 3])
def test_random_turns_round_trip(spark, segment_turns):
    rng = random.Random(0)
    fragments = [
        "<",
        "\\",
        "/",
        "turn>",
        "text>",
        "next>",
        "</turn>\n",
        "<next>",
        "é😀",
        "$1",
    ]

    def random_text():
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randrange(7)))] * 9]
        )

    def random_role():
        return rng.choice(
            ["user", "assistant", "assistant", "Assistant", random_text()]
        )

    conv_ids = [None, *range(40), *[7] * 20]
    turn_numbers = [None, *range(-4, 12)]
    rows = [
        (rng.choice(conv_ids), rng.choice(turn_numbers), random_role(), random_text())
        for _ in range(600)
    ]
    rows += [
        *rows[:50],
        (99, 0, "assistant", "long <\\" + "\\" * 50_000 + "x" * 2_000_000),
    ]
    expected = defaultdict(list)
    filled_rows = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    for row in sorted(
        filled_rows, key=lambda row: (row[1] is None, row[1] or 0, *row[2:])
    ):
        expected[row[0]].append(row[2:])

    turns_df = spark.createDataFrame(rows, CHAT_SCHEMA).withColumns(
        {"all": F.lit(1), "segment": F.lit(1)}
    )
    parsed_df = format_conversations(turns_df, segment_turns=segment_turns).select(
        "conv_id",
        F.struct("segment", "page"),
        parse_turns("formatted"),
        extract_masked_text("formatted", "loss_spans"),
    )
    actual = defaultdict(list)
    loss_texts = defaultdict(str)
    for conv_id, _, parsed_turns, loss_text in sorted(
        parsed_df.collect(), key=lambda row: row[1]
    ):
        assert len(parsed_turns) <= segment_turns
        actual[conv_id] += map(tuple, parsed_turns)
        loss_texts[conv_id] += loss_text
    assert actual == expected
    for conv_id, expected_turns in expected.items():
        assert loss_texts[conv_id] == "".join(
            text for role, text in expected_turns if role == "assistant"
        )


@pytest.mark.parametrize("number", ["id", "0", "int(NULL)"])
def test_long_conversation_is_split_across_rows(spark, number):
    turns_df = spark.range(5000).selectExpr(
        "1 conv_id", f"{number} turn", "'user' role", "'hi' text"
    )
    sizes = (
        format_conversations(turns_df)
        .select(F.size(parse_turns("formatted")))
        .collect()
    )
    assert sorted(size for (size,) in sizes) == [904, *[1024] * 4]


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark, capsys):
    turns_df = spark.range(0).selectExpr(
        "id AS conv_id", "id AS turn", "'' AS role", "'' AS text"
    )
    format_conversations(turns_df).explain(extended=True)
    assert "Python" not in capsys.readouterr().out
    assert format_conversations(turns_df).collect() == []
