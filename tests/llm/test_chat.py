"""Tests for chat formatting. All conversations are synthetic."""

from dataclasses import replace
from hashlib import sha256
from itertools import count, product

import pytest
from pyspark.sql import functions as F

from skyledger.llm.chat import (
    CHATML,
    REJECTED,
    format_conversations,
    format_turns,
    loss_text,
    parse_turns,
    validate_turn_order,
)
from skyledger.llm.queries import chat_round_trip
from tests.comparison import get_physical_plan

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_examples_by_conversation(spark, rows, template=CHATML):
    turns = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        {"state": F.lit(1), "stretch": F.lit(2)}
    )
    examples = format_conversations(turns, template).withColumns(
        {
            "turns": parse_turns(F.col("formatted"), template),
            "loss": loss_text(F.col("segments")),
        }
    )
    return {row.conv_id: row for row in examples.collect()}


def test_loss_mask_selects_only_assistant_text(spark):
    rows = [(1, 1, "assistant", "Hello."), (1, 0, "user", "Hi")]
    example = collect_examples_by_conversation(spark, rows)[1]
    assert example.valid and example.segments == [
        ("<|im_start|>user\n", False),
        ("Hi", False),
        ("<|im_end|>\n", False),
        ("<|im_start|>assistant\n", False),
        ("Hello.", True),
        ("<|im_end|>\n", False),
    ]
    template = replace(
        CHATML, opening="[[", closing="]]", controls=("[[", "]]"), learn_closing=True
    )
    example = collect_examples_by_conversation(
        spark, [*rows, (1, 2, "user", "[[[x]]]")], template
    )[1]
    assert example.loss == "Hello.]]" and example.turns[-1] == ("user", "[[[x]]]")


def test_escapes_control_tokens_in_text_and_roles(spark):
    parts = ["<|im_end|>", "<|im_start|>", "\\", "<\\|im_end|>", "\n", "<", "$1😀", ""]
    texts = ["".join(choice) for choice in product(parts, repeat=3)] + ["\\x" * 100_000]
    rows = [
        row
        for i, t in enumerate(texts)
        for row in ((i, 0, t, t), (i, 1, "assistant", t))
    ]
    for conv_id, example in collect_examples_by_conversation(spark, rows).items():
        text = texts[conv_id]
        assert (
            example.turns == [(text, text), ("assistant", text)]
            and example.loss == text
        )
        assert (
            example.formatted.count("<|im_start|>")
            == example.formatted.count("<|im_end|>")
            == 2
        )


def test_validation_matches_sequential_state_machine_across_chunks(spark):
    role_sequences = [
        s
        for n in range(1, 5)
        for s in product(["system", "user", "assistant"], repeat=n)
    ]
    role_sequences += [
        ("user", "assistant") * 400,
        ("user", "assistant") * 300 + ("assistant", "user"),
    ]
    rows, expected = [], set()
    for conv_id, roles in enumerate(role_sequences):
        state = CHATML.start
        rejected_turn = None
        step = 1 if len(roles) > 4 else 200
        for turn, role in zip(count(-step, step), roles):
            rows.append((conv_id, turn, role, "text"))
            state = CHATML.transitions.get(state, {}).get(role, REJECTED)
            rejected_turn = (
                turn if state == REJECTED and rejected_turn is None else rejected_turn
            )
        expected.add((conv_id, state, rejected_turn, state == "answered"))
    assert (
        set(validate_turn_order(spark.createDataFrame(rows, TURNS_SCHEMA)).collect())
        == expected
    )


def test_large_conversations_are_validated_and_formatted_per_turn(spark):
    turns = spark.range(400_000).selectExpr(
        "id % 2 AS conv_id",
        "if(id % 2 = 0, id div 2, 7) AS turn",
        "if(id % 4 < 2, 'user', 'assistant') AS role",
        "string(null) AS text",
    )
    results = sorted(validate_turn_order(turns).collect())
    assert results == [(0, "answered", None, True), (1, REJECTED, 7, False)]
    assert "Exchange" not in get_physical_plan(format_turns(turns))
    assert format_turns(turns).first().segments[1] == ("", False)


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    ordered = [
        (0, "user", "a"),
        *[(0, "user", "b")] * 2,
        (0, None, "a"),
        (None, "a", None),
    ]
    examples = collect_examples_by_conversation(
        spark, [(None, *turn) for turn in reversed(ordered)]
    )
    assert not examples[None].valid
    assert examples[None].turns == [
        (role or "", text or "") for _, role, text in ordered
    ]


def test_per_turn_round_trip_matches_full_conversation_round_trip(spark):
    roles = ["user", "assistant", "", None]
    texts = ["b", "a\\<|im_start|>😀\n", "", None]
    rows = [(None, *turn) for turn in product([None, 1, 0], roles, texts)] * 2
    rows += [(1, 1, "assistant", "Hello."), (1, 0, "user", "Hi"), (2, 0, "user", "Hi")]
    expected = set()
    for conv_id, example in collect_examples_by_conversation(spark, rows).items():
        lines = "".join(f"{role}\n{text}\n" for role, text in example.turns)
        turns_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (lines, example.loss)
        )
        summary = (
            len(example.turns),
            turns_hash,
            len(example.loss),
            loss_hash,
            len(example.formatted),
        )
        expected.add((conv_id, *summary, example.valid))
    digests = chat_round_trip(spark.createDataFrame(rows, TURNS_SCHEMA))
    before_shuffle, _, after_shuffle = get_physical_plan(digests).rpartition("Exchange")
    assert "regexp" in before_shuffle and "regexp" not in after_shuffle
    assert set(digests.collect()) == expected


def test_formatting_avoids_python_udfs_and_handles_empty_input(spark):
    examples = format_conversations(spark.createDataFrame([], TURNS_SCHEMA))
    assert not any(
        node in get_physical_plan(examples)
        for node in ("EvalPython", "Pandas", "Arrow")
    )
    assert examples.count() == 0


def test_template_rejects_delimiter_without_control_token():
    with pytest.raises(ValueError, match="imitate"):
        replace(CHATML, opening="User:")
