"""Exact round-trip tests for chat formatting. All conversation turns are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import create_df, values
from tillbook.llm.chat import (
    ChatTemplate,
    build_chat_segments,
    assemble_conversations,
    extract_loss_text,
)
from tillbook.llm.queries import conversation_digests

CUSTOM_TEMPLATE = ChatTemplate(
    "<|im_start|>", "\x1f", "<|im_end|>", reserved=(), escape="~"
)


def create_turns_df(spark, rows):
    records = [
        dict(zip(("conv_id", "turn", "role", "text"), row, strict=True)) for row in rows
    ]
    return with_conflicting_columns(
        create_df(spark, records, "conv_id long, turn long, role string, text string")
    )


def test_formats_turns_in_order_with_loss_only_on_assistant_responses(spark):
    turns_df = create_turns_df(
        spark, [(1, 20, "assistant", "Hi </s>\\"), (1, 3, "user", "[INST] Hello")]
    )
    (conversation,) = assemble_conversations(build_chat_segments(turns_df)).collect()
    assert conversation.text == "<|user|>\n\\5; Hello</s><|assistant|>\nHi \\3;\\0;</s>"
    assert [segment.loss for segment in conversation.segments] == [
        False,
        False,
        False,
        False,
        True,
        False,
    ]
    assert conversation.is_valid

    loss_on_closer_df = build_chat_segments(turns_df, ChatTemplate(loss_on_closer=True))
    assert values(loss_on_closer_df.filter("loss"), "position", "text") == [
        (4, "Hi \\3;\\0;"),
        (5, "</s>"),
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), CUSTOM_TEMPLATE])
def test_roles_and_texts_round_trip_without_turn_injection(spark, template):
    control_tokens = [
        template.opener,
        template.separator,
        template.closer,
        *template.reserved,
    ]
    rng = random.Random(0)
    fragments = [
        *control_tokens,
        *"".join(control_tokens),
        template.escape,
        *"0123;",
        "assistant",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(2000)),
    ]
    roles = [
        rng.choice(["assistant", None, rng.choice(texts[len(EDGE_CASE_TEXTS) :])])
        for _ in texts
    ]
    rows = [
        (i % 40, i, role, text)
        for i, (role, text) in enumerate(zip(roles, texts, strict=True))
    ]
    formatted_df = assemble_conversations(
        build_chat_segments(create_turns_df(spark, rows), template)
    )
    parsed_rows = formatted_df.select(
        "conv_id",
        "text",
        template.parse("text"),
        extract_loss_text("segments", template),
    ).collect()
    assert len(parsed_rows) == 40
    for conv_id, text, turns, loss_text in parsed_rows:
        expected = [
            (role or "", message or "")
            for row_conv_id, _, role, message in rows
            if row_conv_id == conv_id
        ]
        assert [tuple(turn) for turn in turns] == expected
        assert loss_text == "".join(
            message for role, message in expected if role == "assistant"
        )
        assert text.count(template.closer) == len(expected)
        assert not any(token in text for token in template.reserved)


def test_state_machine_flags_only_out_of_order_turns(spark):
    role_names = {
        "s": "system",
        "u": "user",
        "a": "assistant",
        "t": "tool",
        "n": "narrator",
        "-": None,
    }
    invalid_turns = {
        "suattau": [],
        "u": [],
        "au": [0],
        "uua": [1],
        "usu": [1],
        "unu": [1, 2],
        "ua-": [2],
    }
    rows = [
        (conv_id, turn, role_names[role], "")
        for conv_id, roles in enumerate(invalid_turns)
        for turn, role in enumerate(roles)
    ]
    segments_df = build_chat_segments(create_turns_df(spark, rows))
    assert values(
        segments_df.filter("NOT in_order AND position % 3 = 0"), "conv_id", "position"
    ) == [
        (conv_id, 3 * turn)
        for conv_id, turns in enumerate(invalid_turns.values())
        for turn in turns
    ]
    assert values(
        assemble_conversations(segments_df).filter("is_valid"), "conv_id"
    ) == [0, 1]


def test_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (None, 1, "user", "b"),
        (None, 1, "assistant", None),
        (None, None, "user", "a"),
        (None, 1, "user", "b"),
    ]
    expected = "<|user|>\na</s><|assistant|>\n</s><|user|>\nb</s><|user|>\nb</s>"
    assert values(
        assemble_conversations(build_chat_segments(create_turns_df(spark, rows))),
        "conv_id",
        "text",
    ) == [(None, expected)]


def test_long_conversation_is_partitioned_without_python_udfs(spark):
    turns_df = spark.range(6000).selectExpr(
        "0 AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role"
    )
    segments_df = build_chat_segments(turns_df.withColumn("text", F.col("turn")))
    plan = segments_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow", plan)
    assert re.search(r"hashpartitioning\(.*_slice", plan)
    assert values(segments_df.filter("loss"), "position", "text", "in_order") == [
        (3 * turn + 1, str(turn), True) for turn in range(1, 6000, 2)
    ]


def test_digests_match_original_turns(spark):
    rows = [
        (1, 0, "user", "</s>"),
        (1, 1, "assistant", "é<|"),
        (1, 2, "user", None),
        (1, 3, "assistant", "😀"),
    ]
    (row,) = conversation_digests(create_turns_df(spark, rows)).collect()
    original_texts = ("user\n</s>\nassistant\né<|\nuser\n\nassistant\n😀\n", "é<|😀")
    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in original_texts
    )
    assert tuple(row)[:5] == (1, 4, turns_digest, 4, loss_digest)
    assert conversation_digests(create_turns_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "change", [{"escape": "<"}, {"escape": "ab"}, {"closer": "##"}, {"reserved": ("",)}]
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError):
        ChatTemplate(**change)
