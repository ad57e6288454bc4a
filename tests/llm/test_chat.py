"""Tests for chat formatting and round-trip parsing. All turns are synthetic."""

import random
from dataclasses import replace
from hashlib import sha256

import pytest

from rxshelf.llm.chat import audit_chats, chat_segments, format_chats
from rxshelf.llm.chat_template import (
    INSTRUCT_TEMPLATE,
    REJECTED,
    START,
    ChatTemplate,
    Turn,
)
from tests.llm.support import LONG_TEXT, with_conflicting_columns
from tests.support import assert_same_rows, physical_plan, values

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "[TEXT]\\"}

MARKUP_TEMPLATE = ChatTemplate(
    turns={
        "user": Turn("<|start|>user\n", "<|end|>\n"),
        "assistant": Turn("<|start|>assistant\n", "<|end|>\n", loss=True),
    },
    other_turn=Turn("<|start|>as {role}<|start|>", "<|end|>\n"),
    transitions={START: ["user"], "user": ["assistant"]},
    final_states=["assistant"],
    controls=["<|start|>", "<|end|>"],
    escape="$",
)


def make_turns_df(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(spark.createDataFrame(rows, schema).coalesce(3))


def expected_digests(conv_id, turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    digests = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
    return conv_id, len(turns), digests[0], len(loss_text), digests[1]


def run_audit(turns_df, template=INSTRUCT_TEMPLATE):
    audit_df = audit_chats(format_chats(turns_df, template), template)
    return audit_df.drop("formatted_chars", "in_order", "complete")


def test_formats_conversation_without_python_udfs(spark):
    turns_df = make_turns_df(
        spark, [(1, 9, "assistant", "</s>\\"), (1, 2, "user", "Hi")]
    )
    formatted_df = format_chats(turns_df)
    [row] = formatted_df.collect()
    assert row.text == "[INST]Hi[/INST]\n<s>\\2;\\0;</s>\n"
    assert [segment.text for segment in row.segments if segment.loss] == ["\\2;\\0;"]
    assert "Python" not in physical_plan(formatted_df).replace("PythonRDD", "").replace(
        "ToPython", ""
    )


@pytest.mark.parametrize(
    "template", [INSTRUCT_TEMPLATE, MARKUP_TEMPLATE], ids=["instruct", "markup"]
)
def test_round_trip_preserves_adversarial_text(spark, either_way, template):
    rng = random.Random(1)
    markers = [*template.controls, *(control[:-1] for control in template.controls)]
    fragments = [
        *markers,
        template.escape,
        f"{template.escape}1;",
        "0;",
        *"]>< \n😀",
        "{role}",
    ]
    conversations = [
        [
            (
                rng.choice(list(ROLES.values())),
                "".join(rng.choices(fragments, k=rng.randint(0, 6))),
            )
            for _ in range(300 if conv_id == 0 else rng.randint(1, 5))
        ]
        for conv_id in range(150)
    ]
    rows = [
        (n, i, *turn)
        for n, chat in enumerate(conversations)
        for i, turn in enumerate(chat)
    ]
    rng.shuffle(rows)
    expected = [
        expected_digests(*indexed_chat) for indexed_chat in enumerate(conversations)
    ]
    assert_same_rows(run_audit(make_turns_df(spark, rows), template), expected)


def test_state_machine_accepts_only_declared_transitions_and_rejection_is_final(
    spark, either_way
):
    expected = {
        "sua": (True, True),
        "uattaua": (True, True),
        "uau": (True, False),
        "aua": (False, False),
        "uuaua": (False, False),
        "uasua": (False, False),
        "uxa": (False, False),
    }
    rows = [
        (n, i, ROLES[r], "")
        for n, roles in enumerate(expected)
        for i, r in enumerate(roles)
    ]
    turns_df = make_turns_df(spark, rows)
    formatted_df = format_chats(turns_df).orderBy("conv_id")
    assert values(formatted_df, "in_order", "complete") == list(expected.values())
    segments_df = chat_segments(turns_df).where("conv_id = 4").orderBy("position")
    assert values(segments_df, "state")[::3] == ["user", *[REJECTED] * 4]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "assistant", "last"),
        *[(1, 1, "user", "b"), (1, 1, "user", "b"), (1, 1, "user", "a")],
        (1, 1, "assistant", LONG_TEXT),
        (1, 0, None, None),
        (None, 0, "user", ""),
    ]
    leading_turns = [
        ("", ""),
        ("assistant", LONG_TEXT),
        *(("user", text) for text in "abb"),
    ]
    expected = [
        expected_digests(1, [*leading_turns, ("assistant", "last")]),
        expected_digests(None, [("user", "")]),
    ]
    assert_same_rows(run_audit(make_turns_df(spark, rows)), expected)


def test_handles_empty_input(spark):
    assert run_audit(make_turns_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "change",
    [
        {"escape": "|"},
        {"controls": ["<|start|>"]},
        {"controls": [*MARKUP_TEMPLATE.controls, "|>>"]},
        {"controls": [*MARKUP_TEMPLATE.controls, "1;"]},
        {"other_turn": Turn("<|start|>{role}<|start|>", "<|end|>")},
    ],
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        replace(MARKUP_TEMPLATE, **change)
