"""Tests for chat formatting and branch selection. All messages are synthetic."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from loanstrata.llm.chat_format import (
    ChatTemplate,
    format_conversations,
    parse_conversations,
)
from loanstrata.llm.reply_trees import as_reply_chains, select_best_branches
from tests.builders import table
from tests.llm.corpora import with_conflicting_columns

MESSAGE_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TOKEN_INJECTIONS = st.lists(
    st.sampled_from(
        [
            "<s>",
            "</s>",
            "<|text|>",
            "[INST]",
            "/s>",
            "INST]",
            "s>",
            *"<[\\\né\U0001f600",
        ]
    )
).map("".join)


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | TOKEN_INJECTIONS, TOKEN_INJECTIONS
        ),
        max_size=4,
    )
)
def test_text_and_role_cannot_inject_turns(turns):
    template = ChatTemplate()
    text, spans = template.render({"role": role, "text": body} for role, body in turns)

    assert template.parse(text) == turns
    assert [template.unescape(text[slice(*span)]) for span in spans] == [
        b for role, b in turns if role == "assistant"
    ]
    assert (
        text.count("<s>") == text.count("</s>") == len(turns) and "[INST]" not in text
    )


def test_rejects_unescapable_control_tokens():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn_start="###")


def test_best_branches_match_brute_force(spark, either_join):
    rng, rows, expected = random.Random(13), [], {}
    for conv_id, max_lookback in enumerate([1, 2, 3, 5, 50] * 2):
        paths = []
        for message_id in range(rng.randint(1, 45)):
            parent_id = (
                rng.randrange(max(message_id - max_lookback, 0), message_id)
                if message_id
                else None
            )
            score = float(rng.randint(0, 2))
            rows.append(
                (
                    conv_id,
                    message_id,
                    parent_id,
                    "user",
                    f"{conv_id}/{message_id}",
                    score,
                )
            )
            paths.append([*(paths[parent_id] if message_id else []), rows[-1]])
        parent_ids = {path[-1][2] for path in paths}
        scored = [
            (sum(row[5] for row in path) / len(path), path)
            for path in paths
            if path[-1][1] not in parent_ids
        ]
        ranked = sorted(
            scored, key=lambda branch: (-branch[0], -len(branch[1]), branch[1][-1][1])
        )
        for branch, (score, path) in enumerate(ranked[:3], start=1):
            expected[conv_id, branch] = (score, [row[4] for row in path])

    result = select_best_branches(
        table(spark, MESSAGE_SCHEMA, *rng.sample(rows, len(rows))), branches=3
    ).collect()

    assert {
        (row.conv_id, row.branch): (row.score, [turn.text for turn in row.turns])
        for row in result
    } == expected


def test_handles_malformed_reply_trees(spark):
    long_text = "word " * 300_000
    messages = table(
        spark,
        MESSAGE_SCHEMA,
        *[(None, 1, None, None, None, None)] * 2,
        (None, 2, 1, "assistant", long_text, float("nan")),
        (1, 5, 99, "user", "orphan", 1.0),
        (1, 6, 5, "assistant", "draft", 0.0),
        (1, 6, 5, "assistant", "a\\b </s>", 3.0),
        (1, None, 5, "assistant", "", 0.0),
        (2, 1, 3, "user", "cycle", 9.0),
        (2, 2, 1, "user", "cycle", 9.0),
        (2, 3, 2, "user", "cycle", 9.0),
        (2, 4, 3, "user", "below the cycle", 9.0),
        (2, 5, 5, "user", "its own parent", 9.0),
        (2, 6, None, "user", "alone", 0.0),
    )

    result = format_conversations(
        with_conflicting_columns(messages), branches=5
    ).collect()

    prompt = "<s>user<|text|>orphan</s><s>assistant<|text|>"
    assert {
        (row.conv_id, row.branch): (row.score, row.text, row.loss_spans)
        for row in result
    } == {
        (None, 1): (
            0,
            f"<s><|text|></s><s>assistant<|text|>{long_text}</s>",
            [(35, 35 + len(long_text))],
        ),
        (1, 1): (2, prompt + "a\\b <\\/s></s>", [(45, 54)]),
        (1, 2): (0.5, prompt + "</s>", [(45, 45)]),
        (2, 1): (0, "<s>user<|text|>alone</s>", []),
    }


def test_flat_log_round_trip_preserves_turns_and_order(spark):
    ordered = [
        (1, -4, "system", "\U0001f600"),
        (1, 2, "assistant", "a"),
        (1, 2, "assistant", "a"),
        (1, 2, "user", "b"),
    ]
    ordered += [(1, 10, "assistant", None), (1, None, "assistant", "[INST]")]

    [result] = parse_conversations(
        format_conversations(as_reply_chains(table(spark, TURN_SCHEMA, *ordered[::-1])))
    ).collect()

    assert result.turns == [(role, text or "") for _, _, role, text in ordered]
    assert result.loss_text == "aa[INST]"


def test_handles_empty_input(spark):
    assert (
        format_conversations(as_reply_chains(table(spark, TURN_SCHEMA))).collect() == []
    )
