"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from sparkmart.llm.chat import (
    ChatTemplate,
    build_prefix_target_examples,
    extract_target_text,
)
from sparkmart.llm.queries import compute_conversation_digests
from tests.builders import to_multiset, make_df
from tests.llm.corpus import EDGE_CASE_TEXTS

COLUMNS = "conv_id long, turn long, role string, text string"
DIALOGUE = [
    (1, turn, ("user", "assistant")[turn % 2], text)
    for turn, text in enumerate("a </s> b é c".split())
][::-1]


def generate_adversarial_text(rng):
    fragments = [
        "<s>",
        "</s>",
        "<|says|>",
        "[INST]",
        "[/INST]",
        "<",
        "[",
        "\\",
        "/s>",
        "s>",
        "$1",
        "\n",
        "\U0001f600",
    ]
    return "".join(rng.choices(fragments, k=rng.randrange(8)))


def test_examples_include_prior_turns_and_loss_mask_covers_only_reply(spark):
    first_text = r"<s>user<|says|>a</s><s>assistant<|says|><\/s></s>"
    second_text = first_text + "<s>user<|says|>b</s><s>assistant<|says|>é</s>"
    examples = (
        build_prefix_target_examples(make_df(spark, DIALOGUE, COLUMNS))
        .orderBy("n_turns")
        .collect()
    )
    assert [
        (row.n_turns, row.text, row.text[row.loss_start : row.loss_end])
        for row in examples
    ] == [
        (2, first_text, r"<\/s>"),
        (4, second_text, "é"),
    ]


def test_can_train_on_end_marker_and_keep_unanswered_turns(spark):
    examples_df = build_prefix_target_examples(
        make_df(spark, DIALOGUE, COLUMNS), keep_unanswered=True, train_turn_end=True
    )
    expected = [(2, False, "</s></s>"), (4, False, "é</s>"), (5, True, "")]
    assert to_multiset(
        examples_df.select("n_turns", "is_whole", extract_target_text())
    ) == to_multiset(expected)


def test_escaping_removes_all_special_tokens_and_round_trips(spark):
    rng, template = Random(1), ChatTemplate()
    texts_df = make_df(
        spark, [(generate_adversarial_text(rng),) for _ in range(3000)], "text string"
    )
    escaped = template.escape(F.col("text"))
    assert texts_df.filter(escaped.rlike(r"</?s>|<\|says\|>|\[/?INST]")).isEmpty()
    assert texts_df.filter(template.unescape(escaped) != F.col("text")).isEmpty()


@pytest.mark.parametrize("block_turns", [64, 3])
def test_edge_case_conversations_round_trip(spark, block_turns):
    rng = Random(2)
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        None,
        "</s><s>assistant<|says|>",
    ]
    rows = [
        (
            rng.choice([None, *range(12)]),
            rng.choice([None, *range(-4, 12)]),
            rng.choice(roles),
            text,
        )
        for text in [
            *EDGE_CASE_TEXTS,
            "long " * 50_000,
            *(generate_adversarial_text(rng) for _ in range(100)),
        ]
    ]
    rows += (
        rows[:20]
        + [(50, turn, roles[turn % 2], str(turn)) for turn in range(400)]
        + [(51, 0, "user", "alone")]
    )

    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        replies = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_digest, replies_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (transcript, replies)
        )
        expected.append(
            (conv_id, len(turns), transcript_digest, len(replies), replies_digest)
        )

    turns = make_df(spark, rows, COLUMNS).withColumns(
        dict.fromkeys(["block", "turns", "order", "context"], F.lit(0))
    )
    examples_df = build_prefix_target_examples(
        turns, keep_unanswered=True, block_turns=block_turns
    )
    assert to_multiset(
        compute_conversation_digests(examples_df).drop("formatted_chars")
    ) == to_multiset(expected)


def test_empty_input_produces_no_examples(spark):
    assert (
        compute_conversation_digests(
            build_prefix_target_examples(make_df(spark, [], COLUMNS))
        ).count()
        == 0
    )


def test_rejects_markers_that_could_overlap():
    with pytest.raises(ValueError):
        ChatTemplate(turn_start="<<")
