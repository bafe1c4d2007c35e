"""Tests for chat formatting. All conversations are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tableferry.llm.chat import (
    ChatTemplate,
    audit_examples,
    expand_replies,
    trainable_text,
)
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_rows, create_df, get_physical_plan

TEMPLATE = ChatTemplate()
CONTROL_TOKENS = ["<|turn|>", "<|text|>", "</s>", "<s>", "[INST]", "[/INST]"]
FRAGMENTS = ["<", "[", "\\", "/s>", "s>", "INST]", "|turn|>", "\n", "🧭", "$1"]
ADVERSARIAL_TEXT_STRATEGY = st.lists(st.sampled_from(CONTROL_TOKENS + FRAGMENTS)).map(
    "".join
)


def turns(*rows):
    return add_conflicting_columns(
        create_df("conv_id bigint, turn int, role string, text string", *rows)
    )


def sha256(value):
    return hashlib.sha256(value.encode()).hexdigest()


def test_each_reply_yields_example_with_only_that_reply_trainable():
    conversation = turns(
        (1, 2, "user", "c"), (1, 1, "assistant", "b🧭"), (1, 0, "user", "</s>")
    )
    first_exchange = "<|turn|>user<|text|><\\/s></s><|turn|>assistant<|text|>b🧭</s>"
    reply_example = (
        1,
        2,
        first_exchange,
        len(first_exchange) - 6,
        len(first_exchange) - 4,
        False,
    )
    assert_rows(expand_replies(conversation), reply_example)
    full_text = f"{first_exchange}<|turn|>user<|text|>c</s>"
    unanswered_example = (1, 3, full_text, len(full_text) - 4, len(full_text) - 4, True)
    assert_rows(
        expand_replies(conversation, keep_unanswered=True),
        reply_example,
        unanswered_example,
    )


@given(
    st.lists(
        st.tuples(
            st.just("assistant") | ADVERSARIAL_TEXT_STRATEGY, ADVERSARIAL_TEXT_STRATEGY
        ),
        min_size=40,
        max_size=80,
    )
)
def test_examples_round_trip_to_conversation_prefixes(messages):
    examples = expand_replies(
        turns(*((1, index, *turn) for index, turn in enumerate(messages)))
    )
    has_reserved_token = col("formatted").rlike(r"<s>|\[/?INST\]")
    parsed = examples.select(
        TEMPLATE.parse("formatted"), trainable_text(), has_reserved_token
    )
    replies = [
        (i, text) for i, (role, text) in enumerate(messages) if role == "assistant"
    ]
    assert_rows(parsed, *((messages[: i + 1], text, False) for i, text in replies))


def test_audit_digests_handle_edge_cases():
    long_reply = "é" * 300_000
    conversations = turns(
        (1, None, "user", "last"),
        *[(1, 5, "assistant", "twice")] * 2,
        (1, 5, None, None),
        (None, 0, "assistant", long_reply),
        (2, 0, "system", ""),
    )
    audit = audit_examples(expand_replies(conversations, keep_unanswered=True))
    transcript = "\n\n" + "assistant\ntwice\n" * 2 + "user\nlast\n"
    assert_rows(
        audit.drop("formatted_chars"),
        (1, 4, sha256(transcript), 10, sha256("twicetwice")),
        (
            None,
            1,
            sha256(f"assistant\n{long_reply}\n"),
            len(long_reply),
            sha256(long_reply),
        ),
        (2, 1, sha256("system\n\n"), 0, sha256("")),
    )
    assert "Python" not in get_physical_plan(audit)
    assert_rows(audit_examples(expand_replies(turns())))


@pytest.mark.parametrize("turn_end", ["x", "##", "a\\b", "<|turn", "<s>"])
def test_rejects_forgeable_or_ambiguous_control_tokens(turn_end):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=turn_end)
