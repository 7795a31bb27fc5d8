"""Exact round-trip tests for chat formatting. All conversations are synthetic."""

import hashlib
import os
from itertools import compress, groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagetide.llm.chat import ChatEncoder, audit_conversations, format_conversations
from pagetide.llm.chat_template import ChatTemplate, Turn
from pagetide.llm.corpus import read_corpus_table
from pagetide.llm.queries import CHAT_TOKENIZER, chat_digests
from pagetide.sources.inputs import literal_rows
from tests.compare import assert_same_rows
from tests.llm.corpora import read_input_columns

TEXT_FRAGMENTS = [
    *ChatTemplate().controls,
    "<|endoftext|>",
    "\\",
    "<",
    "[",
    "/s>",
    "INST]",
]
TEXTS = st.lists(
    st.sampled_from([*TEXT_FRAGMENTS, " ", "\n", "ok", "é😀"]), max_size=8
).map("".join)
TURNS = st.lists(
    st.builds(Turn, st.sampled_from(["user", "assistant", "system"]) | TEXTS, TEXTS)
)
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], CHAT_TOKENIZER)


@pytest.fixture(scope="module")
def encoder():
    return ChatEncoder(tokenizer_path())


def make_conversations_df(spark, rows):
    return literal_rows(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    )


def expected_digests(rows):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    filled_rows = [
        (conv_id, n is None, n or 0, role or "", text or "")
        for conv_id, n, role, text in rows
    ]
    for conv_id, group in groupby(
        sorted(filled_rows, key=lambda r: (str(r[0]), r[1:])), lambda r: r[0]
    ):
        turns = [row[3:] for row in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), digest(transcript), len(loss_text), digest(loss_text)


@settings(deadline=None, max_examples=300)
@given(TURNS)
def test_turns_round_trip_and_loss_mask_covers_only_assistant_replies(encoder, turns):
    encoded = encoder.encode(turns)
    template = encoder.template
    token_ids = encoded["token_ids"].tolist()
    assert (
        template.parse(encoder.tokenizer.decode(token_ids, skip_special_tokens=False))
        == turns
    )

    loss_token_ids = list(compress(token_ids, encoded["loss_mask"]))
    replies = "".join(
        template.escape(text) for role, text in turns if role == "assistant"
    )
    assert (
        encoder.tokenizer.decode(loss_token_ids, skip_special_tokens=False) == replies
    )
    assert not set(loss_token_ids) & set(
        map(encoder.tokenizer.token_to_id, template.controls)
    )


def test_loss_mask_can_include_end_of_reply_tokens():
    encoder = ChatEncoder(tokenizer_path(), learn_ends=True)
    encoded = encoder.encode(
        [Turn("user", "hi"), Turn("assistant", "yes"), Turn("assistant", "")]
    )
    loss_token_ids = encoded["token_ids"][encoded["loss_mask"]].tolist()
    assert (
        encoder.tokenizer.decode(loss_token_ids, skip_special_tokens=False)
        == "yes</s></s>"
    )


def test_escapes_only_text_resembling_control_tokens():
    template = ChatTemplate()
    plain_text = r"a[0] <b> C:\temp \[x\]"
    assert template.escape(plain_text) == plain_text
    assert template.escape(r"</s>[\INST]") == r"<\/s>[\\INST]"
    with pytest.raises(ValueError, match="brackets"):
        ChatTemplate({"user": ("User:", "\n")})


def test_handles_nulls_ties_duplicates_and_extra_columns(spark, encoder):
    rows = [
        (1, 1, "assistant", "</s>[INST] ok [/INST]"),
        (1, 0, "user", None),
        (1, None, "assistant", " last "),
        (1, 1, "assistant", "</s>[INST] ok [/INST]"),
        (1, 1, None, "tie"),
        (None, 5, "tool", "no id"),
        (None, 4, "assistant", ""),
        (2, None, None, None),
        (3, 0, "assistant", "very long " * 120_000),
    ]
    extra_columns = {
        name: F.lit("own") for name in ("part", "size", "key", "turns", "loss_mask")
    }
    formatted_df = format_conversations(
        make_conversations_df(spark, rows).withColumns(extra_columns), encoder
    )
    audit_df = audit_conversations(formatted_df, encoder.template).select(
        *DIGEST_COLUMNS
    )
    assert_same_rows(audit_df.collect(), list(expected_digests(rows)))
    assert chat_digests(make_conversations_df(spark, [])).collect() == []


def test_splits_long_conversation_across_tasks_without_changing_tokens(
    spark, large_cluster, encoder
):
    rows = [(None, n, ("user", "assistant")[n % 2], f" turn {n} ") for n in range(400)]
    turns_df = make_conversations_df(spark, [*rows, (1, 0, "user", "short")])
    formatted_df = format_conversations(turns_df, encoder, part_bytes=2000)
    parts = formatted_df.where("conv_id IS NULL").orderBy("part").collect()
    expected = encoder.encode([Turn(*row[2:]) for row in rows])
    assert len(parts) > 10
    for column in ("token_ids", "loss_mask"):
        assert [value for part in parts for value in part[column]] == expected[
            column
        ].tolist()
    audit_df = audit_conversations(formatted_df, encoder.template).where(
        "conv_id IS NULL"
    )
    assert_same_rows(
        audit_df.select(*DIGEST_COLUMNS).collect(), list(expected_digests(rows))
    )


def test_input_conversations_round_trip(spark, medium_dir):
    digests_df = chat_digests(read_corpus_table(spark, medium_dir, "conversations"))
    rows = read_input_columns(
        medium_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    assert_same_rows(
        digests_df.select(*DIGEST_COLUMNS).collect(), list(expected_digests(rows))
    )
