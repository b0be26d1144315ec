"""Conversation formatting round-trips losslessly. All turns here are synthetic test data."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from promptaudit.llm import chat
from promptaudit.llm.chat_template import CONTROL_STRINGS, escape
from promptaudit.llm.corpus import read_corpus_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import read_sample_rows, table, with_conflicting_columns

TURNS = "conv_id bigint, turn bigint, role string, text string"

tricky_texts = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\<[/s>é🙂 \n", "INST]"])
).map("".join)
roles = st.sampled_from(["system", "user", "assistant", "assistant", "", "tool</s>"])


@pytest.fixture(scope="module")
def template():
    return chat.load_byte_level_template()


def digests(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    replies = "".join(text for role, text in turns if role == "assistant")
    hashes = [sha256(text.encode()).hexdigest() for text in (transcript, replies)]
    return conv_id, len(turns), hashes[0], len(replies), hashes[1]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(roles, tricky_texts), max_size=5))
def test_control_strings_in_content_are_escaped(template, turns):
    ids = np.array(template.assemble(turns))
    assert template.read_turns(ids) == turns
    assert not any(
        control in escape(text) for _, text in turns for control in CONTROL_STRINGS
    )
    replies = "".join(text for role, text in turns if role == "assistant")
    assert (
        template.read_masked(ids, template.loss_mask(ids, learn_to_stop=False))
        == replies
    )


@pytest.mark.parametrize("learn_to_stop", [False, True])
def test_short_conversation_has_expected_text_ids_and_loss_mask(
    spark, template, learn_to_stop
):
    turns_df = table(
        spark, TURNS, [(1, 1, "assistant", "Hello there"), (1, 0, "user", "Hi")]
    )
    row = chat.format_conversations(turns_df, template, learn_to_stop).first()
    assert row.formatted == "<s>[INST]Hi[/INST][REPLY]Hello there</s>"
    assert row.input_ids == [50256, 50259, 17250, 50260, 50261, 15496, 612, 50262]
    assert row.loss_mask == [False] * 5 + [True, True, learn_to_stop]


def test_sample_round_trips_regardless_of_part_size(spark, sample_dir, template):
    turns_by_conv = defaultdict(list)
    for row in sorted(
        read_sample_rows(sample_dir, "conversations"), key=lambda row: row["turn"]
    ):
        turns_by_conv[row["conv_id"]].append((row["role"], row["text"]))
    turns_df = read_corpus_table(spark, sample_dir, "conversations")
    formatted_dfs = (
        chat.format_conversations(turns_df, template, part_turns=n) for n in (512, 3)
    )
    unsplit_df, split_df = (
        chat.compute_conversation_digests(df, template) for df in formatted_dfs
    )
    assert_same_rows(
        [row[:5] for row in unsplit_df.collect()],
        map(digests, turns_by_conv, turns_by_conv.values()),
    )
    assert_same_rows(unsplit_df, split_df)


def test_handles_edge_case_rows(spark, template):
    long_text = "x" * 300_000 + " " * 300_000 + "word " * 50_000
    rows = [
        (1, None, "user", "last"),
        (1, 2, "assistant", "twice"),
        (1, 2, "assistant", "twice"),
        (1, 2, None, "no role"),
        (1, -1, "assistant", None),
        (None, 0, "tool", "</s>"),
        (None, 9000, "user", ""),
        (2, 0, "assistant", long_text),
    ]
    first_conv_turns = [
        ("assistant", ""),
        ("", "no role"),
        *[("assistant", "twice")] * 2,
        ("user", "last"),
    ]
    expected = {
        1: first_conv_turns,
        None: [("tool", "</s>"), ("user", "")],
        2: [("assistant", long_text)],
    }
    turns_df = with_conflicting_columns(table(spark, TURNS, rows), "part", "turns")
    actual_df = chat.compute_conversation_digests(
        chat.format_conversations(turns_df, template), template
    )
    assert_same_rows(
        actual_df.select(actual_df.columns[:5]),
        map(digests, expected, expected.values()),
    )


@pytest.mark.parametrize("conv_id", [1, None])
def test_rows_with_duplicate_turn_numbers_are_split_into_parts(
    spark, as_if_huge, template, conv_id
):
    tied_turns = [("assistant", "again")] * 300 + [
        ("user", f"take {n:03d}") for n in range(300)
    ]
    rows = [
        (conv_id, 6, "system", "end"),
        *((conv_id, 5, *turn) for turn in reversed(tied_turns)),
    ]
    turns_df = table(
        spark, TURNS, [*rows, (conv_id, 4, "user", "start"), (2, 0, "user", "Hi")]
    )
    formatted_df = chat.format_conversations(turns_df, template, part_turns=16)
    parts = chat.decode_conversations(formatted_df, template).collect()
    assert max(len(part.turns) for part in parts) == 16
    assert sum(part.formatted.startswith("<s>") for part in parts) == 2
    expected = {
        conv_id: [("user", "start"), *tied_turns, ("system", "end")],
        2: [("user", "Hi")],
    }
    actual_df = chat.compute_conversation_digests(formatted_df, template)
    assert_same_rows(
        actual_df.select(actual_df.columns[:5]),
        map(digests, expected, expected.values()),
    )


def test_empty_input_returns_no_rows(spark, template):
    formatted_df = chat.format_conversations(table(spark, TURNS, []), template)
    assert chat.compute_conversation_digests(formatted_df, template).collect() == []
