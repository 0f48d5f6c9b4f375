"""Test prefix-tree packing against individually formatted conversations. Turns are synthetic."""

import os
import random
from hashlib import sha256
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollbook.llm.chat import (
    compute_conversation_digests,
    pack_conversations,
    decode_sequences,
)
from rollbook.llm.chat_template import (
    TURN_END_TAG,
    Tokenizer,
    escape_text,
    opening,
    parse_turns,
)
from rollbook.llm.queries import VOCABULARY_FILE, chat_round_trip
from tests.compare import assert_same_rows
from tests.llm.corpus import LONG_TEXT, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
SPECIAL_TEXT_FRAGMENTS = st.lists(
    st.sampled_from([TURN_END_TAG, "<turn user>\n", "&", "lt;", "amp;", "\\", "é"])
)


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return spark.createDataFrame(random.Random(0).sample(rows, len(rows)), TURN_SCHEMA)


def formatted(turns):
    return "".join(
        opening(role) + escape_text(text) + TURN_END_TAG for role, text in turns
    )


def expected_digests(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    digests = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
    return (
        conv_id,
        len(turns),
        digests[0],
        len(loss_text),
        digests[1],
        len(formatted(turns)),
    )


def generate_branching_conversations(count):
    rng = random.Random(1)
    roles = ["user", "assistant"] * 3
    return {
        conv_id: [
            (role, rng.choice(["yes", "no <b>", ""]))
            for role in roles[: rng.randint(1, 5)]
        ]
        for conv_id in range(count)
    }


@given(
    st.lists(
        st.tuples(
            SPECIAL_TEXT_FRAGMENTS.map("".join), SPECIAL_TEXT_FRAGMENTS.map("".join)
        )
    )
)
def test_escaping_prevents_turn_injection(turns):
    assert parse_turns(formatted(turns)) == turns


def test_deduplicates_shared_prefixes_and_isolates_branches(spark, as_if_large):
    conversations = generate_branching_conversations(120)
    seen_ids = []
    sequences = pack_conversations(
        make_turns_df(spark, conversations), Tokenizer()
    ).collect()
    prefixes = [
        tuple(t[: i + 1]) for t in conversations.values() for i in range(len(t))
    ]
    assert len(sequences) == 3
    assert sorted(n.shared_by for s in sequences for n in s.nodes) == sorted(
        map(prefixes.count, set(prefixes))
    )
    for sequence in sequences:
        for conv_id, _, last_node in sequence.conversations:
            node, turns = sequence.nodes[last_node], conversations[conv_id]
            visible = [
                i
                for span in (*node.ancestors, node)
                for i in range(span.start, span.end)
            ]
            assert (
                bytes(sequence.token_ids[i] for i in visible)
                == formatted(turns).encode()
            )
            assert [sequence.position_ids[i] for i in visible] == list(
                range(len(visible))
            )
            loss_tokens = bytes(
                sequence.token_ids[i] for i in visible if sequence.loss_mask[i]
            )
            assert loss_tokens.decode() == "".join(
                escape_text(text) for _, text in turns[1::2]
            )
            seen_ids.append(conv_id)
    assert sorted(seen_ids) == sorted(conversations)


def test_subtrees_are_contiguous(spark):
    for sequence in pack_conversations(
        make_turns_df(spark, generate_branching_conversations(60)), Tokenizer()
    ).collect():
        for index, node in enumerate(sequence.nodes):
            descendants = [
                i
                for i, other in enumerate(sequence.nodes)
                if any(start <= node.start < end for start, end in other.ancestors)
            ]
            assert descendants == list(range(index + 1, index + 1 + len(descendants)))


def test_splits_large_trees_and_long_conversations_losslessly(spark, as_if_large):
    conversations = {
        conv_id: [("system", "Be kind."), *t]
        for conv_id, t in generate_branching_conversations(300).items()
    }
    conversations[None] = [(("user", "assistant")[i % 2], str(i)) for i in range(500)]
    sequences_df = pack_conversations(
        make_turns_df(spark, conversations), Tokenizer(), 250, max_turns=6
    )
    assert sequences_df.selectExpr("max(size(token_ids))").first()[0] <= 250
    actual = compute_conversation_digests(
        decode_sequences(sequences_df, Tokenizer())
    ).collect()
    assert_same_rows(
        actual, [expected_digests(*pair) for pair in conversations.items()]
    )


def test_round_trip_preserves_edge_case_rows(spark):
    special_text = "\\### Assistant: </turn> <|endoftext|> &lt; 😀\0"
    rows = [
        (1, None, "assistant", "last"),
        (1, 5, "user", "b"),
        *[(1, 5, "user", "a")] * 2,
    ]
    rows += [
        (1, -1, None, None),
        (None, 0, "a>b\n", special_text),
        (None, 1, "assistant", special_text),
    ]
    turns_df = spark.createDataFrame(
        [*rows, (2, 0, "assistant", LONG_TEXT)], TURN_SCHEMA
    )
    expected = {
        1: [
            ("", ""),
            ("user", "a"),
            ("user", "a"),
            ("user", "b"),
            ("assistant", "last"),
        ],
        None: [("a>b\n", special_text), ("assistant", special_text)],
        2: [("assistant", LONG_TEXT)],
    }
    actual = chat_round_trip(
        with_conflicting_columns(turns_df, "part", "turns", "row", "tree")
    ).collect()
    assert_same_rows(actual, [expected_digests(*pair) for pair in expected.items()])


@pytest.mark.parametrize("character", [" ", "a", "😀"])
def test_tokenizer_round_trips_long_character_runs(character):
    tokenizer = Tokenizer(Path(os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE)
    assert tokenizer.decode(tokenizer.encode(character * 70_000)) == character * 70_000


def test_empty_input(spark):
    assert chat_round_trip(spark.createDataFrame([], TURN_SCHEMA)).collect() == []
