"""Test prefix tries against reference tries built node by node, using synthetic chat turns."""

from __future__ import annotations

import random

from marquee.llm.prefix_trie import PrefixTrie
from marquee.llm.queries import trie_report
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.llm.plain_trees import digest, build_trie_nodes
from tests.rows import values

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)
MESSAGES = [
    ("user", "hello there"),
    ("bot", "hello there"),
    ("user", "a\tb\nc d"),
    ("", ""),
    ("use", "rhello there"),
]


def create_turns_df(spark, conversations: dict[int, list[tuple]]):
    rows = [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return spark.createDataFrame(random.Random(0).sample(rows, len(rows)), TURNS_SCHEMA)


def test_handles_branching_duplicate_prefix_and_empty_conversations(spark):
    rng = random.Random(1)
    conversations = {
        conv_id: rng.choices(MESSAGES, k=rng.randrange(6))
        for conv_id in rng.sample(range(-50, 2000), 500)
    }
    turns = with_clashing_columns(
        create_turns_df(spark, conversations), "depth", "node", "digest", "last"
    )
    actual = trie_report(
        turns, spark.createDataFrame(zip([*conversations, None]), "conv_id long")
    )
    assert values(actual, *COLUMNS) == build_trie_nodes(conversations)


def test_paginates_skewed_nodes_and_slices_long_conversations(cluster_like):
    long_conv = random.Random(2).choices(MESSAGES, k=600)
    conversations = {conv_id: MESSAGES[:2] for conv_id in range(5, 400)} | {
        1: long_conv,
        0: long_conv[:300],
        2: long_conv[:450] + MESSAGES,
    }
    trie = PrefixTrie.build(create_turns_df(cluster_like, conversations), page_size=64)
    assert values(trie.with_end_digests(), *COLUMNS) == build_trie_nodes(conversations)
    pages = [ids for _, ids in values(trie.ends.where("depth = 2"), "page", "conv_ids")]
    assert sum(pages, []) == [*range(5, 400)] and max(map(len, pages)) == 64


def test_handles_nulls_duplicate_turns_and_long_texts(spark):
    long_text = generate_text(0, 40_000)
    rows = [
        (1, 0, "user", long_text),
        (1, None, None, None),
        (2, 5, "", ""),
        (2, 6, "user", long_text),
        (None, 0, "bot", "lost"),
    ]
    rows += [
        (3, 0, None, ""),
        (3, 1, "user", long_text + "!"),
        (4, 0, "bot", "again"),
        (4, 0, "bot", "again"),
    ]
    expected_convs = {
        conv_id: [("", ""), ("user", text)]
        for conv_id, text in ((1, long_text), (2, long_text), (3, long_text + "!"))
    }
    actual = trie_report(spark.createDataFrame(rows, TURNS_SCHEMA))
    assert values(actual, *COLUMNS) == build_trie_nodes(
        expected_convs | {4: [("bot", "again")] * 2}
    )


def test_tied_turns_are_ordered_deterministically(spark):
    rows = [
        (1, 0, "user", "yes"),
        (1, 0, "user", "no"),
        (2, 0, "user", "no"),
        (2, 0, "user", "yes"),
    ]
    actual = values(
        trie_report(spark.createDataFrame(rows, TURNS_SCHEMA)),
        "depth",
        "n_convs",
        "saved_tokens",
        "ends_sha256",
    )
    assert actual == [
        (0, 2, 2, digest()),
        (1, 2, 2, digest()),
        (2, 2, 1, digest("1,2")),
    ]


def test_empty_input_produces_no_nodes(spark):
    assert trie_report(spark.createDataFrame([], TURNS_SCHEMA)).collect() == []
