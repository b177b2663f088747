"""Tests for chat formatting and reply tree path selection. All chat turns are synthetic."""

import random
from fractions import Fraction

import pyarrow as pa
from pyspark.sql.functions import col, lit

from clicktide.llm import chat
from clicktide.llm.reply_trees import to_reply_chains, select_best_paths
from tests.llm.corpora import assert_rows_equal, create_dataframe, generate_text

CONTENT_FIELDS = {"role": pa.string(), "text": pa.string()}
TURN_SCHEMA = pa.schema({"conv_id": pa.int64(), "turn": pa.int64(), **CONTENT_FIELDS})
ID_FIELDS = dict.fromkeys(["conv_id", "message_id", "parent_id"], pa.int64())
MESSAGE_SCHEMA = pa.schema({**ID_FIELDS, **CONTENT_FIELDS, "score": pa.float64()})


def parse_formatted_chats(formatted_df):
    text = col("formatted")
    return formatted_df.select(
        "conv_id",
        chat.parse_turns(text),
        chat.extract_span_texts(text, col("loss_spans")),
    )


def reference_branches(parents, scores, max_branches):
    def get_path_from_root(node):
        return [] if node is None else [*get_path_from_root(parents[node]), node]

    def sort_key(path):
        return (
            -Fraction(sum(scores[node] for node in path), len(path)),
            -len(path),
            path[-1],
        )

    leaves = set(range(len(parents))) - set(parents)
    for branch, path in enumerate(
        sorted(map(get_path_from_root, leaves), key=sort_key)[:max_branches], 1
    ):
        yield from ((branch, position, node) for position, node in enumerate(path))


def test_best_paths_match_reference(spark, as_if_large):
    rng, messages, expected = random.Random(5), [], []
    trees = [
        [None, *(rng.randrange(max(i - 3, 0), i) for i in range(1, n))]
        for n in range(1, 30)
    ]
    for conv_id, parents in enumerate([*trees, [None] + [0] * 300, [None, None, 0, 1]]):
        scores = [rng.randrange(-2, 4) for _ in parents]
        messages += [
            (conv_id, i, parent, "user", "", scores[i])
            for i, parent in enumerate(parents)
        ]
        expected += [
            (conv_id, *step) for step in reference_branches(parents, scores, 3)
        ]
    paths = select_best_paths(
        create_dataframe(spark, rng.sample(messages, len(messages)), MESSAGE_SCHEMA),
        branches=3,
    )
    assert_rows_equal(
        paths.select("conv_id", "branch", "position", "message_id"), expected
    )


def test_handles_orphans_cycles_nulls_and_duplicates(spark):
    messages = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, "assistant", "worse", float("nan")),
        (1, 3, 1, "assistant", "draft", 1),
        *[(1, 3, 1, "assistant", "better", 2)] * 2,
        *[
            (2, a, b, "user", "cycle", 9)
            for a, b in [(1, 2), (2, 3), (3, 1), (4, 3), (5, 5)]
        ],
        (None, None, None, None, None, None),
    ]
    conflicting_columns = {
        name: lit("x") for name in ("node", "above", "position", "branch", "_salt")
    }
    result = chat.format_conversations(
        create_dataframe(spark, messages, MESSAGE_SCHEMA).withColumns(
            conflicting_columns
        ),
        2,
    )
    expected = [
        (1, 1, 1.0, "<s>[INST]orphan[/INST][REPLY]better</s>", [(29, 35)]),
        (1, 2, 0.0, "<s>[INST]orphan[/INST][REPLY]worse</s>", [(29, 34)]),
        (None, 1, 0.0, "<s>[ROLE][/ROLE][/TURN]", []),
    ]
    assert_rows_equal(result, expected)


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(6)
    fragments = [
        *chat.CONTROL_STRINGS,
        "[",
        "<",
        "\\",
        "/s>",
        "INST]",
        "$1",
        "\n",
        "😀",
        "\ufeff",
        "a",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    def generate_turn():
        return (
            rng.choice(
                [*chat.TURN_DELIMITERS, "assistant", generate_adversarial_text()]
            ),
            generate_adversarial_text(),
        )

    conversations = [
        [generate_turn() for _ in range(rng.randrange(1, 9))] for _ in range(150)
    ]
    conversations.append(
        [("assistant", generate_text(1, 100_000) + "[" + "\\" * 50_000)]
    )
    rows = [
        (i, n, *turn)
        for i, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]
    formatted_df = chat.format_conversations(
        to_reply_chains(create_dataframe(spark, rows[::-1], TURN_SCHEMA))
    )
    replies = [
        [text for role, text in turns if role == "assistant"] for turns in conversations
    ]
    assert_rows_equal(
        parse_formatted_chats(formatted_df),
        zip(range(len(conversations)), conversations, replies),
    )


def test_only_control_strings_are_escaped(spark):
    text = lit("a[0] <b> \\n </s> [\\INST]")
    assert (
        spark.range(1).select(chat.escape(text)).first()[0]
        == "a[0] <b> \\n <\\/s> [\\\\INST]"
    )


def test_preserves_tied_duplicate_and_null_turns(spark):
    rows = [
        (1, None, "user", "c"),
        (1, 0, "user", "b"),
        *[(1, 0, "assistant", None)] * 2,
    ]
    formatted_df = chat.format_conversations(
        to_reply_chains(create_dataframe(spark, rows, TURN_SCHEMA))
    )
    turns = [("assistant", ""), ("assistant", ""), ("user", "b"), ("user", "c")]
    assert_rows_equal(parse_formatted_chats(formatted_df), [(1, turns, ["", ""])])


def test_empty_input_returns_no_rows(spark):
    assert (
        chat.format_conversations(create_dataframe(spark, [], MESSAGE_SCHEMA)).collect()
        == []
    )
