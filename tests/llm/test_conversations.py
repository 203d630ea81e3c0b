"""Test reply trees against an in-memory traversal and chat template round trips on synthetic data."""

import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from cartilha.llm.chat_template import (
    ChatTemplate,
    format_conversations,
    format_reply_trees,
)
from cartilha.llm.reply_trees import select_best_branches, turns_to_reply_trees
from cartilha.session import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, assert_native_plans, collect_sorted_by_id
from tests.support import assert_same_rows

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_best_branches_match_in_memory_traversal(spark, stored_plans):
    rng, messages, expected = random.Random(9), [], []
    for tree_id, size in enumerate([1, 2, 3, 4, 5, 9, 17, 40, 120]):
        nodes = rng.sample(range(1_000), size)
        parents = {
            node: rng.choice(nodes[max(0, i - 3) : i] or [None])
            for i, node in enumerate(nodes)
        }
        scores = {node: rng.choice([0.0, 0.5, 1.0]) for node in nodes}
        messages += [
            (tree_id, node, parents[node], "user", f"m{node}", scores[node])
            for node in nodes
        ]

        paths = [[leaf] for leaf in nodes if leaf not in parents.values()]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        ranked_paths = sorted(
            (
                -Fraction(sum(map(scores.get, path))) / len(path),
                -len(path),
                path[-1],
                path,
            )
            for path in paths
        )
        for rank, (*_, path) in enumerate(ranked_paths[:3], 1):
            expected += [
                (tree_id, path[-1], rank, i, f"m{node}") for i, node in enumerate(path)
            ]

    branches_df = select_best_branches(
        create_local_df(spark, messages, MESSAGES_SCHEMA), branches=3
    )
    assert_same_rows(
        branches_df.select("tree_id", "leaf_id", "branch_rank", "position", "text"),
        expected,
    )
    assert_native_plans(
        stored_plans, format_conversations(branches_df, ["tree_id", "leaf_id"])
    )


def test_format_reply_trees_handles_orphans_cycles_duplicates_and_nulls(spark):
    messages = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, "assistant", "unscored", float("nan")),
        (1, 3, 1, "assistant", "poor", -5.0),
        (1, 3, 1, "assistant", "poorer twin", -6.0),
        (1, None, 1, "assistant", "no id", 9.0),
        (2, 1, 2, "user", "cycle", 1.0),
        (2, 2, 1, "user", "cycle", 1.0),
        (2, 3, 2, "user", "below a cycle", 1.0),
        (3, 1, 1, "user", "its own parent", 1.0),
        (None, 1, None, None, None, None),
        (None, 1, None, None, None, None),
    ]
    trees_df = create_local_df(spark, messages, MESSAGES_SCHEMA).withColumns(
        {"leaf_id": lit("x"), "position": lit("x")}
    )
    assert_same_rows(
        format_reply_trees(trees_df).select("tree_id", "branch_score", "formatted"),
        [
            (1, -5.0, "<s>user<|says|>orphan</s><s>assistant<|says|>poor</s>"),
            (None, None, "<s><|says|></s>"),
        ],
    )
    assert_same_rows(format_reply_trees(trees_df.limit(0)), [])


def test_turns_are_chained_in_order_with_ties_duplicates_and_nulls(spark):
    turns = [
        (1, None, "user", "e"),
        (1, 7, "user", "c"),
        (1, 7, "assistant", "b"),
        (1, 7, "user", "c"),
        (1, -1, "user", "a"),
    ]
    trees_df = turns_to_reply_trees(
        create_local_df(spark, turns, TURNS_SCHEMA).withColumn("score", lit("x"))
    )
    assert_same_rows(
        trees_df.select("message_id", "parent_id", "text"),
        [(1, None, "a"), (2, 1, "b"), (3, 2, "c"), (4, 3, "c"), (5, 4, "e")],
    )


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("«(", "«$", "«)", ("^.",))],
    ids=["default", "own"],
)
def test_template_prevents_turn_injection_and_round_trips(spark, template):
    rng = random.Random(10)
    fragments = [
        *template.controls,
        *(c[0] for c in template.controls),
        *(c[1:] for c in template.controls),
        "\\",
        "\\",
        "é🙂",
        "\n",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = [
        [
            (
                rng.choice(["user", "assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(300)
    ]
    conversations += [
        [("assistant", text) for text in (*EDGE_CASE_TEXTS, "long " * 200_000)],
        [("assistant", "é")] * 5_000,
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    formatted_df = format_conversations(
        create_local_df(spark, rows, TURNS_SCHEMA).withColumnRenamed(
            "turn", "position"
        ),
        ["conv_id"],
        template,
    )
    parsed_df = formatted_df.withColumns(
        {
            "turns": template.read_turns(col("formatted")),
            "masked": template.read_masked(col("formatted"), col("loss_spans")),
        }
    )
    for row, turns in zip(
        collect_sorted_by_id(parsed_df, "conv_id"), conversations, strict=True
    ):
        assert [tuple(turn.values()) for turn in row["turns"]] == [
            (role, text or "") for role, text in turns
        ]
        assert row["masked"] == [
            text or "" for role, text in turns if role == "assistant"
        ]
        control_counts = [
            row["formatted"].count(control) for control in template.controls
        ]
        assert control_counts == [len(turns)] * 3 + [0] * len(template.reserved)


@pytest.mark.parametrize("reserved", ["<", "a<b", "<s>x", "[\\]"])
def test_rejects_control_strings_that_cannot_be_escaped(reserved):
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(reserved=(reserved,))
