"""Test prefix trees with exact round trips and against individually tokenized conversations."""

import random

import pytest

from salesmart.llm import queries, queries_sql
from salesmart.llm.chat_template import ChatTemplate
from salesmart.llm.chat_trees import format_prefix_trees, decode_conversations
from salesmart.llm.tokens import Encoder, broadcast_tokenizer
from salesmart.session import create_local_df
from tests.llm.corpus import (
    assert_columns_match_sql,
    generate_prose,
    add_colliding_columns,
)

# All conversations in this module are synthetic.
SYSTEM = ("system", "Be brief.")
ASKED = ("user", "Name a tree.")
OTHER = ("user", "Name a bird.")
BRANCHING_CONVERSATIONS = {
    1: [SYSTEM, ASKED, ("assistant", "Oak.")],
    2: [SYSTEM, ASKED, ("assistant", "Elm."), OTHER, ("assistant", "Wren.")],
    3: [SYSTEM, OTHER, ("assistant", "Owl.")],
    4: [SYSTEM, ASKED],
    5: [SYSTEM, ASKED, ("assistant", "Oak.")],
    6: [ASKED, ("assistant", "Oak.")],
}


def make_turns_df(spark, rows):
    return create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def conversations(spark, turns_by_id: dict):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in turns_by_id.items()
        for i, turn in enumerate(turns)
    ]
    return make_turns_df(spark, rows[::-1])


def collect_conversations(trees) -> dict:
    rows = decode_conversations(trees).collect()
    return {
        row.conv_id: (list(map(tuple, row.turns)), row.trained_texts) for row in rows
    }


def test_deduplicates_shared_turns_and_each_path_matches_its_conversation(spark):
    trees = format_prefix_trees(conversations(spark, BRANCHING_CONVERSATIONS)).collect()
    tokenizer = Encoder(
        broadcast_tokenizer(spark).value, ChatTemplate().markers
    ).tokenizer
    assert sorted(len(tree.nodes) for tree in trees) == [2, 8]
    assert sum(node.uses for tree in trees for node in tree.nodes) == 18
    for tree in trees:
        for conv_id, last_node in tree.conversations:
            node = tree.nodes[last_node]
            path_indices = [
                i
                for span in [*node.ancestors, node]
                for i in range(span.start, span.end)
            ]
            turns = BRANCHING_CONVERSATIONS[conv_id]
            expected_text = "".join(
                f"<|im_start|>{role}<|im_sep|>{text}<|im_end|>" for role, text in turns
            )
            loss_token_ids = [
                tree.input_ids[i] for i in path_indices if tree.loss_mask[i]
            ]
            trained_text = tokenizer.decode(loss_token_ids, skip_special_tokens=False)
            assert [tree.input_ids[i] for i in path_indices] == tokenizer.encode(
                expected_text
            ).ids
            assert [tree.position_ids[i] for i in path_indices] == list(
                range(len(path_indices))
            )
            assert trained_text == "".join(
                text for role, text in turns if role == "assistant"
            )


def test_escaping_prevents_control_token_injection_and_round_trips(spark):
    rng = random.Random(0)
    fragments = [
        *ChatTemplate().controls,
        "\\",
        "\\\\",
        "<",
        "[",
        "|im_end|>",
        "/s>",
        "$1",
        "\n",
        "😀",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 8))) for _ in range(300)]
    turns_by_id = {
        i: [(text, text), ("assistant", text)] for i, text in enumerate(texts)
    }
    trees = format_prefix_trees(conversations(spark, turns_by_id))
    assert collect_conversations(trees) == {
        i: (turns, [texts[i]]) for i, turns in turns_by_id.items()
    }
    for tree in trees.collect():
        assert sum(token >= 50256 for token in tree.input_ids) == 3 * len(tree.nodes)


def test_splits_shared_prefix_into_bounded_trees_without_truncating_conversations(
    spark,
):
    turns_by_id = {
        i: [SYSTEM, ("assistant", generate_prose(i, 10))] for i in range(200)
    }
    turns_by_id |= dict.fromkeys(range(200, 900), [SYSTEM, ASKED])
    turns_by_id[900] = [SYSTEM, ("assistant", generate_prose(0, 100_000))]
    trees = format_prefix_trees(conversations(spark, turns_by_id), max_tokens=256)
    sizes = sorted(trees.selectExpr("size(input_ids)", "size(conversations)").collect())
    assert (
        sizes[-2][0] <= 256 < sizes[-1][0] and max(count for _, count in sizes) <= 256
    )
    assert len(sizes) < 50
    assert {
        conv_id: turns for conv_id, (turns, _) in collect_conversations(trees).items()
    } == turns_by_id


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "assistant", "twice"),
        (1, 2, "assistant", "twice"),
        (1, 0, None, None),
        (None, 0, "assistant", None),
    ]
    duplicate = ("assistant", "twice")
    assert collect_conversations(
        format_prefix_trees(add_colliding_columns(make_turns_df(spark, rows)))
    ) == {
        1: (
            [("", ""), duplicate, duplicate, ("user", "b"), ("user", "last")],
            ["twice", "twice"],
        ),
        None: ([("assistant", "")], []),
    }


def test_rejects_template_with_unescapable_control_string():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(reserved=("<<SYS>>",))


def test_empty_input_returns_no_rows(spark):
    assert queries.chat_round_trip(make_turns_df(spark, [])).collect() == []


def test_round_trip_matches_reference_sql(spark, sample_dir):
    result = queries.chat_round_trip(
        queries.read_table(spark, sample_dir, "conversations")
    )
    assert_columns_match_sql(result, sample_dir, queries_sql.CONVERSATION_DIGESTS)
