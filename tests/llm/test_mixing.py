"""Tests for source mixing against iterative redistribution and sequential block allocation."""

import random
from collections import Counter

import pytest

from salesmart.llm import queries
from salesmart.llm.mixing import SourceMix, MixSettings, allocate_shard_quotas
from salesmart.session import create_local_df
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    to_sorted_tuples,
    generate_prose,
    uses_python_worker,
    add_colliding_columns,
    split_words,
)

SETTINGS = MixSettings(block_words=16, shard_blocks=500, lanes=4)
WEIGHTS = {"big": 1.0, "mid": 2.0, "tiny": 3.0, None: 1.0, "blank": 2.0, "off": 0.0}
ROWS = [
    *((n, generate_prose(n, 50 + n), "big") for n in range(100)),
    (100, generate_prose(100, 60_000), "mid"),
    (101, generate_prose(101, 7), "tiny"),
    *[(102, generate_prose(102, 2000), None)] * 2,
    (None, generate_prose(103, 1500), None),
    (104, None, "blank"),
    (105, "", "big"),
    (106, generate_prose(106), "off"),
    (107, generate_prose(107), "unlisted"),
]


def compute_reference_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weights.get(source, 0) for source in sizes if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if scale * weight > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def sum_by_key(pairs) -> Counter:
    sums = Counter()
    for key, amount in pairs:
        sums[key] += amount
    return sums


def make_mix(docs_df, settings=SETTINGS) -> SourceMix:
    weights_df = create_local_df(
        docs_df.sparkSession, list(WEIGHTS.items()), "source string, weight double"
    )
    return SourceMix(docs_df, weights_df, settings)


@pytest.fixture(scope="module")
def mix(spark) -> SourceMix:
    return make_mix(add_colliding_columns(documents(spark, ROWS)))


def test_quotas_match_highest_quotient_allocation(spark):
    rng = random.Random(0)
    amounts = (rng.choice([3, 40, 40, 700, rng.randint(1, 900)]) for _ in range(25))
    targets = {f"s{n:02}": float(amount) for n, amount in enumerate(amounts)}
    allocated, expected = Counter(), Counter()
    for block in range(-(-round(sum(targets.values())) // 8)):
        next_source = min(
            targets, key=lambda s: (-targets[s] / (2 * allocated[s] + 1), s)
        )
        allocated[next_source] += 1
        expected[block // 30, next_source] += 1
    targets_df = create_local_df(
        spark, list(targets.items()), "source string, target double"
    )
    quotas = allocate_shard_quotas(
        targets_df, MixSettings(block_words=8, shard_blocks=30)
    ).collect()
    assert {
        (row.shard, row.source): row.blocks for row in quotas if row.blocks
    } == expected


def test_source_totals_are_within_one_block_of_capped_targets(mix):
    rows = mix.shares().collect()
    sizes = sum_by_key((source, len(split_words(text))) for _, text, source in ROWS)
    expected = compute_reference_targets(sizes, WEIGHTS)
    sampled_words = sum_by_key((row.source, row.taken) for row in rows)
    assert len(rows) == len(ROWS) and not uses_python_worker(mix.shares())
    assert {row.source: row.target for row in rows} == pytest.approx(expected)
    assert all(
        abs(sampled_words[source] - expected[source]) <= SETTINGS.block_words
        for source in sizes
    )
    assert all(0 <= row.taken <= 3 * row.size for row in rows)
    truncated_counts = Counter(
        row.source for row in rows if row.size and row.taken % row.size
    )
    assert max(truncated_counts.values()) == 1


def test_shards_match_quotas_and_contain_all_sampled_words(mix):
    chunks = mix.shard_contents().collect()
    shard_words = sum_by_key(
        ((chunk.shard, chunk.source), chunk.words) for chunk in chunks
    )
    sizes = sum_by_key((source, len(split_words(text))) for _, text, source in ROWS)
    for shard, source, first_block, blocks in mix.quotas.filter("blocks > 0").collect():
        remaining_words = 3 * sizes[source] - first_block * SETTINGS.block_words
        assert shard_words.pop((shard, source)) == min(
            blocks * SETTINGS.block_words, remaining_words
        )
    assert not shard_words
    sampled_words = sum_by_key(
        (row.doc_id, row.taken) for row in mix.shares().collect()
    )
    assert sum_by_key((chunk.doc_id, chunk.words) for chunk in chunks) == sampled_words


def test_mixed_corpus_repeats_and_truncates_texts_as_planned(mix):
    rows = mix.documents().collect()
    texts = {doc_id: text for doc_id, text, _ in ROWS}
    sampled_words = sum_by_key(
        (row.doc_id, row.taken) for row in mix.shares().collect()
    )
    assert (
        sum_by_key((row.doc_id, len(split_words(row.text))) for row in rows)
        == sampled_words
    )
    assert all(texts[row.doc_id].startswith(row.text) for row in rows)
    assert_colliding_columns_preserved(rows)


@pytest.mark.parametrize("lanes, budget_share", [(1, 1.0), (1024, 0.1)])
def test_word_counts_match_planned_shares_for_full_and_partial_lanes(
    spark, lanes, budget_share
):
    settings = MixSettings(budget_share=budget_share, block_words=16, lanes=lanes)
    mix = make_mix(documents(spark, [*ROWS, (108, " \t\n", "big")]), settings)
    rows = mix.documents().collect()
    sampled_words = sum_by_key(
        (row.doc_id, row.taken) for row in mix.shares().collect()
    )
    assert (
        sum_by_key((row.doc_id, len(split_words(row.text))) for row in rows)
        == sampled_words
    )
    assert all(split_words(row.text) for row in rows)


def test_sampling_depends_on_seed_but_not_row_order(spark, mix):
    shuffled_df = documents(spark, ROWS[::-1]).repartition(5)
    reseeded_mix = make_mix(
        shuffled_df, MixSettings(block_words=16, shard_blocks=500, lanes=4, seed=1)
    )
    assert to_sorted_tuples(
        make_mix(shuffled_df).shares().collect()
    ) == to_sorted_tuples(mix.shares().collect())
    assert to_sorted_tuples(reseeded_mix.shares().collect()) != to_sorted_tuples(
        mix.shares().collect()
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "big")]])
def test_samples_nothing_when_input_has_no_words(spark, rows):
    shares = make_mix(documents(spark, rows)).shares().collect()
    assert [tuple(row)[1:5] for row in shares] == [(0, 0, 0.0, 0)] * len(rows)


def test_query_assigns_source_weights_round_robin(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    sizes, sampled_words = (
        sum_by_key((row.source, row[name]) for row in rows)
        for name in ("size", "taken")
    )
    expected = compute_reference_targets(
        sizes, {source: i % 3 + 1 for i, source in enumerate(sorted(sizes))}
    )
    assert {row.source: row.target for row in rows} == pytest.approx(expected)
    assert {row.source: row.source_size for row in rows} == sizes
    assert sampled_words == pytest.approx(expected, abs=64)
