"""Tests for SimHash fingerprints and connected components against brute-force references."""

import random

import pytest
import xxhash

from salesmart.llm import queries
from salesmart.llm.frames import build_bucket_tiles
from salesmart.llm.simhash import (
    SimHashSettings,
    cluster_fingerprints,
    drop_near_duplicates,
    find_near_duplicate_components,
)
from salesmart.session import create_local_df
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    find_connected_components,
    documents,
    to_sorted_tuples,
    get_executed_plan,
    generate_prose,
    add_colliding_columns,
    split_words,
)
from tests import support

ALL_BITS = 2**64 - 1


def reference_simhash(text: str | None) -> int:
    words = split_words(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


ROWS = [
    (1, None),
    (2, " \t\n"),
    (3, "One"),
    (4, "one"),
    (5, "Éa b\x1cc\vd"),
    (6, "éa b\x1cc\vd"),
    (7, "a b c d"),
    (8, generate_prose(1, 40_000)),
    (9, generate_prose(1, 40_000) + " more"),
    (10, generate_prose(2)),
    (10, generate_prose(2)),
    (10, generate_prose(3)),
    (None, generate_prose(2)),
    (None, generate_prose(4)),
]
EXPECTED_COMPONENTS = [1, 1, 3, 3, 5, 6, 7, 8, 8, 10, 10, 10, 10, None]


def test_assigns_fingerprints_and_components_to_edge_case_rows(spark):
    rows = find_near_duplicate_components(
        add_colliding_columns(documents(spark, ROWS))
    ).collect()
    actual = [
        (row.doc_id, row.fingerprint & ALL_BITS, row.component_id) for row in rows
    ]
    expected = [
        (doc_id, reference_simhash(text), component_id)
        for (doc_id, text), component_id in zip(ROWS, EXPECTED_COMPONENTS)
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_keeps_one_row_per_component(spark):
    rows = drop_near_duplicates(add_colliding_columns(documents(spark, ROWS))).collect()
    expected = [ROWS[i] for i in (0, 2, 4, 5, 6, 7, 9, 11, 13)]
    assert to_sorted_tuples(row[:2] for row in rows) == to_sorted_tuples(expected)
    assert_colliding_columns_preserved(rows)


def test_saturated_join_prefilter_does_not_change_result(spark, monkeypatch):
    monkeypatch.setattr("salesmart.operators.joins.SIEVE_WORDS", 1)
    originals = [(n, generate_prose(n)) for n in range(40)]
    duplicates = [(n, generate_prose(n % 3)) for n in range(40, 400)]
    rows = drop_near_duplicates(
        documents(spark, [*originals, *duplicates, originals[5]])
    ).collect()
    assert to_sorted_tuples(row[:2] for row in rows) == to_sorted_tuples(originals)


def test_texts_are_shuffled_only_once(spark):
    with support.settings(spark, support.LARGE_TABLE_CONF):
        plan = get_executed_plan(drop_near_duplicates(documents(spark, ROWS[:4])))
    assert "Exchange" not in plan[: plan.index("SortMergeJoin")]


@pytest.mark.parametrize("max_distance, tile_rows", [(3, 2048), (3, 16), (5, 64)])
def test_pivot_search_matches_brute_force_components(spark, max_distance, tile_rows):
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    for _ in range(400):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_distance + 2))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = {value - 2**63 for value in fingerprints}
    nodes_df = create_local_df(spark, [(value,) for value in fingerprints], "node long")
    settings = SimHashSettings(max_distance=max_distance, tile_rows=tile_rows)
    expected = find_connected_components(
        fingerprints, lambda a, b: ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    )
    assert dict(cluster_fingerprints(nodes_df, settings).collect()) == expected
    assert 50 < len(set(expected.values())) < 300


def test_large_bucket_is_split_into_tiles_covering_all_pairs(spark):
    members_df = spark.range(300).selectExpr("7 AS bucket", "300 AS size", "id AS node")
    tiles = [
        [m.node for m in row.members]
        for row in build_bucket_tiles(members_df, 60).collect()
    ]
    assert max(map(len, tiles)) < 100
    assert (
        len({(left, right) for tile in tiles for left in tile for right in tile})
        == 300**2
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_components(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    components = find_connected_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert to_sorted_tuples(
        queries.simhash_dedup(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected)
