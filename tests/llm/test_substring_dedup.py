"""Tests for substring deduplication, using injected duplicates and brute-force components."""

import random

import pyarrow as pa
import pytest

from salesmart.llm import passages, queries
from salesmart.llm.jaccard_links import find_similar_components
from salesmart.llm.passages import PassageSettings
from salesmart.llm.substring_dedup import remove_repeated_passages
from salesmart.session import create_local_df
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    find_connected_components,
    documents,
    generate_prose,
    generate_words,
    read_stored_texts,
    add_colliding_columns,
    split_words,
)


def make_edited_paragraph(*positions: int) -> str:
    """Build a 200-word paragraph with the words at ``positions`` replaced.

    Each edit changes 5 of its 196 shingles, so 4 edits keep it above the similarity threshold.
    """
    words = generate_words(1, 200)
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(words)
    )


DUPLICATED_PASSAGE = generate_prose(2, 51)
TEXTS = {
    1: f"{generate_prose(10, 20)}\n{make_edited_paragraph()}",
    2: f"head\n{make_edited_paragraph(20, 60, 100, 140)}\ntail",
    3: make_edited_paragraph(20, 40, 60, 80, 100, 120, 140, 170),
    4: make_edited_paragraph(10, 30, 50, 70, 90, 110, 130, 150, 175),
    5: f"{generate_prose(11)} {DUPLICATED_PASSAGE} {generate_prose(12)}",
    6: f"😀 {generate_prose(13)} {DUPLICATED_PASSAGE.replace('. ', '.\n')} {generate_prose(14)}",
    7: f"{generate_prose(15)} {' '.join(split_words(DUPLICATED_PASSAGE)[:49])} {generate_prose(16)}",
    8: f"{generate_prose(17, 60)}\nbetween\n{generate_prose(17, 60)}",
    9: f"{generate_prose(18, 150_000)} {DUPLICATED_PASSAGE}",
    10: None,
    11: "",
    12: generate_prose(19).replace(". ", ".\n"),
    None: generate_prose(19).replace(". ", ".\n"),
    13: "la " * 500 + generate_prose(20),
}


@pytest.fixture(scope="module")
def cleaned(spark) -> dict:
    docs_df = documents(spark, [*TEXTS.items(), (12, TEXTS[12]), (6, TEXTS[6])])
    rows = remove_repeated_passages(add_colliding_columns(docs_df)).collect()
    assert len(rows) == len(TEXTS) + 2 and len(set(map(repr, rows))) == len(TEXTS)
    assert_colliding_columns_preserved(rows)
    return {row.doc_id: row for row in rows}


def test_first_occurrences_and_clean_texts_are_unchanged(cleaned):
    for doc_id in (1, 4, 5, 7, 10, 11, 12, 13):
        row = cleaned[doc_id]
        assert (row.text, row.removed_spans, row.kept_in) == (TEXTS[doc_id], [], [])


def test_removes_near_duplicate_paragraphs_transitively(cleaned):
    assert (cleaned[2].text, cleaned[2].kept_in) == ("head\n\ntail", [1])
    assert cleaned[3].text == "" and 1 in cleaned[3].kept_in


def test_removes_duplicate_passage_across_lines_and_at_end_of_long_text(cleaned):
    for doc_id in (6, 9):
        ((start, end),) = cleaned[doc_id].removed_spans
        removed_words = split_words(TEXTS[doc_id][start:end])
        assert " ".join(removed_words) == DUPLICATED_PASSAGE and cleaned[
            doc_id
        ].kept_in == [5]
        assert cleaned[doc_id].text == TEXTS[doc_id][:start] + TEXTS[doc_id][end:]


def test_removes_repeat_within_document_and_full_duplicate_with_null_id(cleaned):
    assert cleaned[8].text == f"{generate_prose(17, 60)}\nbetween\n"
    assert (cleaned[None].text, cleaned[None].kept_in) == ("", [12])


def test_texts_that_share_fifty_words_always_share_an_anchor():
    for seed in range(300):
        shared = generate_prose(seed, 50)
        contexts = (
            (generate_prose(k + 1000, seed % 70), generate_prose(k + 2000, 30))
            for k in (seed, -seed - 1)
        )
        texts = [f"{prefix} {shared} {suffix}" for prefix, suffix in contexts]
        doc_indices, columns = passages._extract_batch_passages(
            pa.array(texts), PassageSettings()
        )
        left_anchors, right_anchors = (
            set(columns["anchor"].filter(doc_indices == n).to_pylist()) for n in (0, 1)
        )
        assert left_anchors & right_anchors - {None}


def test_removes_exactly_the_words_in_previously_seen_windows(spark):
    rng = random.Random(0)
    word_pool = generate_words(0, 1500)
    corpus = {}
    for doc_id in range(150):
        start = rng.randrange(len(word_pool) - 90)
        excerpt = word_pool[start : start + rng.randint(30, 90)]
        prefix, suffix = (
            generate_words(doc_id + seed_offset, rng.choice([0, 3, 40]))
            for seed_offset in (200, 400)
        )
        corpus[doc_id] = (
            corpus[doc_id - 7] if doc_id % 10 == 9 else prefix + excerpt + suffix
        )

    seen, expected = set(), {}
    for doc_id, words in corpus.items():
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        removed_indices = {
            i + k
            for i, window in enumerate(windows)
            if window in seen
            for k in range(50)
        }
        expected[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        seen.update(windows)

    # With one word per line there are no paragraphs, so only exact duplicates are removed.
    docs_df = documents(
        spark, [(doc_id, "\n".join(words)) for doc_id, words in corpus.items()]
    )
    rows = remove_repeated_passages(docs_df.repartition(3)).collect()
    assert {row.doc_id: split_words(row.text) for row in rows} == expected
    assert 20 < sum(expected[doc_id] != words for doc_id, words in corpus.items()) < 130


def test_lsh_banding_meets_target_recall_at_threshold():
    settings = PassageSettings()
    bands, rows = settings.banding()
    assert (bands, rows) == (18, 5) and 1 - (1 - 0.8**rows) ** bands >= settings.recall
    # Each pair shares 80 of its 100 shingles.
    word_lists = [generate_words(seed, 104) for seed in range(2000)]
    texts = pa.array(
        " ".join(part) for words in word_lists for part in (words[:94], words[10:])
    )
    band_keys = passages._extract_batch_passages(texts, settings)[1]["bands"][
        : len(texts)
    ].to_pylist()
    assert (
        sum(
            not set(left) & set(right)
            for left, right in zip(band_keys[::2], band_keys[1::2])
        )
        <= 6
    )


def test_large_bucket_components_match_brute_force(spark):
    rng = random.Random(0)
    shingle_sets = [
        {*range(50), *(-100 * n - k for k in range(1, rng.randint(3, 20)))}
        for n in range(60)
    ]
    for _ in range(140):
        base_set = rng.choice(shingle_sets[40:])
        shingle_sets.append(
            set(rng.sample(sorted(base_set), len(base_set) - 6))
            | set(rng.sample(range(99), 8))
        )
    members_df = create_local_df(
        spark, [(0, node) for node in range(200)], "bucket long, node long"
    )
    shingles_df = create_local_df(
        spark, [*enumerate(map(list, shingle_sets))], "node long, shingles array<long>"
    )

    def is_similar(left: int, right: int) -> bool:
        return (
            len(shingle_sets[left] & shingle_sets[right])
            / len(shingle_sets[left] | shingle_sets[right])
            >= 0.8
        )

    expected = find_connected_components(range(200), is_similar)
    actual = dict(
        find_similar_components(members_df, shingles_df, 0.8, tile_rows=40).collect()
    )
    assert actual == {
        node: parent for node, parent in expected.items() if node != parent
    }
    assert 10 < len(set(expected.values())) < 150


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_query_deduplicates_long_passages_across_documents(spark, sample_dir):
    texts = read_stored_texts(spark, sample_dir)
    rows = queries.substring_dedup(spark, sample_dir).collect()
    doc_id_by_hash = {}
    for row in rows:
        assert len(row.text) + row.removed_chars == len(texts[row.doc_id])
        boundaries = [
            0,
            *(offset for span in row.removed_spans for offset in span),
            None,
        ]
        for start, end in zip(boundaries[::2], boundaries[1::2]):
            words = split_words(texts[row.doc_id][start:end])
            for i in range(len(words) - 49):
                passage_hash = hash(tuple(words[i : i + 50]))
                assert doc_id_by_hash.setdefault(passage_hash, row.doc_id) == row.doc_id
    assert len(rows) == len(texts)
    assert 0 < sum(row.n_removed > 0 for row in rows) < len(texts) / 4
