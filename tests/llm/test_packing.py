"""Tests for tokenization and packing against the reference tokenizer and a linear first fit."""

import random
import zlib
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from salesmart.llm import queries, tokens
from salesmart.llm.packing import (
    PackingSettings,
    assemble_sequences,
    tokenize_and_chunk,
    first_fit,
    pack_chunks,
)
from salesmart.llm.tokens import Encoder, broadcast_tokenizer
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    generate_prose,
    add_colliding_columns,
)


@pytest.fixture(scope="module")
def tokenizer(spark) -> Tokenizer:
    return Tokenizer.from_str(broadcast_tokenizer(spark).value)


def compute_reference_pieces(
    tokenizer: Tokenizer, rows: list, chunk_size: int
) -> list[tuple]:
    chunks = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        chunks += [
            (doc_id, i, len(ids), ids[i : i + chunk_size])
            for i in range(0, len(ids), chunk_size)
        ]
    return chunks


def get_sequence_lengths(chunks: list) -> dict[int, int]:
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    lengths = {}
    sorted_chunks = sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset))
    for sequence_id, group in groupby(sorted_chunks, lambda chunk: chunk.sequence_id):
        group = list(group)
        *offsets, lengths[sequence_id] = accumulate(
            (chunk.length for chunk in group), initial=0
        )
        assert [chunk.offset for chunk in group] == offsets
    return lengths


def test_encoder_matches_reference_tokenizer(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_CHUNKS", 3000)
    rng = random.Random(0)
    encoder = Encoder(tokenizer.to_str())
    whitespace = [" ", " ", "\n", "\t", "\r", "\x1c", "\x85", " ", " ", " ", "　"]
    fragments = [
        *whitespace,
        "a",
        "the",
        "'s",
        "'",
        ".",
        ",",
        "7",
        "é",
        "語",
        "😀",
        "\0",
        "<|endoftext|>",
    ]
    for _ in range(10):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1000)
        ]
        expected = [
            encoded.ids
            for encoded in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert encoder.encode(pa.array(texts)[1:]).to_pylist() == expected[1:]
    assert encoder.encode(pa.array([""])).to_pylist() == [[]]


@pytest.mark.parametrize("count", [0, 1, 2, 64, 333])
def test_tournament_tree_matches_linear_first_fit(count):
    lengths = sorted(random.Random(count).choices(range(1, 101), k=count), reverse=True)
    bin_loads, expected = [0] * count, []
    for length in lengths:
        bin_index = next(i for i in range(count) if bin_loads[i] + length <= 100)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(zip(*first_fit(lengths, 100))) == expected


def test_packing_preserves_all_token_ids_of_edge_case_rows(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, generate_prose(1)),
        (3, generate_prose(2, 20_000)),
        (4, " a" * 63),
    ]
    rows += [(5, generate_prose(3, 15))] * 100
    settings = PackingSettings(max_tokens=64, pad_id=9, group_pieces=100)
    packed_df = pack_chunks(
        tokenize_and_chunk(add_colliding_columns(documents(spark, rows)), settings),
        settings,
    )
    chunks = packed_df.collect()
    sequences = assemble_sequences(packed_df, settings).collect()
    ids = {row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequences}
    actual = [
        (
            c.doc_id,
            c.start,
            c.doc_tokens,
            ids[c.sequence_id][c.offset : c.offset + c.length],
        )
        for c in chunks
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        compute_reference_pieces(tokenizer, rows, 64)
    )
    for sequence_id, length in get_sequence_lengths(chunks).items():
        padding = 0 if length.bit_count() == 1 else 64 - length
        assert length <= 64 and ids[sequence_id][length:] == [9] * padding


def test_empty_input_returns_no_chunks(spark):
    assert pack_chunks(tokenize_and_chunk(documents(spark, []))).collect() == []


def test_query_packs_every_token_with_little_padding(spark, sample_dir, tokenizer):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    chunks = queries.sequence_packing(spark, sample_dir).collect()
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), doc_tokens)
        for doc_id, start, doc_tokens, ids in compute_reference_pieces(
            tokenizer, rows, 2048
        )
    ]
    lengths = get_sequence_lengths(chunks).values()
    assert to_sorted_tuples(chunk[:5] for chunk in chunks) == to_sorted_tuples(expected)
    assert max(lengths) <= 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)
