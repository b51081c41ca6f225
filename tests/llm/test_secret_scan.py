"""Tests for secret scanning against Python regexes and entropy recomputed for each window.

All keys, tokens and passwords in this module are fake test data.
"""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from salesmart.llm import queries
from salesmart.llm.secret_scan import (
    CHARACTER_CLASSES,
    SECRET_PATTERNS,
    max_window_entropy,
    scan_secrets,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    get_executed_plan,
    generate_prose,
    uses_python_worker,
    read_stored_texts,
    add_colliding_columns,
)

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RANDOM_TOKEN = "q7Zp/Lk2+Vx9mB4nRt6YcW1sHd8Gf"


def reference_secret_spans(text: str) -> list[tuple]:
    matches = [
        *(
            ("assign", m)
            for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 12
        ),
        *(("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18),
        *(("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16),
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def detect_spans_by_text(spark, texts, **options) -> dict:
    rows = scan_secrets(
        documents(spark, [(None, text) for text in texts]), **options
    ).collect()
    assert len(rows) == len(texts)
    return {row.text: list(map(tuple, row.secrets)) for row in rows}


def test_known_secret_formats_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        " : ",
        "'",
        '"',
        "AKIA",
        "QW3RTY7",
    ]
    fragments += ["deadbeef", "00c0ffee", "😀", " ", "\n", "x"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(400)]
    texts += [
        None,
        "",
        "",
        'token=secret = "abcdefghijklmnop"',
        "é 00c0ffee00c0ffee" * 30_000,
    ]
    for text, spans in detect_spans_by_text(spark, texts).items():
        assert [
            span for span in spans if span[0] in SECRET_PATTERNS
        ] == reference_secret_spans(text or "")


@pytest.mark.parametrize("kind", CHARACTER_CLASSES, ids=lambda kind: kind.name)
def test_incremental_max_window_entropy_matches_brute_force(spark, kind):
    def compute_entropy(window: str) -> float:
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng = random.Random(1)
    texts = [
        "".join(rng.choices(kind.alphabet[-n:], k=kind.window + n - 1))
        for n in range(1, 70)
    ]
    entropy_df = documents(spark, enumerate(texts)).select(
        "text", max_window_entropy(col("text"), kind)
    )
    for text, actual in entropy_df.collect():
        windows = (
            text[i : i + kind.window] for i in range(len(text) - kind.window + 1)
        )
        assert actual == pytest.approx(max(map(compute_entropy, windows)), abs=1e-8)


def test_entropy_detects_unknown_token_formats_even_in_low_entropy_strings(spark):
    standalone = f"😀 {RANDOM_TOKEN} end"
    embedded = "z" * 200 + RANDOM_TOKEN + "z" * 200
    assert detect_spans_by_text(
        spark, [standalone, embedded, generate_prose(1, 50_000), "xy1" * 50]
    ) == {
        standalone: [("entropy_base64", 2, 2 + len(RANDOM_TOKEN))],
        embedded: [("entropy_base64", 0, len(embedded))],
        generate_prose(1, 50_000): [],
        "xy1" * 50: [],
    }


def test_allow_list_suppresses_entropy_spans_only(spark):
    false_positives = ["quickBrownFoxJumpsOverLazyDog", "abcdefghijklmnopqrstuvwxyz9"]
    false_positives.append(f"{RANDOM_TOKEN}Sample")
    assignment = f"token={RANDOM_TOKEN}Sample"
    assert all(detect_spans_by_text(spark, false_positives, allow_list=()).values())
    assert detect_spans_by_text(spark, [*false_positives, assignment]) == {
        **dict.fromkeys(false_positives, []),
        assignment: [("assign", 0, len(assignment))],
    }


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs_df = add_colliding_columns(documents(spark, [(1, RANDOM_TOKEN)]))
    assert_colliding_columns_preserved(
        scan_secrets(docs_df.withColumnRenamed("source", "secrets")).collect()
    )
    assert scan_secrets(documents(spark, [])).collect() == []


def test_query_matches_reference_regexes_without_python_worker_or_shuffle(
    spark, sample_dir
):
    texts = read_stored_texts(spark, sample_dir)
    result_df = queries.secret_scan(spark, sample_dir)
    rows = result_df.collect()
    assert (
        len(rows) == len(texts)
        and not uses_python_worker(result_df)
        and "Exchange" not in get_executed_plan(result_df)
    )
    for row in rows:
        spans = reference_secret_spans(texts[row.doc_id])
        entries = [":".join(map(str, span)) for span in spans]
        kinds = [span[0] for span in spans]
        assert row[1:4] == tuple(map(kinds.count, SECRET_PATTERNS))
        assert row.base_sha256 == hashlib.sha256(",".join(entries).encode()).hexdigest()
        assert set(entries) <= set(row.spans.split(","))
