"""Test the corpus pipeline stages in sequence with injected cases, edge cases and empty input."""

import corpus_pipeline
from salesmart.llm.frames import checkpoint_table
from salesmart.session import create_local_df
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    generate_junk_text,
    generate_prose,
    add_colliding_columns,
    split_words,
)

CLEAN_DOCS = [(n, generate_prose(n), ("books", "web", None)[n % 3]) for n in range(90)]
INJECTED_DOCS = [
    *((n, generate_junk_text(n)) for n in range(100, 115)),
    (115, None),
    (116, "too short"),
    (120, generate_prose(120)),
    (121, generate_prose(120)),
    (121, generate_prose(120)),
    (130, generate_prose(130, 5000)),
    (131, generate_prose(130, 5000) + " ka"),
    (None, generate_prose(140)),
]


def write_corpus(spark, data_dir, rows) -> str:
    documents_df = add_colliding_columns(documents(spark, rows)).selectExpr(
        "*", "length(text) AS n_chars"
    )
    documents_df.write.parquet(f"{data_dir}/documents.parquet")
    positives = [(doc_id, 1) for doc_id in range(0, 90, 2)]
    labels_df = create_local_df(
        spark, [*positives, (100, 0), (None, None)], "doc_id long, quality int"
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, CLEAN_DOCS + INJECTED_DOCS)
    tables = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(checkpoint_table(stage(spark, tables[-1], data_dir)))
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    filtered, exact_deduped, near_deduped, mixed, packed = (
        table.collect() for table in tables[1:]
    )

    def get_injected_ids(rows: list) -> list:
        ids = [row.doc_id for row in rows]
        assert {None, *range(90)} <= set(ids)
        return sorted(doc_id for doc_id in ids if doc_id not in (None, *range(90)))

    assert get_injected_ids(filtered) == [120, 121, 121, 130, 131]
    assert get_injected_ids(exact_deduped) == [121, 130, 131]
    assert get_injected_ids(near_deduped) == [121, 130]

    word_budget = sum(len(split_words(row.text)) for row in near_deduped)
    for weight, source in enumerate(("books", "web", None), 1):
        sampled_words = sum(
            len(split_words(row.text)) for row in mixed if row.source == source
        )
        assert abs(sampled_words - word_budget * weight / 6) <= 64
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert_colliding_columns_preserved(mixed)
    assert sum(segment.start == 0 for segment in packed) == len(mixed)


def test_empty_input_returns_no_rows(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert result.collect() == [] and "sequence_id" in result.columns


def test_run_returns_packed_sequences(spark, tmp_path):
    segments = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, CLEAN_DOCS + INJECTED_DOCS)
    ).collect()
    assert all(len(segment.ids) == 4 * segment.length for segment in segments)
    assert {121, 130} & {segment.doc_id for segment in segments}
