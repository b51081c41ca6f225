"""Synthetic document generators and assertion helpers shared by the corpus operator tests."""

import random
import re
from collections.abc import Iterable
from itertools import accumulate, product

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from salesmart.session import create_local_df

_SYLLABLES = "ka lo mi nu pe ra so ti vu we zé an".split()
VOCABULARY = [
    "".join(parts) for n in (1, 2, 3) for parts in product(_SYLLABLES, repeat=n)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / (rank + 10) for rank in range(len(VOCABULARY))))

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "row word bit bits possible digest serial size length prefix place first node document lane "
    "draw taken words epoch position features raw prediction probability result cut group a.b"
).split()


def generate_words(seed: int, num_words: int) -> list[str]:
    return random.Random(seed).choices(
        VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words
    )


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    words = generate_words(seed, num_words)
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


def generate_junk_text(seed: int, num_words: int = 120) -> str:
    """Generate all-caps, symbol-heavy or menu-like text, depending on the seed."""
    styles = ("{upper}!!", "{word}###", "{word} |")
    words = generate_words(seed, num_words)
    return " ".join(
        styles[seed % 3].format(word=word, upper=word.upper()) for word in words
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, source])`` tuples."""
    padded = [(*row, "web")[:3] for row in rows]
    return create_local_df(spark, padded, "doc_id long, text string, source string")


def read_stored_texts(spark: SparkSession, data_dir: str) -> dict[int, str]:
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    return dict(documents_df.select("doc_id", "text").collect())


def make_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, list(rows), "doc_id long, label int")


def add_colliding_columns(df: DataFrame) -> DataFrame:
    """Add each of ``COLLIDING_COLUMNS`` to ``df``, using the column name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in COLLIDING_COLUMNS))


def assert_colliding_columns_preserved(rows: list) -> None:
    assert rows
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def to_sorted_tuples(rows: Iterable[Iterable]) -> list[tuple]:
    """Convert rows to tuples, sorted by ``repr`` so that the sort is null-safe."""
    return sorted(map(tuple, rows), key=repr)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_worker(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_executed_plan(df)))


def assert_columns_match_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``result`` matches the DuckDB query's output on the columns it returns."""
    with duckdb.connect() as connection:
        for name in ("documents", "conversations"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(query)
        assert to_sorted_tuples(
            result.select(*expected.columns).collect()
        ) == to_sorted_tuples(expected.fetchall())


def find_connected_components(nodes: Iterable, has_edge) -> dict:
    """Map each node to the smallest node in its connected component, using brute force."""
    component_ids, unvisited = {}, sorted(nodes)
    while unvisited:
        component = [unvisited.pop(0)]
        for member in component:
            component += [node for node in unvisited if has_edge(member, node)]
            unvisited = [node for node in unvisited if node not in component]
        component_ids |= dict.fromkeys(component, component[0])
    return component_ids


def compute_auc(scores_and_labels: Iterable[tuple[float, int]]) -> float:
    scores_and_labels = list(scores_and_labels)
    positives, negatives = (
        [score for score, label in scores_and_labels if label == target]
        for target in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))
