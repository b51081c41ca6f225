"""Column expressions for text and arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    call_function,
    coalesce,
    col,
    get,
    greatest,
    isnull,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

# In Java regexes, \s matches only the space and U+0009 to U+000D.
WORD_PATTERN = r"\S+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Otherwise Catalyst may inline it into a lambda and re-evaluate it for every element.
    """
    return transform(F.array(value), lambda x: body(x))[0]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Build a key that distinguishes documents with duplicate ids and sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64(text_or_empty()).alias("variant"),
    )


def words(text: Column) -> Column:
    """Return the whitespace-delimited words of a text, in order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return size(words(text)).cast("long")


def ngram_hashes(items: Column, n: int) -> Column:
    """Return a 64-bit hash of each n-gram, or an empty array for fewer than ``n`` items."""

    def hash_ngrams(array: Column) -> Column:
        num_ngrams = greatest(size(array) - n + 1, lit(0))
        ngrams = arrays_zip(
            *(F.slice(array, offset + 1, num_ngrams) for offset in range(n))
        )
        return transform(ngrams, lambda ngram: xxhash64(ngram))

    return let(items, hash_ngrams)


def array_sum(values: Column, data_type: str = "long") -> Column:
    """Return the sum of an array, or zero if it is empty."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def running_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an array in log2(n) doubling passes."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - stride)))

    steps = sequence(lit(0), log2(size(values) + 1).cast("int"))
    return aggregate(steps, values, scan_step)
