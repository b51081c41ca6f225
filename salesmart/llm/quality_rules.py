"""Quality filtering by fixed rules and a hashed n-gram likelihood ratio, in DataFrame functions.

Unigrams and bigrams are hashed into buckets, and two multinomials over the buckets are counted:
one on trusted texts and one on the whole raw corpus (as in Xie et al., 2023, "Data Selection for
Language Models via Importance Resampling"). A document's score is the mean log ratio of the two
over its n-grams. It is compared with a fixed threshold; nothing is sampled.
"""

import math
import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    shiftright,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    when,
    zip_with,
)

from salesmart.llm.expressions import (
    WORD_PATTERN,
    array_sum,
    let,
    ngram_hashes,
    text_or_empty,
    words,
)
from salesmart.llm.frames import unpack_row, pack_row

SYMBOL_PATTERN = r"[#*$%&|<>]"
# Runs of ASCII punctuation are tokens of their own, so that "!!" counts whatever word it follows.
# Java looks up listed characters in one table, which is over twice as fast as testing ranges.
_PUNCTUATION = re.escape(string.punctuation)
TOKEN_PATTERN = f"[^{string.whitespace}{_PUNCTUATION}]+|[{_PUNCTUATION}]+"


@dataclass(frozen=True)
class QualityRules:
    """A document is kept if it is long enough, does not repeat itself, and scores high enough."""

    min_words: int = 10
    window_words: int = 5
    max_repeat_percent: int = 20
    # In nats per n-gram. At zero, a text is as likely under the one model as under the other.
    min_log_ratio: float = -0.5


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(TOKEN_PATTERN), 0)


def _ngram_buckets(earlier: Column, token: Column, buckets: int) -> list[Column]:
    """From the hashes of a token and the one before it: its bucket, and their bigram's or null."""
    bigram = shiftright(earlier, 8).bitwiseXOR(token)
    return [gram.bitwiseAND(buckets - 1) for gram in (token, bigram)]


def _bucket_counts(documents: DataFrame, buckets: int) -> dict[int, int]:
    # Without lambdas, the whole count is one loop of generated code.
    tokens = documents.select(_tokenize(text_or_empty()).alias("tokens"))
    earlier = when(col("pos") > 0, F.hash(get("tokens", col("pos") - 1)))
    grams = stack(lit(2), *_ngram_buckets(earlier, F.hash("col"), buckets)).alias(
        "gram"
    )
    counts = (
        tokens.select("*", posexplode_outer("tokens"))
        .filter("pos IS NOT NULL")
        .select(grams)
    )
    return dict(counts.dropna().groupBy("gram").count().collect())


@dataclass(frozen=True)
class NgramRatio:
    """Per bucket, the log of its probability in trusted texts over that in the raw corpus."""

    log_ratios: tuple[float, ...]

    def __post_init__(self):
        if len(self.log_ratios).bit_count() != 1:
            raise ValueError("The number of buckets has to be a power of two.")

    @classmethod
    def fit(
        cls,
        trusted: DataFrame,
        raw: DataFrame,
        buckets: int = 1 << 14,
        smoothing: float = 4.0,
    ) -> "NgramRatio":
        """Count every n-gram in the ``text`` of both tables. One row per bucket is collected.

        ``smoothing`` is added to both the trusted count of a bucket and the count that the raw
        corpus predicts for it. Buckets with little evidence so tend to zero, and without any
        trusted or raw text all of them are zero.
        """
        seen = _bucket_counts(trusted, buckets)
        overall = _bucket_counts(raw, buckets)
        if not overall:
            return cls((0.0,) * buckets)
        scale = sum(seen.values()) / sum(overall.values())
        pairs = (
            (seen.get(bucket, 0), scale * overall.get(bucket, 0))
            for bucket in range(buckets)
        )
        return cls(
            tuple(
                math.log((found + smoothing) / (due + smoothing))
                for found, due in pairs
            )
        )

    def score(self, text: Column) -> Column:
        """The mean log ratio over all n-grams of a text; zero if it has none."""
        # One string, folded into an array literal by the optimizer, saves a call per bucket.
        table = split(lit(",".join(f"{ratio:.4f}" for ratio in self.log_ratios)), ",")
        ratios = table.cast("array<double>")

        def ratios_of(earlier: Column, token: Column) -> Column:
            unigram, bigram = _ngram_buckets(earlier, token, len(self.log_ratios))
            return coalesce(ratios[unigram] + ratios[bigram], ratios[unigram], lit(0.0))

        def mean(hashes: Column) -> Column:
            shifted = concat(array(lit(None)), hashes)
            total = array_sum(zip_with(shifted, hashes, ratios_of), "double")
            return total / greatest(2 * size(hashes) - 1, lit(1))

        return let(transform(_tokenize(text), lambda token: F.hash(token)), mean)


def _count_repeated_words(all_words: Column, window: int) -> Column:
    """How many words lie in a window of words that occurs more than once."""

    def starts_of_repeats(ordered: Column) -> Column:
        def has_twin(item: Column, at: Column) -> Column:
            before = get(ordered, at - 1)
            after = get(ordered, at + 1)
            return (item["hash"] == before["hash"]) | (item["hash"] == after["hash"])

        return sort_array(F.filter(ordered, has_twin)["at"])

    def covered(starts: Column) -> Column:
        def added(start: Column, at: Column) -> Column:
            return least(start - get(starts, at - 1), lit(window))

        return array_sum(transform(starts, added))

    def count(hashes: Column) -> Column:
        placed = transform(
            hashes, lambda run, at: struct(run.alias("hash"), at.alias("at"))
        )
        repeats = let(let(sort_array(placed), starts_of_repeats), covered)
        return when(_count_duplicates(hashes) > 0, repeats).otherwise(0)

    return let(ngram_hashes(all_words, window), count)


def _count_duplicates(items: Column) -> Column:
    """How many items equal an earlier one."""
    return size(items) - size(array_distinct(items))


def _quality_metrics(text: Column, ratio: NgramRatio, rules: QualityRules) -> Column:
    def of_words(all_words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": size(all_words),
            "word_chars": length(concat_ws("", all_words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(all_words, rules.window_words),
        }
        longs = (value.cast("long").alias(name) for name, value in counts.items())
        return struct(*longs, ratio.score(text).alias("log_ratio"))

    return let(words(text), of_words)


def _apply_quality_rules(
    documents: DataFrame, ratio: NgramRatio, rules: QualityRules
) -> DataFrame:
    # A generator is a barrier: later filters cannot copy the costly expression and run it again.
    measures = inline(array(_quality_metrics(text_or_empty(), ratio, rules)))
    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    return (
        documents.select(pack_row(), measures)
        .withColumn("base_failed", (col("n_words") < rules.min_words) | repetitive)
        .withColumn(
            "kept", ~col("base_failed") & (col("log_ratio") >= rules.min_log_ratio)
        )
    )


def evaluate_quality(
    documents: DataFrame, ratio: NgramRatio, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add to every row its measures and its verdict, without a shuffle.

    - ``n_words``, and ``word_chars``, the code points in them.
    - ``n_symbols``: characters of ``SYMBOL``.
    - ``n_dup_lines``: lines with a word that equal an earlier line.
    - ``n_repeat_words``: words in windows found twice or more, compared by their 64-bit hashes.
    - ``log_ratio``: the score under ``ratio``.
    - ``base_failed``: too few words, or too many repeated ones.
    - ``kept``: not that, and a score at or above the threshold.

    Each row is judged alone, so null ids and repeated rows make no difference. A null or empty
    text measures zero throughout and fails for its length. Further columns pass through unless a
    result replaces them, and no documents give no rows.
    """
    judged = _apply_quality_rules(documents, ratio, rules)
    return unpack_row(
        judged, **{name: col(name) for name in judged.drop("row").columns}
    )


def drop_low_quality(
    documents: DataFrame, ratio: NgramRatio, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that ``judge_quality`` keeps, unchanged."""
    return _apply_quality_rules(documents, ratio, rules).filter("kept").select("row.*")
