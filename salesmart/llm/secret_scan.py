"""Pattern- and entropy-based secret detection in text, using Spark built-ins.

Three regexes match password and token assignments, access key ids and long hexadecimal strings.
In addition, each long run of a character class is a candidate. A sliding window scans it, updating
character counts and Shannon entropy incrementally. A candidate is a secret if any window reaches
the entropy threshold for its class and no allow-list pattern matches it.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    concat,
    flatten,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from salesmart.llm.expressions import let, running_sums, text_or_empty

_ASSIGNMENT_PATTERN = (
    r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
_VALUE_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"

# (search pattern, validation pattern) per kind. A match that fails validation still consumes text.
SECRET_PATTERNS = {
    "assign": (
        f"{_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}+",
        f"^{_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{12}}",
    ),
    "access": ("AKIA[A-Z0-9]{14,}", ""),
    "hex": ("[0-9a-f]{16,}", ""),
}

# Known false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    # numbers
    r"^[0-9]+$",
    # UUIDs
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    # word-based identifiers and paths: snake_case, camelCase, CONSTANTS, with delimited numbers
    r"^(?:[A-Z]?[a-z]{2,}+|[/_+-][0-9]*+)++$",
    r"^[A-Z/_+-]+$",
    # placeholders and sequential characters
    r"(?i)example|sample|placeholder|changeme|redacted|abcdefgh|01234567",
)


@dataclass(frozen=True)
class CharacterClass:
    """Entropy rule that flags a run of ``alphabet`` if any ``window`` reaches ``min_bits``."""

    name: str
    alphabet: str
    window: int
    min_bits: float


# Thresholds are about two standard deviations below the mean entropy of a uniformly random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.1),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    return f"[{re.escape(alphabet)}]{{{min_length},}}"


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``start`` and ``value``.

    Spark does not return match offsets, so they are derived from cumulative match and gap lengths.
    """

    def locate_matches(matches: Column) -> Column:
        def add_start_offsets(ends: Column) -> Column:
            def build_match(value: Column, i: Column) -> Column:
                return struct(
                    (ends[i] - length(value)).alias("start"), value.alias("value")
                )

            return transform(matches, build_match)

        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )
        matches_with_offsets = let(let(lengths, running_sums), add_start_offsets)
        return when(size(matches) > 0, matches_with_offsets).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def max_window_entropy(
    candidate: Column, char_class: CharacterClass, enough: float = math.inf
) -> Column:
    """Return the maximum sliding-window entropy of a ``char_class`` run, in bits per character.

    A window's entropy is log2(window) - mass / window, where ``mass`` is the sum of c * log2(c)
    over its character counts. Each step changes two counts, so only two terms need updating.
    Updates stop at the first window that reaches ``enough`` bits, which avoids counting the rest
    of a long encoded blob.
    """

    def xlog2x(count: Column) -> Column:
        return count * log2(greatest(count, lit(1)))

    def compute_mass_delta(counts: Column, code: Column, increment: int) -> Column:
        count = get(counts, code)
        return zeroifnull(xlog2x(count + increment) - xlog2x(count))

    def build_state(counts: Column, mass: Column, min_mass: Column) -> Column:
        return struct(
            counts.alias("counts"), mass.alias("mass"), min_mass.alias("least")
        )

    def compute_min_mass(codes: Column) -> Column:
        def slide_window(acc: Column, i: Column) -> Column:
            incoming = codes[i]
            outgoing = coalesce(get(codes, i - char_class.window), lit(-1))
            delta = compute_mass_delta(acc["counts"], incoming, 1) + compute_mass_delta(
                acc["counts"], outgoing, -1
            )
            mass = acc["mass"] + when(incoming != outgoing, delta).otherwise(0.0)
            counts = transform(
                acc["counts"],
                lambda n, code: n
                + (code == incoming).cast("int")
                - (code == outgoing).cast("int"),
            )
            full_window_mass = when(i + 1 >= char_class.window, mass)
            next_state = build_state(
                counts, mass, least(acc["least"], full_window_mass)
            )
            is_done = (
                acc["least"]
                <= (math.log2(char_class.window) - enough) * char_class.window
            )
            return when(is_done, acc).otherwise(next_state)

        initial_state = build_state(
            array_repeat(lit(0), len(char_class.alphabet)), lit(0.0), lit(math.inf)
        )
        return aggregate(
            sequence(lit(0), size(codes) - 1), initial_state, slide_window
        )["least"]

    alphabet = lit(char_class.alphabet)
    codes = transform(split(candidate, ""), lambda char: instr(alphabet, char) - 1)
    return F.round(
        log2(lit(char_class.window)) - let(codes, compute_min_mass) / char_class.window,
        9,
    )


def _as_spans(
    matches: Column, kind: str, rank: int, offset: Column | int = 0
) -> Column:
    def build_span(match: Column) -> Column:
        start = match["start"] + offset
        fields = {
            "start": start,
            "rank": lit(rank),
            "end": start + length(match["value"]),
        }
        return struct(
            *(v.alias(name) for name, v in fields.items()), lit(kind).alias("kind")
        )

    return transform(matches, build_span)


def find_secret_spans(
    text: Column,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return the ``kind``, ``start`` and ``end`` of every secret in a non-null text.

    Offsets are zero-based code point positions with exclusive ends, and an assignment's span
    includes its key. Spans are sorted by start, then by kind in declaration order; spans of
    different kinds may overlap. The allow-list contains Java regexes and never suppresses a
    ``SECRET_PATTERNS`` match.
    """
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"

    def find_pattern_spans(rank: int, kind: str) -> Column:
        pattern, validation_pattern = SECRET_PATTERNS[kind]
        valid_matches = F.filter(
            _find_matches(text, pattern),
            lambda match: match["value"].rlike(validation_pattern),
        )
        return _as_spans(valid_matches, kind, rank)

    def find_entropy_spans(
        run: Column, rank: int, char_class: CharacterClass
    ) -> Column:
        def is_secret(match: Column) -> Column:
            entropy = max_window_entropy(
                match["value"], char_class, enough=char_class.min_bits
            )
            return ~match["value"].rlike(allow_pattern) & (
                entropy >= char_class.min_bits
            )

        candidates = _find_matches(
            run["value"], _build_run_pattern(char_class.alphabet, char_class.window)
        )
        return _as_spans(
            F.filter(candidates, is_secret), char_class.name, rank, run["start"]
        )

    def scan_run(run: Column) -> Column:
        ranked = enumerate(char_classes, len(SECRET_PATTERNS))
        return concat(
            *(find_entropy_spans(run, rank, char_class) for rank, char_class in ranked)
        )

    span_arrays = [find_pattern_spans(*ranked) for ranked in enumerate(SECRET_PATTERNS)]
    if char_classes:
        # Match the combined alphabet so one pass finds the runs containing every class's candidates.
        alphabet = "".join(
            sorted(
                {char for char_class in char_classes for char in char_class.alphabet}
            )
        )
        runs = _find_matches(
            text,
            _build_run_pattern(
                alphabet, min(char_class.window for char_class in char_classes)
            ),
        )
        span_arrays.append(flatten(transform(runs, scan_run)))
    return transform(
        sort_array(concat(*span_arrays)),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def scan_secrets(
    documents: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a ``secrets`` column by applying ``find_secret_spans`` to each text, without a shuffle.

    A null or empty text yields no spans. Rows are scanned independently, so null ids and duplicate
    rows have no effect. An existing ``secrets`` column is overwritten; other columns are preserved.
    """
    return documents.withColumn(
        "secrets", find_secret_spans(text_or_empty(), char_classes, allow_list)
    )
