"""Dense text features for the toxicity model."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesmart.llm.batches import Words, as_list_array, as_numpy, sizes_to_offsets

# English seed lexicons. Additional terms, in any language, are learned from the corpus labels.
INSULTS = (
    "asshole bastard bitch cretin dumb dumbass fool idiot idiots imbecile jerk loser losers moron "
    "morons scum scumbag stupid ugly useless worthless"
).split()
PROFANITY = (
    "bullshit crap damn fuck fucked fucker fucking piss shit shitty stfu wtf".split()
)
THREATS = "choke destroy die hate hurt kill murder punch shoot stab strangle".split()
# Second-person words in English, German, Spanish and French.
SECOND_PERSON = (
    "you your yours yourself you're u ur du dich dir dein deine euch "
    "tú tu te usted ustedes vosotros toi ton tes vous votre"
).split()

# Digits and symbols substituted for letters to evade filters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
# Matches a digit or symbol between letters, letters separated by dots or dashes, or a tripled vowel.
OBFUSCATION_PATTERN = r"\pL[013457@$*]+\pL|(\pL[._-]){2}\pL|aaa|eee|iii|ooo|uuu"

STEM_LENGTHS = (4, 6)
NUM_TIERS = 3
PROXIMITY_WINDOW_WORDS = 5
BURST_WINDOW_WORDS = 100


def _normalize_words(vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase, trim punctuation and deobfuscate; return the words and an obfuscation mask."""
    normalized = pc.utf8_lower(vocabulary)
    has_symbols = pc.invert(pc.utf8_is_alnum(normalized))
    stripped = pc.replace_substring_regex(
        normalized.filter(has_symbols), r"^[^\pL\pN]+|[^\pL\pN\pM]+$", ""
    )
    normalized = pc.replace_with_mask(normalized, has_symbols, stripped)

    is_obfuscated = pc.match_substring_regex(normalized, OBFUSCATION_PATTERN)
    deobfuscated = pc.replace_substring_regex(
        normalized.filter(is_obfuscated), "[._-]", ""
    )
    for symbol, letter in LEETSPEAK_MAP.items():
        deobfuscated = pc.replace_substring(deobfuscated, symbol, letter)
    for vowel in "aeiou":
        deobfuscated = pc.replace_substring_regex(deobfuscated, f"{vowel}{{3,}}", vowel)
    return pc.replace_with_mask(normalized, is_obfuscated, deobfuscated), as_numpy(
        is_obfuscated
    )


def _words_and_stems(normalized: pa.Array) -> list[pa.Array]:
    """Return the words and their stems. A stem is a prefix plus ``*``, covering all inflections."""
    wildcard = pa.scalar("*", normalized.type)
    separator = pa.scalar("", normalized.type)
    stems = (pc.utf8_slice_codeunits(normalized, 0, length) for length in STEM_LENGTHS)
    return [
        normalized,
        *(pc.binary_join_element_wise(stem, wildcard, separator) for stem in stems),
    ]


def extract_distinct_terms(texts: pa.Array) -> pa.ListArray:
    """Return each text's distinct words and stems, the candidate terms for a learned lexicon."""
    words = Words.of(texts)
    forms = _words_and_stems(_normalize_words(words.vocabulary)[0])
    terms = pa.concat_arrays(forms).dictionary_encode()
    term_codes = terms.indices.to_numpy().reshape(len(forms), len(words.vocabulary))[
        :, words.codes
    ]
    text_indices, term_indices = np.divmod(
        np.unique(words.owners() << 32 | term_codes), 1 << 32
    )
    offsets = sizes_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    return as_list_array(terms.dictionary.take(term_indices).cast(pa.string()), offsets)


def _count_flags_in_window(
    flags: np.ndarray, positions: np.ndarray, radius: int, words: Words
) -> np.ndarray:
    """Count the flagged words within ``radius`` of each position, without crossing text boundaries."""
    text_indices = np.searchsorted(words.bounds, positions, side="right") - 1
    starts = np.maximum(positions - radius, words.bounds[text_indices])
    ends = np.minimum(positions + radius + 1, words.bounds[text_indices + 1])
    flagged = np.flatnonzero(flags)
    return np.searchsorted(flagged, ends) - np.searchsorted(flagged, starts)


def extract_dense_features(
    texts: pa.Array, lexicon: Mapping[str, int]
) -> dict[str, np.ndarray]:
    """Return each feature's values per text. ``lexicon`` maps learned terms to 1-based tiers."""
    words = Words.of(texts)
    text_indices = words.owners()
    word_counts = np.maximum(np.diff(words.bounds), 1)
    normalized, is_obfuscated = _normalize_words(words.vocabulary)

    def match_words(word_list: list[str]) -> np.ndarray:
        return as_numpy(pc.is_in(normalized, pa.array(word_list, normalized.type)))[
            words.codes
        ]

    def count_per_text(selection: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[selection], minlength=len(texts))

    terms = pa.array(lexicon.keys(), normalized.type)
    tiers = np.array([*lexicon.values(), 0], np.int8)
    term_indices = (
        pc.index_in(form, terms).fill_null(-1).to_numpy()
        for form in _words_and_stems(normalized)
    )
    word_tiers = np.max([tiers[indices] for indices in term_indices], axis=0)[
        words.codes
    ]
    hits = {
        "insult": match_words(INSULTS),
        "profanity": match_words(PROFANITY),
        "threat": match_words(THREATS),
    }
    hits["abuse"] = hits["insult"] | hits["profanity"] | (word_tiers > 1)
    hits |= {f"tier{level}": word_tiers >= level for level in range(1, NUM_TIERS + 1)}

    features = {"log_words": np.log(word_counts)}
    for name, flags in hits.items():
        features |= {
            f"{name}_count": (counts := count_per_text(flags)),
            f"{name}_density": counts / word_counts,
        }

    # The peak window count captures bursts of abuse that a long text's overall density would dilute.
    abuse_positions = np.flatnonzero(hits["abuse"])
    is_second_person = match_words(SECOND_PERSON)
    features["abuse_burst"] = np.zeros(len(texts))
    window_counts = _count_flags_in_window(
        hits["abuse"], abuse_positions, BURST_WINDOW_WORDS, words
    )
    np.maximum.at(features["abuse_burst"], text_indices[abuse_positions], window_counts)
    targeted = abuse_positions[
        _count_flags_in_window(
            is_second_person, abuse_positions, PROXIMITY_WINDOW_WORDS, words
        )
        > 0
    ]
    features["aimed_count"] = count_per_text(targeted)
    features["aimed_share"] = count_per_text(targeted) / np.maximum(
        features["abuse_count"], 1
    )
    features["second_person_rate"] = count_per_text(is_second_person) / word_counts
    is_repeat = (np.diff(words.codes) == 0) & (np.diff(text_indices) == 0)
    features["repetition_rate"] = (
        count_per_text(np.flatnonzero(is_repeat)) / word_counts
    )

    style_flags = {
        "capitals": as_numpy(pc.utf8_is_upper(words.vocabulary)),
        "exclamation": as_numpy(pc.match_substring(words.vocabulary, "!")),
        "punctuation_run": as_numpy(
            pc.match_substring_regex(words.vocabulary, "[!?#*%&$]{2}")
        ),
        "symbol": as_numpy(pc.equal(normalized, "")),
        "obfuscation": is_obfuscated,
    }
    rates = {
        f"{name}_rate": count_per_text(flags[words.codes]) / word_counts
        for name, flags in style_flags.items()
    }
    return features | rates
