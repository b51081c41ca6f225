"""Passage extraction for substring deduplication.

A *paragraph* is a line of at least ``min_words`` words. Its MinHash bands are used to find near
duplicates, but this misses passages copied into the middle of a line or across line breaks. To
detect those, each sliding *window* of ``min_words`` words has an *anchor*: the minimum hash of its
n-grams of ``anchor_words`` words (winnowing; Schleimer et al., 2003). Consecutive windows with the
same anchor form an *anchored span* (or *stretch*). Identical windows thus fall in spans with the
same anchor regardless of position, and there are about ten times fewer spans than windows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from salesmart.llm.batches import (
    Words,
    as_list_array,
    sizes_to_offsets,
    rolling_hashes,
    splitmix64_finalize,
    expand_group_indices,
    iter_text_chunks,
)
from salesmart.llm.expressions import document_key


@dataclass(frozen=True)
class PassageSettings:
    """Passage extraction and MinHash LSH settings.

    Paragraphs at or above the Jaccard ``similarity`` collide with probability at least ``recall``.
    Shorter anchors give fewer spans but more false positives, which share an anchor but no window.
    """

    min_words: int = 50
    anchor_words: int = 32
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999
    max_hashes: int = 128
    tile_rows: int = 512

    def __post_init__(self):
        if not 0 < self.shingle_words <= self.anchor_words <= self.min_words:
            raise ValueError(
                "A shingle must fit into an anchor, and an anchor into a paragraph."
            )

    def banding(self) -> tuple[int, int]:
        """Return the most selective (bands, rows per band) that meets the target recall."""
        for rows in range(self.max_hashes, 0, -1):
            miss_prob = 1 - self.similarity**rows
            bands = (
                math.ceil(math.log(1 - self.recall) / math.log(miss_prob))
                if 0 < miss_prob < 1
                else 1
            )
            if bands * rows <= self.max_hashes and miss_prob**bands <= 1 - self.recall:
                return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}."
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of the ``width`` values starting at each index."""
    values, current_width = values.copy(), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values[:-step] = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _prefix_sums(shingles: np.ndarray) -> np.ndarray:
    """Compute two prefix sums of the shingle hashes, so any span's digest takes two lookups."""
    sums = np.zeros((len(shingles) + 1, 2), np.uint64)
    sums[1:, 0], sums[1:, 1] = np.cumsum(shingles), np.cumsum(
        splitmix64_finalize(shingles)
    )
    return sums


def _describe_spans(
    starts: np.ndarray,
    ends: np.ndarray,
    prefix_sums: np.ndarray,
    text_offsets: np.ndarray,
    shingle_words: int,
) -> tuple[np.ndarray, dict]:
    """Return each span's text index, along with its word offsets in that text and its digest."""
    digest_bytes = pa.py_buffer(
        (prefix_sums[ends - shingle_words + 1] - prefix_sums[starts]).ravel()
    )
    digests = pa.Array.from_buffers(pa.binary(16), len(starts), [None, digest_bytes])
    text_idx = np.searchsorted(text_offsets, starts, side="right") - 1
    return text_idx, {
        "start": (starts - text_offsets[text_idx]).astype(np.int32),
        "end": (ends - text_offsets[text_idx]).astype(np.int32),
        "digest": digests.cast(pa.binary()),
    }


def _find_anchored_spans(
    prefix_sums: np.ndarray, text_offsets: np.ndarray, settings: PassageSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and anchor hash of each anchored span."""
    shingles_per_anchor = settings.anchor_words - settings.shingle_words + 1
    hashes = (np.roll(prefix_sums[:, 0], -shingles_per_anchor) - prefix_sums[:, 0])[:-1]
    text_idx, _ = expand_group_indices(np.diff(text_offsets))
    window_starts = np.flatnonzero(
        np.arange(len(text_idx)) + settings.min_words <= text_offsets[text_idx + 1]
    )
    anchors = _sliding_minimum(hashes, settings.min_words - settings.anchor_words + 1)[
        window_starts
    ]
    is_boundary = np.ones(len(window_starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(window_starts) > 1) | (np.diff(anchors) != 0)
    is_first = is_boundary[:-1]
    is_last = is_boundary[1:]
    return (
        window_starts[is_first],
        window_starts[is_last] + settings.min_words,
        anchors[is_first].view(np.int64),
    )


def _minhash_band_keys(
    shingles: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    settings: PassageSettings,
) -> np.ndarray:
    """Compute MinHash band keys for paragraphs of ``counts`` shingles beginning at ``starts``."""
    paragraph_idx, shingle_idx = expand_group_indices(counts)
    hashes = shingles[starts[paragraph_idx] + shingle_idx].astype(np.uint32)
    offsets = sizes_to_offsets(counts)[:-1]
    bands, rows = settings.banding()
    multipliers = (
        splitmix64_finalize(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    keys = np.empty((len(starts), bands), np.uint64)
    for band, band_multipliers in enumerate(multipliers.reshape(bands, rows)):
        key = np.full(len(starts), band << 32, np.uint64)
        for multiplier in band_multipliers:
            key = splitmix64_finalize(
                key + np.minimum.reduceat(hashes * multiplier, offsets)
            )
        keys[:, band] = key
    return keys.view(np.int64)


def _extract_batch_passages(
    texts: pa.Array, settings: PassageSettings
) -> tuple[np.ndarray, dict]:
    """Return the text indices and output columns of all paragraphs, then all anchored spans."""
    lines = pc.split_pattern(texts, "\n")
    words = Words.of(lines.flatten())
    text_offsets = words.bounds[lines.offsets.to_numpy()]
    shingles = rolling_hashes(words.hashes(), settings.shingle_words)
    prefix_sums = _prefix_sums(shingles)
    span_starts, span_ends, anchors = _find_anchored_spans(
        prefix_sums, text_offsets, settings
    )

    long_lines = np.flatnonzero(np.diff(words.bounds) >= settings.min_words)
    paragraph_starts = words.bounds[long_lines]
    paragraph_ends = words.bounds[long_lines + 1]
    shingle_counts = paragraph_ends - paragraph_starts - settings.shingle_words + 1
    band_keys = _minhash_band_keys(shingles, paragraph_starts, shingle_counts, settings)

    starts = np.concatenate([paragraph_starts, span_starts])
    ends = np.concatenate([paragraph_ends, span_ends])
    text_idx, columns = _describe_spans(
        starts, ends, prefix_sums, text_offsets, settings.shingle_words
    )
    band_offsets = (
        np.minimum(np.arange(len(starts) + 1), len(paragraph_starts))
        * band_keys.shape[1]
    )
    return text_idx, {
        **columns,
        "bands": as_list_array(band_keys.ravel(), band_offsets),
        "anchor": pa.concat_arrays(
            [pa.nulls(len(paragraph_starts), pa.int64()), pa.array(anchors)]
        ),
    }


def _extract_batch_windows(
    texts: pa.Array, spans: pa.ListArray, settings: PassageSettings
) -> tuple[np.ndarray, dict]:
    """Return the text index and output columns of every window in the given anchored spans."""
    words = Words.of(texts)
    prefix_sums = _prefix_sums(rolling_hashes(words.hashes(), settings.shingle_words))
    span_starts, span_ends = (
        spans.flatten().field(name).to_numpy() for name in ("start", "end")
    )
    span_text_idx, _ = expand_group_indices(spans.value_lengths().to_numpy())
    start_limits = span_ends - settings.min_words + 1
    span_idx, window_idx = expand_group_indices(start_limits - span_starts)
    starts = (words.bounds[span_text_idx] + span_starts)[span_idx] + window_idx
    ends = starts + settings.min_words
    text_idx, columns = _describe_spans(
        starts, ends, prefix_sums, words.bounds, settings.shingle_words
    )
    return text_idx, {
        **columns,
        "reach": np.maximum(columns["end"], start_limits[span_idx]),
    }


def extract_passages(documents: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return one row per passage, with its ``document`` key and ``start`` and ``end`` word offsets.

    Passages with the same shingles have the same 128-bit ``digest``. Paragraphs have ``bands``,
    while anchored spans have an ``anchor`` instead.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_text_chunks(batch["text"]):
                text_idx, columns = _extract_batch_passages(texts, settings)
                yield pa.record_batch(
                    {
                        "document": batch["document"].take(row_offset + text_idx),
                        **columns,
                    }
                )
                row_offset += len(texts)

    texts = documents.select(document_key().alias("document"), "text")
    fields = "start int, end int, digest binary, bands array<long>, anchor long"
    return texts.mapInArrow(
        process_batches, StructType([texts.schema[0], *StructType.fromDDL(fields)])
    )


def extract_windows(documents: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return one row per window in the anchored spans (``stretches``) of each ``document``.

    The input must also have ``text``. Each window has ``start``, ``end``, ``digest`` and ``reach``:
    the first offset where a later window can start without overlapping it or belonging to its span.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_text_chunks(batch["text"]):
                batch_slice = batch.slice(row_offset, len(texts))
                text_idx, columns = _extract_batch_windows(
                    texts, batch_slice["stretches"], settings
                )
                yield pa.record_batch(
                    {"document": batch_slice["document"].take(text_idx), **columns}
                )
                row_offset += len(texts)

    texts = documents.select("document", "text", "stretches")
    fields = StructType.fromDDL("start int, end int, digest binary, reach int")
    return texts.mapInArrow(process_batches, StructType([texts.schema[0], *fields]))
