"""Batch tokenization with a byte-level BPE vocabulary, caching the ids of each distinct word."""

import os
from collections.abc import Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from salesmart.llm.batches import as_list_array, sizes_to_offsets

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# A task clears its cache of tokenized chunks once it exceeds this many entries.
REMEMBERED_CHUNKS = 1_500_000


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a ``tokenizers`` file to the executors, by default one from ``$TOKENIZER_DIR``."""
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    definition = file.read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(definition)
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and not pre_tokenizer.add_prefix_space
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    tokens_are_literal = all(
        token.content.isascii() and not (token.lstrip or token.rstrip)
        for token in added_tokens
    )
    if (
        not (is_plain_byte_level and pre_tokenizer.use_regex and tokens_are_literal)
        or tokenizer.normalizer
    ):
        raise ValueError(
            f"{file} is not a byte-level tokenizer that leaves texts unchanged."
        )
    return spark.sparkContext.broadcast(definition)


def _chunk_starts(data: np.ndarray) -> np.ndarray:
    """Mark the byte offsets where the byte-level pre-tokenizer always splits; no token spans them.

    These are a space or line feed before a visible character, a visible character after a line
    feed, and a period or comma after a lowercase letter. Lead bytes C2 and E1 to E3 are excluded
    because they can start other Unicode whitespace. A missed split only affects performance.
    """
    prev_byte, next_byte = data[:-1], data[1:]
    is_visible = (
        (next_byte > 0x20)
        & (next_byte != 0xC2)
        & ((next_byte < 0xE1) | (next_byte > 0xE3))
    )
    is_line_start = (prev_byte == ord("\n")) & is_visible
    is_lowercase = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    starts = np.zeros(len(data) + 1, bool)
    starts[:-2] = is_line_start | ((prev_byte == ord(" ")) & is_visible)
    starts[1:-1] |= is_line_start | (
        is_lowercase & ((next_byte == ord(".")) | (next_byte == ord(",")))
    )
    return starts


class Encoder:
    """A much faster, cached equivalent of ``Tokenizer.encode(text, add_special_tokens=False).ids``."""

    def __init__(self, definition: str, special_tokens: Sequence[str] = ()):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.add_special_tokens(list(special_tokens))
        vocabulary = self.tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
        data = b"".join(texts.cast(pa.large_binary()).to_pylist())
        starts = _chunk_starts(np.frombuffer(data, np.uint8))
        # A special token changes how the preceding whitespace splits, so don't chunk texts with one.
        for token in self.tokenizer.get_added_tokens_decoder().values():
            if token.content.encode() in data:
                for text_index in np.flatnonzero(
                    pc.match_substring(texts, token.content)
                ):
                    starts[text_offsets[text_index] : text_offsets[text_index + 1]] = (
                        False
                    )
        # Discard any split at a text's last byte: it was based on the next text's first byte.
        starts[text_offsets - 1] = False
        starts[text_offsets] = True
        chunk_offsets = np.flatnonzero(starts)
        buffers = pa.py_buffer(chunk_offsets), pa.py_buffer(data)
        chunks = pa.LargeStringArray.from_buffers(
            len(chunk_offsets) - 1, *buffers
        ).dictionary_encode()
        ids = self._recall(chunks.dictionary).take(chunks.indices)
        return as_list_array(
            ids.flatten(),
            ids.offsets.to_numpy()[np.searchsorted(chunk_offsets, text_offsets)],
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, including special tokens."""
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def _recall(self, chunks: pa.Array) -> pa.ListArray:
        if len(self._chunks) > REMEMBERED_CHUNKS:
            self._forget()
        cache_indices = (
            pc.index_in(chunks, self._chunks).fill_null(-1).to_numpy().copy()
        )
        cache_misses = chunks.filter(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(
                len(cache_misses)
            )
            self._chunks = pa.concat_arrays([self._chunks, cache_misses])
            self._ids = pa.concat_arrays([self._ids, self._tokenize(cache_misses)])
        return self._ids.take(cache_indices)

    def _tokenize(self, chunks: pa.Array) -> pa.ListArray:
        """Tokenize chunks in batches, then split the ids back into chunks by byte offset."""
        options = {"is_pretokenized": True, "add_special_tokens": False}
        batches = batched(chunks.to_pylist(), 256)
        encodings = (
            self.tokenizer.encode_batch_fast([batch], **options)[0] for batch in batches
        )
        ids = np.concatenate(
            [np.array(encoding.ids, np.int32) for encoding in encodings]
        )
        chunk_offsets = sizes_to_offsets(pc.binary_length(chunks).to_numpy())
        return as_list_array(
            ids,
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), chunk_offsets),
        )
