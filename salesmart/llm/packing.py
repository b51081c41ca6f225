"""First-fit decreasing bin packing of tokenized documents into training sequences.

Documents are split only if they exceed the sequence length. The chunks are randomly assigned to
groups of a fixed target size, and each group is packed independently: longest chunk first, into the
first sequence with enough capacity. A tournament tree finds that sequence in log2(n) steps.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from salesmart.llm.batches import (
    sizes_to_offsets,
    expand_group_indices,
    iter_text_chunks,
)
from salesmart.llm.expressions import text_or_empty
from salesmart.llm.frames import checkpoint_table, unpack_row, pack_row
from salesmart.llm.tokens import Encoder, broadcast_tokenizer
from salesmart.session import default_settings

ID_TYPE = np.dtype("<u4")
# Limit memory use: the executor and its Python worker both hold each batch, on top of the tokenizer.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "3m"}


@dataclass(frozen=True)
class PackingSettings:
    """Sequence packing settings.

    ``end_id`` is the EOS token appended to each document. Larger groups reduce padding but use
    more memory.
    """

    max_tokens: int = 2048
    end_id: int = 1
    pad_id: int = 0
    group_pieces: int = 4096
    seed: int = 0


def _split_encoded_texts(
    encoded: pa.ListArray, settings: PackingSettings
) -> tuple[np.ndarray, dict]:
    """Split encoded texts into chunks and return each chunk's text index and output columns."""
    offsets = encoded.offsets.to_numpy()
    token_ids = np.insert(
        encoded.flatten().to_numpy(), offsets[1:], settings.end_id
    ).astype(ID_TYPE)
    doc_tokens = np.diff(offsets).astype(np.int64) + 1
    text_idx, chunk_idx = expand_group_indices(-(-doc_tokens // settings.max_tokens))
    start = chunk_idx * settings.max_tokens
    length = np.minimum(doc_tokens[text_idx] - start, settings.max_tokens)
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(length) * ID_TYPE.itemsize),
        pa.py_buffer(token_ids),
    ]
    token_bytes = pa.Array.from_buffers(pa.large_binary(), len(text_idx), buffers).cast(
        pa.binary()
    )
    return text_idx, {
        "start": start,
        "length": length,
        "doc_tokens": doc_tokens[text_idx],
        "ids": token_bytes,
    }


def tokenize_and_chunk(
    documents: DataFrame,
    settings: PackingSettings = PackingSettings(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each text, append the EOS token, and split it into chunks that fit a sequence.

    Each chunk has ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``ids`` (little-endian uint32) and ``draw`` (the document's random key). A null or empty text
    yields only the EOS token. Each row is a separate document, including duplicates and rows with
    null ids. Other columns are ignored. Empty input returns no chunks.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_broadcast.value)
        for batch in batches:
            # Give duplicate rows distinct random keys so they do not end up in the same sequence.
            random_keys = pd.Series(batch["draw"].to_numpy())
            random_keys = (
                random_keys + random_keys.groupby(random_keys).cumcount()
            ).to_numpy()
            row_offset = 0
            for texts in iter_text_chunks(batch["text"]):
                text_idx, columns = _split_encoded_texts(
                    encoder.encode(texts), settings
                )
                doc_ids = batch["doc_id"].take(row_offset + text_idx)
                chunk_keys = random_keys[row_offset + text_idx]
                yield pa.record_batch(
                    {"doc_id": doc_ids, **columns, "draw": chunk_keys}
                )
                row_offset += len(texts)

    random_key = xxhash64(lit(settings.seed), "doc_id", text_or_empty())
    texts = documents.select("doc_id", "text", random_key.alias("draw"))
    fields = StructType.fromDDL(
        "start long, length long, doc_tokens long, ids binary, draw long"
    )
    return texts.mapInArrow(tokenize_batches, StructType([texts.schema[0], *fields]))


def first_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each length, in order, to the first bin that fits. Return bin indices and offsets.

    Tree leaves store each bin's remaining capacity. Internal nodes store the max of their children.
    """
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    remaining = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for length in lengths:
        if length > capacity:
            raise ValueError(
                f"A piece of {length} tokens fits no sequence of {capacity}."
            )
        node = 1
        while node < num_leaves:
            node = 2 * node + (remaining[2 * node] < length)
        bins.append(node - num_leaves)
        offsets.append(capacity - remaining[node])
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
    return bins, offsets


def pack_chunks(
    chunks: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, packing contiguously from zero.

    Only ``length``, ``start`` and ``draw`` are read. Other columns go through the shuffle, so drop
    ``ids`` first if only the layout is needed. Ties in length are broken by the random key.
    """
    with default_settings(chunks.sparkSession, _SMALL_ARROW_BATCH_CONF):
        chunks = checkpoint_table(chunks)
    num_groups = max(-(-chunks.count() // settings.group_pieces), 1)

    def pack_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("draw", "ascending")])
        bins, offsets = first_fit(group["length"].to_pylist(), settings.max_tokens)
        sequence_ids = np.array(bins, np.int64) * num_groups + key[0].as_py()
        return pa.table(
            {"row": group["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    keyed = chunks.select(pack_row(), "length", xxhash64("draw", "start").alias("draw"))
    schema = StructType(
        [keyed.schema[0], *StructType.fromDDL("sequence_id long, offset long")]
    )
    packed = keyed.groupBy(pmod("draw", lit(num_groups)).alias("group")).applyInArrow(
        pack_group, schema
    )
    return unpack_row(packed, sequence_id=col("sequence_id"), offset=col("offset"))


def assemble_sequences(
    packed: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Return the ``length``, chunk ``offsets`` and padded token ``ids`` of each ``sequence_id``.

    Sequences are padded to ``max_tokens``, except those whose length is a power of two.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        sort_array(collect_list(struct("offset", F.hex("ids").alias("ids")))).alias(
            "pieces"
        ),
    )
    pad_length = when(
        bit_count("length") > 1, settings.max_tokens - col("length")
    ).otherwise(0)
    pad_hex = lit(np.array(settings.pad_id, ID_TYPE).tobytes().hex())
    token_ids = unhex(
        concat(array_join("pieces.ids", ""), repeat(pad_hex, pad_length.cast("int")))
    )
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", "length", offsets, token_ids.alias("ids"))
