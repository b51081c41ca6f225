"""Format conversations as prefix trees so that shared prefixes are trained on only once.

Sorting conversations by their turns gives the depth-first order of their prefix tree. Each one then
reuses the prefix it shares with the previous conversation and appends only its remaining turns. The
sort uses range partitioning, so a very common prefix is spread across many tasks, each of which
repeats it once per tree.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesmart.llm.batches import as_numpy, iter_text_chunks
from salesmart.llm.chat_template import ChatTemplate
from salesmart.llm.tokens import Encoder, broadcast_tokenizer

_TREE_SCHEMA = """
    input_ids array<int>,
    position_ids array<int>,
    loss_mask array<boolean>,
    nodes array<struct<
        start: int, end: int, uses: int, ancestors: array<struct<start: int, end: int>>
    >>,
    conversations array<struct<conv_id: {id_type}, last_node: int>>
"""
# Approximate number of tokens per output record batch.
_BATCH_TOKENS = 1 << 19


@dataclass(frozen=True)
class _Turn:
    """A turn's token ids, including markers, and the slice that contributes to the loss."""

    ids: np.ndarray
    trained: slice


@dataclass
class _Node:
    turn: _Turn
    start: int
    ancestors: list[tuple[int, int]]
    uses: int = 0

    @property
    def end(self) -> int:
        return self.start + len(self.turn.ids)

    def lineage(self) -> list[tuple[int, int]]:
        """Return the merged spans of this node and its ancestors, which its children attend to."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return [*self.ancestors[:-1], (self.ancestors[-1][0], self.end)]
        return [*self.ancestors, (self.start, self.end)]


@dataclass
class _Tree:
    nodes: list[_Node] = field(default_factory=list)
    conversations: list[tuple] = field(default_factory=list)
    last_path: list[int] = field(default_factory=list)

    @property
    def size(self) -> int:
        return self.nodes[-1].end if self.nodes else 0

    def shared_turns(self, turns: list[_Turn]) -> int:
        pairs = enumerate(zip(self.last_path, turns))
        mismatches = (
            i
            for i, (node_idx, t) in pairs
            if not np.array_equal(self.nodes[node_idx].turn.ids, t.ids)
        )
        return next(mismatches, min(len(self.last_path), len(turns)))

    def has_room(self, turns: list[_Turn], max_tokens: int) -> bool:
        prefix_len = self.shared_turns(turns)
        n_new_tokens = sum(len(turn.ids) for turn in turns[prefix_len:])
        fits = n_new_tokens == 0 or self.size + n_new_tokens <= max_tokens
        return prefix_len > 0 and fits and len(self.conversations) < max_tokens

    def add(self, conv_id: object, turns: list[_Turn]) -> None:
        path = self.last_path[: self.shared_turns(turns)]
        for turn in turns[len(path) :]:
            ancestors = self.nodes[path[-1]].lineage() if path else []
            path.append(len(self.nodes))
            self.nodes.append(_Node(turn, self.size, ancestors))
        for node_idx in path:
            self.nodes[node_idx].uses += 1
        self.conversations.append((conv_id, path[-1]))
        self.last_path = path

    def as_row(self) -> dict:
        position_ids = np.empty(self.size, np.int32)
        loss_mask = np.zeros(self.size, bool)
        for node in self.nodes:
            n_prefix_tokens = sum(end - start for start, end in node.ancestors)
            position_ids[node.start : node.end] = n_prefix_tokens + np.arange(
                len(node.turn.ids)
            )
            loss_mask[node.start : node.end][node.turn.trained] = True
        return {
            "input_ids": np.concatenate([node.turn.ids for node in self.nodes]),
            "position_ids": position_ids,
            "loss_mask": loss_mask,
            "nodes": [
                (node.start, node.end, node.uses, node.ancestors) for node in self.nodes
            ],
            "conversations": self.conversations,
        }


def _tokenize_turns(
    turns: pa.StructArray, encoder: Encoder, template: ChatTemplate
) -> Iterator[_Turn]:
    def encode_field(name: str) -> Iterator[np.ndarray]:
        for chunk in iter_text_chunks(turns.field(name)):
            yield from as_numpy(encoder.encode(chunk))

    start_ids, sep_ids, end_ids = (
        [encoder.tokenizer.token_to_id(m)] for m in template.markers
    )
    trained_flags = as_numpy(turns.field("trained"))
    for role_ids, text_ids, is_trained in zip(
        encode_field("role"), encode_field("text"), trained_flags
    ):
        ids = np.concatenate(
            [start_ids, role_ids, sep_ids, text_ids, end_ids], dtype=np.int32
        )
        yield _Turn(ids, slice(len(role_ids) + 2, -1) if is_trained else slice(0))


def _build_trees(
    batches: Iterator[pa.RecordBatch],
    encoder: Encoder,
    template: ChatTemplate,
    max_tokens: int,
) -> Iterator[_Tree]:
    tree = _Tree()
    for batch in batches:
        all_turns = _tokenize_turns(batch["turns"].flatten(), encoder, template)
        turn_counts = batch["turns"].value_lengths().to_pylist()
        for conv_id, n_turns in zip(batch["conv_id"].to_pylist(), turn_counts):
            turns = list(islice(all_turns, n_turns))
            if tree.nodes and not tree.has_room(turns, max_tokens):
                yield tree
                tree = _Tree()
            tree.add(conv_id, turns)
    if tree.nodes:
        yield tree


def _sort_depth_first(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Collect escaped ``turns`` per ``conv_id``, sorted so that shared prefixes are adjacent."""
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    sorted_turns = sort_array(collect_list(struct(isnull("turn"), "turn", role, text)))
    escaped_turns = transform(
        "turns",
        lambda turn: struct(
            template.escape(turn["role"]).alias("role"),
            template.escape(turn["text"]).alias("text"),
            (turn["role"] == template.trained_role).alias("trained"),
        ),
    )
    return (
        turns_df.groupBy("conv_id")
        .agg(sorted_turns.alias("turns"))
        .withColumn(
            "path", transform("turns", lambda t: xxhash64(t["role"], t["text"]))
        )
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .select("conv_id", escaped_turns.alias("turns"))
    )


def format_prefix_trees(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_tokens: int = 16384,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Build one training sequence per prefix tree.

    The input columns are ``conv_id``, ``turn``, ``role`` and ``text``. The output columns are:

    - ``input_ids``: the token ids of each turn in the tree, stored once in depth-first order.
      Template markers missing from the vocabulary are assigned ids after its last entry.
    - ``position_ids``: each token's position within the conversations that contain it.
    - ``loss_mask``: true for the text tokens of the trained role.
    - ``nodes``: for each turn, its ``start`` and ``end`` offsets; ``uses``, the number of
      conversations that share it, for loss weighting; and ``ancestors``, the spans its tokens
      attend to in addition to earlier tokens in the same turn.
    - ``conversations``: each ``conv_id``, with the index of its ``last_node``.

    ``max_tokens`` limits both the tokens and the conversations per tree. A longer conversation gets
    its own tree instead of being truncated. Tree boundaries also depend on partitioning, but the
    decoded content of each conversation does not.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Rows are ordered by ``turn`` (nulls last), then by role and text; duplicate rows become repeated
    turns. Extra columns are ignored, and empty input produces empty output.
    """
    tokenizer_broadcast = broadcast_tokenizer(turns_df.sparkSession, tokenizer_path)
    conversations_df = _sort_depth_first(turns_df, template)
    schema = StructType.fromDDL(
        _TREE_SCHEMA.format(id_type=conversations_df.dtypes[0][1])
    )
    arrow_schema = to_arrow_schema(schema)

    def build_tree_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_broadcast.value, template.markers)
        rows, n_tokens = [], 0
        for tree in _build_trees(batches, encoder, template, max_tokens):
            rows.append(tree.as_row())
            if (n_tokens := n_tokens + tree.size) >= _BATCH_TOKENS:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, n_tokens = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return conversations_df.mapInArrow(build_tree_batches, schema)


def _decode_tree(tree: pa.StructScalar, encoder: Encoder) -> Iterator[tuple]:
    """Yield (conv_ids, formatted text, trained texts) for each distinct conversation in a tree."""
    ids = as_numpy(tree["input_ids"].values)
    loss_mask = as_numpy(tree["loss_mask"].values)
    conv_ids_by_node: dict[int, list] = {}
    for conversation in tree["conversations"].as_py():
        conv_ids_by_node.setdefault(conversation["last_node"], []).append(
            conversation["conv_id"]
        )
    for last_node, conv_ids in conv_ids_by_node.items():
        node = tree["nodes"][last_node].as_py()
        spans = [*node["ancestors"], node]
        indices = np.concatenate(
            [np.arange(span["start"], span["end"]) for span in spans]
        )
        # Every conversation starts with a marker, so odd-indexed segments contribute to the loss.
        segments = np.split(
            ids[indices], np.flatnonzero(np.diff(loss_mask[indices])) + 1
        )
        texts = [encoder.decode(segment) for segment in segments]
        yield conv_ids, "".join(texts), texts[1::2]


def decode_conversations(
    trees_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Decode trees as a model would see them, using the attention spans and the loss mask.

    Return one row per ``conv_id`` with its ``formatted`` text and its unescaped ``turns`` and
    ``trained_texts``.
    """
    tokenizer_broadcast = broadcast_tokenizer(trees_df.sparkSession, tokenizer_path)
    ids_type = trees_df.select("conversations.conv_id").dtypes[0][1]
    schema = StructType.fromDDL(
        f"conv_ids {ids_type}, formatted string, trained array<string>"
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_broadcast.value, template.markers)
        for batch in batches:
            rows = [
                row
                for tree in batch.to_struct_array()
                for row in _decode_tree(tree, encoder)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    decoded_df = trees_df.drop("position_ids").mapInArrow(decode_batches, schema)
    return decoded_df.select(
        explode("conv_ids").alias("conv_id"),
        "formatted",
        template.parse(col("formatted")).alias("turns"),
        transform("trained", lambda text: template.unescape(text)).alias(
            "trained_texts"
        ),
    )
