"""Weighted source mixing by Webster/Sainte-Lague apportionment, using DataFrame functions.

1. Each source gets a target word count: its weighted share of the budget, capped at a maximum
   number of epochs. Any excess is redistributed among the other sources.
2. The mix is a sequence of fixed-size blocks. Each block goes to the source with the highest
   quotient ``target / (2 * allocated blocks + 1)``, and consecutive blocks form shards. Each shard
   thus has a whole number of blocks per source, and every prefix of the shards is proportional.
3. Each source's documents are shuffled by the seed into a cyclic stream of words. The stream is
   split into blocks, which fill the source's quotas in order. All of a source's documents are thus
   sampled equally often, to within one epoch, and at most one is truncated.

Only tables with one row per source are processed in a single task. Documents are sorted within
many hash buckets (*lanes*) per source, so large sources are distributed across the cluster.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    call_function,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    format_string,
    greatest,
    inline,
    lag,
    least,
    lit,
    pmod,
    regexp_substr,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from salesmart.llm.expressions import WORD_PATTERN, text_or_empty, word_count
from salesmart.llm.frames import checkpoint_table, pack_row
from salesmart.operators.joins import lookup_join


@dataclass(frozen=True)
class MixSettings:
    """Mixing settings. ``budget_share`` is the mix size as a fraction of the input word count."""

    budget_share: float = 1.0
    max_passes: int = 3
    block_words: int = 64
    shard_blocks: int = 1 << 18
    seed: int = 0
    lanes: int = 1024


def compute_capped_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add each source's ``target`` to rows of ``source``, ``source_size`` and ``weight``.

    Uses water-filling: targets are min(cap, level * weight) at the level where they sum to the
    budget. Sources reach their caps in order of cap / weight. Treating any prefix of that order
    as capped gives a lower bound on the level, and the largest such bound is the correct level.
    """
    weight = col("weight")
    cap = settings.max_passes * col("source_size")
    global_window = Window.partitionBy()
    cap_window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "source")
    capped_words = F.sum(cap).over(
        cap_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    uncapped_weight = F.sum(weight).over(
        cap_window.rowsBetween(0, Window.unboundedFollowing)
    )
    budget = settings.budget_share * F.sum("source_size").over(global_window)
    return (
        sources.withColumn(
            "level", try_divide(budget - zeroifnull(capped_words), uncapped_weight)
        )
        .withColumn(
            "target",
            least(cap, weight * zeroifnull(F.max("level").over(global_window))),
        )
        .drop("level")
    )


def allocate_shard_quotas(targets: DataFrame, settings: MixSettings) -> DataFrame:
    """Return the number of ``blocks`` and the ``first_block`` for each ``shard`` and ``source``.

    Ties are broken by source in ascending order, nulls last. Blocks are never enumerated: with S
    sources and N blocks, a source's allocation lies between its rounded shares of N - S/2 and
    N + S/2, so only the few quotients in that range need ranking at each shard boundary.
    """
    global_window = Window.partitionBy()
    shard_window = Window.partitionBy("shard")
    active_sources = targets.filter("target > 0").select(
        "source",
        "target",
        (col("target") / F.sum("target").over(global_window)).alias("share"),
        (count("*").over(global_window) / 2).alias("slack"),
        ceil(F.round(F.sum("target").over(global_window)) / settings.block_words).alias(
            "total"
        ),
    )
    last_shard = ceil(col("total") / settings.shard_blocks) - 1
    cumulative_blocks = least((col("shard") + 1) * settings.shard_blocks, col("total"))
    low, high = (
        (cumulative_blocks + sign * col("slack")) * col("share") for sign in (-1, 1)
    )
    candidates = (
        active_sources.filter("total > 0")
        .withColumn("shard", explode(sequence(lit(0), last_shard)))
        .withColumn("sure", greatest(floor(low), lit(0)))
        .withColumn("most", ceil(high))
        .withColumn("free", cumulative_blocks - F.sum("sure").over(shard_window))
        .withColumn("held", explode(sequence("sure", "most")))
    )
    quotient = col("target") / (2 * col("held") + 1)
    rank = row_number().over(
        shard_window.orderBy(quotient.desc(), asc_nulls_last("source"))
    )
    previous_total = lag("so_far", 1, 0).over(
        Window.partitionBy("source").orderBy("shard")
    )
    return (
        candidates.withColumn("won", rank <= col("free"))
        .groupBy("shard", "source")
        .agg((F.max("sure") + count_if("won")).alias("so_far"))
        .withColumn("first_block", previous_total)
        .select(
            "shard", "source", "first_block", expr("so_far - first_block AS blocks")
        )
    )


def _sampling_columns(settings: MixSettings) -> list[Column]:
    """Return a document's word count (``size``), ``lane`` and seeded sort key (``draw``)."""
    random_key = xxhash64(lit(settings.seed), "doc_id", text_or_empty())
    lane = struct("source", pmod(random_key, lit(settings.lanes)).alias("number"))
    return [
        word_count(text_or_empty()).alias("size"),
        lane.alias("lane"),
        random_key.alias("draw"),
    ]


def _epochs_and_remainder() -> tuple[Column, Column]:
    """Return the number of full epochs in a source's quota and the remaining word count."""
    source_size = greatest("source_size", lit(1))
    return call_function("div", col("quota"), source_size), col("quota") % source_size


def _with_stream_positions(documents: DataFrame, lanes: DataFrame) -> DataFrame:
    """Add each document's ``position`` in its source's stream and sampled word count ``taken``."""
    preceding_window = (
        Window.partitionBy("lane")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    full_epochs, remainder = _epochs_and_remainder()
    partial_epoch_words = least(
        greatest(remainder - col("position"), lit(0)), col("size")
    )
    return (
        documents.withColumn("ahead", zeroifnull(F.sum("size").over(preceding_window)))
        .join(lanes, "lane")
        .withColumn("position", col("lane_start") + col("ahead"))
        .withColumn("taken", full_epochs * col("size") + partial_epoch_words)
    )


def _explode_epochs(documents: DataFrame) -> DataFrame:
    """Return one row per document and sampled ``epoch``, with the number of ``words`` sampled."""
    epochs = sequence(lit(0), expr("(taken - 1) div size"))
    return (
        documents.filter("taken > 0")
        .withColumn("epoch", explode(epochs))
        .withColumn("words", least("size", col("taken") - col("epoch") * col("size")))
    )


class SourceMix:
    """Mix ``documents`` by their ``source`` column, using a table of ``source`` and ``weight``.

    Null is a valid source. Sources without a positive weight are not sampled, and if a source has
    several weights, the largest is used. Null or empty texts have size zero and are never sampled.
    Each row is a separate document, including duplicates and rows with null ids. The result is
    deterministic given the rows and seed, regardless of row order or partitioning. Other columns
    are ignored or passed through. Empty input returns no rows.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: DataFrame,
        settings: MixSettings = MixSettings(),
    ):
        self._documents = documents
        self._settings = settings
        self._sizes = checkpoint_table(
            documents.select("doc_id", *_sampling_columns(settings))
        )

        lanes = self._sizes.groupBy("lane").agg(F.sum("size").alias("lane_size"))
        lanes = checkpoint_table(lanes.withColumn("source", col("lane.source")))
        sources = lanes.groupBy("source").agg(F.sum("lane_size").alias("source_size"))
        weights = weights.groupBy("source").agg(
            F.max("weight").cast("double").alias("weight")
        )
        clamped_weight = greatest("weight", lit(0.0))
        sources = lookup_join(sources, weights, "source").withColumn(
            "weight", clamped_weight
        )
        targets = checkpoint_table(compute_capped_targets(sources, settings))

        self.quotas = checkpoint_table(allocate_shard_quotas(targets, settings))
        allocations = self.quotas.groupBy("source").agg(F.sum("blocks").alias("blocks"))
        # A capped source's last block may be partial.
        allocated_words = zeroifnull("blocks") * settings.block_words
        quota = least(allocated_words, settings.max_passes * col("source_size"))
        targets = (
            lookup_join(targets, allocations, "source")
            .withColumn("quota", quota)
            .drop("blocks")
        )

        lane_end = F.sum("lane_size").over(
            Window.partitionBy("source").orderBy("lane.number")
        )
        lanes = lanes.withColumn("lane_start", lane_end - col("lane_size"))
        self._lanes = checkpoint_table(lookup_join(lanes, targets, "source"))

    def shares(self) -> DataFrame:
        """Return each document's ``size`` and words ``taken``, plus source size and ``target``."""
        positioned = _with_stream_positions(self._sizes, self._lanes)
        return positioned.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def shard_contents(self) -> DataFrame:
        """Return the document slices (``start``, ``words``) that fill each shard's ``quotas``."""
        block_words = self._settings.block_words
        quotas = self.quotas.filter("blocks > 0").select(
            "shard",
            "source",
            (col("first_block") * block_words).alias("opens"),
            ((col("first_block") + col("blocks")) * block_words).alias("closes"),
        )
        stream_offset = col("epoch") * col("source_size") + col("position")
        samples = _explode_epochs(
            _with_stream_positions(self._sizes, self._lanes)
        ).withColumn("begins", stream_offset)
        samples = samples.withColumn("ends", col("begins") + col("words"))

        # Use a binned range join, with bins about the size of the source's per-shard quota.
        bin_sizes = quotas.groupBy("source").agg(expr("max(closes - opens) AS stride"))

        def explode_bins(ranges: DataFrame, start_col: str, end_col: str) -> DataFrame:
            bins = expr(
                f"explode(sequence({start_col} div stride, ({end_col} - 1) div stride))"
            )
            return lookup_join(ranges, bin_sizes, "source").withColumn("cell", bins)

        binned_quotas = explode_bins(quotas, "opens", "closes").drop("stride")
        return (
            lookup_join(
                explode_bins(samples, "begins", "ends"),
                binned_quotas,
                ["source", "cell"],
                "inner",
            )
            .withColumns(
                {"low": greatest("begins", "opens"), "high": least("ends", "closes")}
            )
            .filter("low < high AND low div stride = cell")
            .selectExpr(
                "shard",
                "source",
                "doc_id",
                "epoch",
                "low - begins AS start",
                "high - low AS words",
            )
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with one row per sample and partial samples truncated.

        A source's partial epoch includes its leading lanes in full and skips its trailing lanes.
        Only texts in the boundary lane, where the epoch ends, need to be shuffled and sorted.
        """
        full_epochs, remainder = _epochs_and_remainder()
        cutoff = remainder - col("lane_start")
        boundary_lanes = checkpoint_table(
            self._lanes.filter((cutoff >= 0) & (cutoff < col("lane_size")))
        )
        lane = col("lane.number")
        boundaries = boundary_lanes.select(
            "source", full_epochs.alias("passes"), lane.alias("split")
        )

        rows = self._documents.select(
            pack_row(), "source", *_sampling_columns(self._settings)
        )
        rows = lookup_join(
            rows.filter(col("row.text").rlike(WORD_PATTERN)),
            boundaries,
            "source",
            "inner",
        )
        num_repeats = col("passes").cast("int") + (lane < col("split")).cast("int")
        full_samples = rows.filter(lane != col("split")).select(
            inline(array_repeat("row", num_repeats))
        )
        boundary_documents = rows.filter(lane == col("split")).select("row.*")
        return full_samples.union(
            self._taken_in_order(boundary_documents, boundary_lanes)
        )

    def _taken_in_order(self, documents: DataFrame, lanes: DataFrame) -> DataFrame:
        """Sample ``documents`` in stream order. Expects all documents in the given ``lanes``."""
        rows = documents.select(pack_row(), *_sampling_columns(self._settings))
        truncated = regexp_substr(
            "row.text", format_string(r"^(?:\s*+\S++){%d}+", "words")
        )
        text = when(col("words") < col("size"), truncated).otherwise(col("row.text"))
        samples = _explode_epochs(_with_stream_positions(rows, lanes))
        return samples.select(col("row").withField("text", text).alias("row")).select(
            "row.*"
        )
