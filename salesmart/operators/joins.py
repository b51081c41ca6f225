"""Join helpers that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from salesmart.session import get_min_heap_bytes
from salesmart.sources.storage import materialize

TILE_ROWS = 256
MAX_TILES = 1024
# Maximum Bloom filter size in 64-bit words (one per row), regardless of the number of keys.
SIEVE_WORDS = 1 << 20
# A dimension is broadcast only if it fits within both this size and this share of every heap.
MAX_BROADCAST_BYTES = 512 << 20
MAX_BROADCAST_SHARE = 1 / 8


def lookup_join(
    rows: DataFrame, table: DataFrame, key: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, using null-safe equality.

    Spark broadcasts ``table`` only while its size is under the broadcast threshold. Beyond that
    both sides are shuffled and adaptive query execution splits skewed partitions. It can do
    so only if both sides come straight from a shuffle, which a table just grouped by the key
    does not. The null-safe comparison joins on derived keys and so guarantees that shuffle.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    aliases = {name: f"_lookup_{name}" for name in join_keys}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return rows.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _broadcast_budget_bytes(spark: SparkSession) -> float:
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return min(MAX_BROADCAST_BYTES, get_min_heap_bytes(spark) * MAX_BROADCAST_SHARE)


def _estimate_join_bytes(table: DataFrame) -> Column:
    """Return an aggregate expression estimating the in-memory size of ``table`` in a join."""
    string_cols = [name for name, dtype in table.dtypes if dtype == "string"]
    fixed_bytes = lit(48 + 8 * (len(table.columns) + len(string_cols)))
    return zeroifnull(
        F.sum(
            sum((zeroifnull(octet_length(name)) for name in string_cols), fixed_bytes)
        )
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the estimated in-memory size of ``table`` fits every JVM's broadcast budget.

    Spark's own threshold ignores the other side of a join, and would shuffle a fact table hundreds
    of times the size of its dimension. Returns False if the session has broadcasts disabled.
    """
    budget_bytes = _broadcast_budget_bytes(table.sparkSession)
    return (
        budget_bytes >= 0
        and table.agg(_estimate_join_bytes(table)).first()[0] <= budget_bytes
    )


def select_hot_key_rows(
    table: DataFrame, rows: DataFrame, key: str
) -> DataFrame | None:
    """Return a broadcastable subset of a large ``table`` for the most frequent keys in ``rows``.

    Keys missing from ``table`` get null values. A third of the broadcast budget is reserved for
    the keys alone. Returns None if nothing fits.
    """
    budget_bytes = _broadcast_budget_bytes(table.sparkSession) * 2 / 3
    if budget_bytes <= 0:
        return None
    # Rank key frequency on a log scale, four ranks per doubling, so there are at most 256 ranks.
    key_ranks = rows.groupBy(key).agg(floor(4 * log2(count("*"))).alias("_rank"))
    ranked = materialize(key_ranks.join(table, key, "left"))
    rank_sizes = sorted(
        ranked.groupBy("_rank").agg(_estimate_join_bytes(table)).collect(), reverse=True
    )
    cumulative_bytes = accumulate(size for _, size in rank_sizes)
    hot_ranks = [
        rank
        for (rank, _), total in zip(rank_sizes, cumulative_bytes)
        if total <= budget_bytes
    ]
    return (
        ranked.filter(col("_rank") >= hot_ranks[-1]).drop("_rank")
        if hot_ranks
        else None
    )


def salted_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], size: str
) -> DataFrame:
    """Run a many-to-many inner join, salting large key groups across several tasks.

    Column ``size``, on both sides, gives the expected row count of the key's group. Left rows are
    hashed into salt buckets and right rows are replicated to every bucket. Groups of up to
    ``TILE_ROWS`` use one bucket and need no replication. The partition count is fixed, because
    Spark would size partitions by the join's small input rather than its output.
    """
    num_salts = least(ceil(col(size) / TILE_ROWS), lit(MAX_TILES))
    salted = left.withColumn("_tile", pmod(xxhash64(*left.columns), num_salts))
    replicated = right.withColumn(
        "_tile", explode(sequence(lit(0), num_salts - 1))
    ).drop(size)
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted, replicated = (
        df.repartition(num_partitions, *key, "_tile") for df in (salted, replicated)
    )
    return salted.join(replicated.hint("shuffle_merge"), [*key, "_tile"]).drop("_tile")


def flag_possible_matches(
    rows: DataFrame, key: Column, lookup_keys: DataFrame
) -> DataFrame:
    """Return each ``row`` as a struct, flagged ``possible`` if its key may be in ``lookup_keys``.

    The single column of ``lookup_keys`` is hashed into a fixed-size, single-hash Bloom filter,
    which is broadcast so ``rows`` is not shuffled. There are no false negatives, but the false
    positive rate grows with the number of keys.
    """

    def hash_to_word_and_mask(value: Column) -> tuple[Column, Column]:
        bit_index = pmod(xxhash64(value), lit(64 * SIEVE_WORDS))
        mask = call_function(
            "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
        )
        return shiftright(bit_index, 6).alias("word"), mask.alias("bit")

    key_bits = lookup_keys.select(
        *hash_to_word_and_mask(lookup_keys[0].cast(rows.select(key).dtypes[0][1]))
    )
    bloom_filter = key_bits.groupBy("word").agg(bit_or("bit").alias("bits"))
    might_match = zeroifnull("bits").bitwiseAND(col("bit")) != 0
    return (
        rows.select(struct("*").alias("row"), *hash_to_word_and_mask(key))
        .join(broadcast(bloom_filter), "word", "left")
        .select("row", might_match.alias("possible"))
    )


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and non-matches that can skip the join."""
    key = struct(*keys.columns)
    flagged = flag_possible_matches(rows, key, keys.select(key.alias("key")))
    return flagged.filter("possible").select("row.*"), flagged.filter(
        "NOT possible"
    ).select("row.*")
