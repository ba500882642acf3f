"""Data skew mitigations that distribute work across tasks without changing results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from lapsewatch.storage import materialize

# Target limit on the output rows generated by one input row or one shard of a key.
ROWS_PER_SHARD = 250_000

FILTER_WORDS = 2**20


def get_parallelism(df: DataFrame) -> int:
    """Return the session's parallelism, for steps whose output is far larger than their input.

    Adaptive query execution sizes partitions by input, so it would otherwise coalesce them into a few tasks.
    """
    spark = df.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repeat_rows(
    df: DataFrame, count_col: str, rows_per_shard: int = ROWS_PER_SHARD
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``. Large counts are sharded across tasks."""
    count = col(count_col)
    shard_starts = explode(sequence(lit(0), count - 1, lit(rows_per_shard)))
    shards = df.filter(count > 0).withColumn("shard_start", shard_starts)
    repartitioned = shards.repartition(get_parallelism(df), *shards.columns)
    shard_size = least(count - col("shard_start"), lit(rows_per_shard))
    return repartitioned.withColumn("copy", explode(sequence(lit(1), shard_size))).drop(
        count_col, "shard_start", "copy"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join on shared columns. The join keys appear once, as the first columns."""
    value_cols = [name for name in right.columns if name not in on]
    keyed_right = right.select(struct(*on).alias("right_key"), *value_cols)
    joined = left.join(
        keyed_right, [col(key).eqNullSafe(col("right_key")[key]) for key in on], how
    )
    return joined.select(
        *on, *(name for name in left.columns if name not in on), *value_cols
    )


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Perform a null-safe inner join of two views of one table, where a key with n rows produces n * n rows.

    Hot keys that would produce more than ``rows_per_shard`` rows are salted: each left row is assigned
    to one shard, and each right row is replicated to all shards of its key.
    """
    row_count = col("count").cast("double")
    hot_key_counts = (
        left.groupBy(*on).count().filter(row_count * row_count > rows_per_shard)
    )
    if hot_key_counts.isEmpty():
        return join_null_safe(left, right, on)

    num_partitions = get_parallelism(left)
    shard_counts = hot_key_counts.select(
        *on,
        least(ceil(row_count * row_count / rows_per_shard), lit(num_partitions)).alias(
            "shards"
        ),
    )
    hot_keys = materialize(shard_counts, "hot-keys")
    num_shards = coalesce(col("shards"), lit(1))
    # Duplicate rows share a hash, so salt them round-robin from their count, which is deterministic on retry.
    left_counts = join_null_safe(
        left.groupBy(*left.columns).agg(F.count("*").alias("copies")),
        hot_keys,
        on,
        "left",
    )
    numbered = left_counts.withColumn("turn", explode(sequence(lit(1), col("copies"))))
    salted_left = numbered.select(
        *left.columns,
        pmod(F.hash(*left.columns) + col("turn"), num_shards).alias("shard"),
    )
    replicated_right = join_null_safe(right, hot_keys, on, "left").select(
        *right.columns, explode(sequence(lit(0), num_shards - 1)).alias("shard")
    )
    # Struct equality is null-safe, and a plain equi-join on the struct reuses the partitioning set here.
    salted_left, replicated_right = (
        side.withColumn("shard", struct(*on, "shard"))
        .drop(*on)
        .repartition(num_partitions, "shard")
        for side in (salted_left, replicated_right)
    )
    return (
        salted_left.join(replicated_right, "shard")
        .select(*(f"shard.{key}" for key in on), "*")
        .drop("shard")
    )


def bloom_prefilter(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the ``rows`` whose key may occur in ``build_side``, without shuffling them.

    Uses a broadcast blocked Bloom filter, so there are no false negatives and rows with the same key
    are kept or dropped together. The filter is capped at ``FILTER_WORDS`` rows, so its false positive
    rate grows with the number of distinct keys: about 1% at five million and 25% at twenty million.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 18), lit(FILTER_WORDS))
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = broadcast(
        build_side.groupBy(word_index.alias("filter_word")).agg(
            bit_or(mask).alias("filter_bits")
        )
    )
    return rows.join(
        bloom_filter,
        [word_index == col("filter_word"), col("filter_bits").bitwiseAND(mask) == mask],
        "left_semi",
    )
