"""Join helpers for skewed keys."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from lapsewatch.operators.skew import get_parallelism

MAX_BROADCAST_BYTES = 32 * 2**20

_ROW_BYTES = 64
_SHARDS_PER_TASK = 4
_LEAST_SHARD_ROWS = 64


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it differs from every lower-cased column name in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def text_key() -> dict[str, Column]:
    """Return the composite join key for a text. The content hash distinguishes texts that share an id."""
    return {"doc_id": col("doc_id").cast("long"), "version": F.hash("text")}


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``text``, ``doc_id`` and ``version`` for rows with a non-null id."""
    keys = [key.alias(name) for name, key in text_key().items()]
    return docs.filter(col("doc_id").isNotNull()).select("text", *keys)


def broadcast_if_small(table: DataFrame, extra_bytes: Column | int = 0) -> DataFrame:
    """Add a broadcast hint to a materialized table if its estimated size fits; otherwise joins will shuffle.

    ``extra_bytes`` is the per-row size of string and array data.
    """
    (size_bytes,) = table.agg(
        F.sum(lit(_ROW_BYTES) + coalesce(lit(extra_bytes), lit(0)))
    ).first()
    return broadcast(table) if (size_bytes or 0) <= MAX_BROADCAST_BYTES else table


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Mapping[str, Column],
    how: str = "left",
    extra_bytes: Column | int = 0,
) -> DataFrame:
    """Join ``rows`` to a materialized lookup table with one row per key, avoiding ambiguous column names.

    ``keys`` maps the join keys of ``lookup`` to expressions on ``rows``. Its non-key columns are added.
    """
    struct_col = unique_column_name(rows, "found")
    value_cols = [column for column in lookup.columns if column not in keys]
    packed = broadcast_if_small(lookup, extra_bytes).select(
        struct("*").alias(struct_col)
    )
    joined = rows.join(
        packed, [key == col(struct_col)[column] for column, key in keys.items()], how
    )
    return (
        joined.drop(*value_cols)
        .withColumns({name: col(struct_col)[name] for name in value_cols})
        .drop(struct_col)
    )


def join_salted(
    rows: DataFrame, summary: DataFrame, key: str, salt_by: Column
) -> DataFrame:
    """Inner join ``rows`` to a materialized summary with one row and ``count`` per ``key``, salting hot keys.

    Rows with the most frequent keys are sharded by a hash of ``salt_by``, and their summary row is
    replicated to every shard. Only a few hot keys per task need to be broadcast, since any other key
    accounts for a fraction of one task's rows.
    """
    max_shards = _SHARDS_PER_TASK * get_parallelism(rows)
    shards = least(ceil(col("count") / _LEAST_SHARD_ROWS), lit(max_shards)).alias(
        "shards"
    )
    hot_keys = summary.orderBy(desc("count"), key).limit(max_shards)
    plan = broadcast(hot_keys.select(key, shards))
    num_salts = coalesce("shards", lit(1))
    salted = rows.join(plan, key, "left").select(
        *rows.columns, pmod(xxhash64(salt_by), num_salts).alias("salt")
    )
    replicated = summary.join(plan, key, "left").select(
        *summary.columns, explode(sequence(lit(0), num_salts - 1)).alias("salt")
    )
    return salted.join(replicated, [key, "salt"]).drop("salt")
