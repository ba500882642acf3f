"""Bin-pack document pieces into as few training sequences as possible with an island-model genetic algorithm.

Pieces are hash-partitioned into shards of a few thousand. Each shard is a representative sample of the
lengths and is packed independently by several islands. An epoch is a Spark stage in which each island evolves
in its own group; the shuffle between epochs migrates each island's best packing to the next island. The
algorithm only uses lengths and bin assignments, so the token ids are shuffled once, at the end.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lapsewatch.frames import require_columns
from lapsewatch.llm.batches import ensure_worker_imports
from lapsewatch.llm.grouping_ga import Island
from lapsewatch.llm.joins import unique_column_name
from lapsewatch.llm.pieces import SEQUENCE_TOKENS
from lapsewatch.operators.skew import get_parallelism
from lapsewatch.storage import materialize

_PACKING_SCHEMA = "shard long, island int, lengths array<int>, bins array<int>, n_bins int, unevenness double"


@dataclass(frozen=True)
class EvolutionSettings:
    """Genetic algorithm settings: ``islands`` populations per shard, each with ``children`` offspring per epoch."""

    shard_pieces: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 32
    seed: int = 42


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    settings: EvolutionSettings = EvolutionSettings(),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``, so that no sequence exceeds ``capacity``.

    Offsets are contiguous from 0. No shard uses more sequences than best-fit decreasing would.
    Duplicate rows are packed as separate pieces. Rows with a null or non-positive length get nulls,
    and a length above ``capacity`` raises ``ValueError``. The input is materialized first and all
    random number generators are seeded, so task retries are deterministic.
    """
    require_columns(pieces, ["length"], "Packing")
    id_col = unique_column_name(pieces, "row")
    rows = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            id_col, monotonically_increasing_id()
        ),
        "pieces",
    )
    length = col("length")
    is_partial = length.between(1, capacity - 1)
    n_partial, max_length = rows.agg(count_if(is_partial), F.max(length)).first()
    if (max_length or 0) > capacity:
        raise ValueError(
            f"A piece of {max_length} tokens does not fit into sequences of {capacity}."
        )

    shard = pmod(
        xxhash64(id_col), lit(max(1, math.ceil(n_partial / settings.shard_pieces)))
    )
    items = rows.filter(is_partial).select(
        shard.alias("shard"), length.cast("int"), col(id_col).alias("row")
    )
    shards = items.groupBy("shard").agg(
        sort_array(collect_list(struct("length", "row")), False).alias("items")
    )
    assignments = _assign_sequence_offsets(
        shards, _find_best_packings(shards, capacity, settings)
    ).withColumnRenamed("row", id_col)

    is_full = length == capacity
    full_piece_cols = {
        "sequence_id": when(is_full, col(id_col)),
        "offset": when(is_full, lit(0).cast("long")),
    }
    passthrough_rows = rows.filter(~is_partial | length.isNull()).withColumns(
        full_piece_cols
    )
    return (
        rows.filter(is_partial)
        .join(assignments, id_col)
        .drop(id_col)
        .union(passthrough_rows.drop(id_col))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = (
        packed.filter(col("sequence_id").isNotNull()).groupBy("sequence_id").agg(parts)
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _find_best_packings(
    shards: DataFrame, capacity: int, settings: EvolutionSettings
) -> DataFrame:
    islands = explode(sequence(lit(0), lit(settings.islands - 1))).alias("island")
    packings = ensure_worker_imports(shards).select(
        "shard", islands, col("items.length").alias("lengths")
    )
    for epoch in range(settings.epochs):
        packings = _run_epoch(packings, capacity, settings, epoch)
    fitness = struct(-col("n_bins"), "unevenness", "bins")
    return packings.groupBy("shard").agg(F.max(fitness)["bins"].alias("bins"))


def _run_epoch(
    packings: DataFrame, capacity: int, settings: EvolutionSettings, epoch: int
) -> DataFrame:
    def evolve(table: pa.Table) -> pa.Table:
        return _evolve_island(table, capacity, settings, epoch)

    # The data is small but CPU-intensive to process, so set the partition count explicitly.
    repartitioned = packings.repartition(get_parallelism(packings), "shard", "island")
    return repartitioned.groupBy("shard", "island").applyInArrow(
        evolve, _PACKING_SCHEMA
    )


def _evolve_island(
    table: pa.Table, capacity: int, settings: EvolutionSettings, epoch: int
) -> pa.Table:
    """Return the island's next population, plus a copy of its best packing to migrate to the next island."""
    shard = table["shard"][0].as_py()
    island_id = table["island"][0].as_py()
    lengths = table["lengths"][0].values.to_numpy().astype(np.int64)
    island = Island(
        lengths,
        capacity,
        np.random.default_rng([settings.seed, shard, island_id, epoch]),
    )
    if epoch:
        population = sorted(
            (bins.values.to_numpy() for bins in table["bins"]), key=np.ndarray.tobytes
        )
    else:
        population = island.found(settings.population)
    survivors = island.evolve(population, settings.children)[: settings.population]

    packings = [*survivors, survivors[0]]
    target_islands = [island_id] * len(survivors) + [(island_id + 1) % settings.islands]
    scores = [island.fitness(packing) for packing in packings]
    return pa.table(
        {
            "shard": pa.array([shard] * len(packings), pa.int64()),
            "island": pa.array(target_islands, pa.int32()),
            "lengths": pa.array([lengths.astype(np.int32)] * len(packings)),
            "bins": pa.array([packing.astype(np.int32) for packing in packings]),
            "n_bins": pa.array([-neg_n_bins for neg_n_bins, _ in scores], pa.int32()),
            "unevenness": [unevenness for _, unevenness in scores],
        }
    )


def _assign_sequence_offsets(shards: DataFrame, packings: DataFrame) -> DataFrame:
    """Return ``row``, ``sequence_id`` and ``offset`` for each item. A sequence's id is its smallest row id."""
    items = shards.join(packings, "shard").select(
        "shard", inline(arrays_zip("items", "bins"))
    )
    bin_window = Window.partitionBy("shard", "bins").orderBy("items.row")
    return items.select(
        "items.row",
        first("items.row").over(bin_window).alias("sequence_id"),
        (F.sum("items.length").over(bin_window) - col("items.length")).alias("offset"),
    )
