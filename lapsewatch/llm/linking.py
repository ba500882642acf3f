"""Cluster similar items within candidate groups without materializing all pairs.

Each group is split into blocks of bounded weight. A task compares the rows of a tile (one block or a
pair of blocks) and emits at most one edge per row. Two passes cover every pair:

1. Each small block forms a tile, along with a few sampled members (``_SCOUTS``) that are replicated to
   every block of the group. Each item participates in only a few of its groups. This connects even a
   very large cluster of near-duplicates in linear work.
2. Unmatched members, those still outside their group's largest component, are compared with each other
   and with that component. Pairs within the component are already connected and can safely be skipped.
   Groups with the same largest component are merged, so a cluster is processed once no matter how many
   groups it spans.

If unmatched members far outnumber that component and it is not a singleton, they are first compared with
the component only. Near-duplicates that match one original but not each other then also join it in linear
work and are no longer unmatched.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from lapsewatch.llm.batches import ensure_worker_imports
from lapsewatch.llm.components import connected_components
from lapsewatch.llm.joins import join_salted
from lapsewatch.llm.texts import bounds_to_row_indices
from lapsewatch.operators.skew import get_parallelism
from lapsewatch.storage import Materializer

# Takes two arrays of row indices and returns a boolean mask of the pairs that match.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Builds a PairPredicate from a batch of rows and its tile boundaries.
Matcher = Callable[[pa.RecordBatch, np.ndarray], PairPredicate]

_TILE = ("group", "first_block", "second_block")

# First pass: approximate maximum block size, and approximate number of members replicated to every block.
_FIRST_BLOCK_MEMBERS, _SCOUTS = 64, 8

# Ratio of unmatched blocks to component blocks above which the component-only comparison runs first.
_OUTNUMBERED = 3


def linked_components(
    members: DataFrame,
    items: DataFrame,
    matcher: Matcher,
    block_weight: int,
    store: Materializer,
    early: DataFrame | None = None,
) -> DataFrame:
    """Return ``id`` and ``component`` for each item linked directly or transitively to a smaller id.

    The materialized table ``members`` assigns each ``id``, with a ``weight``, to any number of ``group``s
    and flags first-pass memberships as ``early``. ``items`` has one row per ``id`` with the columns that
    ``matcher`` reads. All matching items that share a group are connected, and every link is a verified match.

    If given, the ``early`` table is the first pass's input: the early members plus any best-effort candidate groups.
    """
    early = members.filter("early") if early is None else early
    sizes = early.groupBy("group").agg(
        count("*").alias("count"), F.sum("weight").alias("weight")
    )
    sizes = store(
        sizes.filter(col("count") > 1).select(
            "group", "count", _initial_block_count(block_weight).alias("blocks")
        )
    )
    tiles = _build_diagonal_tiles(join_salted(early, sizes, "group", col("id")))
    components = connected_components(store(_edges(tiles, items, matcher)), store)

    regrouped, plan = _regroup_by_component(members, components, block_weight, store)
    is_mostly_unmatched = col("stray_blocks") > _OUTNUMBERED * (
        col("blocks") - col("stray_blocks")
    )
    mostly_unmatched = plan.filter(is_mostly_unmatched & col("has_links"))
    if not mostly_unmatched.isEmpty():
        tiles = _build_unmatched_tiles(
            regrouped, mostly_unmatched, meet_each_other=False
        )
        components = _merge_components(
            components, store(_edges(tiles, items, matcher)), store
        )
        regrouped, plan = _regroup_by_component(
            members, components, block_weight, store
        )
    if plan.isEmpty():
        return components
    return _merge_components(
        components,
        store(_edges(_build_unmatched_tiles(regrouped, plan), items, matcher)),
        store,
    )


def _merge_components(
    components: DataFrame, edges: DataFrame, store: Materializer
) -> DataFrame:
    """Merge the components connected by ``edges``."""
    if edges.isEmpty():
        return components
    merged = connected_components(edges, store)
    remapped = components.join(merged.toDF("component", "into"), "component", "left")
    return store(
        remapped.select("id", coalesce("into", "component").alias("component")).union(
            merged
        )
    )


def _initial_block_count(block_weight: int) -> Column:
    by_weight = least(ceil(col("weight") / block_weight), "count")
    return greatest(by_weight, ceil(col("count") / _FIRST_BLOCK_MEMBERS))


def _build_diagonal_tiles(members: DataFrame) -> DataFrame:
    num_blocks = col("blocks")
    is_replicated = pmod(xxhash64("id", "group"), col("count") + _SCOUTS) < _SCOUTS
    own_block = array(pmod(xxhash64("group", "id"), num_blocks))
    target_block = explode(
        when(is_replicated, sequence(lit(0), num_blocks - 1)).otherwise(own_block)
    )
    tiles = members.select("group", "id", target_block.alias("first_block"))
    return tiles.withColumns(
        {"second_block": col("first_block"), "node": col("id"), "is_first": lit(True)}
    )


def _find_unresolved_groups(labelled: DataFrame, block_weight: int) -> DataFrame:
    """Return multi-component groups not already covered by a single tile, with their ``largest`` component."""
    aggs = [F.sum("weight").alias("weight"), bool_and("early").alias("early")]
    stats = labelled.groupBy("group", "node").agg(count("*").alias("count"), *aggs)
    largest = F.max(struct("weight", "node"))["node"].alias("largest")
    groups = stats.groupBy("group").agg(
        count("*").alias("parts"), F.sum("count").alias("count"), largest, *aggs
    )
    was_single_tile = col("early") & (_initial_block_count(block_weight) == 1)
    return groups.filter((col("parts") > 1) & ~was_single_tile).select(
        "group", "count", "largest"
    )


def _regroup_by_component(
    members: DataFrame, components: DataFrame, block_weight: int, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Re-key unresolved groups by their largest component and return their members and a block plan.

    Unmatched members fill the first blocks and the component fills the rest. Unmatched members are
    replicated to every block, so the component is split into small blocks only when there are few of them.
    """
    labelled = store(
        members.join(components, "id", "left").withColumn(
            "node", coalesce("component", "id")
        )
    )
    unresolved = join_salted(
        labelled,
        store(_find_unresolved_groups(labelled, block_weight)),
        "group",
        col("id"),
    )
    regrouped = store(
        unresolved.select(
            col("largest").alias("group"), "id", "weight", "node"
        ).distinct()
    )

    is_unmatched = col("node") != col("group")
    unmatched_weight, component_weight = (
        F.sum(when(cond, col("weight"))) for cond in (is_unmatched, ~is_unmatched)
    )
    fine_block_count = least(
        component_weight / unmatched_weight, count("*") / _FIRST_BLOCK_MEMBERS
    )
    unmatched_blocks = ceil(unmatched_weight / block_weight)
    blocks = (
        unmatched_blocks
        + ceil(greatest(component_weight / block_weight, fine_block_count))
    ).alias("blocks")
    aggs = count("*").alias("count"), (count_if(~is_unmatched) > 1).alias("has_links")
    plan = regrouped.groupBy("group").agg(
        *aggs, unmatched_blocks.alias("stray_blocks"), blocks
    )
    return regrouped, store(plan)


def _build_unmatched_tiles(
    regrouped: DataFrame, plan: DataFrame, meet_each_other: bool = True
) -> DataFrame:
    planned = join_salted(regrouped, plan, "group", col("id"))
    is_unmatched = col("node") != col("group")
    unmatched_blocks = col("stray_blocks")
    row_hash = xxhash64("group", "id")
    own_block = when(is_unmatched, pmod(row_hash, unmatched_blocks)).otherwise(
        unmatched_blocks + pmod(row_hash, col("blocks") - unmatched_blocks)
    )
    unmatched_targets = sequence(
        lit(0) if meet_each_other else unmatched_blocks, col("blocks") - 1
    )
    other_blocks = when(is_unmatched, unmatched_targets).otherwise(
        sequence(lit(0), unmatched_blocks - 1)
    )
    block_pairs = planned.select(
        "group",
        "id",
        "node",
        own_block.alias("own"),
        explode(other_blocks).alias("other"),
    )
    tile_cols = {
        "first_block": least("own", "other"),
        "second_block": greatest("own", "other"),
        "is_first": col("own") <= col("other"),
    }
    return block_pairs.withColumns(tile_cols).drop("own", "other")


def _edges(tiles: DataFrame, items: DataFrame, matcher: Matcher) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _align_batches_to_tiles(batches):
            yield _find_spanning_edges(rows, matcher)

    partitioned = (
        ensure_worker_imports(tiles)
        .join(items, "id")
        .repartition(get_parallelism(tiles), *_TILE)
    )
    return (
        partitioned.sortWithinPartitions(*_TILE, "id")
        .mapInArrow(find_edges, "high long, low long")
        .distinct()
    )


def _tile_bounds(rows: pa.RecordBatch) -> np.ndarray:
    keys = np.stack([rows[name].to_numpy() for name in _TILE])
    return np.flatnonzero(
        np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0), [True]])
    )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile is split across batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_start = _tile_bounds(rows)[-2]
        if last_start:
            yield rows[:last_start]
        pending = [rows[last_start:]]
    yield from pending


def _find_spanning_edges(rows: pa.RecordBatch, matcher: Matcher) -> pa.RecordBatch:
    """Return node-to-root edges, found by comparing rows at increasing offsets within all tiles at once."""
    bounds = _tile_bounds(rows)
    is_match = matcher(rows, bounds)
    tile_end = bounds[1:][bounds_to_row_indices(bounds)]
    nodes, node_indices = np.unique(rows["node"].to_numpy(), return_inverse=True)
    is_first = rows["is_first"].to_numpy(zero_copy_only=False)
    is_diagonal = rows["first_block"].to_numpy() == rows["second_block"].to_numpy()

    roots = np.arange(len(nodes))
    active = np.arange(len(rows))
    for offset in range(1, np.diff(bounds).max()):
        active = active[active + offset < tile_end[active]]
        left = active[
            roots[node_indices[active]] != roots[node_indices[active + offset]]
        ]
        left = left[is_diagonal[left] | (is_first[left] != is_first[left + offset])]
        if len(left):
            left = left[is_match(left, left + offset)]
            roots = _union_roots(roots, node_indices[left], node_indices[left + offset])
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"high": nodes[non_roots], "low": nodes[roots[non_roots]]})


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each ``left[i]`` with ``right[i]`` and return every node's root, the smallest node in its set."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
