"""Find all signatures within a given Hamming distance using equi-joins on masked copies."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    collect_list,
    explode,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from lapsewatch.llm.joins import join_salted
from lapsewatch.llm.linking import PairPredicate, linked_components
from lapsewatch.storage import Materializer

BLOCK_SIGNATURES = 2048

# Similar signatures share many buckets, so processing a few first resolves most of the rest.
_EARLY_BUCKETS = 3


def build_block_masks(widths: Sequence[int], num_omitted: int) -> tuple[int, ...]:
    """Split a word into fields of ``widths`` bits and return a signed mask for each way to zero ``num_omitted``."""
    field_masks = [
        ((1 << width) - 1) << sum(widths[:i]) for i, width in enumerate(widths)
    ]
    masks = [
        sum(subset)
        for subset in combinations(field_masks, len(field_masks) - num_omitted)
    ]
    return tuple(np.array(masks, np.uint64).view(np.int64).tolist())


@dataclass(frozen=True)
class HammingSearch:
    """Similarity search over arrays of 64-bit words, where distance is the number of differing symbols.

    There is one hash table per word and mask. The masks must guarantee that signatures within ``radius``
    share a bucket in the tables of more than ``spare_words`` distinct words.
    """

    masks: tuple[int, ...]
    symbol_bits: int
    radius: int
    spare_words: int = 0

    def components(
        self,
        signatures: DataFrame,
        store: Materializer,
        block_size: int = BLOCK_SIGNATURES,
    ) -> DataFrame:
        """Return ``id`` and ``component`` for each ``signature`` transitively linked to a smaller ``id``.

        ``signatures`` must be materialized.
        """
        return self.link(self.index(signatures, store), signatures, store, block_size)

    def index(self, signatures: DataFrame, store: Materializer) -> DataFrame:
        """Materialize an index mapping each ``id`` to buckets (``group``) so that similar signatures share one."""
        words = signatures.select("id", posexplode("signature").alias("place", "word"))
        masked = words.withColumn(
            "mask", explode(array(*(lit(mask).cast("long") for mask in self.masks)))
        )
        bucket = xxhash64("place", "mask", col("word").bitwiseAND(col("mask")))
        return store(
            self._needed_entries(
                masked.select(bucket.alias("group"), "id", "place"), store
            )
        )

    def link(
        self,
        index: DataFrame,
        signatures: DataFrame,
        store: Materializer,
        block_size: int,
    ) -> DataFrame:
        """Compute ``components`` from a prebuilt ``index``."""
        items = signatures.select("id", "signature")
        return linked_components(
            index, items, lambda rows, _: self.closeness(rows), block_size, store
        )

    def _needed_entries(self, entries: DataFrame, store: Materializer) -> DataFrame:
        """Prune each signature's singleton buckets, and its largest buckets from up to ``spare_words`` words.

        Both signatures of a matching pair keep their smallest shared bucket, so no match is lost. Pruning
        removes the many unrelated documents that agree on a few words because of a common passage.
        """
        sizes = store(entries.groupBy("group").count().filter(col("count") > 1))
        largest_first = sort_array(
            collect_list(struct("count", "group", "place")), asc=False
        )
        shared = (
            join_salted(entries, sizes, "group", col("id"))
            .groupBy("id")
            .agg(largest_first.alias("buckets"))
        )
        first_required = array_position(
            "buckets.place", get(array_distinct("buckets.place"), self.spare_words)
        )
        required_buckets = F.slice(
            "buckets.group", first_required.cast("int"), size("buckets")
        )
        ranked = shared.select(
            "id", posexplode(required_buckets).alias("rank", "group")
        )
        return ranked.select(
            "group",
            "id",
            lit(1).alias("weight"),
            (col("rank") < _EARLY_BUCKETS).alias("early"),
        )

    def closeness(self, rows: pa.RecordBatch) -> PairPredicate:
        """Build a predicate that checks whether pairs of rows have signatures within ``radius``."""
        words = (
            rows["signature"]
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(len(rows), -1)
        )
        top_mask = sum(
            1 << bit for bit in range(self.symbol_bits - 1, 64, self.symbol_bits)
        )
        top_bits = np.uint64(top_mask)
        low_bits = ~np.uint64(top_mask)

        def is_within_radius(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            diff_bits = words[left] ^ words[right]
            # Adding the low-bit mask carries any differing low bit of a symbol into its top bit.
            mismatches = (((diff_bits & low_bits) + low_bits) | diff_bits) & top_bits
            return (
                np.bitwise_count(mismatches).sum(axis=1, dtype=np.int32) <= self.radius
            )

        return is_within_radius
