"""Parquet tables that are written one numbered batch at a time.

Each batch has its own directory and is committed once Spark writes the ``_SUCCESS`` marker. A batch
replayed after a restart therefore overwrites its own partial output and leaves committed data untouched.
A table supports one writer at a time.

Batches are periodically compacted into one directory, together with earlier compactions that span an
equal or smaller batch range, so reads open few directories regardless of table age. Compacted and history
directories are partitioned to allow partition pruning on lookups. Single batches are instead sorted by
partition value to allow Parquet data skipping. Directories superseded by a compaction are not read again
and may be expired.
"""

import math
import re
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    lit,
    max_by,
    pmod,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import LongType, StructField, StructType

from lapsewatch import storage
from lapsewatch.frames import create_local_dataframe
from lapsewatch.operators.skew import join_null_safe, bloom_prefilter

# Batch ID reserved for historical data loaded before the stream starts.
HISTORY = -1

COMPACT_EVERY = 24
KEY_BUCKETS = 64


def key_bucket_partition(*keys: str) -> Column:
    """Return a hash-bucket partition expression for tables that are looked up by key."""
    return pmod(xxhash64(*keys), lit(KEY_BUCKETS)).cast("string")


class BatchRange(NamedTuple):
    """The inclusive range of batch IDs stored in one directory."""

    first: int
    last: int


class AppendTable:
    """An append-only table written in batches.

    ``partition`` must evaluate to a string containing a plain word, number or date.
    ``condense`` transforms the rows during compaction; None disables compaction.
    Set ``history_in_order`` to skip the shuffle when each task of the history batch already holds few
    partition values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition: Column | None = None,
        condense: Callable[[DataFrame], DataFrame] | None = lambda rows: rows,
        history_in_order: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.partition = partition
        self.condense = condense
        self.history_in_order = history_in_order
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def _folder(self, batch_range: BatchRange) -> str:
        return storage.join(
            self.path, "batch=" + "..".join(map(str, sorted(set(batch_range))))
        )

    def _is_partitioned(self, batch_range: BatchRange) -> bool:
        return self.partition is not None and (
            batch_range.first < batch_range.last or batch_range.first == HISTORY
        )

    def _list_finished(self) -> set[BatchRange]:
        markers = storage.glob(
            self.spark, storage.join(self.path, "batch=*", "_SUCCESS")
        )
        matches = [
            re.search(r"batch=(-?\d+)(?:\.\.(\d+))?/_SUCCESS$", marker)
            for marker in markers
        ]
        return {
            BatchRange(int(match[1]), int(match[2] or match[1])) for match in matches
        }

    @cached_property
    def _finished(self) -> set[BatchRange]:
        """Committed batch ranges, listed from storage once and then tracked in memory by the writer."""
        return self._list_finished()

    def last_batch(self) -> float:
        """Return the latest committed batch ID, or negative infinity if there is none."""
        return max(
            (batch_range.last for batch_range in self._finished), default=-math.inf
        )

    def layers(self, before: int | None = None) -> list[BatchRange]:
        """Return the fewest batch ranges covering the committed batches with IDs below ``before``.

        If ``before`` is None, list storage again to cover all batches committed by any process.
        """
        committed = (
            self._list_finished()
            if before is None
            else [r for r in self._finished if r.last < before]
        )
        selected = []
        for batch_range in sorted(
            committed, key=lambda batch_range: (batch_range.first, -batch_range.last)
        ):
            if not selected or batch_range.first > selected[-1].last:
                selected.append(batch_range)
        return selected

    def _write(self, batch_range: BatchRange, rows: DataFrame) -> None:
        rows = rows.to(self.schema)
        partition_cols = ["part"] if self._is_partitioned(batch_range) else []
        if self.partition is not None:
            rows = rows.withColumn("part", self.partition)
            needs_rebalance = partition_cols and not (
                self.history_in_order and batch_range.first == HISTORY
            )
            rows = (
                rows.hint("rebalance", "part")
                if needs_rebalance
                else rows.sortWithinPartitions("part")
            )
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            self._folder(batch_range), "overwrite", partition_cols
        )
        self._finished.add(batch_range)

    def _compact(self, before: int) -> None:
        batch_ranges = [
            batch_range
            for batch_range in self.layers(before)
            if batch_range.first != HISTORY
        ]
        to_compact = [
            batch_range
            for batch_range in batch_ranges
            if batch_range.first == batch_range.last
        ]
        if self.condense is None or len(to_compact) < COMPACT_EVERY:
            return
        for previous_range in reversed(batch_ranges[: -len(to_compact)]):
            if (
                previous_range.last - previous_range.first
                > to_compact[-1].last - to_compact[0].first
            ):
                break
            to_compact.insert(0, previous_range)
        self._write(
            BatchRange(to_compact[0].first, to_compact[-1].last),
            self.condense(self.scan(to_compact)),
        )

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append a batch unless it is already committed."""
        if batch_id > self.last_batch():
            self._compact(batch_id)
            self._write(BatchRange(batch_id, batch_id), rows)

    def scan(
        self, batch_ranges: Sequence[BatchRange], like: DataFrame | None = None
    ) -> DataFrame:
        """Read the given batch ranges, optionally pruned to the partitions that the rows of ``like`` map to."""
        should_prune = (
            bool(batch_ranges) and like is not None and self.partition is not None
        )
        partition_values = (
            ",".join(row[0] for row in like.select(self.partition).distinct().collect())
            if should_prune
            else ""
        )
        paths = []
        for batch_range in batch_ranges:
            batch_dir = self._folder(batch_range)
            prune_by_path = should_prune and self._is_partitioned(batch_range)
            paths += (
                storage.glob(
                    self.spark, storage.join(batch_dir, f"part={{{partition_values}}}")
                )
                if prune_by_path
                else [batch_dir]
            )
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        rows = self.spark.read.schema(f"{self.schema.toDDL()}, part string").parquet(
            *paths, recursiveFileLookup=True
        )
        # Only single-batch files store the part column. Partitioned files have it in their path, so it reads as null.
        partition_filter = (
            "part IS NULL OR part IN ('" + partition_values.replace(",", "', '") + "')"
        )
        return (rows.filter(partition_filter) if should_prune else rows).drop("part")

    def batch(self, batch_id: int) -> DataFrame:
        return self.scan([BatchRange(batch_id, batch_id)])

    def read(
        self, before: int | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read all batches, or only those with IDs below ``before``. See ``scan`` for partition pruning."""
        return self.scan(self.layers(before), like)


class UpsertTable:
    """A merge-on-read table. Batches write only changed rows, and reads return the latest version per key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition: Column | None = None,
    ):
        versioned_schema = StructType(
            [*StructType.fromDDL(schema), StructField("changed_in", LongType())]
        )
        self.keys = list(keys)
        self.changes = AppendTable(
            spark,
            storage.join(path, "changes"),
            versioned_schema,
            partition,
            self._latest,
        )

    def has(self, batch_id: int) -> bool:
        return self.changes.last_batch() >= batch_id

    def _latest(self, versions: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("changed_in"))
        )
        return versions.withColumn("age", version_rank).filter("age = 1").drop("age")

    def _versions_of(self, lookup_keys: DataFrame, before: int | None) -> DataFrame:
        """Return all row versions for ``lookup_keys``. May include Bloom filter false positives."""
        return bloom_prefilter(
            self.changes.read(before, like=lookup_keys),
            lookup_keys,
            lookup_keys.columns,
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot prior to batch ``before``.

        While the change set is small, only the changes are shuffled.
        """
        batch_ranges = self.changes.layers(before)
        base = self.changes.scan(batch_ranges[:1])
        updates = self.changes.scan(batch_ranges[1:])
        unchanged = base.join(
            updates,
            [base[key].eqNullSafe(updates[key]) for key in self.keys],
            "left_anti",
        )
        return unchanged.unionByName(self._latest(updates)).drop("changed_in")

    def look_up(self, lookup_keys: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``read``, but return only rows matching ``lookup_keys``, which holds a subset of the key columns."""
        candidates = self._latest(self._versions_of(lookup_keys, before)).drop(
            "changed_in"
        )
        return join_null_safe(candidates, lookup_keys.distinct(), lookup_keys.columns)

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        """Insert or update ``rows`` by key, unless the batch is already committed."""
        self.changes.append(batch_id, rows.withColumn("changed_in", lit(batch_id)))

    def accumulate(
        self,
        batch_id: int,
        increments: DataFrame,
        touched: DataFrame,
        sums: Sequence[str],
        maxima: Sequence[str] = (),
    ) -> None:
        """Merge any number of ``increments`` per key into the stored aggregates.

        ``touched`` must contain every key in ``increments``.
        """
        is_increment = col("changed_in").isNull()

        def get_stored_value(name: str) -> Column:
            return max_by(name, "changed_in")

        def get_increment_value(name: str) -> Column:
            return when(is_increment, col(name))

        stored_versions = self._versions_of(touched.select(*self.keys), before=batch_id)
        combined = increments.unionByName(stored_versions, allowMissingColumns=True)
        merged = combined.groupBy(*self.keys).agg(
            F.max(is_increment).alias("is_changed"),
            *[
                (
                    zeroifnull(get_stored_value(name))
                    + zeroifnull(F.sum(get_increment_value(name)))
                ).alias(name)
                for name in sums
            ],
            *[
                greatest(
                    get_stored_value(name), F.max(get_increment_value(name))
                ).alias(name)
                for name in maxima
            ],
        )
        self.upsert(batch_id, merged.filter("is_changed"))
