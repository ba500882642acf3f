"""Exact global ranks and running totals without a single-partition sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from lapsewatch.frames import create_local_dataframe
from lapsewatch.storage import materialize


def with_exclusive_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], weights: Mapping[str, Column]
) -> DataFrame:
    """Add a column per entry in ``weights`` with its sum over all preceding rows. ``order_by`` must have no ties.

    Rows are range partitioned, and each partition's running totals are offset by the totals of the
    preceding partitions. Range boundaries come from sampling, so the partitioned data is
    materialized to keep them consistent across both reads.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "slice", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranking")
    offset_rows, running_totals = [], [0] * len(weights)
    for partition_id, *totals in sorted(
        partitioned.groupBy("slice").agg(*map(F.sum, weights.values())).collect()
    ):
        offset_rows.append((partition_id, running_totals))
        running_totals = [
            offset + total for offset, total in zip(running_totals, totals)
        ]
    # Small enough to broadcast: one row per shuffle partition.
    offsets = broadcast(
        create_local_dataframe(
            df.sparkSession, offset_rows, "slice int, slice_starts array<bigint>"
        )
    )
    running_window = (
        Window.partitionBy("slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    exclusive_totals = [
        (
            col("slice_starts")[index] + F.sum(weight).over(running_window) - weight
        ).alias(name)
        for index, (name, weight) in enumerate(weights.items())
    ]
    return partitioned.join(offsets, "slice").select(*df.columns, *exclusive_totals)


def with_exclusive_running_total(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Apply ``with_exclusive_running_totals`` to a single weight, adding the column ``total_before``."""
    return with_exclusive_running_totals(df, order_by, {"total_before": weight})
