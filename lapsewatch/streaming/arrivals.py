"""Deduplicate a batch of incoming lines against a much larger history.

A line can be resent a year later, so no watermark could bound a deduplication state store. The history
is stored in tables instead. Each batch reads only the partitions for its own sale dates and shuffles
only the rows that could match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import DateType, StructField, StructType

from lapsewatch.operators.copies import (
    BUNDLE,
    aggregate_by_keys,
    estimate_skew,
    with_bucket_id,
)
from lapsewatch.operators.skew import bloom_prefilter
from lapsewatch.schemas import INVOICE_LINES
from lapsewatch.streaming.batch_tables import AppendTable

DATED_LINES_SCHEMA = StructType([*INVOICE_LINES, StructField("sale_date", DateType())])


def sale_date_partition() -> Column:
    """Return the partition expression for tables that are looked up by ``sale_date``."""
    return coalesce(col("sale_date").cast("string"), lit("undated"))


def unseen(df: DataFrame, history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key in ``df`` that is not in ``history``, with the minimum of each non-key column.

    Key comparison is null-safe. Aggregating instead of anti-joining deduplicates both sides before the
    shuffle. Full invoice lines gain little from partial aggregation, so they are shuffled first, and their
    history is prefiltered by checkout. A batch has far fewer checkouts than lines, so the Bloom filter
    stays selective for larger batches.
    """
    non_key_aggs = [F.min(name).alias(name) for name in df.columns if name not in keys]
    candidates = bloom_prefilter(
        with_bucket_id(history, keys), with_bucket_id(df, keys), [BUNDLE]
    )
    seen_keys = candidates.select(*keys, lit(True).alias("seen"))
    combined = df.withColumn("seen", lit(False)).unionByName(
        seen_keys, allowMissingColumns=True
    )
    agg_exprs = [F.max("seen").alias("seen"), *non_key_aggs]
    if set(INVOICE_LINES.names) <= set(keys):
        # A micro-batch exposes no input files, so the task count has to come from the skew estimate.
        aggregated = aggregate_by_keys(
            combined, keys, *agg_exprs, census=estimate_skew(df, keys)
        )
    else:
        aggregated = combined.groupBy(*keys).agg(*agg_exprs)
    return aggregated.filter(~col("seen")).drop("seen")


class LineHistory(AppendTable):
    """Distinct invoice lines, partitioned by sale date."""

    def __init__(self, spark: SparkSession, path: str, history_in_order: bool = False):
        super().__init__(
            spark,
            path,
            DATED_LINES_SCHEMA,
            sale_date_partition(),
            history_in_order=history_in_order,
        )

    def lacking(self, lines: DataFrame, before: int | None = None) -> DataFrame:
        """Return the distinct rows of ``lines`` that are not already in the table."""
        return unseen(lines, self.read(before, like=lines), INVOICE_LINES.names)

    def take_in(self, batch_id: int, lines: DataFrame) -> None:
        """Deduplicate and append new lines, unless the batch is already committed."""
        self.append(batch_id, self.lacking(lines, before=batch_id))
