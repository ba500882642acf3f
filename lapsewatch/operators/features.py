"""Customer feature engineering: calendar features, country index encoding and standardized vectors."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    lit,
)

from lapsewatch.frames import create_local_dataframe
from lapsewatch.functions.calendar import WEEKEND_DAYS, calendar_columns
from lapsewatch.operators.ranking import with_exclusive_running_total
from lapsewatch.operators.rfm import project_customers
from lapsewatch.operators.scaling import Scaler
from lapsewatch.schemas import CUSTOMER_FEATURES, RFM, RFM_MEASURES
from lapsewatch.storage import materialize

FEATURE_COLUMNS = (
    *RFM_MEASURES,
    "purchase_hour",
    "purchase_month",
    "is_weekend",
    "country_index",
)

MAX_BROADCAST_LABELS = 50_000


def calendar_features(
    customers: DataFrame,
    timestamp_col: str = "last_purchase_ts",
    weekend_days: Sequence[int] = WEEKEND_DAYS,
) -> DataFrame:
    """Add the date, hour, month, weekday and weekend flag of the last purchase."""
    return customers.withColumns(calendar_columns(col(timestamp_col), weekend_days))


@dataclass(frozen=True)
class CategoryIndex:
    """Encodes a string column as zero-based indices by descending frequency, with ties in code-point order.

    Null and unseen values map to index ``size``. Countries are free text, so cardinality is
    unbounded: only the most frequent labels are broadcast. The rest cannot be hot keys and use
    a shuffle join.
    """

    column: str
    common: DataFrame
    rare: DataFrame | None
    size: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        column: str = "country",
        max_broadcast: int = MAX_BROADCAST_LABELS,
    ) -> Self:
        counts = df.filter(col(column).isNotNull()).groupBy(column).count()
        order = [desc("count"), asc(column)]
        labels = [row[column] for row in counts.orderBy(*order).take(max_broadcast + 1)]
        indexed_labels = [
            (label, float(index)) for index, label in enumerate(labels[:max_broadcast])
        ]
        common = create_local_dataframe(
            df.sparkSession, indexed_labels, f"`{column}` string, label_index double"
        )
        if len(labels) <= max_broadcast:
            return cls(column, common, None, len(labels))

        ranked = with_exclusive_running_total(counts, order, lit(1)).filter(
            col("total_before") >= max_broadcast
        )
        rare = materialize(
            ranked.select(
                column, col("total_before").cast("double").alias("label_index")
            ),
            "labels",
        )
        return cls(column, common, rare, max_broadcast + rare.count())

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_index`` to any DataFrame that has the fitted column."""
        indexed = df.join(broadcast(self.common), self.column, "left")
        if self.rare is not None:
            is_unmatched = col("label_index").isNull() & col(self.column).isNotNull()
            rare_indexed = (
                indexed.filter(is_unmatched)
                .drop("label_index")
                .join(self.rare, self.column, "left")
            )
            indexed = indexed.filter(~is_unmatched).unionByName(rare_indexed)
        index = coalesce("label_index", lit(float(self.size)))
        return indexed.select(*df.columns, index.alias(f"{self.column}_index"))


def index_category(df: DataFrame, column: str = "country") -> DataFrame:
    """Fit a ``CategoryIndex`` on ``df`` and apply it to add ``<column>_index``."""
    return CategoryIndex.fit(df, column).apply(df)


def country_encoding(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each country in either table, with per-table row counts and its index fitted on ``customers``."""
    countries = customers.select("country", lit(True).alias("is_customer")).unionByName(
        lines.select("country", lit(False).alias("is_customer"))
    )
    counts = countries.groupBy("country").agg(
        count_if(col("is_customer")).alias("customer_rows"),
        count_if(~col("is_customer")).alias("feed_lines"),
    )
    indexed = CategoryIndex.fit(customers).apply(counts)
    return indexed.select("country", "country_index", "customer_rows", "feed_lines")


def _to_feature_array(values: Sequence[Column]) -> Column:
    return array(*[coalesce(value.cast("double"), lit(math.nan)) for value in values])


def assemble_features(
    df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Add ``features``: the columns as an array of doubles, with NaN for null.

    Use ``pyspark.ml.functions.array_to_vector`` to convert it to a vector for MLlib estimators.
    """
    return df.withColumn("features", _to_feature_array([col(name) for name in columns]))


def standardize_features(
    df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Add ``scaled_features``: the columns' z-scores over the whole table, with NaN for null."""
    return df.withColumn(
        "scaled_features", _to_feature_array(Scaler.fit(df, columns).z_scores())
    )


def customer_features(
    customers: DataFrame, weekend_days: Sequence[int] = WEEKEND_DAYS
) -> DataFrame:
    """Build the 13-column feature table from an RFM table. The input is scanned three times and never shuffled."""
    with_calendar = calendar_features(
        project_customers(customers, RFM.names), weekend_days=weekend_days
    )
    features = (
        with_calendar.transform(index_category)
        .transform(assemble_features)
        .transform(standardize_features)
    )
    return features.select(*CUSTOMER_FEATURES.names)
