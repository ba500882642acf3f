"""Apply a segmentation model to full customer tables, including rows ineligible for clustering."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from lapsewatch.functions.rules import CHURN
from lapsewatch.models.kmeans import KMeansModel
from lapsewatch.models.preparation import is_eligible
from lapsewatch.operators import history
from lapsewatch.operators.churn import engagement_tier

TRADE_ACCOUNT = "Trade"


def with_segment(
    customers: DataFrame, segment_col: str, model: KMeansModel
) -> DataFrame:
    """Add the predicted segment to each row, or null if the row is ineligible for clustering."""
    return model.label(customers, segment_col).withColumn(
        segment_col, when(is_eligible(), col(segment_col))
    )


def label_customers(
    customers: DataFrame, model: KMeansModel, segment_col: str = "segment"
) -> DataFrame:
    """Add the ``churn_candidate``, ``risk_tier`` and segment columns."""
    tiered_df = engagement_tier(customers.withColumn("churn_candidate", CHURN.flag()))
    return with_segment(tiered_df, segment_col, model)


def segment_migration(
    purchases: DataFrame, start: date, end: date, model: KMeansModel
) -> DataFrame:
    """Count customer transitions between segments, labelled by cluster ID, from ``start`` to ``end``.

    Customers with no history at ``start`` begin as "New". Those above the clustering spend limit are "Trade".
    """

    def classify(df: DataFrame, segment_col: str) -> DataFrame:
        fallback_label = when(
            col("recency_days").isNull(), history.NEW_CUSTOMER
        ).otherwise(TRADE_ACCOUNT)
        segment_label = coalesce(col(segment_col).cast("string"), fallback_label)
        return with_segment(df, segment_col, model).withColumn(
            segment_col, segment_label
        )

    return history.count_class_transitions(purchases, start, end, classify, "segment")
