"""Filtering, train/test splitting and scaling of customer data for segmentation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    count_if,
    lit,
    md5,
    substring,
    when,
)

from lapsewatch.frames import require_columns
from lapsewatch.operators.rfm import has_all_measures
from lapsewatch.operators.scaling import Scaler
from lapsewatch.schemas import CUSTOMER_KEY, RFM_MEASURES

# Trade accounts at or above this spend are outliers that would distort the cluster centres.
MONETARY_UPPER_BOUND = 10_000
TRAIN_PERCENT = 70
SEED = 42

TRAIN, TEST = "train", "test"
Z_COLUMNS = ("z_recency", "z_frequency", "z_monetary")


def is_eligible(monetary_upper_bound: float = MONETARY_UPPER_BOUND) -> Column:
    return has_all_measures() & (col("monetary") < monetary_upper_bound)


def clustering_input(
    customers: DataFrame,
    monetary_upper_bound: float = MONETARY_UPPER_BOUND,
    id_columns: Sequence[str] = CUSTOMER_KEY,
) -> DataFrame:
    """Filter to rows eligible for clustering and select any ``id_columns`` present, followed by the RFM measures."""
    require_columns(customers, RFM_MEASURES, "Segmentation")
    present_id_columns = [name for name in id_columns if name in customers.columns]
    return customers.filter(is_eligible(monetary_upper_bound)).select(
        *present_id_columns, *RFM_MEASURES
    )


def is_training(
    keys: Sequence[str], seed: int = SEED, train_percent: int = TRAIN_PERCENT
) -> Column:
    """Return a predicate that selects training rows by hashing the seed and the row's key.

    Unlike ``randomSplit``, it is independent of row order and partitioning, so every customer
    stays in the same split across partition recomputation and later runs.
    """
    digest = md5(
        concat_ws("|", lit(str(seed)), *[col(name).cast("string") for name in keys])
    )
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") % 100 < train_percent


def get_split_keys(df: DataFrame) -> list[str]:
    """Return the customer key columns present in ``df``, or all columns if it has no ``customer_id``."""
    return (
        [name for name in CUSTOMER_KEY if name in df.columns]
        if "customer_id" in df.columns
        else df.columns
    )


def with_split(
    df: DataFrame, seed: int = SEED, train_percent: int = TRAIN_PERCENT
) -> DataFrame:
    """Add a ``split`` column containing "train" or "test"."""
    return df.withColumn(
        "split",
        when(is_training(get_split_keys(df), seed, train_percent), TRAIN).otherwise(
            TEST
        ),
    )


def get_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test DataFrames based on the ``split`` column."""
    return df.filter(col("split") == TRAIN), df.filter(col("split") == TEST)


def count_split_rows(df: DataFrame) -> DataFrame:
    """Return a single row with the ``train_rows`` and ``test_rows`` counts."""
    return df.agg(
        *[
            count_if(col("split") == split).alias(f"{split}_rows")
            for split in (TRAIN, TEST)
        ]
    )


def scale_train_test(df: DataFrame) -> DataFrame:
    """Add z-scores to both splits, fitting the scaler on the training split only."""
    train_df, _ = get_train_test(df)
    return df.withColumns(
        dict(zip(Z_COLUMNS, Scaler.fit(train_df, RFM_MEASURES).z_scores(), strict=True))
    )
