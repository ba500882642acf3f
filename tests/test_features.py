"""Check calendar features, country indexing and scaling against hand-computed values and MLlib transformers."""

import math

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array

from lapsewatch.frames import create_local_dataframe
from lapsewatch.operators import features, rfm
from lapsewatch.sources.tables import CUSTOMERS
from tests.builders import make_customer_row, customers
from tests.comparing import assert_same_rows


def test_weekend_defaults_to_friday_and_saturday_and_is_configurable(spark):
    df = customers(
        spark,
        [
            make_customer_row(time=ts)
            for ts in ("2024-01-05", "2024-01-06", "2024-01-07", None)
        ],
    )
    assert [row.is_weekend for row in features.calendar_features(df).collect()] == [
        1,
        1,
        0,
        0,
    ]
    assert [
        row.is_weekend
        for row in features.calendar_features(df, weekend_days=(1, 7)).collect()
    ] == [0, 1, 1, 0]


@pytest.mark.parametrize("max_broadcast", [100, 3, 1])
def test_country_index_is_independent_of_broadcast_threshold(spark, max_broadcast):
    index = features.CategoryIndex.fit(
        create_local_dataframe(
            spark, zip(["b", "a", "c", "c", None]), "country string"
        ),
        max_broadcast=max_broadcast,
    )
    indexed_df = index.apply(
        create_local_dataframe(
            spark, zip(["a", "b", "c", "unseen", None]), "country string"
        )
    )
    assert_same_rows(
        indexed_df, [("c", 0.0), ("a", 1.0), ("b", 2.0), ("unseen", 3.0), (None, 3.0)]
    )


def test_constant_column_scales_to_zero_and_nulls_do_not_affect_other_values(spark):
    df = create_local_dataframe(
        spark, [(0, 0.1), (2, 0.1), (4, None), (None, 0.1)], "x int, y double"
    ).repartition(3)
    scaled_df = features.standardize_features(df, ["x", "y"]).select("scaled_features")
    assert_same_rows(
        scaled_df, zip([[-1.0, 0.0], [0.0, 0.0], [1.0, math.nan], [math.nan, 0.0]])
    )


def test_features_match_mllib_pipeline(spark, data_dir):
    complete_df = (
        CUSTOMERS.read(spark, data_dir)
        .filter(rfm.has_all_measures())
        .dropna(subset=["last_purchase_ts"])
    )
    calendar_df = features.calendar_features(complete_df)
    stages = [
        StringIndexer(
            inputCol="country", outputCol="country_index", handleInvalid="keep"
        ),
        VectorAssembler(inputCols=list(features.FEATURE_COLUMNS), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="scaled", withMean=True),
    ]
    expected_df = Pipeline(stages=stages).fit(calendar_df).transform(calendar_df)
    assert_same_rows(
        features.customer_features(complete_df).select(
            "customer_id", "country", "features", "scaled_features"
        ),
        expected_df.select(
            "customer_id", "country", vector_to_array("raw"), vector_to_array("scaled")
        ),
    )


def test_tied_values_get_same_rfm_score_and_leave_score_gaps(spark):
    rows = [
        make_customer_row(n, recency=10 * n, frequency=1 if n < 4 else 9, monetary=5.0)
        for n in range(5)
    ]
    scores_df = rfm.rfm_scores(customers(spark, rows)).select("customer_id", "rfm_cell")
    assert_same_rows(scores_df, enumerate(["511", "411", "311", "211", "151"]))


def test_empty_input_produces_no_scores_or_features(spark):
    assert rfm.rfm_scores(customers(spark, [])).count() == 0
    assert features.customer_features(customers(spark, [])).count() == 0
