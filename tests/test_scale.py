"""Tests for query plan structure and data skew handling."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from lapsewatch.cli import QUERIES
from lapsewatch.frames import create_local_dataframe
from lapsewatch.models.kmeans import fit_kmeans
from lapsewatch.models.mixture import fit_gaussian_mixture
from lapsewatch.models.selection import score_models
from lapsewatch.operators import churn, skew
from lapsewatch.operators.ranking import with_exclusive_running_total
from lapsewatch.plans.preprocessing import preprocess
from lapsewatch.sources.customer_exports import parse_by_position
from lapsewatch.sources.tables import CUSTOMER_EXPORTS
from tests.builders import ledger, line
from tests.comparing import assert_same_rows
from tests.plans import count_executed_operators, get_plan_text, count_output_rows
from tests.settings import session_settings


def largest_partition_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize(
    "name",
    [
        "customer_rfm_as_of",
        "cleaning_funnel",
        "cleaning_impact_by_country",
        "tier_migration",
        "cohort_retention",
        "reference_date",
        "time_to_churn",
    ],
)
def test_outlier_bounds_and_results_share_one_ledger_scan(spark, data_dir, name):
    operator_counts = count_executed_operators(QUERIES[name](spark, data_dir))
    assert operator_counts["Scan parquet"] == 1
    assert not [
        operator
        for operator in operator_counts
        if re.search("Join|Cartesian|Python", operator)
    ]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    assert "GreaterThan(recency_days,90), LessThan(frequency,5)" in get_plan_text(
        QUERIES["churn_list"](spark, data_dir)
    )
    assert "GreaterThan(monetary,500.0)" in get_plan_text(
        QUERIES["high_value_tiers"](spark, data_dir)
    )
    churn_rate_plan = get_plan_text(QUERIES["country_churn_rate"](spark, data_dir))
    assert (
        "ReadSchema: struct<country:string,recency_days:int,frequency:bigint>"
        in churn_rate_plan
    )


def test_top_n_limits_are_applied_before_shuffle(spark, data_dir):
    assert "TakeOrderedAndProject" in get_plan_text(
        QUERIES["top_inactive_high_value"](spark, data_dir)
    )
    assert re.search(
        r"dense_rank\(.*\), 3, Partial",
        get_plan_text(QUERIES["top_at_risk_per_country"](spark, data_dir)),
    )


def test_model_codegen_stays_below_jit_method_size_limit(spark, data_dir, monkeypatch):
    input_df = QUERIES["clustering_input"](spark, data_dir)
    original_collect = type(input_df).collect
    method_sizes = []

    def collect_spy(df):
        result = original_collect(df)
        method_sizes.extend(
            map(
                int,
                re.findall(r"maxMethodCodeSize:(\d+)", get_plan_text(df, "codegen")),
            )
        )
        return result

    monkeypatch.setattr(type(input_df), "collect", collect_spy)
    QUERIES["kmeans_k_sweep"](spark, data_dir)
    QUERIES["segment_stability"](spark, data_dir)
    score_models(
        {"hard": fit_kmeans(input_df, 6), "soft": fit_gaussian_mixture(input_df, 6)},
        input_df,
    )
    assert 0 < max(method_sizes) < 8000


@pytest.mark.parametrize("distinct_values", [1, 60])
@pytest.mark.parametrize("hot", [0, None])
def test_fan_out_join_spreads_hot_key_across_partitions(spark, distinct_values, hot):
    rows = (
        [(hot, n % distinct_values) for n in range(60)]
        + [(n, n) for n in range(1, 120)]
        + [(None, 0)]
    )
    left_df = create_local_dataframe(spark, rows, "key int, left int")
    right_df = left_df.withColumnRenamed("left", "right")
    joined_df = skew.fan_out_join(left_df, right_df, ["key"], rows_per_shard=100)
    assert_same_rows(
        joined_df,
        [
            (left_key, left, right)
            for left_key, left in rows
            for right_key, right in rows
            if left_key == right_key
        ],
    )
    assert largest_partition_share(joined_df) < 0.5


def test_first_n_risk_profiles_limits_hot_key_rows_before_join(spark):
    rfm_exprs = ["int(id) AS recency_days", "1L AS frequency", "5D AS monetary"]
    calendar_exprs = [
        "1 AS purchase_month",
        "int(-id) AS purchase_hour",
        "0 AS is_weekend",
    ]
    skewed_df = spark.range(100_000).selectExpr(
        "7L AS customer_id", *rfm_exprs, *calendar_exprs
    )
    assert (
        count_output_rows(churn.first_n_risk_profiles(skewed_df, 100), "Join")
        == 100 * 100
    )

    tied_df = skewed_df.limit(40).withColumns(
        {"customer_id": expr("recency_days % 5"), "recency_days": lit(1)}
    )
    assert (
        churn.first_n_risk_profiles(tied_df, 100).collect()
        == sorted(churn.risk_profiles(tied_df).collect())[:100]
    )


def test_positional_parser_joins_only_header_lines(spark, data_dir):
    lines_df = CUSTOMER_EXPORTS.read(spark, data_dir)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            count_output_rows(parse_by_position(lines_df), "Exchange")
            < lines_df.count() / 4
        )


def test_preprocessing_scans_line_counts_table_three_times(
    spark, tmp_path, monkeypatch
):
    raw_df, plans = ledger(spark, [line()]), []

    def capture_plans(target_class, action, get_df):
        original = getattr(target_class, action)

        def action_spy(self, *args, **kwargs):
            plans.append(get_plan_text(get_df(self), "extended"))
            return original(self, *args, **kwargs)

        monkeypatch.setattr(target_class, action, action_spy)

    for action in ("collect", "count"):
        capture_plans(type(raw_df), action, lambda df: df)
    for action in ("parquet", "csv"):
        capture_plans(DataFrameWriter, action, lambda writer: writer._df)
    preprocess(raw_df, str(tmp_path))
    assert [
        plan.count("FileScan")
        for plan in plans
        if re.search(r"Relation .*copies.* parquet", plan)
    ] == [1, 1, 1]


def test_fixed_size_bloom_prefilter_keeps_all_matches_with_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "FILTER_WORDS", 200)
    keys_df = spark.range(50_000).selectExpr("id % 1000 AS id")
    filtered_df = skew.bloom_prefilter(spark.range(100_000), keys_df, ["id"])
    assert filtered_df.filter("id < 1000").count() == 1000
    assert filtered_df.count() < 3000
    assert count_output_rows(filtered_df, "BroadcastExchange") <= 200


def test_repeat_rows_spreads_large_counts_across_partitions(spark):
    counts_df = create_local_dataframe(
        spark,
        [("hot", 1001), ("once", 1), ("never", 0), ("unknown", None)],
        "name string, n bigint",
    )
    repeated_df = skew.repeat_rows(counts_df, "n", rows_per_shard=10)
    assert Counter(row.name for row in repeated_df.collect()) == {
        "hot": 1001,
        "once": 1,
    }
    assert largest_partition_share(repeated_df) < 0.5


def test_running_totals_accumulate_across_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        totals_df = with_exclusive_running_total(
            spark.range(200).repartition(3), [desc("id")], col("id")
        )
    assert_same_rows(
        totals_df, [(row_id, sum(range(row_id + 1, 200))) for row_id in range(200)]
    )
