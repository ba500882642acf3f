"""Tests for rule threshold boundaries and for report ordering, tie-breaking and cutoffs."""

import math

import pytest

from lapsewatch.functions.rules import RfmThresholds
from lapsewatch.operators import churn, reports
from lapsewatch.operators.features import calendar_features
from lapsewatch.sources.tables import CUSTOMERS
from tests.builders import make_customer_row, customers

# Fields: recency, frequency, monetary; churn candidate flag; engagement, high-value and revenue tiers; risk score.
BOUNDARY_CASES = [
    (90, 2, 299.99, False, "Medium", None, "Moderate", 6.3333),
    (91, 2, 299.99, True, "High", None, "Moderate", 7.3667),
    (91, 2, 300.00, True, "Medium", None, "Moderate", 6.3667),
    (91, 2, 300.01, True, "Medium", None, "Critical", 6.3667),
    (91, 3, 200.00, True, "Medium", None, "Moderate", 6.2833),
    (60, 4, 99.99, False, "Low", None, "Low", 4.7000),
    (61, 4, 100.00, False, "Medium", None, "Moderate", 5.2333),
    (181, 4, 500.00, True, "Medium", None, "Moderate", 9.2333),
    (181, 4, 500.01, True, "Medium", "Critical", "Moderate", 9.2333),
    (180, 4, 500.01, True, "Medium", "High", "Moderate", 9.2000),
    (90, 2, 600.00, False, "Medium", "Lower", "Moderate", 6.3333),
    (91, 3, 600.00, True, "Medium", "High", "Moderate", 6.2833),
    (181, 5, 600.00, False, "Low", "Moderate", "Low", 8.2000),
    (91, 7, 600.00, False, "Low", "Moderate", "Low", 5.1583),
    (91, 8, 600.00, False, "Low", "Lower", "Low", 5.1444),
    (91, 2, math.nan, True, "Medium", None, "Moderate", None),
    (91, 2, -math.inf, True, "Medium", None, "Moderate", None),
    (None, 2, 600.00, False, "Low", "Lower", "Low", None),
    (91, -1, 50.00, True, "High", None, "Moderate", None),
]


@pytest.fixture
def boundaries(spark):
    return customers(
        spark,
        [
            make_customer_row(customer_id, *case[:3])
            for customer_id, case in enumerate(BOUNDARY_CASES)
        ],
    )


def collect_by_customer_id(df, column):
    return dict(df.select("customer_id", column).collect())


def test_churn_rule_at_threshold_boundaries(boundaries):
    expected = {
        customer_id for customer_id, case in enumerate(BOUNDARY_CASES) if case[3]
    }
    assert (
        set(collect_by_customer_id(churn.churn_candidates(boundaries), "country"))
        == expected
    )


@pytest.mark.parametrize(
    "classify, column, position",
    [
        (churn.engagement_tier, "risk_tier", 4),
        (churn.high_value_tier, "risk_segment", 5),
        (churn.revenue_risk_tier, "risk_segment", 6),
    ],
)
def test_tiers_at_threshold_boundaries(boundaries, classify, column, position):
    expected = {
        customer_id: f"{case[position]} Risk"
        for customer_id, case in enumerate(BOUNDARY_CASES)
        if case[position]
    }
    assert collect_by_customer_id(classify(boundaries), column) == expected


def test_risk_scores_at_threshold_boundaries(boundaries):
    expected = {customer_id: case[7] for customer_id, case in enumerate(BOUNDARY_CASES)}
    assert collect_by_customer_id(
        churn.risk_score(boundaries), "risk_score"
    ) == pytest.approx(expected, abs=1e-4)


def test_thresholds_are_configurable(boundaries):
    assert set(
        collect_by_customer_id(
            churn.churn_candidates(boundaries, RfmThresholds(recency_above=180)),
            "country",
        )
    ) == {7, 8, 12}


def test_top_at_risk_uses_dense_rank_and_excludes_low_risk_customers(spark):
    rows = [
        make_customer_row(i, monetary=spend)
        for i, spend in enumerate([900.0, 900.0, 800.0, 700.0, 600.0])
    ]
    top_df = reports.top_at_risk_per_country(
        customers(spark, [*rows, make_customer_row(9, recency=1, monetary=5000.0)])
    )
    assert [(row.monetary, row.rank_in_country) for row in top_df.collect()] == [
        (900, 1),
        (900, 1),
        (800, 2),
        (700, 3),
    ]


def test_reports_exclude_countries_below_min_customer_count(spark):
    rows = [
        make_customer_row(n, monetary=float(n), country=str(size))
        for size in (4, 5, 9, 10)
        for n in range(1, size + 1)
    ]
    customers_df = customers(spark, [*rows, make_customer_row(1, country="4")])
    assert [
        row.country for row in reports.country_value_profile(customers_df).collect()
    ] == ["10", "9", "5"]
    stats_df = reports.country_risk_statistics(customers_df).select(
        "country", "median_monetary", "monetary_variance"
    )
    assert stats_df.collect() == [("10", 5.0, 9.17)]


@pytest.mark.parametrize(
    "report, descending",
    [
        (reports.country_value_profile, ["avg_monetary", "avg_frequency"]),
        (reports.top_inactive_high_value, ["recency_days", "monetary"]),
        (reports.churn_list, ["recency_days"]),
        (reports.country_churn_rate, ["churn_percentage"]),
        (reports.country_risk_statistics, ["churn_percentage", "avg_monetary"]),
    ],
)
def test_reports_are_sorted(spark, data_dir, report, descending):
    sort_keys = [
        [row[name] for name in descending]
        for row in report(CUSTOMERS.read(spark, data_dir)).collect()
    ]
    assert len(sort_keys) > 3
    assert sort_keys == sorted(sort_keys, reverse=True)


def test_top_n_breaks_ties_by_id_then_country(spark):
    keys = [(1, "Zed"), (1, "avalon"), (1, None), (2, "Avalon")]
    customers_df = customers(
        spark,
        [
            make_customer_row(customer_id, country=country)
            for customer_id, country in reversed(keys)
        ],
    )
    assert [
        row[:2] for row in churn.most_inactive_churners(customers_df, n=3).collect()
    ] == keys[:3]


def test_profile_join_fans_out_on_id_but_not_on_id_and_country(spark):
    features_df = calendar_features(
        customers(
            spark,
            [
                make_customer_row(1),
                make_customer_row(2),
                make_customer_row(2, country="Borea"),
            ],
        )
    )
    assert churn.risk_profiles(features_df).count() == 5
    assert churn.risk_profiles(features_df, on=["customer_id", "country"]).count() == 3


def test_summaries_handle_empty_input(spark):
    empty_df = customers(spark, [])
    assert churn.total_risk_score(empty_df).first() == (None, 0, 0)
    assert churn.high_value_churn_count(empty_df).first() == (0, 0)
    assert [row[2:] for row in churn.churn_threshold_grid(empty_df).collect()] == [
        (0, 0, None, 0.0)
    ] * 20
