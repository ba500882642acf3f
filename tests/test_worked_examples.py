"""Query and operator tests on a small synthetic retail dataset with hand-calculated expected results."""

import math
from datetime import date

import pytest

from lapsewatch.operators import cleaning, history
from lapsewatch.queries import ledger as ledger_queries
from lapsewatch.queries import risk, steps, trends
from lapsewatch.sources.tables import CUSTOMERS, LEDGER
from tests.builders import make_customer_row, customers, ledger, line
from tests.comparing import assert_same_rows

HIGH = "High Risk"
MEDIUM = "Medium Risk"
LOW = "Low Risk"
CRITICAL = "Critical Risk"
MODERATE = "Moderate Risk"


def bought(customer_id, month_day, amount, country="Avalon"):
    return line(
        invoice=f"{customer_id}/{month_day}",
        time=f"2024-{month_day}",
        price=amount / 2,
        buyer=customer_id,
        country=country,
    )


# The backtest cutoff is 31 August, so the outcome window is 1 September through 29 November; 30 November is excluded.
LINES = [
    *[bought(1, "01-10", 100), bought(1, "09-01", 100)],
    *[
        bought(2, "05-01", 600),
        bought(2, "11-29", 10),
        line(buyer=2, quantity=50, price=1.0),
    ],
    *[bought(3, "05-01", 50, None), bought(3, "11-30", 10, None)],
    *[bought(4, "08-31", 40)] * 2,
    *[bought(5, "09-01", 20_000, "Borea"), line(buyer=6, time=None, country="Borea")],
    line(buyer=None, country="Cantre"),
]

# Last purchase timestamps, in row order: Saturday, Sunday, Friday and null.
ROWS = [
    make_customer_row(1, 100, 2, 400.0, "Avalon", "2024-08-31 09:00"),
    make_customer_row(2, 10, 9, 600.0, "Avalon", "2024-09-01 09:00"),
    make_customer_row(3, 200, 1, 0.0, None, "2024-11-29 18:00"),
    make_customer_row(4, 100, 1, math.nan, None, None),
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("shop"))
    ledger(spark, LINES).coalesce(2).write.parquet(LEDGER.path(data_dir))
    customers(spark, ROWS).coalesce(2).write.parquet(CUSTOMERS.path(data_dir))
    return data_dir


def test_monthly_churn_trend(spark, shop):
    expected_by_month_end = {
        date(2024, 7, 31): {"Avalon": (2, 2, 1, 0), None: (1, 1, 1, 0)},
        date(2024, 8, 31): {"Avalon": (3, 2, 0, 0), None: (1, 1, 0, 0)},
        date(2024, 9, 30): {
            "Avalon": (3, 1, 0, 1),
            None: (1, 1, 0, 0),
            "Borea": (1, 0, 0, 0),
        },
        date(2024, 10, 31): {
            "Avalon": (3, 1, 0, 0),
            None: (1, 1, 0, 0),
            "Borea": (1, 0, 0, 0),
        },
        date(2024, 11, 30): {
            "Avalon": (3, 1, 1, 1),
            None: (1, 0, 0, 1),
            "Borea": (1, 0, 0, 0),
        },
    }
    assert_same_rows(
        trends.monthly_churn_trend(spark, shop, date(2024, 7, 1), date(2024, 11, 1)),
        [
            (month_end, country, *counts)
            for month_end, countries in expected_by_month_end.items()
            for country, counts in countries.items()
        ],
    )


def test_tier_migration(spark, shop):
    expected = [
        (HIGH, LOW, 1, 1.0),
        (LOW, MEDIUM, 1, 0.5),
        (LOW, HIGH, 1, 0.5),
        ("New", LOW, 2, 1.0),
    ]
    assert_same_rows(trends.tier_migration(spark, shop), expected)


def test_segment_migration(spark, shop):
    expected = [
        ("2", "1", 1, 1.0),
        ("1", "2", 2, 1.0),
        ("New", "1", 1, 0.5),
        ("New", "Trade", 1, 0.5),
    ]
    assert_same_rows(trends.segment_migration(spark, shop), expected)


def test_churn_rule_backtest(spark, shop):
    expected = [
        ("candidate", 1, 2, 1, 0, 1 / 3, 0.5),
        ("engagement", 1, 1, 1, 1, 0.5, 0.5),
        ("revenue", 0, 1, 2, 1, 0.0, 0.0),
        ("high_value", 0, 1, 2, 1, 0.0, 0.0),
    ]
    assert_same_rows(trends.churn_rule_backtest(spark, shop), expected)


def test_risk_score_lift(spark, shop):
    assert trends.risk_score_lift(spark, shop).collect() == [
        ("risk_score", 12, 1, 0, 0.0, 0.25, 0.0),
        ("risk_score", 9, 1, 1, 1.0, 0.5, 0.5),
        ("risk_score", 7, 1, 0, 0.0, 0.75, 0.5),
        ("risk_score", 3, 1, 1, 1.0, 1.0, 1.0),
        ("silent_months", 7, 1, 0, 0.0, 0.25, 0.0),
        ("silent_months", 4, 2, 1, 0.5, 0.75, 0.5),
        ("silent_months", 0, 1, 1, 1.0, 1.0, 1.0),
    ]


def test_cohort_retention(spark):
    ledger_df = ledger(
        spark, [*LINES, bought(7, "05-31", 30), bought(7, "06-01", 4, "Borea")]
    )
    january, may, august, september = (date(2024, month, 1) for month in (1, 5, 8, 9))
    expected = [
        (january, 0, 1, 1, 1.0, 100.0),
        (january, 8, 1, 1, 1.0, 100.0),
        (may, 0, 3, 3, 1.0, 680.0),
        (may, 1, 3, 1, 1 / 3, 4.0),
        (may, 6, 3, 2, 2 / 3, 20.0),
        (august, 0, 1, 1, 1.0, 40.0),
        (september, 0, 1, 1, 1.0, 20_000.0),
    ]
    assert_same_rows(history.cohort_retention(cleaning.purchases(ledger_df)), expected)


def test_cleaning_impact_by_country(spark, shop):
    expected = [
        ("Avalon", 7, 5, 3, 3, 850.0, 50.0),
        (None, 2, 2, 1, 1, 60.0, 0.0),
        ("Borea", 2, 2, 2, 2, 20_005.0, 0.0),
        ("Cantre", 1, 0, 0, 0, 0.0, 0.0),
    ]
    assert_same_rows(ledger_queries.cleaning_impact_by_country(spark, shop), expected)


def test_stage_summary(spark, shop):
    expected = [("raw", 12, 8), ("clean", 9, 8), ("typed", 8, 7), ("rfm", 5, 6)]
    assert_same_rows(steps.stage_summary(spark, shop), expected)


def test_revenue_at_risk(spark, shop):
    expected = [
        (False, "Avalon", CRITICAL, 1, 400.0, 0.4),
        (False, "Avalon", LOW, 1, 600.0, 0.6),
        (False, None, MODERATE, 2, 0.0, None),
        (True, None, CRITICAL, 1, 400.0, 0.4),
        (True, None, LOW, 1, 600.0, 0.6),
        (True, None, MODERATE, 2, 0.0, 0.0),
    ]
    assert_same_rows(risk.revenue_at_risk(spark, shop), expected)


def test_risk_rule_overlap(spark, shop):
    expected = [
        (MEDIUM, CRITICAL, "Not Rated", True, 1),
        (LOW, LOW, "Lower Risk", False, 1),
        (HIGH, MODERATE, "Not Rated", True, 1),
        (MEDIUM, MODERATE, "Not Rated", True, 1),
    ]
    assert_same_rows(risk.risk_rule_overlap(spark, shop), expected)


def test_risk_by_purchase_time(spark, shop):
    high = (1, 0, 0, 1.0)
    medium = (0, 1, 0, 0.0)
    low = (0, 0, 1, 0.0)
    expected_by_dimension = {
        "month": {8: medium, 9: low, 11: high, None: medium},
        "hour": {9: (0, 1, 1, 0.0), 18: high, None: medium},
        "day_of_week": {7: medium, 1: low, 6: high, None: medium},
        "is_weekend": {1: (1, 1, 0, 0.5), 0: (0, 1, 1, 0.0)},
    }
    assert_same_rows(
        risk.risk_by_purchase_time(spark, shop),
        [
            (dimension, bucket, *metrics)
            for dimension, buckets in expected_by_dimension.items()
            for bucket, metrics in buckets.items()
        ],
    )
