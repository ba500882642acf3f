"""Compare sketch-based approximations with exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest

from lapsewatch.operators import estimates
from lapsewatch.operators.reports import country_risk_statistics
from lapsewatch.queries import customers, ledger, reports
from lapsewatch.queries.shared_sql import CUSTOMERS, IS_VALID, cleaning
from tests import builders
from tests.comparing import connect_duckdb

PERCENTILES = (25, 50, 75, 90, 95, 99)


@pytest.fixture(scope="module", params=["odd rows", "large"])
def folder(request, data_dir, tables):
    """Return the path to the small edge-case dataset, or to one large enough to force sketch compression."""
    return data_dir if request.param == "odd rows" else str(tables / "sf0.1")


def assert_near_rank(value, sorted_values, quantile, rank_error):
    target_rank = math.ceil(quantile * len(sorted_values))
    tolerance = rank_error * len(sorted_values)
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    assert min_rank <= max_rank
    assert min_rank - tolerance <= target_rank <= max_rank + tolerance


def test_approx_customer_count_is_within_tolerance(spark, folder):
    exact_sql = (
        f"WITH {cleaning()} SELECT count(*), count(DISTINCT customer_id) FROM purchases"
    )
    [(line_count, customer_count)] = connect_duckdb(folder).sql(exact_sql).fetchall()
    assert ledger.approx_customer_count(spark, folder).first() == (
        line_count,
        pytest.approx(customer_count, rel=0.045),
    )


@pytest.mark.parametrize("rsd", [0, 0.05])
def test_approx_customer_count_is_zero_for_empty_input(spark, rsd):
    assert estimates.approx_customer_count(builders.ledger(spark, []), rsd).first() == (
        0,
        0,
    )


def test_approx_active_customers_is_within_tolerance_at_every_cube_level(spark, folder):
    exact_sql = f"""
        SELECT ['country_month', 'country', 'month', 'all'][grouping(country, month) + 1], country, month,
               count(DISTINCT customer_id), count(DISTINCT invoice)
        FROM (SELECT *, date_trunc('month', invoice_ts)::DATE AS month FROM invoice_lines)
        WHERE {IS_VALID} AND invoice_ts IS NOT NULL GROUP BY CUBE (country, month)"""
    expected = {
        row[:3]: pytest.approx(row[3:], rel=0.06, abs=1)
        for row in connect_duckdb(folder).sql(exact_sql).fetchall()
    }
    assert {
        row[:3]: row[3:]
        for row in ledger.approx_active_customers(spark, folder).collect()
    } == expected


def test_approx_rfm_quantiles_are_within_rank_error(spark, folder):
    exact_sql = f"""
        WITH {CUSTOMERS}
        SELECT country, measure, list(value ORDER BY value)
        FROM (UNPIVOT customers ON recency_days::DOUBLE, frequency::DOUBLE, monetary INTO NAME measure VALUE value)
        GROUP BY ALL"""
    values_by_key = {
        (country, measure): values
        for country, measure, values in connect_duckdb(folder).sql(exact_sql).fetchall()
    }
    rows = customers.approx_rfm_quantiles(spark, folder).collect()
    assert {row[:2]: row.value_count for row in rows} == {
        key: len(values) for key, values in values_by_key.items()
    }
    for row in rows:
        for percentile in (25, 50, 75, 90, 99):
            assert_near_rank(
                row[f"p{percentile}"], values_by_key[row[:2]], percentile / 100, 0.002
            )


def test_percentiles_are_exact_for_small_groups(spark):
    rows = [
        builders.make_customer_row(n, recency=n, country=str(size))
        for size in range(1, 121)
        for n in range(1, size + 1)
    ]
    df = builders.customers(spark, rows).repartition(7)
    result = (
        estimates.approx_rfm_quantiles(df, percents=PERCENTILES)
        .filter("measure = 'recency_days'")
        .collect()
    )
    expected = {
        size: tuple(-(-percentile * size // 100) for percentile in PERCENTILES)
        for size in range(1, 121)
    }
    assert {row.value_count: row[3:] for row in result} == expected


def test_median_is_within_rank_error_after_merging_many_sketches(spark):
    sizes = [4_999, 5_000, 9_999, 10_001, 14_999, 150_001]
    sizes_df = spark.range(1).selectExpr(f"explode(array{tuple(sizes)}) AS size")
    df = sizes_df.selectExpr(
        "size AS country",
        "1 AS recency_days",
        "1 AS frequency",
        "explode(sequence(1, size))",
    )
    df = df.selectExpr("*", "CAST(col AS double) AS monetary").repartition(40, "col")
    medians = dict(
        country_risk_statistics(df).select("country", "median_monetary").collect()
    )
    assert medians == {
        size: pytest.approx(math.ceil(size / 2), abs=size / 5000) for size in sizes
    }


def test_median_spend_by_country_is_within_rank_error(spark, folder):
    exact_sql = f"""
        WITH {CUSTOMERS}
        SELECT country, list(monetary ORDER BY monetary) FROM customers WHERE monetary IS NOT NULL GROUP BY country"""
    spend_by_country = dict(connect_duckdb(folder).sql(exact_sql).fetchall())
    for row in reports.country_risk_statistics(spark, folder).collect():
        assert_near_rank(
            row.median_monetary, spend_by_country[row.country], 0.5, 1 / 5000
        )


def test_repurchase_gaps_have_exact_counts_and_percentiles_within_rank_error(
    spark, folder
):
    exact_sql = f"""
        SELECT country, list(gap ORDER BY gap) FROM (
            SELECT country, day - lag(day) OVER (PARTITION BY customer_id, country ORDER BY day) AS gap
            FROM (SELECT DISTINCT customer_id, country, invoice_ts::DATE AS day FROM invoice_lines WHERE {IS_VALID})
        ) WHERE gap IS NOT NULL GROUP BY country"""
    gaps_by_country = dict(connect_duckdb(folder).sql(exact_sql).fetchall())
    rows = ledger.approx_repurchase_gaps(spark, folder).collect()
    expected_counts = {
        country: (len(gaps), sum(gap > 90 for gap in gaps))
        for country, gaps in gaps_by_country.items()
    }
    assert {
        row.country: (row.gaps, row.gaps_over_90) for row in rows
    } == expected_counts
    for row in rows:
        for percentile in (50, 90, 95):
            assert_near_rank(
                row[f"p{percentile}_days"],
                gaps_by_country[row.country],
                percentile / 100,
                0.002,
            )
