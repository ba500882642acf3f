"""Tests for cleaning, data quality audits and RFM, using a ledger small enough to verify by hand."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from lapsewatch.frames import create_local_dataframe
from lapsewatch.operators import cleaning, quality, rfm
from lapsewatch.reporting import collect_metrics
from tests.builders import at, ledger, line
from tests.comparing import assert_same_rows

LINES = [
    *[line("1001", "A1", "Mug", 2, "2024-01-05 23:59")] * 2,
    line("1001", "A2", "Cup", 2, "2024-01-05 23:59"),
    line("1002", "A3", None, 4, "2024-01-06 00:01", 1.25, 2),
    line("1002", "A3", "Unknown", 4, "2024-01-06 00:01", 1.25, 2),
    line("1003", "A4", "Lamp, red", 3, "2024-01-07 09:00", 10.0, 2, "Borea, North"),
    line("1004", "A1", "Mug", 7, "2023-10-01 12:00"),
    line("1005", "A1", "Mug", 3, "2023-10-08 08:00", buyer=3),
    line("1005", "A2", "Cup", 4, "2023-10-08 08:00", buyer=3),
    line("1006", "A1", "Mug", 500, "2024-02-01 10:00", buyer=4),
    line("C1007", "A1", "Mug", -2, "2024-01-06 10:00"),
    line("1008", "A5", "Gift", 1, "2024-01-06 10:00", 0.0, 3),
    line("1009", "A1", "Mug", 1, "2024-01-06 10:00", buyer=None),
]

RFM_ROWS = [
    (1, "Avalon", 2, 2, 27.5, at("2024-01-05 23:59")),
    (2, "Avalon", 1, 1, 5.0, at("2024-01-06 00:01")),
    (2, "Borea, North", 0, 1, 30.0, at("2024-01-07 09:00")),
    (3, "Avalon", 91, 1, 17.5, at("2023-10-08 08:00")),
]


@pytest.fixture
def raw(spark):
    return ledger(spark, LINES)


def test_funnel_counts_each_step_in_order(raw):
    assert quality.cleaning_funnel(raw).collect() == [
        (0, "raw", 13, 0),
        (1, "missing_customer", 12, 1),
        (2, "invalid_value", 10, 2),
        (3, "duplicate", 8, 2),
        (4, "outlier", 7, 1),
    ]


def test_iqr_fence_is_inclusive_and_dropped_lines_do_not_affect_recency(raw):
    assert cleaning.compute_ledger_fences(raw).first() == (2.0, 4.0, 2.0, -1.0, 7.0)
    assert_same_rows(rfm.rfm(cleaning.purchases(raw)), RFM_ROWS)


def test_rfm_is_invariant_to_input_order_and_duplicates(spark):
    assert_same_rows(
        rfm.rfm(cleaning.purchases(ledger(spark, LINES[::-1] * 3).repartition(5))),
        RFM_ROWS,
    )


def test_rfm_as_of_date_across_countries(raw):
    result = rfm.rfm(cleaning.purchases(raw), ["customer_id"], as_of=date(2024, 1, 6))
    assert_same_rows(
        result.drop("last_purchase_ts"),
        [(1, 1, 2, 27.5), (2, 0, 1, 5.0), (3, 90, 1, 17.5)],
    )


def test_three_identical_outliers_count_as_two_duplicates_and_one_outlier(spark):
    rejected_df = quality.rejected_lines(ledger(spark, LINES + [LINES[9]] * 2)).filter(
        "invoice = '1006'"
    )
    assert sorted(row.reason for row in rejected_df.collect()) == [
        "duplicate",
        "duplicate",
        "outlier",
    ]


@pytest.mark.parametrize(
    "count, quartiles",
    [(1, (1, 1)), (4, (1, 3)), (5, (2, 4)), (6, (2, 5)), (7, (2, 6))],
)
def test_cleaning_and_audit_compute_same_quartiles(spark, count, quartiles):
    raw = ledger(spark, [line(quantity=quantity) for quantity in range(1, count + 1)])
    assert cleaning.compute_ledger_fences(raw).select("q1", "q3").first() == quartiles
    assert (
        quality.cleaning_profile(quality.count_line_occurrences(raw))
        .select("q1", "q3")
        .first()
        == quartiles
    )


def test_approximate_quartiles_are_within_rank_error_bound(spark):
    values = np.random.default_rng(0).permutation(5000).astype(float)
    df = create_local_dataframe(spark, zip(values), "price double")
    fences = collect_metrics(cleaning.iqr_fences(df, "price", rel_error=0.01))
    assert abs(fences["q1"] - 1250) <= 51
    assert abs(fences["q3"] - 3750) <= 51


def test_empty_ledger_returns_empty_tables_and_zero_counts(spark):
    raw = ledger(spark, [])
    assert rfm.rfm(cleaning.purchases(raw)).count() == 0
    assert quality.rejected_lines(raw).count() == 0
    assert [row.rows_left for row in quality.cleaning_funnel(raw).collect()] == [0] * 5
    assert quality.duplicate_count(raw).first() == (0, 0, 0, 0, 0)
    assert quality.preprocessing_summary(raw).first() == (0, 0, 0, 0, 0, None)
    assert quality.null_counts(raw, ["price"]).collect() == [("price", 0, 0, None)]


def test_casts_string_columns_and_drops_unparseable_rows(spark):
    rows = [
        ("1", "2", "2024-01-05 10:00:00", "2.50", "13085.0", "Avalon"),
        ("2", "2", "12/1/2009 7:45", "2.50", "1", "Avalon"),
        ("3", "two", "2024-01-05 10:00:00", "2.50", "1", "Avalon"),
    ]
    string_df = create_local_dataframe(
        spark, rows, ", ".join(f"{name} string" for name in cleaning.RFM_INPUT_COLUMNS)
    )
    assert cleaning.type_transactions(string_df).collect() == [
        ("1", 2, at("2024-01-05 10:00"), 2.5, 13085, "Avalon", 5.0)
    ]


def test_customer_types_are_normalised(spark):
    df = create_local_dataframe(
        spark,
        [(7.0, "3", "2024-03-10T02:30:00.000Z")],
        "customer_id double, frequency string, last_purchase_ts string",
    )
    typed_df = rfm.normalize_rfm_types(df)
    assert [data_type for _, data_type in typed_df.dtypes] == [
        "bigint",
        "bigint",
        "timestamp_ntz",
    ]
    assert typed_df.first() == (7, 3, at("2024-03-10 02:30"))


def test_monetary_is_rounded_half_up_after_aggregation(spark):
    lines = [line(code=str(n), quantity=1, price=0.004, invoice=None) for n in range(5)]
    lines.append(line(quantity=1, price=1.005, buyer=2))
    result = rfm.rfm(ledger(spark, lines)).select(
        "customer_id", "frequency", "monetary"
    )
    assert sorted(result.collect()) == [(1, 0, 0.02), (2, 1, 1.01)]


def test_net_spend_subtracts_returns(raw):
    net_spend_df = rfm.net_customer_spend(raw).filter(col("customer_id") == 1)
    assert net_spend_df.collect() == [(1, "Avalon", 27.5, 5.0, 22.5, 1)]
