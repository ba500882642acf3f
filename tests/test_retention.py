"""Test survival curves, lifetime value, offers, return matching, drift and country variants on synthetic data."""

import math

import numpy as np
import pytest

from lapsewatch import storage
from lapsewatch.frames import create_local_dataframe
from lapsewatch.models.lifetime import BgNbdModel, fit_bg_nbd_model, forecast
from lapsewatch.operators import drift, survival
from lapsewatch.operators.returns import match_returns
from lapsewatch.plans import retention
from tests.builders import make_customer_row, customers, ledger, line
from tests.comparing import assert_same_rows

HISTORY_SCHEMA = "repeat_purchases int, span_days int, age_days int, mean_spend double"


def test_customer_churns_on_91st_inactive_day_unless_they_purchase_that_day(spark):
    lines = [
        line(buyer=customer_id, time="2024-01-01", country=None)
        for customer_id in (1, 2)
    ]
    lines += [
        line("b", buyer=1, time="2024-04-01", country=None),
        line("b", buyer=2, time="2024-04-02", country=None),
    ]
    lines += [
        line(invoice, buyer=3, time="2023-12-01", country=None) for invoice in "abcde"
    ]
    lines += [
        line(buyer=4, time="2024-01-02", country=None),
        line(buyer=5, time="2024-01-03", country=None),
    ]
    assert_same_rows(
        survival.survival_curves(survival.compute_tenures(ledger(spark, lines))),
        [
            (None, 90, 5, 0, 1, 1.0),
            (None, 91, 4, 2, 0, 0.5),
            (None, 92, 2, 0, 1, 0.5),
            (None, 123, 1, 0, 1, 0.5),
        ],
    )


def test_returns_match_latest_prior_sale_with_deterministic_tie_break(spark):
    sales = [
        ("old", 9, "2023-01-01"),
        (None, 3, "2024-01-05"),
        ("b", 3, "2024-01-05"),
        ("a", 2, "2024-01-05"),
    ]
    sales += [("late", 5, "2024-02-01 12:00")]
    returns = [
        ("r1", -3, "2024-01-05"),
        ("r2", -1, "2024-02-01 11:59"),
        ("r3", -1, "2024-02-01 12:01"),
    ]
    returns += [
        ("r4", -9, "2024-01-04 23:59"),
        ("r5", -1, "2022-01-01"),
        ("r6", -1, None),
        ("r6", -1, None),
    ]
    lines = [
        line(invoice, quantity=quantity, time=ts, country=invoice)
        for invoice, quantity, ts in sales + returns
    ]
    assert_same_rows(
        match_returns(ledger(spark, lines)).select(
            "invoice", "sale_invoice", "days_to_return", "fully_returned"
        ),
        [
            ("r1", "b", 0, True),
            ("r2", "b", 27, False),
            ("r3", "late", 0, False),
            ("r4", "old", 368, True),
            ("r5", None, None, None),
            ("r6", None, None, None),
        ],
    )


def test_offers_recommend_most_similar_unpurchased_products(spark, tmp_path):
    inactive_baskets = [(1, "q1", "AB"), (2, "q2", "Z"), (3, "q3", [None])]
    active_baskets = [
        (9, "i1", "ACD"),
        (9, "i2", "BCE"),
        (9, "i3", "F"),
        (9, "i4", "BF"),
    ]
    lines = [
        line(
            invoice,
            code,
            buyer=customer_id,
            time="2024-01-01" if customer_id < 9 else "2024-06-01",
            country=None,
        )
        for customer_id, invoice, codes in inactive_baskets + active_baskets
        for code in codes
    ]
    assert_same_rows(
        retention.winback_offers(ledger(spark, lines), str(tmp_path)),
        [
            (1, None, 1, "D", 1 / 2, "A"),
            (1, None, 2, "C", 1 / 3, "A"),
            (1, None, 3, "E", 1 / 3, "B"),
        ],
    )
    assert storage.read_json(spark, str(tmp_path / "report.json")) == {
        "candidates": 3,
        "candidates_without_offer": 2,
    }


def log_likelihood(model, x, span, age) -> float:
    r, alpha, a, b = model
    log_gamma_terms = (
        math.lgamma(r + x) - math.lgamma(r) + math.lgamma(a + b) + math.lgamma(b + x)
    )
    log_gamma_terms -= math.lgamma(b) + math.lgamma(a + b + x)
    log_dropout_term = (
        math.log(a / (b + x - 1)) - (r + x) * math.log(alpha + span) if x else -math.inf
    )
    return (
        log_gamma_terms
        + r * math.log(alpha)
        + np.logaddexp(-(r + x) * math.log(alpha + age), log_dropout_term)
    )


def test_bg_nbd_fit_maximizes_reference_log_likelihood(spark):
    true_model = BgNbdModel(0.7, 25.0, 0.8, 2.5)
    rng = np.random.default_rng(0)
    histories = []
    for age in rng.integers(1, 700, 3000).tolist():
        rate = rng.gamma(true_model.r, 1 / true_model.alpha)
        max_repeats = rng.geometric(rng.beta(true_model.a, true_model.b))
        purchase_days = np.sort(rng.integers(1, age + 1, rng.poisson(rate * age)))[
            :max_repeats
        ].tolist()
        histories.append((len(purchase_days), max(purchase_days, default=0), age))

    def mean_log_likelihood(model) -> float:
        return np.mean([log_likelihood(model, *history) for history in histories])

    fitted = fit_bg_nbd_model(
        create_local_dataframe(
            spark, [(*history, 1.0) for history in histories], HISTORY_SCHEMA
        )
    )
    assert fitted == pytest.approx(true_model, rel=0.25)
    assert all(
        mean_log_likelihood(fitted) >= mean_log_likelihood(other)
        for other in [true_model, *(fitted * rng.lognormal(0, 0.02, (30, 4)))]
    )


@pytest.mark.parametrize(
    "model", [BgNbdModel(0.24, 4.4, 0.79, 2.4), BgNbdModel(1.5, 90.0, 3.0, 0.4)]
)
def test_forecasts_match_closed_form_solution(spark, model):
    r, alpha, a, b = model
    histories = [(0, 0, 0), (0, 0, 700), (1, 1, 700), (4, 300, 320), (600, 716, 718)]
    for row in forecast(
        create_local_dataframe(
            spark, [(*history, 2.0) for history in histories], HISTORY_SCHEMA
        ),
        model,
    ).collect():
        x, span, age = row[:3]
        p_alive = 1 / (
            1
            + (
                a / (b + x - 1) * ((alpha + age) / (alpha + span)) ** (r + x)
                if x
                else 0
            )
        )
        z = 365 / (alpha + age + 365)
        n = np.arange(20_000)
        hyp2f1 = (
            1
            + np.cumprod(
                (r + x + n) * (b + x + n) / ((a + b + x - 1 + n) * (n + 1)) * z
            ).sum()
        )
        expected_purchases = (
            p_alive * (a + b + x - 1) / (a - 1) * (1 - (1 - z) ** (r + x) * hyp2f1)
        )
        assert row[-3:] == pytest.approx(
            (p_alive, expected_purchases, 2 * expected_purchases), rel=1e-6
        )


def test_lifetime_value_counts_purchase_dates_across_countries(spark, tmp_path):
    lines = [
        line(),
        line("b", country=None),
        line("c", time="2024-01-15"),
        line(buyer=2, time="2024-02-04"),
    ]
    ltv_df = retention.lifetime_value(ledger(spark, lines), str(tmp_path))
    assert_same_rows(
        [row[:5] for row in ltv_df.collect()], [(1, 1, 10, 30, 7.5), (2, 0, 0, 0, 5.0)]
    )
    assert all(
        0 <= row.p_alive <= 1 and 0 <= row.expected_spend < math.inf
        for row in ltv_df.collect()
    )


def test_empty_ledger_produces_empty_outputs(spark, tmp_path):
    empty_df = ledger(spark, [])
    assert retention.lifetime_value(empty_df, str(tmp_path)).collect() == []
    assert retention.winback_offers(empty_df, str(tmp_path)).collect() == []
    assert (
        match_returns(empty_df).collect()
        == survival.survival_curves(survival.compute_tenures(empty_df)).collect()
        == []
    )


def test_drift_metrics_for_shifted_identical_and_empty_distributions(spark):
    baseline_df = customers(
        spark, [make_customer_row(recency=days) for days in (1, 2, 3, 4)]
    )
    current_df = customers(spark, [make_customer_row(recency=days) for days in (3, 4)])
    psi = 2 * (0.25 - 0.0001) * math.log(0.25 / 0.0001) + 2 * 0.25 * math.log(2)
    expected = [
        ("recency_days", 4, 2, 0.5, psi),
        ("frequency", 4, 2, 0.0, 0.0),
        ("monetary", 4, 2, 0.0, 0.0),
    ]
    assert_same_rows(drift.measure_drift(baseline_df, current_df), expected)
    assert_same_rows(
        drift.measure_drift(baseline_df, current_df.limit(0)),
        [(row[0], 4, 0, None, None) for row in expected],
    )


def test_country_variants_differ_only_in_case_surrounding_spaces_or_unicode_form(spark):
    composed, decomposed = "Île", "I\u0302LE "
    names = [composed, decomposed, "Ile", "\tîle", "", " ", " ", None]
    assert_same_rows(
        drift.find_country_variants(
            {
                "rows_here": customers(
                    spark, [make_customer_row(country=name) for name in names]
                )
            }
        ),
        [
            (composed, "île", decomposed, 2, 1, 0.5),
            (decomposed, "île", decomposed, 2, 1, 0.5),
            ("", "", " ", 2, 1, 1 / 3),
            (" ", "", " ", 2, 2, 2 / 3),
        ],
    )
