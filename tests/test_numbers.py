"""Check rounded results against exact rational arithmetic."""

import math
import random
import statistics
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lapsewatch.frames import create_local_dataframe
from lapsewatch.functions.numbers import (
    to_decimal_amount,
    line_amount,
    rounded_mean,
    rounded_ratio,
    rounded_variance,
)
from tests.builders import ledger, line
from tests.settings import session_settings


def round_half_up(value: Fraction, places: int = 2) -> Fraction:
    scale = 10**places
    return Fraction(math.floor(abs(value) * scale + Fraction(1, 2)), scale) * (
        -1 if value < 0 else 1
    )


def test_decimal_amount_matches_string_value_rounded_to_six_places(spark):
    rng = random.Random(2)
    amounts = [
        0.0,
        1.005,
        -8450.75,
        5e-7,
        4.9e-7,
        2.0000005,
        999999999.999999,
        1e9,
        123456789012.345,
        1e20,
    ]
    amounts += [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 11), rng.randint(0, 8))
        for _ in range(3000)
    ]
    df = create_local_dataframe(spark, zip(amounts), "amount double")
    for amount, decimal_amount in df.select(
        "amount", to_decimal_amount(col("amount"))
    ).collect():
        assert Fraction(decimal_amount) == round_half_up(Fraction(str(amount)), 6)


@pytest.mark.parametrize("ansi", [True, False])
def test_price_overflow_raises_error_with_invoice_number(spark, ansi):
    lines_df = ledger(spark, [line(), line("9009", price=1e21)])
    raises_overflow = pytest.raises(
        Exception, match="Too large to add exactly: 1.0E21 as a price on invoice 9009"
    )
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}), raises_overflow:
        lines_df.agg(F.sum(line_amount())).collect()


def test_ratio_just_under_half_a_cent_avoids_double_rounding(spark):
    cases = [
        (4_999_999_999, 10**12),
        (5, 1000),
        (-5, 1000),
        (201, 200),
        (2, 3),
        (-2, 3),
        (10**18, 7),
    ]
    df = create_local_dataframe(
        spark, [*cases, (1, 0), (None, 4)], "total bigint, count bigint"
    )
    ratios = [
        row[0] for row in df.select(rounded_ratio(col("total"), col("count"))).collect()
    ]
    assert ratios == [
        *(float(round_half_up(Fraction(*case))) for case in cases),
        None,
        None,
    ]


def test_rounded_mean_and_variance_match_exact_arithmetic(spark):
    rng = random.Random(1)
    groups = [
        [
            round(base + rng.randint(-40, 40) * step, 2)
            for _ in range(rng.choice([2, 5, 9, 11]))
        ]
        for base in (0, 1000, -250_000, 90_000_000)
        for step in (0.01, 0.05, 0.1, 37.5)
        for _ in range(40)
    ]
    rows = [
        (group_id, value) for group_id, values in enumerate(groups) for value in values
    ]
    amount = col("amount")
    grouped = create_local_dataframe(spark, rows, "number int, amount double").groupBy(
        "number"
    )
    for group_id, mean, variance in grouped.agg(
        rounded_mean(to_decimal_amount(amount)), rounded_variance(amount)
    ).collect():
        values = [Fraction(str(value)) for value in groups[group_id]]
        assert mean == float(round_half_up(statistics.mean(values)))
        assert variance == float(round_half_up(statistics.variance(values)))


def test_variance_handles_insufficient_samples_and_large_amounts(spark):
    rows = [(0, None), (1, 5.0), (1, None), (2, 1e13), (2, 3e13), (2, 2e13)]
    df = create_local_dataframe(spark, rows, "number int, amount double")
    assert dict(
        df.groupBy("number").agg(rounded_variance(col("amount"))).collect()
    ) == {0: None, 1: None, 2: 1e26}
