"""Exact arithmetic for money, means and percentages.

Amounts are stored as doubles but summed as decimals, so totals do not depend on how Spark partitions
the rows, and a half cent always rounds up.
"""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    floor,
    format_string,
    lit,
    raise_error,
    rint,
    try_divide,
    try_mod,
    try_sum,
    var_samp,
    when,
)

# Scale 6 covers sub-cent prices; precision 27 leaves room to multiply by any 32-bit quantity.
AMOUNT_TYPE = "decimal(27,6)"
TOTAL_TYPE = "decimal(38,6)"


def is_finite(value: Column) -> Column:
    """Exclude infinities and NaN, which Spark orders above infinity. Plain comparisons push down to Parquet."""
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: Column) -> Column:
    """Check that a value is finite and greater than zero."""
    return (value > 0) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def to_decimal_amount(amount: Column, error_context: Column | None = None) -> Column:
    """Cast an amount to a decimal with scale 6; null if it is not finite.

    A magnitude of 10^21 or more raises an error that includes ``error_context``, regardless of ANSI mode,
    so that an overflow is never silently dropped from a sum.

    Spark casts doubles to decimals via a string. Amounts that are a whole number of millionths, as nearly
    all are, take a fast path that avoids this conversion.
    """
    micros = rint(amount * 1e6)
    is_exact = (F.abs(amount) < 1e9) & (micros / 1e6 == amount)
    fast_path = micros.cast("bigint").cast("decimal(15,0)") * lit(Decimal("0.000001"))
    error_details = (
        [amount.cast("string")]
        if error_context is None
        else [amount.cast("string"), error_context]
    )
    overflow_error = raise_error(
        concat_ws(" ", lit("Too large to add exactly:"), *error_details)
    )
    fallback = coalesce(
        amount.try_cast(AMOUNT_TYPE), when(is_finite(amount), overflow_error)
    )
    return when(is_exact, fast_path).otherwise(fallback)


def line_amount() -> Column:
    """Return quantity times price for an invoice line, as an unrounded decimal."""
    return col("quantity") * to_decimal_amount(
        col("price"), format_string("as a price on invoice %s", "invoice")
    )


def round_to_cents(total: Column) -> Column:
    """Round a decimal total half up to cents. A null total, such as a sum over no rows, becomes 0."""
    return coalesce(F.round(total, 2).cast("double"), lit(0.0))


def rounded_ratio(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded half up to two decimal places, or null if ``count`` is 0.

    Decimal division itself rounds, which could turn 0.0049999 into a half cent. Truncating the quotient
    to three decimal places first makes the division exact and avoids double rounding.
    """
    total = total.cast(TOTAL_TYPE)
    truncated_total = total - try_mod(total, count * lit(Decimal("0.001")))
    return F.round(try_divide(truncated_total, count), 2).cast("double")


def percentage(numerator: Column, denominator: Column) -> Column:
    return rounded_ratio(numerator * 100, denominator)


def rounded_mean(value: Column) -> Column:
    """Aggregate an integer or decimal column to its mean, rounded to two decimal places."""
    return rounded_ratio(F.sum(value), F.count(value))


def rounded_variance(amount: Column) -> Column:
    """Aggregate a column of amounts to its sample variance, rounded to two decimal places.

    Uses decimal arithmetic, falling back to doubles if the squared amounts would overflow.
    """
    value = amount.try_cast("decimal(18,6)")
    count, total = F.count(value), F.sum(value)
    # With total = count * quotient + remainder, the sum of squared deviations is
    # sum(x^2) - quotient * (total + remainder) - remainder^2 / count, and no term exceeds 38 digits.
    quotient = try_divide(total, count).cast("decimal(13,0)")
    remainder = (total - (quotient * count).cast("decimal(26,0)")).try_cast(
        "decimal(18,6)"
    )
    mean_correction = (quotient * (total + remainder)).try_cast("decimal(30,6)") + ceil(
        try_divide(remainder * remainder, count), lit(12)
    ).cast("decimal(25,12)")
    sum_squared_deviations = (
        try_sum(value * value).try_cast("decimal(37,12)") - mean_correction
    )
    exact_variance = rounded_ratio(floor(sum_squared_deviations, lit(6)), count - 1)
    return coalesce(
        when(count == F.count(amount), exact_variance), F.round(var_samp(amount), 2)
    )
