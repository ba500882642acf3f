"""Calendar helpers for wall-clock timestamps, independent of the session time zone."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, dayofweek, expr, hour, lit, trunc, year

# The shop's weekend is Friday and Saturday, where Sunday is day 1.
WEEKEND_DAYS = (6, 7)


def calendar_columns(
    timestamp: Column, weekend_days: Sequence[int] = WEEKEND_DAYS
) -> dict[str, Column]:
    """Derive the date, hour, month, day of week and weekend flag. The flag is 0 for a null timestamp."""
    day_of_week = dayofweek(timestamp)
    return {
        "purchase_date": timestamp.cast("date"),
        "purchase_hour": hour(timestamp),
        "purchase_month": F.month(timestamp),
        "day_of_week": day_of_week,
        "is_weekend": coalesce(day_of_week.isin(*weekend_days).cast("int"), lit(0)),
    }


def sale_date() -> Column:
    """Return the calendar date of an invoice line."""
    return col("invoice_ts").cast("date")


def is_late_arrival(max_delay: timedelta) -> Column:
    """Check whether a feed line arrived more than ``max_delay`` after the sale; null if ``invoice_ts`` is null."""
    return col("received_ts") > col("invoice_ts") + expr(
        f"INTERVAL {max_delay.total_seconds():f} SECONDS"
    )


def month_start(timestamp: Column) -> Column:
    return trunc(timestamp.cast("date"), "month")


def calendar_months_between(end: Column, start: Column) -> Column:
    return (year(end) - year(start)) * 12 + F.month(end) - F.month(start)


def month_ends(start: date, end: date) -> list[date]:
    """Return the last day of each month, from the month of ``start`` through the month of ``end``."""
    next_months = range(start.year * 12 + start.month, end.year * 12 + end.month + 1)
    return [
        date(month // 12, month % 12 + 1, 1) - timedelta(days=1)
        for month in next_months
    ]
