"""Match returns to their original sales with an as-of join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, isnull, last, max_by, struct

from lapsewatch.frames import with_pushdown_barrier
from lapsewatch.functions.calendar import sale_date
from lapsewatch.functions.conditions import all_not_null
from lapsewatch.operators import cleaning
from lapsewatch.operators.skew import bloom_prefilter
from lapsewatch.schemas import INVOICE_LINES
from lapsewatch.storage import materialize

_PRODUCT_KEY = ("customer_id", "stock_code")
_EVENT_TIME_KEY = (*_PRODUCT_KEY, "invoice_ts")


def match_returns(raw: DataFrame) -> DataFrame:
    """Match each distinct return to the customer's latest sale of that product at or before it, in any country.

    Timestamp ties are broken by largest quantity, then lowest invoice. Lines need a customer and a positive
    price; outliers are kept. Sale columns are null if a return has no timestamp, product or matching sale.
    """
    lines = cleaning.keep_positive(
        cleaning.drop_missing(cleaning.fill_missing(raw)), ["price"]
    )
    quantity = col("quantity")
    returns = materialize(
        cleaning.drop_duplicate_rows(lines.filter(quantity < 0)), "returns"
    )
    # Returns are rare, so the Bloom filter drops most sales before the shuffle.
    sales = bloom_prefilter(lines.filter(quantity > 0), returns, _PRODUCT_KEY)
    sale = struct(
        -quantity, isnull("invoice"), "invoice", "invoice_ts", "quantity"
    ).alias("sale")
    events = sales.select(*_EVENT_TIME_KEY, sale).unionByName(
        returns.select(*_EVENT_TIME_KEY), allowMissingColumns=True
    )

    matched = returns.join(
        _latest_sales(events.filter(all_not_null(_EVENT_TIME_KEY))),
        [*_EVENT_TIME_KEY],
        "left",
    )
    return matched.select(
        *INVOICE_LINES.names,
        col("sale.invoice").alias("sale_invoice"),
        col("sale.invoice_ts").alias("sale_ts"),
        col("sale.quantity").alias("sale_quantity"),
        datediff("invoice_ts", "sale.invoice_ts").alias("days_to_return"),
        (quantity <= -col("sale.quantity")).alias("fully_returned"),
    )


def _latest_sales(events: DataFrame) -> DataFrame:
    """Find the latest ``sale`` as of each return timestamp.

    Sales are forward-filled within each day and then across days, so no window partition holds
    a reseller's full history.
    """
    per_timestamp = events.groupBy(*_EVENT_TIME_KEY).agg(
        F.min("sale").alias("sale"), F.max(isnull("sale")).alias("asked")
    )
    intraday_window = Window.partitionBy(*_PRODUCT_KEY, "day").orderBy("invoice_ts")
    filled = with_pushdown_barrier(
        per_timestamp.withColumn("day", sale_date()).withColumn(
            "sale", last("sale", True).over(intraday_window)
        )
    )

    daily_last_sales = filled.groupBy(*_PRODUCT_KEY, "day").agg(
        max_by("sale", "invoice_ts").alias("closing")
    )
    prior_days_window = (
        Window.partitionBy(*_PRODUCT_KEY)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_sales = daily_last_sales.select(
        *_PRODUCT_KEY,
        "day",
        last("closing", True).over(prior_days_window).alias("opening"),
    )
    return_events = filled.filter("asked").join(prior_sales, [*_PRODUCT_KEY, "day"])
    return return_events.select(
        *_EVENT_TIME_KEY, coalesce("sale", "opening").alias("sale")
    )
