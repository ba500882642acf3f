"""Retention jobs: customer lifetime value and win-back offers for churn candidates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from lapsewatch import storage
from lapsewatch.frames import run_concurrently
from lapsewatch.functions import rules
from lapsewatch.functions.rules import RfmThresholds
from lapsewatch.models import lifetime
from lapsewatch.operators import cleaning
from lapsewatch.operators.offers import OFFERS, recommend_top_offers, product_neighbours
from lapsewatch.operators.rfm import recency_and_frequency
from lapsewatch.operators.skew import join_null_safe
from lapsewatch.reporting import publish_report
from lapsewatch.schemas import CUSTOMER_KEY


def winback_offers(
    raw: DataFrame,
    output_path: str,
    churn_rule: RfmThresholds = rules.CHURN,
    max_offers: int = OFFERS,
) -> DataFrame:
    """Write up to ``max_offers`` offers per churn candidate and report candidate counts (total and without an offer)."""
    spark = raw.sparkSession
    with storage.scratch_tables(spark) as materialize:
        timestamped_lines = cleaning.clean_lines(raw).filter(
            cleaning.has_required_rfm_values()
        )
        lines = materialize(
            timestamped_lines.select(
                *CUSTOMER_KEY, "invoice", "invoice_ts", "stock_code"
            )
        )
        candidate_keys = (
            recency_and_frequency(lines)
            .filter(churn_rule.holds())
            .select(*CUSTOMER_KEY)
        )
        purchased_products = lines.groupBy(*CUSTOMER_KEY).agg(
            collect_set("stock_code").alias("bought")
        )
        candidates, baskets = run_concurrently(
            spark,
            lambda: materialize(
                join_null_safe(candidate_keys, purchased_products, CUSTOMER_KEY)
            ),
            lambda: materialize(
                lines.select("invoice", "stock_code").dropna().distinct()
            ),
        )
        top_offers = recommend_top_offers(
            candidates, materialize(product_neighbours(baskets)), max_offers
        )
        saved_offers = storage.write_table(
            top_offers, storage.join(output_path, "offers")
        )
        candidate_count, with_offer_count = run_concurrently(
            spark, candidates.count, saved_offers.filter(col("offer_rank") == 1).count
        )
    publish_report(
        spark,
        output_path,
        {
            "candidates": candidate_count,
            "candidates_without_offer": candidate_count - with_offer_count,
        },
    )
    return saved_offers


def lifetime_value(
    raw: DataFrame, output_path: str, horizon_days: int = 365
) -> DataFrame:
    """Write each customer's probability of being active and expected spend to ``customers``; report the BG/NBD fit."""
    with storage.scratch_tables(raw.sparkSession) as materialize:
        histories = materialize(lifetime.purchase_histories(cleaning.purchases(raw)))
        model = lifetime.fit_bg_nbd_model(histories)
        forecasts = lifetime.forecast(histories, model, horizon_days)
        saved_forecasts = storage.write_table(
            forecasts, storage.join(output_path, "customers")
        )
    publish_report(raw.sparkSession, output_path, model._asdict())
    return saved_forecasts
