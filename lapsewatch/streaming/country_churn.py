"""Streaming churn rates by country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from lapsewatch.operators.reports import country_churn_rate
from lapsewatch.operators.rfm import with_recency
from lapsewatch.streaming.activity import ActivityJob
from lapsewatch.streaming.batch_tables import AppendTable

_RATES_SCHEMA = "country string, total_customers bigint, churn_customers bigint, churn_percentage double"


class CountryChurn(ActivityJob):
    """Publish every country's churn rate after each batch. Inactive customers' recency grows with event time."""

    def __init__(
        self, spark: SparkSession, job_dir: str, ledger: DataFrame | None = None
    ):
        super().__init__(spark, job_dir, ledger)
        self.rates = AppendTable(
            spark, self.path("rates"), _RATES_SCHEMA, condense=None
        )

    def publish(self, batch_id: int) -> None:
        # The invoice count is capped at the churn rule's frequency threshold, which is enough to evaluate the rule.
        customers = self.activity.read(batch_id + 1).select(
            "country", "last_purchase_date", size("first_invoices").alias("frequency")
        )
        self.rates.append(
            batch_id,
            country_churn_rate(
                with_recency(customers, last_purchase="last_purchase_date")
            ),
        )

    def result(self) -> DataFrame:
        return self.rates.scan(self.rates.layers()[-1:])
