"""The six standard reports and ad hoc SQL queries on the customer table."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import reports
from lapsewatch.sources.tables import CUSTOMERS

# Repeat buyer count and repeat vs. one-time buyer spend per country.
REPEAT_BUYERS = """
SELECT country,
       count(*) AS customers,
       count(*) FILTER (WHERE frequency > 1) AS repeat_buyers,
       CAST(sum(CAST(monetary AS DECIMAL(27, 6))) FILTER (WHERE frequency > 1) AS DOUBLE) AS repeat_spend,
       CAST(sum(CAST(monetary AS DECIMAL(27, 6))) FILTER (WHERE frequency = 1) AS DOUBLE) AS one_time_spend
FROM customers
GROUP BY country
ORDER BY customers DESC, country
"""


def query_customers(
    spark: SparkSession, data_dir: str, statement: str = REPEAT_BUYERS
) -> DataFrame:
    """Run a SQL statement on the ``customers`` view. Defaults to repeat vs. one-time buyers per country."""
    return reports.query_customers(CUSTOMERS.read(spark, data_dir), statement)


def country_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 1: List countries with at least five customers, ordered by mean spend."""
    return reports.country_value_profile(CUSTOMERS.read(spark, data_dir), keyed=True)


def top_inactive_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 2: List the 20 longest-inactive customers who spent over 500."""
    return reports.top_inactive_high_value(CUSTOMERS.read(spark, data_dir))


def churn_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 3: List all churn candidates, longest inactive first."""
    return reports.churn_list(CUSTOMERS.read(spark, data_dir))


def country_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 4: Compute the percentage of each country's customers who are likely to churn."""
    return reports.country_churn_rate(CUSTOMERS.read(spark, data_dir))


def top_at_risk_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 5: Rank at-risk customers by spend within each country and return the top three ranks."""
    return reports.top_at_risk_per_country(CUSTOMERS.read(spark, data_dir))


def country_risk_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 6: Compute critical-risk share, RFM means, and spend median and variance per country (10+ customers)."""
    return reports.country_risk_statistics(CUSTOMERS.read(spark, data_dir))
