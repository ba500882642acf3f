"""Customer analytics on Spark: from raw invoice lines to RFM, churn risk and customer segments."""

__version__ = "0.1.0"
