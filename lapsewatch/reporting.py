"""Collect and publish job run metrics."""

import json
import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lapsewatch import storage

REPORT_FILE = "report.json"

logger = logging.getLogger(__name__)


def collect_metrics(summary_df: DataFrame) -> dict[str, Any]:
    """Collect a single-row summary into a dict keyed by column name."""
    (row,) = summary_df.collect()
    return row.asDict()


def publish_report(
    spark: SparkSession, output_path: str, report: dict[str, Any]
) -> dict[str, Any]:
    """Log a job's metrics and write them to ``report.json`` under ``output_path``."""
    logger.info("%s: %s", output_path, json.dumps(report, default=str))
    storage.write_json(spark, storage.join(output_path, REPORT_FILE), report)
    return report
