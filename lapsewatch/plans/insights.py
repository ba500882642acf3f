"""Resumable end-to-end pipeline from raw invoice lines to a table of labelled customers."""

import logging
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapsewatch import storage
from lapsewatch.frames import cached, require_columns
from lapsewatch.models.kmeans import KMeansModel
from lapsewatch.models.labelling import label_customers
from lapsewatch.plans import preprocessing, segmentation
from lapsewatch.plans.churn_analysis import churn_analysis
from lapsewatch.plans.churn_reports import churn_reports
from lapsewatch.schemas import CUSTOMER_KEY, RFM_MEASURES, VECTOR_COLUMNS
from lapsewatch.sources import csv_tables

LABELLED_CUSTOMERS = "labelled_customers"

logger = logging.getLogger(__name__)


def _run_stage_once(
    spark: SparkSession,
    output_path: str,
    stage: str,
    source: str,
    job: Callable[[str], object],
) -> str:
    """Run ``job`` with the stage's output directory, unless it has already completed for the same ``source``.

    The completion marker is cleared before the job starts and written after its last write, so partial output
    is never treated as complete. Returns the run ID, which downstream stages use as their ``source``.
    """
    marker_path = storage.join(output_path, "_receipts", f"{stage}.json")
    marker = storage.read_json(spark, marker_path)
    if marker and marker["source"] == source:
        logger.info("Skipping %s: it has already finished", stage)
        return marker["run_id"]
    storage.write_json(spark, marker_path, {})
    job(storage.join(output_path, stage))
    run_id = uuid.uuid4().hex
    storage.write_json(spark, marker_path, {"source": source, "run_id": run_id})
    return run_id


def _write_labelled_customers(customers: DataFrame, model_path: str, path: str) -> None:
    columns = [*CUSTOMER_KEY, *RFM_MEASURES]
    rfm_df = require_columns(customers, columns, "Labelling customers").select(*columns)
    storage.write_table(
        label_customers(rfm_df, KMeansModel.load(customers.sparkSession, model_path)),
        path,
    )


def run(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    input_format: str = "csv",
    ts_formats: Sequence[str] = (),
) -> DataFrame:
    """Run preprocessing, churn analysis, churn reports and segmentation, then label every customer.

    Each stage writes to its own directory under ``output_path``. A rerun on unchanged input skips completed
    stages. The cleaned lines, which no downstream stage reads, are written as gzipped CSV: uncompressed,
    they are larger than everything else the pipeline shuffles and writes.
    """

    def run_stage(stage: str, source: str, job: Callable[[str], object]) -> str:
        return _run_stage_once(spark, output_path, stage, source, job)

    input_fingerprint = f"{input_format} {list(ts_formats)} {input_path} {storage.get_path_stats(spark, input_path)}"
    preprocessing_job = partial(
        preprocessing.run,
        spark,
        input_path,
        input_format=input_format,
        ts_formats=ts_formats,
        lines_compression="gzip",
    )
    preprocessing_run_id = run_stage(
        "preprocessing", input_fingerprint, preprocessing_job
    )

    features_path = storage.join(output_path, "preprocessing", preprocessing.FEATURES)
    customers = csv_tables.read_customers(spark, features_path, multi_line=True)
    with cached(customers.drop(*VECTOR_COLUMNS)) as customers:
        run_stage(
            "churn_analysis",
            preprocessing_run_id,
            lambda path: churn_analysis(customers, path),
        )
        run_stage(
            "churn_reports",
            preprocessing_run_id,
            lambda path: churn_reports(customers, path),
        )
        segmentation_run_id = run_stage(
            "segmentation",
            preprocessing_run_id,
            lambda path: segmentation.segment_customers(customers, path),
        )
        model_path = storage.join(output_path, "segmentation", segmentation.MODEL)
        run_stage(
            LABELLED_CUSTOMERS,
            segmentation_run_id,
            lambda path: _write_labelled_customers(customers, model_path, path),
        )
    return spark.read.parquet(storage.join(output_path, LABELLED_CUSTOMERS))
