"""Tests for CLI commands not already covered by the job tests."""

import pytest

from lapsewatch.cli import main
from lapsewatch.models.kmeans import DEFAULT_SEGMENT_MODEL
from lapsewatch.sources import csv_tables
from lapsewatch.streaming.clean_lines import CleanLines
from lapsewatch.streaming.customer_scoring import CustomerScoring
from lapsewatch.streaming.invoice_files import InvoiceFiles
from lapsewatch.streaming.live_rfm import LiveRfm
from lapsewatch.streaming.quality_counts import QualityCounts
from tests.builders import (
    INVOICE_HEADER,
    make_feed_row,
    at,
    make_customer_row,
    customers,
    feed,
    ledger,
    line,
)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Input directory with one synthetic row per input type and a saved segment model."""
    input_dir = tmp_path_factory.mktemp("shop")
    (input_dir / "exports").mkdir()
    (input_dir / "exports" / "a.csv").write_text(
        f"{INVOICE_HEADER}\n1001,A1,Mug,2,2024-01-05 10:00:00,2.5,1.0,Avalon\n"
    )
    ledger(spark, [line()]).write.parquet(str(input_dir / "ledger"))
    feed(spark, [make_feed_row("2024-01-06", code="B2")]).write.parquet(
        str(input_dir / "feed")
    )
    customers(spark, [make_customer_row()]).write.parquet(
        str(input_dir / "customer_base.parquet")
    )
    DEFAULT_SEGMENT_MODEL.save(spark, str(input_dir / "model"))
    return input_dir


@pytest.fixture
def run(shop, tmp_path):
    return lambda command: main(
        [arg.format(shop=shop, out=tmp_path) for arg in command.split()]
    )


def test_rfm_from_exports_directory(spark, run, tmp_path):
    run("rfm {shop}/exports {out} --format exports")
    rfm_df = csv_tables.read_customers(spark, str(tmp_path / "rfm"))
    assert rfm_df.collect() == [(1, "Avalon", 0, 1, 5.0, at("2024-01-05 10:00"))]


@pytest.mark.parametrize(
    "command, table, rows",
    [
        (
            "churn-analysis {shop}/customer_base.parquet {out} --format parquet",
            "most_inactive_churners",
            1,
        ),
        (
            "snapshots {shop}/exports {out} --first 2023-12 --last 2024-02",
            "snapshots",
            2,
        ),
        ("score {shop}/exports {out} --model {shop}/model", "customers", 1),
        (
            "propensity {shop}/ledger {out} --format parquet --cutoff 2024-02-01",
            "scores",
            1,
        ),
        ("clean-exports {shop}/exports {out}", "intake/records", 1),
        ("winback {shop}/ledger {out} --format parquet", "offers", 0),
        ("lifetime-value {shop}/ledger {out} --format parquet", "customers", 1),
        ("query churn_threshold_grid {shop} --output {out}/grid", "grid", 20),
    ],
)
def test_batch_command_writes_output_table(spark, run, tmp_path, command, table, rows):
    run(command)
    assert spark.read.parquet(str(tmp_path / table)).count() == rows


@pytest.mark.parametrize(
    "command, job_type",
    [
        ("merge-feed {shop}/feed {out} --ledger {shop}/ledger", LiveRfm),
        (
            "follow-feed {shop}/feed {out} --ledger {shop}/ledger --table clean-lines",
            CleanLines,
        ),
        ("monitor-feed {shop}/feed {out} --table quality", QualityCounts),
        ("ingest-files {shop}/exports {out}", InvoiceFiles),
        (
            "label-customers {shop}/customer_base.parquet {out} --model {shop}/model",
            CustomerScoring,
        ),
    ],
)
def test_incremental_command_writes_readable_table(
    spark, run, tmp_path, command, job_type
):
    run(command)
    assert job_type(spark, str(tmp_path)).result().count() == 1
