"""Check that malformed files, similar batches and null join keys cause no row loss. All data is synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from lapsewatch.operators import churn
from lapsewatch.operators.features import calendar_features
from lapsewatch.plans import preprocessing
from lapsewatch.plans.feed_merge import merge_feed
from lapsewatch.sources import csv_tables
from lapsewatch.sources.tables import CUSTOMERS
from tests.builders import INVOICE_HEADER, make_feed_row, feed, ledger, line
from tests.plans import count_executed_operators
from tests.settings import session_settings

VALID_RECORD = "{},A1,Mug,2,2024-01-05 10:00:00,2.5,1,Avalon"
UNESCAPED_QUOTE_RECORD = '{},A1,Frame 7" single,2,2024-01-05 10:00:00,2.5,1,Avalon'
TRUNCATED_RECORD = '{},A1,"Lamp, re'


def write_invoice_file(directory, record_overrides: dict[int, str]) -> str:
    records = [
        record_overrides.get(invoice_no, VALID_RECORD).format(invoice_no)
        for invoice_no in range(1, 1001)
    ]
    (directory / "lines.csv").write_text("\n".join([INVOICE_HEADER, *records, ""]))
    return str(directory / "lines.csv")


@pytest.mark.parametrize(
    "damage, quarantined",
    [
        ({10: UNESCAPED_QUOTE_RECORD}, []),
        ({10: UNESCAPED_QUOTE_RECORD, 900: UNESCAPED_QUOTE_RECORD}, []),
        ({10: TRUNCATED_RECORD}, [TRUNCATED_RECORD.format(10)]),
    ],
    ids=["one inch mark", "two inch marks", "cut off in quotes"],
)
def test_every_record_is_read_or_quarantined(spark, tmp_path, damage, quarantined):
    report = preprocessing.run(
        spark, write_invoice_file(tmp_path, damage), str(tmp_path / "out")
    ).report
    assert report["raw_rows"] == 1000 - len(quarantined)
    intake_dir = tmp_path / "out" / "intake"
    assert [
        row.line_text
        for row in spark.read.parquet(str(intake_dir / "quarantine")).collect()
    ] == quarantined
    assert json.loads((intake_dir / "report.json").read_text())["records"] == 1000


@pytest.mark.parametrize(
    "records", [[], ["cut,short"]], ids=["no record", "no good record"]
)
def test_reports_counts_for_file_without_valid_records(spark, tmp_path, records):
    (tmp_path / "lines.csv").write_text("\n".join([INVOICE_HEADER, *records]))
    report = preprocessing.run(
        spark, str(tmp_path / "lines.csv"), str(tmp_path / "out")
    ).report
    assert (
        report["raw_rows"],
        report["intake"]["records"],
        report["intake"]["rejected"],
    ) == (0, *[len(records)] * 2)


@pytest.mark.parametrize(
    "damage, multi_line",
    [
        ({10: TRUNCATED_RECORD}, False),
        ({10: TRUNCATED_RECORD}, True),
        ({10: TRUNCATED_RECORD, 900: VALID_RECORD.replace("Mug", '"Big mug"')}, True),
        ({10: VALID_RECORD.replace("Avalon", '"Ava')}, True),
    ],
    ids=["line by line", "to the end", "to the next quote", "in the last field"],
)
def test_unclosed_quote_fails_read_without_quarantine(
    spark, tmp_path, damage, multi_line
):
    lines_df = csv_tables.read_transactions(
        spark, write_invoice_file(tmp_path, damage), multi_line=multi_line
    )
    with pytest.raises(
        Exception, match="Malformed CSV record in .*lines.csv|Unescaped quote"
    ):
        lines_df.filter("quantity > 0").count()


def test_large_file_is_read_in_parallel_without_shuffle_or_checkpoint(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_checkpoints = set(checkpoint_dir.iterdir())
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 8192,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        lines_df = csv_tables.read_transactions(
            spark, write_invoice_file(tmp_path, {10: UNESCAPED_QUOTE_RECORD})
        )
        partition_ids = [
            row[0] for row in lines_df.select(spark_partition_id()).collect()
        ]
        assert not count_executed_operators(lines_df)["Exchange"]
    assert (len(partition_ids), set(checkpoint_dir.iterdir())) == (
        1000,
        initial_checkpoints,
    )
    assert len(set(partition_ids)) >= 6


def test_distinct_batches_with_same_size_and_month_are_both_merged(spark, tmp_path):
    ledger_df = ledger(spark, [line()])
    for customer_id, expected_ids in [(7, [1, 7]), (8, [1, 7, 8]), (7, [1, 7, 8])]:
        merged_df = merge_feed(
            ledger_df,
            feed(spark, [make_feed_row("2024-02-01", buyer=customer_id)]),
            str(tmp_path),
        )
        assert sorted(
            (row.customer_id, row.monetary) for row in merged_df.collect()
        ) == [(n, 5.0) for n in expected_ids]
    assert len(list(tmp_path.glob("lines/batch=*"))) == 2


def test_join_on_id_and_country_returns_one_profile_per_row(spark, tables):
    customers_df = calendar_features(CUSTOMERS.read(spark, str(tables / "sf0.01")))
    assert not customers_df.filter("country IS NULL").isEmpty()
    assert (
        churn.risk_profiles(customers_df, on=["customer_id", "country"]).count()
        == customers_df.count()
    )
