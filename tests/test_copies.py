"""Tests that deduplication uses a single shuffle with bounded partition sizes. All invoice lines are synthetic."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id

from lapsewatch import storage
from lapsewatch.cli import QUERIES
from lapsewatch.frames import create_local_dataframe
from lapsewatch.operators import cleaning, copies, quality
from lapsewatch.operators.rfm import purchase_totals
from lapsewatch.sources import csv_tables
from lapsewatch.sources.tables import FEED, LEDGER
from lapsewatch.streaming.arrivals import unseen
from lapsewatch.streaming.clean_lines import CleanLines
from tests.builders import make_feed_row, ledger, line
from tests.comparing import assert_same_rows
from tests.plans import get_plan_text, count_output_rows
from tests.settings import session_settings

INVOICES = 10
LINES = [
    line(str(invoice), str(code), buyer=invoice)
    for invoice in range(INVOICES)
    for code in range(40)
]


@pytest.fixture
def many_tasks(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        yield


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the query plan of every DataFrame that is collected or written."""
    captured_plans = []

    def patch_action(cls, action, get_df):
        original = getattr(cls, action)

        def wrapper(self, *args, **kwargs):
            captured_plans.append(get_plan_text(get_df(self), "simple"))
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, action, wrapper)

    patch_action(type(spark.range(0)), "collect", lambda df: df)
    for action in ("parquet", "csv"):
        patch_action(DataFrameWriter, action, lambda writer: writer._df)
    return captured_plans


def test_line_counts_colocate_invoice_lines_and_distribute_null_invoices(
    spark, many_tasks
):
    null_invoice_lines = [line(None, str(code)) for code in range(100)]
    counts_df = quality.count_line_occurrences(
        ledger(spark, LINES + null_invoice_lines)
    )
    invoice_partitions = set(
        counts_df.select("invoice", spark_partition_id()).collect()
    )
    assert sum(row.invoice is not None for row in invoice_partitions) == INVOICES
    assert sum(row.invoice is None for row in invoice_partitions) > 4


def test_line_count_partitions_scale_with_input_size(spark, tmp_path, monkeypatch):
    stored_df = storage.write_table(
        ledger(spark, LINES * 2).coalesce(1), str(tmp_path / "100% of a+b")
    )
    size = storage.file_size(spark, *stored_df.inputFiles())
    tasks = 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(copies, "PARQUET_BYTES_PER_TASK", size // tasks)
    counts_df = quality.count_line_occurrences(cleaning.valid_lines(stored_df))
    assert counts_df.rdd.getNumPartitions() >= tasks
    assert_same_rows(counts_df, [(*row, 2, 0) for row in LINES])


def test_preaggregates_duplicates_and_distributes_skewed_invoice(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(copies, "CROWD_ROWS", 100)
    unique_lines = LINES + [line("huge", str(code)) for code in range(400)]
    counts_df = quality.count_line_occurrences(
        ledger(spark, unique_lines + [line()] * 3000)
    )
    assert_same_rows(
        counts_df, [(*line(), 3000, 0), *[(*row, 1, 0) for row in unique_lines]]
    )
    assert count_output_rows(counts_df, "Exchange") < 1000
    assert (
        len(
            {
                row
                for row in counts_df.select("invoice", spark_partition_id()).collect()
                if row[0] == "huge"
            }
        )
        > 4
    )


def test_compressed_csv_round_trip(spark, tmp_path):
    rows = [line(description=text) for text in ('a, "b"\nc ', "", None)]
    csv_tables.write_csv(ledger(spark, rows), str(tmp_path), compression="lz4")
    assert list(tmp_path.glob("*.csv.lz4"))
    assert_same_rows(
        csv_tables.read_transactions(spark, str(tmp_path), multi_line=True), rows
    )


def test_stored_line_counts_aggregate_by_invoice_before_customer_shuffle(
    spark, tmp_path, many_tasks
):
    counts_df = storage.write_table(
        quality.count_line_occurrences(ledger(spark, LINES)), str(tmp_path)
    )
    assert count_output_rows(purchase_totals(counts_df), "Exchange") <= 2 * INVOICES


def test_history_filter_broadcasts_one_key_per_invoice(spark):
    null_invoice_lines = [line(None, "known"), line(None, "new", time=None)]
    batch_df = ledger(spark, LINES + null_invoice_lines)
    new_df = unseen(
        batch_df, ledger(spark, LINES[::2] + null_invoice_lines[:1]), batch_df.columns
    )
    assert count_output_rows(new_df, "BroadcastExchange") <= INVOICES + len(
        null_invoice_lines
    )
    assert_same_rows(new_df, LINES[1::2] + null_invoice_lines[1:])


def test_deduplicates_signed_zeros_and_nulls_with_or_without_invoice(spark, many_tasks):
    rows = [
        line(invoice, None, price=price, buyer=None)
        for invoice in ("1", None)
        for price in (0.0, -0.0)
    ]
    assert cleaning.drop_duplicate_rows(ledger(spark, rows)).count() == 2
    assert (
        cleaning.drop_duplicate_rows(
            ledger(spark, rows).select(col("price").alias("a.b"))
        ).count()
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "approx_customer_count",
        "clean_transactions",
        "drop_duplicate_rows",
        "drop_iqr_outliers",
        "invoices_to_country_churn",
        "select_rfm_columns",
        "stream_rfm_upsert",
        "type_transactions",
        "rejected_lines",
        "duplicate_count",
    ],
)
def test_full_rows_are_not_hash_aggregated_before_shuffle(spark, data_dir, plans, name):
    QUERIES[name](spark, data_dir).collect()
    assert re.search(r"HashAggregate\(keys=.*description", "".join(plans))
    full_row_exchanges = re.findall(
        r"Exchange hashpartitioning.*description.*", "".join(plans)
    )
    # Rejected lines are repartitioned after counting so that expanding the counts back into rows runs in parallel.
    assert ["REPARTITION_BY_NUM" in exchange for exchange in full_row_exchanges] == (
        [True] if name == "rejected_lines" else []
    )


def test_ledger_is_partitioned_by_day_with_single_shuffle(
    spark, tmp_path, plans, many_tasks
):
    rows = [
        line(code=str(code), time=f"2024-01-{day:02}")
        for day in range(1, 21)
        for code in range(20)
    ]
    job = CleanLines(spark, str(tmp_path), ledger(spark, [*rows, line(time=None)] * 2))
    job.prepare()
    assert [plan.count("Exchange") for plan in plans if "undated" in plan] == [1]
    assert len(list(tmp_path.glob("ledger_lines/*/part=*/*.parquet"))) < 30
    assert_same_rows(job.booked.read().drop("sale_date"), [*rows, line(time=None)])


def get_bundle_partition_counts(plans) -> set[int]:
    return {
        int(count)
        for count in re.findall(
            r"hashpartitioning\(_bundle#\w+, (\d+)\), REPARTITION", "".join(plans)
        )
    }


@pytest.mark.parametrize(
    ("wanted", "tasks"), [(199, 199), (201, 200), (1600, 200), (1601, 1601)]
)
def test_caps_partition_count_to_bypass_shuffle_sort_within_size_limit(
    spark, tmp_path, monkeypatch, wanted, tasks
):
    stored_df = storage.write_table(ledger(spark, LINES).coalesce(1), str(tmp_path))
    monkeypatch.setattr(
        storage, "file_size", lambda *_: wanted * copies.PARQUET_BYTES_PER_TASK
    )
    assert get_bundle_partition_counts(
        [get_plan_text(cleaning.clean_lines(stored_df), "simple")]
    ) == {tasks}


@pytest.fixture
def ten_rows_per_task(monkeypatch):
    """Lower the partition sizing thresholds so that even the smallest file is sampled in full."""
    settings = {"ROWS_PER_TASK": 10, "CROWD_ROWS": 50, "_FEW_TASKS": 0}
    for name, value in settings.items():
        monkeypatch.setattr(copies, name, value)


@pytest.mark.parametrize(
    "name",
    [
        "clean_transactions",
        "drop_duplicate_rows",
        "invoices_to_country_churn",
        "rejected_lines",
        "drop_iqr_outliers",
        "select_rfm_columns",
        "type_transactions",
    ],
)
def test_partition_count_scales_with_row_count_in_small_file(
    spark, tmp_path, plans, ten_rows_per_task, name
):
    tasks = 2 * spark.sparkContext.defaultParallelism + 1
    rows = [line(str(invoice)) for invoice in range(10 * tasks)]
    storage.write_table(ledger(spark, rows).coalesce(1), LEDGER.path(str(tmp_path)))
    QUERIES[name](spark, str(tmp_path)).collect()
    assert get_bundle_partition_counts(plans) == {tasks}


def test_partition_count_scales_with_feed_batch_size(
    spark, tmp_path, plans, ten_rows_per_task
):
    tasks = 2 * spark.sparkContext.defaultParallelism + 1
    rows = [
        make_feed_row("2024-01-06", invoice=str(invoice))
        for invoice in range(10 * tasks)
    ]
    storage.write_table(ledger(spark, [line()]), LEDGER.path(str(tmp_path)))
    storage.write_table(
        create_local_dataframe(spark, rows, FEED.schema), FEED.path(str(tmp_path))
    )
    assert [
        row.frequency
        for row in QUERIES["stream_rfm_upsert"](spark, str(tmp_path)).collect()
    ] == [len(rows)]
    assert tasks in get_bundle_partition_counts(plans)
