"""Tests that streaming results match a single batch run, regardless of micro-batch boundaries and restarts."""

import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lapsewatch.frames import create_local_dataframe
from lapsewatch.operators import skew
from lapsewatch.plans.feed_merge import merge_feed
from lapsewatch.queries import streams_sql
from lapsewatch.sources.tables import (
    CUSTOMERS,
    FEED,
    INVOICE_EXPORTS,
    LEDGER,
    stream_parquet,
)
from lapsewatch.sources.text_lines import stream_text_lines
from lapsewatch.streaming import batch_tables
from lapsewatch.streaming.batch_tables import (
    HISTORY,
    AppendTable,
    UpsertTable,
    key_bucket_partition,
)
from lapsewatch.streaming.churn_alerts import ChurnAlerts
from lapsewatch.streaming.clean_lines import CleanLines
from lapsewatch.streaming.country_churn import CountryChurn
from lapsewatch.streaming.customer_scoring import CustomerScoring
from lapsewatch.streaming.daily_totals import DailyCountryTotals
from lapsewatch.streaming.invoice_files import InvoiceFiles
from lapsewatch.streaming.job import FeedJob
from lapsewatch.streaming.live_rfm import LiveRfm
from lapsewatch.streaming.quality_counts import QualityCounts
from tests.builders import INVOICE_HEADER, make_feed_row, at, feed, ledger, line
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.plans import count_output_rows


def stream_in_two_batches(spark, table, data_dir, landing_dir):
    """Stream alternating rows in two micro-batches, so invoices, duplicates and source files span both."""
    arrow_table = pq.read_table(table.path(data_dir))
    landing_dir.mkdir()
    for batch_id in range(2):
        pq.write_table(arrow_table[batch_id::2], landing_dir / f"{batch_id}.parquet")
        os.utime(
            landing_dir / f"{batch_id}.parquet", (1000 + batch_id, 1000 + batch_id)
        )
    return stream_parquet(spark, str(landing_dir), table.schema, batch_bytes=1)


def inject_write_failure(patch, table_name, failing_batch_id):
    """Simulate a write that fails after its data files are written but before it is committed."""
    original_append = AppendTable.append

    def failing_append(table, batch_id, df):
        original_append(table, batch_id, df)
        if batch_id == failing_batch_id and table_name in Path(table.path).parts[-2:]:
            Path(table.path, f"batch={batch_id}", "_SUCCESS").unlink()
            raise InterruptedError("stopped by the test")

    patch.setattr(AppendTable, "append", failing_append)


@pytest.mark.parametrize(
    "job_type, source, last_table, expected",
    [
        (InvoiceFiles, INVOICE_EXPORTS, "audit", streams_sql.STREAM_INVOICE_FILES),
        (CleanLines, FEED, "lines", streams_sql.STREAM_CLEAN_LINES),
        (LiveRfm, FEED, "totals", streams_sql.STREAM_RFM_UPSERT),
        (QualityCounts, FEED, "counts", streams_sql.STREAM_QUALITY_COUNTS),
        (DailyCountryTotals, FEED, "totals", streams_sql.STREAM_DAILY_COUNTRY_TOTALS),
        (CountryChurn, FEED, "rates", streams_sql.STREAM_COUNTRY_CHURN),
        (ChurnAlerts, FEED, "alerts", streams_sql.STREAM_CHURN_ALERTS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_restart_after_mid_batch_failure_has_no_data_loss_or_duplicates(
    spark, data_dir, tmp_path, monkeypatch, job_type, source, last_table, expected
):
    history_args = (
        [LEDGER.read(spark, data_dir)] if issubclass(job_type, FeedJob) else []
    )
    stream_df = stream_in_two_batches(spark, source, data_dir, tmp_path / "arrivals")
    job_dir = str(tmp_path / "job")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        inject_write_failure(patch, last_table, 1)
        job_type(spark, job_dir, *history_args).catch_up(stream_df)
    assert_matches_sql(
        job_type(spark, job_dir, *history_args).catch_up(stream_df), expected, data_dir
    )


@pytest.mark.parametrize(
    "job_type, source, expected",
    [
        (QualityCounts, FEED, streams_sql.STREAM_QUALITY_COUNTS),
        (CustomerScoring, CUSTOMERS, streams_sql.STREAM_CUSTOMER_SCORING),
    ],
    ids=["QualityCounts", "CustomerScoring"],
)
def test_replay_of_written_but_uncheckpointed_batch_is_idempotent(
    spark, data_dir, tmp_path, job_type, source, expected
):
    stream_df = stream_in_two_batches(spark, source, data_dir, tmp_path / "arrivals")
    job_dir = tmp_path / "job"
    job_type(spark, str(job_dir)).catch_up(stream_df)
    for commit_file in (job_dir / "checkpoint" / "commits").glob("*1*"):
        commit_file.unlink()
    assert_matches_sql(
        job_type(spark, str(job_dir)).catch_up(stream_df), expected, data_dir
    )


def test_new_files_are_ingested_incrementally(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # Synthetic records: one valid, one missing its customer ID and timestamp, and one truncated.
    valid = "1001,A1,Mug,2,2024-01-05 10:00:00,2.5,1.0,Avalon"
    incomplete = "1,A1,Mug,2,,2.5,,Avalon"
    truncated = '1,A1,"Mu'
    for file_name, lines in {
        "a.csv": [valid, "", incomplete],
        "b.csv": [truncated, valid],
    }.items():
        (landing_dir / file_name).write_text("\n".join([INVOICE_HEADER, *lines]))
        job = InvoiceFiles(spark, str(tmp_path / "job"))
        audit_df = job.catch_up(stream_text_lines(spark, str(landing_dir)))
    latest_ts = at("2024-01-05 10:00")
    assert {Path(row[0]).name: row[1:] for row in audit_df.collect()} == {
        "a.csv": (2, 0, 1, 1, latest_ts),
        "b.csv": (1, 1, 0, 1, latest_ts),
    }
    assert_same_rows(job.lines.read(), [line()] * 2)
    assert_same_rows(
        job.quarantine.read().drop("file_name"),
        [(4, "untyped", incomplete), (2, "wrong_field_count", truncated)],
    )


def test_rows_that_are_late_or_missing_event_time_are_quarantined(spark, tmp_path):
    rejected_rows = [
        make_feed_row("2024-01-12 10:00:01", code="late"),
        make_feed_row("2024-01-05", time=None),
    ]
    job = DailyCountryTotals(spark, str(tmp_path))
    job.apply(
        feed(spark, [make_feed_row("2024-01-12 10:00", invoice=None), *rejected_rows]),
        0,
    )
    assert_same_rows(job.set_aside.read(), rejected_rows)
    assert job.result().collect() == [(date(2024, 1, 5), "Avalon", 1, 0, 1, 5.0)]


def test_alert_is_raised_closed_corrected_and_withdrawn(spark, tmp_path):
    job = ChurnAlerts(
        spark, str(tmp_path), ledger(spark, [line("a", time="2024-01-01")])
    )
    job.prepare()
    inactive_since = date(2024, 1, 1)
    alert_date = date(2024, 4, 1)
    reactivation_date = date(2024, 4, 10)
    batches = [
        ([line("b", time="2024-04-01", buyer=2)], (1, alert_date, None, "raised")),
        ([line("c", time="2024-04-10")], (1, alert_date, reactivation_date, "closed")),
        (
            [line("c", time="2023-12-20")],
            (2, alert_date, reactivation_date, "corrected"),
        ),
        (
            [line(invoice, time="2023-12-21") for invoice in "def"],
            (2, alert_date, reactivation_date, "withdrawn"),
        ),
    ]
    for batch_id, (lines, expected_change) in enumerate(batches):
        job.apply(ledger(spark, lines), batch_id)
        changes_df = job.alerts.changes.batch(batch_id).drop("changed_in")
        assert changes_df.collect() == [(1, "Avalon", inactive_since, *expected_change)]
    assert job.result().count() == 0


def test_state_size_is_bounded_for_high_volume_customer(spark, tmp_path):
    lines = [
        line(f"{day}-{n}", time=f"2024-01-{day:02}")
        for day in range(1, 29)
        for n in range(2)
    ]
    job = CountryChurn(spark, str(tmp_path), ledger(spark, lines))
    job.prepare()
    [activity] = job.activity.read().collect()
    assert len(activity.first_invoices) == 5
    assert [purchase_date.day for purchase_date in activity.purchase_dates] == [
        1,
        2,
        3,
        28,
    ]


def test_feed_merge_resumes_and_picks_up_new_rows_in_existing_month(
    spark, tmp_path, monkeypatch
):
    # Shrink the Bloom filter so that it produces false positives.
    monkeypatch.setattr(skew, "FILTER_WORDS", 1)
    ledger_df = ledger(spark, [line(), line(buyer=2), line(buyer=3)])
    rows = [
        make_feed_row("2024-01-06", buyer=3),
        make_feed_row("2024-01-06", code="B2"),
        make_feed_row("2024-02-01", code="B2"),
        make_feed_row("2024-02-01", invoice="1002", buyer=4, time="2024-02-01"),
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_write_failure(patch, "totals", 1)
        merge_feed(ledger_df, feed(spark, rows), str(tmp_path))
    committed_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.glob("**/batch=0/*")
    }

    rows.append(make_feed_row("2024-02-20", invoice="0900", buyer=2, time="2023-06-01"))
    for _ in range(2):
        assert_same_rows(
            merge_feed(ledger_df, feed(spark, rows), str(tmp_path)).drop(
                "country", "last_purchase_ts"
            ),
            [
                (1, 27, 1, 10.0, "updated"),
                (2, 27, 2, 10.0, "updated"),
                (3, 27, 1, 5.0, "unchanged"),
                (4, 0, 1, 5.0, "new"),
            ],
        )
    assert committed_mtimes
    assert committed_mtimes == {
        file: file.stat().st_mtime_ns for file in committed_mtimes
    }


def test_interrupted_merge_completes_when_rerun_with_different_feed(
    spark, tmp_path, monkeypatch
):
    ledger_df = ledger(spark, [line()])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_write_failure(patch, "invoices", 0)
        merge_feed(
            ledger_df,
            feed(spark, [make_feed_row("2024-02-01", code="B2")]),
            str(tmp_path),
        )
    merged_df = merge_feed(
        ledger_df, feed(spark, [make_feed_row("2024-02-02", buyer=8)]), str(tmp_path)
    )
    assert_same_rows(
        merged_df.select("customer_id", "frequency", "monetary"),
        [(1, 1, 10.0), (8, 1, 5.0)],
    )


def test_feed_merge_ignores_rows_already_in_ledger(spark, tmp_path):
    merged_df = merge_feed(
        ledger(spark, [line()]),
        feed(spark, [make_feed_row("2024-02-01")]),
        str(tmp_path),
    )
    assert merged_df.select("monetary", "change").collect() == [(5.0, "unchanged")]


def test_upserts_remain_correct_across_compactions_replays_and_reopening(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "COMPACT_EVERY", 2)
    schema = "key string, total bigint"
    reader = UpsertTable(spark, str(tmp_path), schema, ["key"])
    assert reader.read().count() == 0
    for batch_id, key in [
        (0, "a"),
        (1, None),
        (1, None),
        (2, "a"),
        (3, None),
        (4, "b"),
        (4, "b"),
    ]:
        table = UpsertTable(
            spark, str(tmp_path), schema, ["key"], key_bucket_partition("key")
        )
        increments_df = create_local_dataframe(spark, [(key, 1), (key, 2)], schema)
        table.accumulate(batch_id, increments_df, touched=increments_df, sums=["total"])
    assert_same_rows(reader.read(), [("a", 6), (None, 6), ("b", 3)])
    assert_same_rows(table.read(before=3), [("a", 6), (None, 3)])
    assert table.changes.layers() == [(0, 3), (4, 4)]
    assert table.changes.read().count() == 3


def test_compaction_preserves_deduplication_and_supersedes_batch_dirs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "COMPACT_EVERY", 2)
    lines = [
        line(code=str(batch), time=time)
        for batch, time in enumerate([None, "2021-01-01", *["2024-01-05"] * 5])
    ]
    job = CleanLines(spark, str(tmp_path), ledger(spark, [line()]))
    job.prepare()
    for batch_id in range(len(lines)):
        job.apply(ledger(spark, [line(), *lines[: batch_id + 1]]), batch_id)
    assert job.lines.layers() == [(0, 3), (4, 5), (6, 6)]
    for marker in tmp_path.glob("lines/batch=[0-5]/_SUCCESS"):
        marker.unlink()
    assert_same_rows(CleanLines(spark, str(tmp_path)).result(), lines)


def test_small_batch_scans_only_matching_date_and_bucket_partitions(
    spark, data_dir, tmp_path, monkeypatch
):
    ledger_df = LEDGER.read(spark, data_dir)
    rfm_job = LiveRfm(spark, str(tmp_path / "rfm"), ledger_df)
    cleaning_job = CleanLines(spark, str(tmp_path / "clean"), ledger_df)
    rfm_job.load_ledger()
    cleaning_job.prepare()
    original_append = AppendTable.append
    rows_scanned = {}

    def append_spy(table, batch_id, df):
        rows_scanned[table] = count_output_rows(df, "Scan parquet")
        original_append(table, batch_id, df)

    monkeypatch.setattr(AppendTable, "append", append_spy)
    for job in (rfm_job, cleaning_job):
        job.apply(
            ledger(spark, [line(code="new", time="2024-02-29 12:00", buyer=5)]), 0
        )
    assert (
        0
        < rows_scanned[cleaning_job.lines]
        == cleaning_job.booked.read().filter("sale_date = '2024-02-29'").count()
    )
    for table in (rfm_job.invoices, rfm_job.totals.changes):
        assert rows_scanned[table] < table.batch(HISTORY).count() / 10
