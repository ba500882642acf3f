"""Tests for CSV round trips, line numbering, quarantining and scratch storage. All file contents are synthetic."""

import csv
import gzip
import json
import math
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest

from lapsewatch import schemas, storage
from lapsewatch.frames import MissingColumnsError
from lapsewatch.functions.csv_text import parse_csv_fields
from lapsewatch.operators.features import customer_features
from lapsewatch.sources import (
    csv_tables,
    customer_exports,
    headers,
    inputs,
    invoice_exports,
)
from lapsewatch.sources.text_lines import read_text_lines
from tests import odd_rows
from tests.builders import (
    CUSTOMER_HEADER,
    INVOICE_HEADER,
    at,
    make_customer_row,
    customers,
    ledger,
    line,
    numbered,
    make_text_lines_df,
)
from tests.comparing import assert_same_rows
from tests.settings import session_settings

VALID_RECORD = '1001,A1,"Lamp, ""red""",3,2024-01-05 10:00:00,2.50,7.0,Avalon'


@pytest.fixture(params=[False, True], ids=["line by line", "multi-line"])
def multi_line(request, spark):
    """Yield each CSV read mode, forcing tiny input splits wherever files are splittable."""
    with session_settings(
        spark,
        {"spark.sql.files.maxPartitionBytes": 64, "spark.sql.files.openCostInBytes": 0},
    ):
        yield request.param


def test_reads_multi_line_records(spark, tmp_path):
    rows = [
        line(description='a "quote",\n\n' * 30, country="two\nlines"),
        line(),
        line(description="\n"),
    ]
    csv_tables.write_clean_transactions(ledger(spark, rows).coalesce(1), str(tmp_path))
    assert_same_rows(
        csv_tables.read_transactions(spark, str(tmp_path), multi_line=True), rows
    )


def test_invoice_lines_round_trip_through_csv_and_rerun_overwrites_output(
    spark, tmp_path
):
    path = str(tmp_path / "lines")
    csv_tables.write_clean_transactions(ledger(spark, [line("old")]), path)
    csv_tables.write_clean_transactions(ledger(spark, odd_rows.LEDGER), path)
    assert_same_rows(
        csv_tables.read_transactions(spark, path, multi_line=True), odd_rows.LEDGER
    )
    assert {file.read_text().splitlines()[0] for file in Path(path).glob("*.csv")} == {
        INVOICE_HEADER
    }


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


@pytest.mark.parametrize("breaks", ["", "\r\n"], ids=["line by line", "multi-line"])
def test_special_character_combinations_round_trip_through_csv(spark, tmp_path, breaks):
    rows = [
        line(invoice=text, description=text, country=text)
        for text in generate_all_strings('a", \t\\#\0' + breaks, 3)
    ]
    csv_tables.write_clean_transactions(ledger(spark, rows), str(tmp_path))
    assert_same_rows(
        csv_tables.read_transactions(spark, str(tmp_path), multi_line=bool(breaks)),
        rows,
    )


def parse_csv_strictly(text: str) -> list[str]:
    """Return a CSV record's fields, or an empty list if no valid quoting of them reproduces the input."""
    fields = next(csv.reader([text])) or [""]
    quoting_variants = [
        {'"' + field.replace('"', '""') + '"', *([] if '"' in field else [field])}
        for field in fields
    ]
    return (
        fields
        if any(",".join(candidate) == text for candidate in product(*quoting_variants))
        else []
    )


def test_parse_csv_fields_matches_strict_parser_on_all_short_records(spark):
    lines_df = make_text_lines_df(
        spark, numbered("a.csv", generate_all_strings('a", ', 6))
    )
    for text, fields in lines_df.select(
        "line_text", parse_csv_fields(lines_df.line_text)
    ).collect():
        assert fields == parse_csv_strictly(text), text


def test_feature_vectors_round_trip_through_csv(spark, tmp_path):
    features_df = customer_features(customers(spark, odd_rows.CUSTOMERS))
    csv_tables.write_features(features_df, str(tmp_path))
    assert_same_rows(
        csv_tables.read_customers(spark, str(tmp_path), multi_line=True), features_df
    )


def test_empty_table_round_trips_through_csv(spark, tmp_path):
    csv_tables.write_rfm(customers(spark, []), str(tmp_path))
    customers_df = csv_tables.read_customers(spark, str(tmp_path))
    assert (customers_df.schema, customers_df.count()) == (schemas.RFM, 0)


def test_spreadsheet_export_columns_are_resolved_by_header_name(
    spark, tmp_path, multi_line
):
    text = "Country,Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,\r\n"
    text += "Avalon,1001,A1,Mug,2,2024-01-05 10:00:00,2.50,1.0,note\r\n"
    (tmp_path / "lines.csv").write_bytes(text.encode("utf-8-sig"))
    assert csv_tables.read_transactions(
        spark, str(tmp_path), multi_line=multi_line
    ).collect() == [(*line(), "note")]


def test_error_names_missing_invoice_column(spark, tmp_path):
    (tmp_path / "lines.csv").write_text(INVOICE_HEADER.replace("Price,", "") + "\n")
    with pytest.raises(MissingColumnsError, match="price"):
        csv_tables.read_transactions(spark, str(tmp_path))


def test_files_with_different_headers_are_not_misread_as_one_table(
    spark, tmp_path, multi_line
):
    input_dir = tmp_path / "customers"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text("CustomerID,Frequency\n1,2\n")
    (input_dir / "b.csv").write_text("Frequency,CustomerID\n4,3\n")
    with pytest.raises(Exception, match="header does not conform"):
        csv_tables.read_customers(
            spark, str(input_dir), multi_line=multi_line
        ).collect()
    exports_df = inputs.customers(
        spark, str(input_dir), "exports", str(tmp_path / "out")
    )
    assert_same_rows(exports_df.select("customer_id", "frequency"), [(1, 2), (3, 4)])


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = ["" if line_no % 7 == 0 else f"line {line_no}" for line_no in range(1, 501)]
    (tmp_path / "long.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    (tmp_path / "short.csv.gz").write_bytes(gzip.compress(b"a\nb\n"))
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        rows = read_text_lines(spark, str(tmp_path)).collect()
    actual = [
        (Path(file_path).name, line_no, text) for file_path, line_no, text in rows
    ]
    assert_same_rows(
        actual, numbered("long.csv", lines) + numbered("short.csv.gz", ["a", "b"])
    )


def test_malformed_invoice_records_are_kept_flagged_and_quarantined(spark, tmp_path):
    malformed_records = [
        '1002,A1,"cut off',
        "1003,A1",
        VALID_RECORD.replace("A1", 'A"1'),
    ]
    lines_df = make_text_lines_df(
        spark,
        numbered(
            "a.csv",
            [INVOICE_HEADER, VALID_RECORD, "", *malformed_records, INVOICE_HEADER],
        ),
    )
    assert_same_rows(
        invoice_exports.load_invoice_exports(lines_df, str(tmp_path)),
        [
            (
                "a.csv",
                2,
                True,
                "1001",
                "A1",
                'Lamp, "red"',
                3,
                at("2024-01-05 10:00"),
                2.5,
                7,
                "Avalon",
            ),
            *[("a.csv", line_no, False, *[None] * 8) for line_no in (4, 5, 6)],
        ],
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).drop("status"),
        numbered("a.csv", malformed_records, first=4),
    )


def test_rejected_records_are_counted_by_reason(spark, tmp_path):
    lines = [
        VALID_RECORD,
        VALID_RECORD.replace("2024-01-05 10:00:00", "3/7/2024 9:05"),
        "1003,A1",
    ]
    assert (
        invoice_exports.load_typed_lines(
            make_text_lines_df(spark, numbered("a.csv", lines)), str(tmp_path)
        ).count()
        == 1
    )
    report = json.loads((tmp_path / "report.json").read_text())
    assert report == {"records": 3, "rejected": 2, "wrong_field_count": 1, "untyped": 1}


def test_empty_input_returns_no_records(spark, tmp_path):
    empty_df = make_text_lines_df(spark, [])
    assert (
        invoice_exports.load_invoice_exports(
            empty_df, str(tmp_path / "invoices")
        ).count()
        == 0
    )
    assert (
        customer_exports.load_by_name(empty_df, str(tmp_path / "customers")).count()
        == 0
    )


@pytest.mark.parametrize("max_layouts", [headers.MAX_NAMES, 0])
def test_header_is_propagated_to_every_stripe_of_a_long_file(
    spark, tmp_path, monkeypatch, max_layouts
):
    monkeypatch.setattr(headers, "MAX_NAMES", max_layouts)
    record = "7,Avalon,0.0,91,2,10.5,2024-01-05,9,1,6,1,,"
    lines = [
        CUSTOMER_HEADER,
        record,
        CUSTOMER_HEADER,
        record.replace("91", "n/a"),
        "7,Avalon",
    ]
    stripe_size = headers.LINES_PER_STRIPE
    lines_df = make_text_lines_df(
        spark,
        [
            ("a.csv", 1 + stripe * stripe_size, text)
            for stripe, text in enumerate(lines)
        ],
    )
    records = (
        customer_exports.load_by_position(lines_df, str(tmp_path))
        .orderBy("line_no")
        .collect()
    )
    assert [row[2:] for row in records] == [
        ("ok", 7, "Avalon", 91, 2, 10.5, 9, 1, 1),
        ("bad_number", *[None] * 8),
        ("wrong_field_count", *[None] * 8),
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).select("line_text"),
        zip(lines[3:]),
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    with storage.scratch_tables(spark) as materialise:
        assert_same_rows(
            materialise(customers(spark, [make_customer_row(monetary=math.nan)])),
            [make_customer_row(monetary=math.nan)],
        )
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_scratch_path_requires_checkpoint_dir_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=context), "scratch"
        )


def test_local_mode_uses_local_scratch_path_without_modifying_session():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert storage.new_scratch_path(
        SimpleNamespace(conf={}, sparkContext=context), "scratch"
    ).startswith("file:")


def test_read_json_returns_none_for_truncated_or_missing_file(spark, tmp_path):
    (tmp_path / "cut.json").write_text('{"source": "inv')
    assert storage.read_json(spark, str(tmp_path / "cut.json")) is None
    assert storage.read_json(spark, str(tmp_path / "absent.json")) is None
