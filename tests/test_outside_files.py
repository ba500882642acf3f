"""Test external CSV files with unknown columns, custom timestamp formats and no schema. All data is synthetic."""

import json
import math
from datetime import date

import pytest
from pyspark.sql.functions import col

from lapsewatch.cli import main
from lapsewatch.plans import export_cleaning
from lapsewatch.queries import reports
from lapsewatch.sources import csv_tables, export_audits
from lapsewatch.sources.tables import CUSTOMERS
from tests.builders import (
    INVOICE_HEADER,
    at,
    make_customer_row,
    customers,
    line,
    numbered,
    make_text_lines_df,
)
from tests.comparing import assert_same_rows


def run(*args):
    main([str(arg) for arg in args])


@pytest.mark.parametrize("options", [[], ["--infer-types"], ["--format", "exports"]])
def test_unknown_column_can_be_queried(spark, tmp_path, options):
    (tmp_path / "a.csv").write_text("Channel,CustomerID,Net.Score\nweb,1,9\nshop,2,7\n")
    query = "SELECT Channel, customer_id FROM customers WHERE `Net.Score` > 8"
    run("sql", tmp_path / "a.csv", query, "--output", tmp_path / "out", *options)
    assert spark.read.parquet(str(tmp_path / "out")).collect() == [("web", 1)]


def test_infers_types_when_schema_is_none(spark, tmp_path):
    records = [
        "+1,1,1,2024-02-29,2024-01-05,TRUE,1,",
        ",3000000000,1e3,,2024-03-10T02:30Z,false,n/a,",
    ]
    (tmp_path / "a.csv").write_text(
        "\n".join(["CustomerID,big,real,day,time,flag,mixed,", *records])
    )
    df = csv_tables.read_customers(spark, str(tmp_path), schema=None)
    assert df.schema.simpleString() == (
        "struct<customer_id:int,big:bigint,real:double,day:date,time:timestamp_ntz,"
        "flag:boolean,mixed:string,_c7:string>"
    )
    assert df.collect() == [
        (1, 1, 1.0, date(2024, 2, 29), at("2024-01-05"), True, "1", None),
        (None, 3_000_000_000, 1000.0, None, at("2024-03-10 02:30"), False, "n/a", None),
    ]


def test_preprocessing_accepts_timestamp_formats_keeps_extra_columns_and_counts_parse_failures(
    spark, tmp_path
):
    timestamps = [
        "2024-01-05 10:00",
        "2024-01-05 10:00",
        "3/10/2024 2:30",
        "10.03.2024",
        "",
    ]
    records = [
        f"1001,A1,Mug,2,{ts},2.5,1,Avalon,note {i}" for i, ts in enumerate(timestamps)
    ]
    (tmp_path / "a.csv").write_text(
        "\n".join([f"{INVOICE_HEADER},copies", *records, "1,A1,Mug,two,,2.5,1,Avalon,"])
    )
    run(
        "preprocess",
        tmp_path / "a.csv",
        tmp_path / "out",
        "--ts-format",
        "M/d/yyyy H:mm",
    )

    expected_timestamps = [
        "2024-01-05 10:00",
        "2024-01-05 10:00",
        "2024-03-10 02:30",
        None,
        None,
    ]
    clean_df = csv_tables.read_transactions(
        spark, str(tmp_path / "out" / "clean_lines")
    )
    assert_same_rows(
        clean_df,
        [(*line(time=ts), f"note {i}") for i, ts in enumerate(expected_timestamps)],
    )
    parse_failures = json.loads((tmp_path / "out" / "report.json").read_text())[
        "intake"
    ]["unreadable_values"]
    assert {name: count for name, count in parse_failures.items() if count} == {
        "quantity": 1,
        "invoice_ts": 1,
    }


def test_customers_view_treats_nan_spend_as_null_from_every_entry_point(
    spark, tmp_path
):
    path = CUSTOMERS.path(str(tmp_path))
    query = "SELECT avg(monetary) AS a, count_if(monetary > 500) AS n FROM customers"
    customers(
        spark,
        [make_customer_row(1, monetary=math.nan), make_customer_row(2, monetary=600.0)],
    ).write.parquet(path)
    assert reports.query_customers(spark, str(tmp_path), query).collect() == [
        (600.0, 1)
    ]
    run("churn-reports", path, tmp_path / "reports", "--format", "parquet")
    assert spark.sql(query).collect() == [(600.0, 1)]
    run(
        "sql",
        path,
        query,
        "--format",
        "parquet",
        "--csv-headings",
        "--output",
        tmp_path / "out",
    )
    assert spark.read.parquet(str(tmp_path / "out")).collect() == [(600.0, 1)]


def test_export_cleaning_uses_per_file_headers_and_preserves_all_columns(
    spark, tmp_path
):
    record = "1001,A1,Mug,2,2024-01-05 10:00:00,2.5,1,Avalon"
    partial_header = INVOICE_HEADER.replace("Invoice,", "", 1)
    files = {
        "a.csv": [
            INVOICE_HEADER,
            record,
            '2,A1,"cut',
            record.replace(",2,", ",two,"),
            INVOICE_HEADER,
        ],
        "b.csv": [f"{INVOICE_HEADER},", f"{record},", f"{record},gift"],
        "c.csv": [
            f"status,{partial_header},Invoice,Price,price",
            f"paid,{record[5:]},1001,9,8",
        ],
    }
    (tmp_path / "in").mkdir()
    for name, csv_lines in files.items():
        (tmp_path / "in" / name).write_text("\n".join(csv_lines))
    result = export_cleaning.run(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    assert result.lines.columns[8:] == ["Price_9", "_c8", "price_", "status"]
    extra_values = [
        (None, None, None, None),
        (None, "gift", None, None),
        ("9", None, "8", "paid"),
    ]
    assert_same_rows(result.lines, [(*line(), *values) for values in extra_values])
    assert [
        result.report[name] for name in ("records", "set_aside", "removed", "kept")
    ] == [6, 1, 2, 3]
    assert result.report["unreadable_values"]["quantity"] == 1
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "intake" / "quarantine"))
    assert quarantine_df.first()[1:] == (3, "wrong_field_count", '2,A1,"cut')


def test_infers_first_type_compatible_with_all_column_values(spark):
    csv_lines = [
        "a,b,,d,e",
        "1,2024-01-05,12.0,true,",
        "-2147483649,2024-01-05 10:00,1,1,",
        "too,short",
    ]
    columns_df = export_audits.infer_columns(
        make_text_lines_df(spark, numbered("f", csv_lines) + numbered("g", ["alone"]))
    )
    assert_same_rows(
        columns_df.drop("file_name"),
        [
            (0, "a", "bigint", 0, 2, 0),
            (1, "b", "timestamp", 0, 2, 0),
            (2, "_c2", "double", 0, 2, 0),
            (3, "d", "string", 0, 2, 0),
            (4, "e", "string", 2, 0, 0),
            (0, "alone", "string", 0, 0, 0),
        ],
    )


def test_parses_timestamps_with_first_matching_format(spark):
    expected = {
        "3/10/2024 2:30": ("M/d/yyyy H:mm", at("2024-03-10 02:30")),
        "2024-03-10T02:30:01.1234567+02:00": (
            "fallback",
            at("2024-03-10 02:30:01.123456"),
        ),
        "2024-03-10": ("fallback", at("2024-03-10")),
        "2/30/2024 9:05": ("unreadable", None),
        "2024-03-10 24:00": ("unreadable", None),
        "": ("missing", None),
    }
    lines_df = make_text_lines_df(
        spark, numbered("f", ["x,InvoiceDate", *(f"1,{text}" for text in expected)])
    )
    parsed_df = export_audits.parse_timestamps(lines_df, ["M/d/yyyy H:mm"]).orderBy(
        "line_no"
    )
    assert parsed_df.select("layout", "parsed_ts").collect() == list(expected.values())
    assert parsed_df.filter(col("time_text").isNull()).count() == 1


def test_empty_and_duplicate_headers_are_named_by_position(spark, tmp_path):
    (tmp_path / "a.csv").write_text("CustomerID,Note,note,,\n1,a,b,c,d\n")
    (row,) = csv_tables.read_customers(spark, str(tmp_path)).collect()
    assert row.asDict() == {
        "customer_id": 1,
        "Note": "a",
        "note_2": "b",
        "_c3": "c",
        "_c4": "d",
    }
