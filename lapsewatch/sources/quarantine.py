"""Track the parse status of export lines and write rejected ones to a quarantine table for review."""

import json
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count_if,
    lit,
    struct,
    to_json,
    when,
)

from lapsewatch import storage
from lapsewatch.reporting import collect_metrics, publish_report
from lapsewatch.sources.csv_tables import CsvRecords

OK = "ok"
SKIPPED = "skipped"
WRONG_FIELD_COUNT = "wrong_field_count"
BAD_NUMBER = "bad_number"
UNTYPED = "untyped"

QUARANTINE_SCHEMA = "file_name string, line_no bigint, status string, line_text string"

# A callback that consumes all rows of a DataFrame in a single action and returns the materialized result.
FullPass = Callable[[DataFrame], DataFrame]


def select_quarantined_lines(records: DataFrame, statuses: Sequence[str]) -> DataFrame:
    """Select the source location, status and raw text of records whose status is in ``statuses``."""
    return records.filter(col("status").isin(*statuses)).select(
        "file_name", "line_no", "status", "line_text"
    )


def _count_unparseable_values(columns: Sequence[str], is_accepted: Column) -> Column:
    counts = [
        count_if(is_accepted & array_contains("unreadable", name)) for name in columns
    ]
    return to_json(
        struct(*(count.alias(name) for count, name in zip(counts, columns)))
    ).alias("unreadable_values")


def _build_report(metrics: dict[str, Any]) -> dict[str, Any]:
    return {
        name: json.loads(value) if isinstance(value, str) else value
        for name, value in metrics.items()
    }


def load_records(
    records: DataFrame,
    output_path: str,
    reject: Sequence[str],
    typed_columns: Sequence[str] = (),
) -> DataFrame:
    """Materialize parsed records to avoid reparsing, and return all of them.

    Writes three outputs under ``output_path``: ``records``, a ``quarantine`` table of records whose status
    is in ``reject``, and a report of record counts. For each of ``typed_columns``, the report also counts
    the accepted records that list it as ``unreadable``.
    """
    status = col("status")
    observation = Observation()
    observed_df = records.observe(
        observation,
        F.count("*").alias("records"),
        count_if(status.isin(*reject)).alias("rejected"),
        *[count_if(status == reason).alias(reason) for reason in reject],
        *(
            [_count_unparseable_values(typed_columns, ~status.isin(*reject))]
            if typed_columns
            else []
        ),
    )
    output_df = observed_df.withColumn(
        "line_text", when(status.isin(*reject), col("line_text"))
    ).drop("unreadable")
    materialized_df = storage.write_table(
        output_df, storage.join(output_path, "records")
    )
    storage.write_table(
        select_quarantined_lines(materialized_df, reject),
        storage.join(output_path, "quarantine"),
    )
    publish_report(records.sparkSession, output_path, _build_report(observation.get))
    return materialized_df.drop("line_text")


def ingest_csv(
    records: CsvRecords,
    output_path: str,
    strict: bool,
    first_pass: FullPass | None = None,
) -> DataFrame:
    """Publish ingestion metrics for a CSV table and return its well-formed rows, applying ``first_pass`` if given.

    The report under ``output_path`` counts total records, malformed records and unparseable values per
    column. Malformed records raise an error if ``strict`` is set; otherwise the files are rescanned to
    write them to ``quarantine``.
    """
    is_malformed = col("line_text").isNotNull()
    observation = Observation()
    metric_exprs = [
        F.count("*").alias("records"),
        count_if(is_malformed).alias("rejected"),
        _count_unparseable_values(records.well_formed().columns, ~is_malformed),
    ]
    observed_records = CsvRecords(records.table.observe(observation, *metric_exprs))
    valid_df = (
        observed_records.all_or_fail() if strict else observed_records.well_formed()
    )
    if first_pass:
        result_df = first_pass(valid_df)
    else:
        valid_df.write.format("noop").mode("overwrite").save()
        result_df = records.well_formed()

    # Adaptive query execution discards observed metrics from stages that produce no rows.
    report = _build_report(
        collect_metrics(records.table.agg(*metric_exprs))
        if result_df.isEmpty()
        else observation.get
    )
    malformed_df = records.table.filter(
        is_malformed & lit(report["rejected"] > 0)
    ).select("file_name", "line_text")
    storage.write_table(malformed_df, storage.join(output_path, "quarantine"))
    publish_report(result_df.sparkSession, output_path, report)
    return result_df
