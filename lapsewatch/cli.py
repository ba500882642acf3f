"""Command-line interface. See ``python -m lapsewatch --help``."""

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewatch import schemas, storage
from lapsewatch.functions.calendar import WEEKEND_DAYS
from lapsewatch.models.kmeans import DEFAULT_SEGMENT_MODEL, KMeansModel
from lapsewatch.models.preparation import SEED
from lapsewatch.models.selection import K_RANGE
from lapsewatch.operators.reports import query_customers
from lapsewatch.plans import (
    churn_analysis,
    churn_reports,
    export_cleaning,
    feed_merge,
    insights,
    preprocessing,
    scoring,
    segmentation,
    snapshots,
)
from lapsewatch.plans.retention import lifetime_value, winback_offers
from lapsewatch.queries import (
    customers,
    exports,
    ledger,
    reports,
    retention,
    risk,
    segments,
    steps,
    streams,
    trends,
)
from lapsewatch.sources import csv_tables, inputs
from lapsewatch.sources.tables import stream_parquet
from lapsewatch.sources.text_lines import stream_text_lines
from lapsewatch.streaming.churn_alerts import ChurnAlerts
from lapsewatch.streaming.clean_lines import CleanLines
from lapsewatch.streaming.country_churn import CountryChurn
from lapsewatch.streaming.customer_scoring import CustomerScoring
from lapsewatch.streaming.daily_totals import DailyCountryTotals
from lapsewatch.streaming.invoice_files import InvoiceFiles
from lapsewatch.streaming.live_rfm import LiveRfm
from lapsewatch.streaming.quality_counts import QualityCounts

LEDGER_STREAM_JOBS = {
    "clean-lines": CleanLines,
    "rfm": LiveRfm,
    "country-churn": CountryChurn,
    "alerts": ChurnAlerts,
}
FEED_MONITORS = {"quality": QualityCounts, "daily-totals": DailyCountryTotals}

QUERIES = {
    name: function
    for module in (
        exports,
        ledger,
        customers,
        risk,
        reports,
        trends,
        retention,
        segments,
        streams,
        steps,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _read_invoice_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    return inputs.invoice_lines(
        spark, args.input, args.format, args.output, args.ts_format
    )


def _read_ledger(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.parquet(args.ledger)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _preprocess(spark: SparkSession, args: Namespace) -> None:
    """Write cleaned invoice lines, their RFM table and the customer features."""
    preprocessing.run(
        spark, args.input, args.output, args.format, args.weekend_days, args.ts_format
    )


def _rfm(spark: SparkSession, args: Namespace) -> None:
    """Compute the RFM table directly from invoice lines."""
    preprocessing.run_rfm(spark, args.input, args.output, args.format, args.ts_format)


def _clean_exports(spark: SparkSession, args: Namespace) -> None:
    """Clean invoice exports using their own headers, preserving all columns and accounting for every record."""
    export_cleaning.run(spark, args.input, args.output, args.format, args.ts_format)


def _churn_analysis(spark: SparkSession, args: Namespace) -> None:
    """Score and summarise churn risk for customer exports (read by column position) or a customer table."""
    churn_analysis.run(spark, args.input, args.output, args.format, args.ts_format)


def _churn_reports(spark: SparkSession, args: Namespace) -> None:
    """Write the six value and churn reports for a customer table."""
    churn_reports.run(spark, args.input, args.output, args.format, args.ts_format)


def _segment(spark: SparkSession, args: Namespace) -> None:
    """Segment a customer table with k-means and a Gaussian mixture, and report the better model."""
    segmentation.run(
        spark,
        args.input,
        args.output,
        args.format,
        args.k,
        args.seed,
        args.solver,
        args.ts_format,
    )


def _insights(spark: SparkSession, args: Namespace) -> None:
    """Run all four jobs from raw invoice lines, skipping those already completed."""
    insights.run(spark, args.input, args.output, args.format, args.ts_format)


def _snapshots(spark: SparkSession, args: Namespace) -> None:
    """Backfill month-end RFM snapshots for a range of months, overwriting any already in that range."""
    snapshots.backfill_snapshots(
        _read_invoice_lines(spark, args),
        storage.join(args.output, "snapshots"),
        args.first,
        args.last,
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    """Assign segments to the customers in the invoice lines using a saved model."""
    scoring.score_invoice_lines(
        _read_invoice_lines(spark, args),
        args.model,
        storage.join(args.output, "customers"),
    )


def _propensity(spark: SparkSession, args: Namespace) -> None:
    """Estimate each customer's probability of making no purchase in the 90 days after a cutoff date."""
    scoring.churn_propensity(_read_invoice_lines(spark, args), args.output, args.cutoff)


def _winback(spark: SparkSession, args: Namespace) -> None:
    """Write three product recommendations for each churn candidate in the invoice lines."""
    winback_offers(_read_invoice_lines(spark, args), args.output)


def _lifetime_value(spark: SparkSession, args: Namespace) -> None:
    """Write each customer's probability of still being active and expected spend over the next year."""
    lifetime_value(_read_invoice_lines(spark, args), args.output)


def _merge_feed(spark: SparkSession, args: Namespace) -> None:
    """Merge a Parquet feed into the ledger's stored RFM table, by arrival month."""
    feed_merge.merge_feed(
        _read_ledger(spark, args), spark.read.parquet(args.input), args.output
    )


def _follow_feed(spark: SparkSession, args: Namespace) -> None:
    """Stream a Parquet feed into a live table, cleaning it with the ledger's outlier bounds."""
    job = LEDGER_STREAM_JOBS[args.table](spark, args.output, _read_ledger(spark, args))
    job.start(
        stream_parquet(spark, args.input, schemas.INVOICE_FEED), args.interval
    ).awaitTermination()


def _monitor_feed(spark: SparkSession, args: Namespace) -> None:
    """Stream a Parquet feed into daily data quality counts or daily totals."""
    job = FEED_MONITORS[args.table](spark, args.output)
    job.start(
        stream_parquet(spark, args.input, schemas.INVOICE_FEED), args.interval
    ).awaitTermination()


def _ingest_files(spark: SparkSession, args: Namespace) -> None:
    """Stream invoice CSV files from a landing folder into a table, with one audit row per file."""
    InvoiceFiles(spark, args.output).start(
        stream_text_lines(spark, args.input), args.interval
    ).awaitTermination()


def _label_customers(spark: SparkSession, args: Namespace) -> None:
    """Stream Parquet customer rows into a table of their risk tiers and segments."""
    job = CustomerScoring(
        spark,
        args.output,
        KMeansModel.load(spark, args.model) if args.model else DEFAULT_SEGMENT_MODEL,
    )
    job.start(
        stream_parquet(spark, args.input, schemas.RFM), args.interval
    ).awaitTermination()


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement against a customer table, exposed as the view "customers"."""
    if args.infer_types and args.format in inputs.CSV_FORMATS:
        options = {
            "multi_line": args.format == inputs.MULTILINE_CSV,
            "ts_formats": args.ts_format,
        }
        customers_df = csv_tables.read_customers(
            spark, args.input, schema=None, **options
        )
    else:
        customers_df = inputs.customers(
            spark,
            args.input,
            args.format,
            storage.new_scratch_path(spark, "sql"),
            args.ts_format,
        )
    column_names = schemas.CUSTOMER_HEADER_NAMES if args.csv_headings else None
    _write_or_show(
        query_customers(customers_df, args.statement, names=column_names), args.output
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a folder of the shop's Parquet tables."""
    _write_or_show(QUERIES[args.name](spark, args.data_dir), args.output)


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _add_format_arguments(parser: ArgumentParser, default_format: str) -> None:
    parser.add_argument(
        "--format",
        choices=inputs.FORMATS,
        default=default_format,
        help="default: %(default)s",
    )
    ts_format_help = 'a pattern such as "M/d/yyyy H:mm" to try before the ISO forms; may be given several times'
    parser.add_argument(
        "--ts-format",
        action="append",
        default=[],
        metavar="PATTERN",
        help=ts_format_help,
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="lapsewatch", description="Customer analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        return subparser

    def add_job(
        name: str, handler: Callable, input_format: str | None = "csv"
    ) -> ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument("input", help="file, folder or pattern to read")
        subparser.add_argument("output", help="folder for the job's tables")
        if input_format:
            _add_format_arguments(subparser, input_format)
        return subparser

    def add_stream_job(name: str, handler: Callable) -> ArgumentParser:
        subparser = add_job(name, handler, input_format=None)
        subparser.add_argument(
            "--interval", help='keep running with a batch this often, such as "1 hour"'
        )
        return subparser

    add_job("preprocess", _preprocess).add_argument(
        "--weekend-days",
        type=int,
        nargs="+",
        default=WEEKEND_DAYS,
        help="Sunday is 1; default: Friday and Saturday",
    )
    add_job("rfm", _rfm)
    add_job("clean-exports", _clean_exports, input_format="exports")
    add_job("churn-analysis", _churn_analysis, input_format="exports")
    add_job("churn-reports", _churn_reports)
    segment_parser = add_job("segment", _segment)
    segment_parser.add_argument(
        "--k", type=int, nargs="+", default=K_RANGE, help="numbers of segments to try"
    )
    segment_parser.add_argument("--seed", type=int, default=SEED)
    segment_parser.add_argument(
        "--solver", choices=segmentation.SOLVERS, default=segmentation.DEFAULT_SOLVER
    )
    add_job("insights", _insights)
    snapshots_parser = add_job("snapshots", _snapshots)
    snapshots_parser.add_argument(
        "--first", type=_month, required=True, metavar="YYYY-MM"
    )
    snapshots_parser.add_argument(
        "--last", type=_month, required=True, metavar="YYYY-MM"
    )
    add_job("score", _score).add_argument(
        "--model", required=True, help="the model folder of a segment run"
    )
    add_job("propensity", _propensity).add_argument(
        "--cutoff", type=date.fromisoformat, required=True, metavar="DATE"
    )
    add_job("winback", _winback)
    add_job("lifetime-value", _lifetime_value)

    merge_parser = add_job("merge-feed", _merge_feed, input_format=None)
    follow_parser = add_stream_job("follow-feed", _follow_feed)
    for subparser in (merge_parser, follow_parser):
        subparser.add_argument(
            "--ledger",
            required=True,
            help="Parquet table of the invoice lines before the feed",
        )
    follow_parser.add_argument("--table", choices=LEDGER_STREAM_JOBS, required=True)
    add_stream_job("monitor-feed", _monitor_feed).add_argument(
        "--table", choices=FEED_MONITORS, required=True
    )
    add_stream_job("ingest-files", _ingest_files)
    add_stream_job("label-customers", _label_customers).add_argument(
        "--model", help="default: the house segments"
    )

    sql_parser = add_command("sql", _sql)
    query_parser = add_command("query", _query)
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "queries:\n" + "\n".join(
        f"  {name:29}{function.__doc__}" for name, function in QUERIES.items()
    )
    sql_parser.add_argument("input")
    sql_parser.add_argument("statement")
    _add_format_arguments(sql_parser, "csv")
    sql_parser.add_argument(
        "--infer-types",
        action="store_true",
        help="type a CSV table by its values, not as declared",
    )
    sql_parser.add_argument(
        "--csv-headings",
        action="store_true",
        help="name the columns CustomerID, RecencyDays and so on",
    )
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of the queries below"
    )
    query_parser.add_argument("data_dir")
    for subparser in (sql_parser, query_parser):
        subparser.add_argument(
            "--output",
            help="a new folder for the whole result as Parquet; else its start is shown",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lapsewatch").setLevel(logging.INFO)
    args.action(
        SparkSession.builder.appName("lapsewatch")
        .config("spark.ui.enabled", False)
        .getOrCreate(),
        args,
    )
