"""End-to-end tests that run jobs through the CLI against files on disk."""

import gzip
import json
from datetime import date
from pathlib import Path

import numpy as np
import pytest

from lapsewatch.cli import main
from lapsewatch.frames import MissingColumnsError
from lapsewatch.plans import (
    churn_reports,
    insights,
    preprocessing,
    scoring,
    segmentation,
    snapshots,
)
from lapsewatch.queries import customers_sql, ledger_sql, reports_sql, trends
from lapsewatch.queries import shared_sql as shared
from lapsewatch.schemas import INVOICE_HEADER_NAMES
from lapsewatch.sources import csv_tables
from lapsewatch.sources.tables import CUSTOMERS, LEDGER
from tests import brute_force
from tests.builders import CUSTOMER_HEADER, ledger, line
from tests.comparing import assert_matches_sql, assert_same_rows, connect_duckdb

MULTI_LINE = ("--format", "multiline-csv")


def run(*args):
    main([str(arg) for arg in args])


def read_report(output_dir: Path) -> dict:
    return json.loads((output_dir / "report.json").read_text())


def stop(*_, **__):
    raise InterruptedError


@pytest.fixture(scope="module")
def customer_csv(spark, data_dir, tmp_path_factory):
    path = tmp_path_factory.mktemp("customer_csv")
    csv_tables.write_rfm(CUSTOMERS.read(spark, data_dir), str(path))
    return path


def test_preprocessing_overwrites_output_tables_and_reports_step_metrics(
    spark, data_dir, tmp_path
):
    input_dir = tmp_path / "raw"
    output_dir = tmp_path / "out"
    csv_tables.write_csv(
        LEDGER.read(spark, data_dir), str(input_dir), INVOICE_HEADER_NAMES
    )
    for name in ("clean_lines", "rfm", "features"):
        (output_dir / name).mkdir(parents=True)
        (output_dir / name / "earlier_run.csv").write_text("stale\nrow\n")
    run("preprocess", input_dir, output_dir, *MULTI_LINE)

    features_sql = (
        f"WITH {shared.cleaning()}, {shared.rfm()}, {shared.feature_table('rfm')}"
    )
    clean_df = csv_tables.read_transactions(
        spark, str(output_dir / "clean_lines"), multi_line=True
    )
    assert_matches_sql(clean_df, ledger_sql.CLEAN_TRANSACTIONS, data_dir)
    for name, query in {
        "rfm": customers_sql.CUSTOMER_RFM,
        "features": features_sql,
    }.items():
        assert_matches_sql(
            csv_tables.read_customers(spark, str(output_dir / name), multi_line=True),
            query,
            data_dir,
        )

    report = read_report(output_dir)
    run_sql = connect_duckdb(data_dir).sql
    step_counts = (
        run_sql(ledger_sql.CLEANING_FUNNEL).select("step, rows_left").fetchall()
    )
    assert {"raw": report["raw_rows"], **report["rows_left_after"]} == dict(step_counts)
    [(null_description_count,)] = run_sql(
        "SELECT count(*) - count(description) FROM invoice_lines"
    ).fetchall()
    assert report["missing_description_rows"] == null_description_count
    [(_, _, typed_rows, customer_rows, customer_count, max_ts)] = run_sql(
        ledger_sql.PREPROCESSING_SUMMARY
    ).fetchall()
    assert (report["typed_rows"], report["customer_rows"]) == (
        typed_rows,
        customer_rows,
    )
    assert (report["approx_customers"], report["reference_ts"]) == (
        pytest.approx(customer_count, rel=0.05),
        str(max_ts),
    )


def test_churn_analysis_processes_csv_exports(spark, tmp_path):
    # Synthetic records: customer 1 in eleven countries, customer 2 in one, and one malformed line.
    records = [
        f"1,Land {i},0.0,{100 + i},1,600.0,2024-01-05,9,1,6,1,," for i in range(11)
    ]
    records += [
        "2,Land 0,0.0,150,1,50.0,2024-01-07,9,1,1,0,,",
        CUSTOMER_HEADER,
        "3,Land 0,cut short",
    ]
    (tmp_path / "customers.csv").write_text("\n".join([CUSTOMER_HEADER, *records]))
    output_dir = tmp_path / "out"
    run("churn-analysis", tmp_path / "customers.csv", output_dir)

    def read_table(name):
        return spark.read.parquet(str(output_dir / name))

    report = read_report(output_dir)
    assert (report["churn_candidates"], report["high_value_churners"]) == (12, 11)
    assert report["total_risk_score"] == pytest.approx(
        11 * (2 + 105 / 30 + 0.5 + 1) + (3 + 5 + 0.5 + 1.5)
    )
    assert_same_rows(read_table("customer_ids"), [(1,), (2,)])
    assert read_table("country_risk_summary").where("country = 'Land 0'").first()[
        1:
    ] == (2, 1, 1.0, 325.0, 0.5)
    assert [
        row.recency_days for row in read_table("most_inactive_churners").collect()
    ] == [150, 110, 109, 108, 107]
    assert read_table("intake/quarantine").first()[1:] == (
        15,
        "wrong_field_count",
        "3,Land 0,cut short",
    )
    exported_lines = [
        text
        for file in (output_dir / "risk_profiles").glob("*.csv")
        for text in file.read_text().splitlines()
    ]
    assert (len(exported_lines), exported_lines[0]) == (
        100,
        "1,100,1,600.0,Medium Risk,1,9,1",
    )


def test_all_churn_reports_match_reference_sql(spark, data_dir, customer_csv, tmp_path):
    run("churn-reports", customer_csv, tmp_path, *MULTI_LINE)
    for name in churn_reports.REPORTS:
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / name)),
            getattr(reports_sql, name.upper()),
            data_dir,
        )
    assert (
        spark.sql("SELECT * FROM customers").count()
        == CUSTOMERS.read(spark, data_dir).count()
    )


def test_sql_accepts_csv_header_names(spark, data_dir, customer_csv, tmp_path):
    output_dir = tmp_path / "result"
    query = "SELECT max(RecencyDays) AS days FROM customers"
    run(
        "sql",
        customer_csv,
        query,
        "--csv-headings",
        "--output",
        output_dir,
        *MULTI_LINE,
    )
    assert_matches_sql(
        spark.read.parquet(str(output_dir)),
        "SELECT max(recency_days) AS days FROM customer_base",
        data_dir,
    )


def test_segmentation_report_matches_cluster_assignments(spark, customer_csv, tmp_path):
    run("segment", customer_csv, tmp_path, *MULTI_LINE)
    report = read_report(tmp_path)
    labels_pdf = spark.read.parquet(str(tmp_path / "assignments")).toPandas()
    train_pdf = labels_pdf[labels_pdf.split == "train"]
    test_pdf = labels_pdf[labels_pdf.split == "test"]
    feature_cols = ["recency_days", "frequency", "monetary"]
    points = brute_force.standardise(
        test_pdf[feature_cols].to_numpy(float), train_pdf[feature_cols].to_numpy(float)
    )

    assert (report["train_rows"], report["test_rows"]) == (
        len(train_pdf),
        len(test_pdf),
    )
    assert list(report["silhouette_by_k"]) == ["2", "3", "4", "5", "6"]
    assert report["silhouettes"]["kmeans"] == pytest.approx(
        max(report["silhouette_by_k"].values())
    )
    assert (len(report["mixture_weights"]), sum(report["mixture_weights"])) == (
        report["best_k"],
        pytest.approx(1),
    )
    assert report["best_model"] == max(
        report["silhouettes"], key=report["silhouettes"].get
    )
    for model, score in report["silhouettes"].items():
        assert score == pytest.approx(
            brute_force.silhouette(points, test_pdf[f"{model}_cluster"].to_numpy())
        )
    for cluster in report["test_clusters"]:
        members = test_pdf[
            test_pdf[f"{cluster['model']}_cluster"] == cluster["cluster_id"]
        ]
        assert (cluster["customers"], cluster["avg_monetary"]) == (
            len(members),
            pytest.approx(members.monetary.mean()),
        )


def test_mllib_solver_segments_table_without_customer_ids(spark, tmp_path):
    rng = np.random.default_rng(5)
    blobs = [
        np.rint(rng.normal(centroid, (5, 1, 30), (60, 3)))
        for centroid in [(30, 20, 5000), (500, 5, 200)]
    ]
    header = "RecencyDays,Frequency,Monetary"
    np.savetxt(
        tmp_path / "customers.csv",
        np.vstack(blobs),
        fmt="%.1f",
        delimiter=",",
        header=header,
        comments="",
    )
    run(
        "segment",
        tmp_path / "customers.csv",
        tmp_path / "out",
        "--solver",
        "mllib",
        "--k",
        2,
        3,
    )

    labels_df = spark.read.parquet(str(tmp_path / "out" / "assignments"))
    assert read_report(tmp_path / "out")["best_k"] == 2
    assert sorted(
        row[-1] for row in labels_df.groupBy("kmeans_cluster").count().collect()
    ) == [60, 60]
    assert (
        labels_df.select("kmeans_cluster", labels_df.monetary > 1000).distinct().count()
        == 2
    )


def test_segmentation_error_names_missing_feature_column(spark, tmp_path):
    (tmp_path / "customers.csv").write_text("CustomerID,RecencyDays,Frequency\n1,2,3\n")
    with pytest.raises(MissingColumnsError, match="monetary"):
        run("segment", tmp_path / "customers.csv", tmp_path / "out")


def test_insights_resumes_after_interruption_and_restarts_on_new_input(
    spark, data_dir, tables, tmp_path, monkeypatch
):
    def fail_after_partial_write(_, output_dir):
        Path(output_dir, "model").mkdir(parents=True)
        Path(output_dir, "model", "kmeans.json").write_text('{"scaler": ')
        stop()

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(segmentation, "segment_customers", fail_after_partial_write)
        run("insights", LEDGER.path(data_dir), tmp_path, "--format", "parquet")

    for module, completed_job in [
        (preprocessing, "run"),
        (insights, "churn_analysis"),
        (insights, "churn_reports"),
    ]:
        monkeypatch.setattr(module, completed_job, stop)
    labelled_df = insights.run(spark, LEDGER.path(data_dir), str(tmp_path), "parquet")

    expected_sql = f"""
        SELECT {shared.MEASURES}, {shared.CHURN} AS churn_candidate, {shared.ENGAGEMENT_TIER} AS risk_tier,
               monetary < 10000 AS segment
        FROM ({customers_sql.CUSTOMER_RFM})"""
    assert_matches_sql(
        labelled_df.withColumn("segment", labelled_df.segment.isNotNull()),
        expected_sql,
        data_dir,
    )
    rows = np.array(
        labelled_df.select("recency_days", "frequency", "monetary", "segment")
        .dropna()
        .collect()
    )
    points = brute_force.standardise(rows[:, :3])
    labels = rows[:, 3]
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    assert (brute_force.assign_clusters(points, centroids) == labels).mean() >= 0.9

    with pytest.raises(InterruptedError):
        insights.run(
            spark, LEDGER.path(str(tables / "sf0.001")), str(tmp_path), "parquet"
        )


def test_insights_compresses_all_clean_lines_to_under_half_size(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(insights, "churn_analysis", stop)
    with pytest.raises(InterruptedError):
        insights.run(spark, LEDGER.path(data_dir), str(tmp_path), "parquet")

    clean_lines_dir = tmp_path / "preprocessing" / preprocessing.CLEAN_LINES
    compressed_parts = [file.read_bytes() for file in clean_lines_dir.glob("part-*")]
    assert 2 * sum(map(len, compressed_parts)) < sum(
        len(gzip.decompress(part)) for part in compressed_parts
    )
    clean_df = csv_tables.read_transactions(
        spark, str(clean_lines_dir), multi_line=True
    )
    assert_matches_sql(clean_df, ledger_sql.CLEAN_TRANSACTIONS, data_dir)


def test_backfill_overwrites_only_requested_month(spark, tmp_path):
    lines = [line(time="2024-01-05")]
    snapshots.backfill_snapshots(
        ledger(spark, lines), str(tmp_path), date(2024, 1, 1), date(2024, 3, 1)
    )
    lines.append(line(invoice="1002", time="2024-01-20"))
    snapshots_df = snapshots.backfill_snapshots(
        ledger(spark, lines), str(tmp_path), date(2024, 2, 1), date(2024, 2, 1)
    )
    assert_same_rows(
        snapshots_df.drop("customer_id", "country"),
        [
            (date(2024, 1, 31), 26, 1, 5.0),
            (date(2024, 2, 29), 40, 2, 10.0),
            (date(2024, 3, 31), 86, 1, 5.0),
        ],
    )


def test_propensity_churn_labels_match_reference_sql(spark, data_dir):
    scores_df = trends.churn_propensity(spark, data_dir)
    expected_sql = f"""
        WITH {shared.cleaning()},
        days AS (SELECT customer_id, invoice_ts::DATE - DATE '2024-08-31' AS day FROM purchases)
        SELECT customer_id, -max(day) FILTER (day <= 0) AS recency_days, NOT bool_or(day BETWEEN 1 AND 90) AS churned
        FROM days GROUP BY customer_id HAVING min(day) <= 0"""
    assert_matches_sql(
        scores_df.select("customer_id", "recency_days", "churned"),
        expected_sql,
        data_dir,
    )
    assert all(0 <= row.churn_probability <= 1 for row in scores_df.collect())


def test_propensity_holdout_auc_is_near_or_above_recency_baseline(
    spark, tables, tmp_path
):
    scores_df = scoring.churn_propensity(
        LEDGER.read(spark, str(tables / "sf0.01")), str(tmp_path), date(2024, 8, 31)
    )
    test_pdf = scores_df.where("split = 'test'").toPandas()

    def compute_auc(scores):
        margins = (
            scores[test_pdf.churned].to_numpy()[:, None]
            - scores[~test_pdf.churned].to_numpy()
        )
        return (np.sign(margins).mean() + 1) / 2

    report = read_report(tmp_path)
    assert report["test_auc"] == pytest.approx(
        compute_auc(test_pdf.churn_probability), abs=1e-3
    )
    assert report["recency_only_auc"] == pytest.approx(
        compute_auc(test_pdf.recency_days)
    )
    assert report["test_auc"] >= report["recency_only_auc"] - 0.02
    assert test_pdf.churn_probability.mean() == pytest.approx(
        test_pdf.churned.mean(), abs=0.06
    )


def test_propensity_is_one_when_all_customers_churned(spark, tmp_path):
    raw_df = ledger(spark, [line(buyer=customer_id) for customer_id in range(20)])
    scores_df = scoring.churn_propensity(raw_df, str(tmp_path), date(2024, 8, 31))
    assert {row.churn_probability for row in scores_df.collect()} == {1.0}
