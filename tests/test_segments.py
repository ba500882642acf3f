"""Tests that check segmentation models against brute-force reference implementations and fit quality criteria."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array

from lapsewatch.frames import MissingColumnsError, create_local_dataframe
from lapsewatch.models import (
    evaluation,
    kmeans,
    mixture,
    per_country,
    preparation,
    selection,
)
from lapsewatch.models.evaluation import Silhouette
from lapsewatch.models.kmeans import CENTRE_COLUMNS, DEFAULT_SEGMENT_MODEL, KMeansModel
from lapsewatch.operators.scaling import Scaler
from lapsewatch.queries import segments, steps
from lapsewatch.queries.customers_sql import CUSTOMER_RFM
from lapsewatch.queries.segments_sql import TRAIN_TEST_SPLIT
from lapsewatch.schemas import CUSTOMER_KEY, RFM_MEASURES
from tests import brute_force
from tests.builders import make_customer_row, customers
from tests.comparing import assert_matches_sql, connect_duckdb

IDENTITY_SCALER = Scaler(RFM_MEASURES, (0.0, 0.0, 0.0), (1.0, 1.0, 1.0))


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def measures(pdf: pd.DataFrame) -> np.ndarray:
    return pdf[list(RFM_MEASURES)].to_numpy(float)


def get_scaled_points(pdf: pd.DataFrame, reference_pdf: pd.DataFrame) -> np.ndarray:
    return brute_force.standardise(measures(pdf), measures(reference_pdf))


def get_scaled_centres(result: pd.DataFrame, reference_pdf: pd.DataFrame) -> np.ndarray:
    centres = result.groupby("cluster_id")[list(CENTRE_COLUMNS)].first().to_numpy()
    return brute_force.standardise(centres, measures(reference_pdf))


def assign_risk_tiers(pdf: pd.DataFrame) -> np.ndarray:
    recency, frequency, monetary = measures(pdf).T
    conditions = [
        (recency > 90) & (frequency <= 2) & (monetary < 300),
        (recency > 60) & (frequency <= 4),
    ]
    return np.select(conditions, ["High Risk", "Medium Risk"], "Low Risk")


def assert_good_fit(points, centres):
    cost = brute_force.cost(points, centres)
    assert (
        brute_force.cost(points, brute_force.lloyd_step(points, centres)) >= 0.99 * cost
    )
    assert cost <= 1.05 * brute_force.best_kmeans_cost(points, len(centres))


@pytest.fixture(scope="module")
def eligible(data_dir):
    relation = connect_duckdb(data_dir).sql(TRAIN_TEST_SPLIT)
    return pd.DataFrame(relation.fetchall(), columns=relation.columns)


@pytest.fixture(scope="module")
def train(eligible):
    return eligible[eligible.split == "train"]


@pytest.fixture(scope="module")
def held_out(eligible):
    return eligible[eligible.split == "test"]


def test_train_split_is_about_70_percent_per_country_and_independent_of_partitioning(
    spark, tables
):
    input_df = steps.clustering_input(spark, str(tables / "sf0.01"))
    split_pdf = to_pandas(preparation.with_split(input_df))
    for _, split_labels in [
        *split_pdf.split.groupby(split_pdf.country.map(repr)),
        ("all", split_pdf.split),
    ]:
        assert (
            abs((split_labels == "train").sum() - 0.7 * len(split_labels))
            <= 2 * np.sqrt(len(split_labels)) + 1
        )
    assert set(preparation.with_split(input_df.repartition(7)).collect()) == set(
        split_pdf.itertuples(index=False)
    )


def test_error_names_missing_rfm_column(spark):
    with pytest.raises(MissingColumnsError, match="frequency"):
        preparation.clustering_input(customers(spark, []).drop("frequency"))


@pytest.mark.parametrize(
    "clusters, expected",
    [
        ([[0, 1], [4, 5]], 0.935610),
        ([[0, 1], [], [4]], 0.608796),
        ([[0, 1]], None),
        ([], None),
    ],
)
def test_silhouette_of_points_on_a_line(spark, clusters, expected):
    rows = [
        (position, 1, 1.0, label)
        for label, positions in enumerate(clusters)
        for position in positions
    ]
    labelled_df = create_local_dataframe(
        spark,
        rows,
        "recency_days int, frequency bigint, monetary double, cluster_id int",
    )
    assert evaluation.silhouette(labelled_df, IDENTITY_SCALER) == pytest.approx(
        expected, abs=1e-6
    )


def test_silhouette_matches_mllib(spark, data_dir):
    labelled_df = DEFAULT_SEGMENT_MODEL.label(
        steps.clustering_input(spark, data_dir), "prediction"
    )
    features_df = labelled_df.withColumn(
        "features", array_to_vector(array(*DEFAULT_SEGMENT_MODEL.scaler.z_scores()))
    )
    assert steps.silhouette(spark, data_dir).first()[0] == pytest.approx(
        ClusteringEvaluator().evaluate(features_df)
    )


def test_tier_silhouette_matches_pairwise_reference(spark, data_dir, eligible):
    expected = brute_force.silhouette(
        get_scaled_points(eligible, eligible), assign_risk_tiers(eligible)
    )
    assert segments.tier_silhouette(spark, data_dir).collect()[-1] == (
        "All",
        len(eligible),
        pytest.approx(expected),
    )


def test_kmeans_fits_on_training_set_and_labels_all_rows(
    spark, data_dir, eligible, train
):
    result = to_pandas(segments.kmeans_segments(spark, data_dir)).merge(eligible)
    centres = get_scaled_centres(result, train)
    assert (len(result), len(centres)) == (len(eligible), 4)
    assert list(result.cluster_id) == list(
        brute_force.assign_clusters(get_scaled_points(result, train), centres)
    )
    assert_good_fit(get_scaled_points(train, train), centres)


def test_kmeans_is_independent_of_partitioning(spark, data_dir):
    input_df = steps.clustering_input(spark, data_dir)
    np.testing.assert_allclose(
        kmeans.fit_kmeans(input_df, 5).centres,
        kmeans.fit_kmeans(input_df.repartition(7), 5).centres,
    )


def test_no_cluster_is_empty_when_distinct_points_share_a_grid_cell(spark):
    amounts = [10.0] * 50 + [10.01, 10.02, 9000.0]
    customers_df = customers(
        spark,
        [make_customer_row(i, monetary=amount) for i, amount in enumerate(amounts)],
    )
    assert sorted(
        centre[2] for centre in kmeans.fit_kmeans(customers_df, 4).centres
    ) == pytest.approx(sorted(set(amounts)))


@pytest.mark.parametrize("count", [0, 1, 5])
def test_models_fit_empty_input_or_identical_points(spark, count):
    customers_df = customers(spark, [make_customer_row(i) for i in range(count)])
    models = {
        "hard": kmeans.fit_kmeans(customers_df, 3),
        "soft": mixture.fit_gaussian_mixture(customers_df, 2),
    }
    assert (
        selection.assign_clusters(customers_df, models).select(*models).collect()
        == [(0, 0)] * count
    )


def test_sweep_scores_every_k_on_held_out_rows(spark, data_dir, train, held_out):
    result = to_pandas(segments.kmeans_k_sweep(spark, data_dir))
    points = get_scaled_points(held_out, train)
    scores = {}
    for k, clusters_pdf in result.groupby("k"):
        centres = get_scaled_centres(clusters_pdf, train)
        labels = brute_force.assign_clusters(points, centres)
        scores[k] = brute_force.silhouette(points, labels)
        assert_good_fit(get_scaled_points(train, train), centres)
        assert list(clusters_pdf.test_customers) == list(
            np.bincount(labels, minlength=k)
        )
        assert list(clusters_pdf.silhouette) == pytest.approx([scores[k]] * k)
    assert list(scores) == [2, 3, 4, 5, 6]
    assert set(result.k[result.is_best]) == {max(scores, key=scores.get)}


def test_selection_prefers_smaller_k_on_ties_and_ranks_missing_scores_last():
    scored = Silhouette({0: 2, 1: 2}, {0: -0.5, 1: -0.5})
    unscored = Silhouette({0: 4}, {})
    assert (
        selection.KSelectionResult({}, {4: scored, 3: scored, 2: unscored}).best_k == 3
    )
    assert selection.compare_models({"kmeans": None, "mixture": -0.2}) == "mixture"
    assert selection.compare_models({"kmeans": 0.4, "mixture": 0.4}) == "tie"
    assert selection.compare_models({"kmeans": None, "mixture": None}) == "tie"


def test_kmeans_warm_start_matches_reference_lloyd_iterations(
    spark, data_dir, eligible
):
    points = get_scaled_points(eligible, eligible)
    history = [
        brute_force.standardise(
            np.array(DEFAULT_SEGMENT_MODEL.centres), measures(eligible)
        )
    ]
    while len(history) == 1 or (
        len(history) <= 20
        and np.linalg.norm(history[-1] - history[-2], axis=1).max() > 1e-4
    ):
        history.append(brute_force.lloyd_step(points, history[-1]))
    distances = brute_force.squared_distances(points, history[-1])

    result = to_pandas(segments.kmeans_warm_start(spark, data_dir))
    np.testing.assert_allclose(get_scaled_centres(result, eligible), history[-1])
    np.testing.assert_allclose(
        result.cost, np.bincount(distances.argmin(axis=1), distances.min(axis=1))
    )
    assert list(result.customers) == list(np.bincount(distances.argmin(axis=1)))
    assert set(result["rounds"]) == {len(history) - 1}


def test_refresh_kmeans_keeps_previous_centre_for_empty_cluster(spark):
    customers_df = customers(
        spark, [make_customer_row(1, 10, 1, 10.0), make_customer_row(2, 20, 3, 30.0)]
    )
    updated_cluster, empty_cluster = kmeans.refresh_kmeans(
        customers_df, [(0, 0, 0), (900, 90, 9000)]
    ).collect()
    assert updated_cluster[1:5] == pytest.approx((15, 2, 20, 2))
    assert empty_cluster[1:] == pytest.approx((900, 90, 9000, 0, 0, 2))


def test_mixture_warm_start_matches_reference_em_iterations(spark, data_dir, eligible):
    points = get_scaled_points(eligible, eligible)
    initial_means = brute_force.standardise(
        np.array(mixture.DEFAULT_COMPONENT_MEANS), measures(eligible)
    )
    components = brute_force.run_em(points, initial_means, 20)
    responsibilities, log_likelihood = brute_force.gmm_e_step(points, components)

    result = to_pandas(segments.mixture_warm_start(spark, data_dir))
    means = brute_force.standardise(
        result.filter(like="mean_").to_numpy(), measures(eligible)
    )
    np.testing.assert_allclose(result.weight, [weight for weight, _, _ in components])
    np.testing.assert_allclose(means, [mean for _, mean, _ in components])
    np.testing.assert_allclose(result.log_likelihood, log_likelihood)
    assert list(result.customers) == list(np.bincount(responsibilities.argmax(axis=1)))


@pytest.mark.parametrize(
    "query", [segments.mixture_components, steps.fit_gaussian_mixture]
)
def test_mixture_components_converge_to_a_good_fit(spark, data_dir, train, query):
    rows = query(spark, data_dir).collect()
    components = [
        (row.weight, np.array(row.mean_vector), np.reshape(row.covariance, (3, 3)))
        for row in rows
    ]
    points = get_scaled_points(train, train)
    responsibilities, log_likelihood = brute_force.gmm_e_step(points, components)
    assert [row.weight for row in rows] == pytest.approx(
        responsibilities.mean(axis=0), abs=0.003
    )
    assert log_likelihood >= brute_force.best_log_likelihood(points, 2) - 0.01
    for _, _, covariance in components:
        assert (covariance == covariance.T).all()
        assert np.linalg.eigvalsh(covariance).min() > 0


def test_mixture_memberships_are_stable_after_another_em_step(
    spark, data_dir, eligible, train
):
    result = to_pandas(segments.mixture_memberships(spark, data_dir)).merge(eligible)
    responsibilities = np.array(list(result.probability))
    points = get_scaled_points(result, train)
    train_mask = result.split == "train"
    recomputed, _ = brute_force.gmm_e_step(
        points, brute_force.gmm_m_step(points[train_mask], responsibilities[train_mask])
    )
    assert len(result) == len(eligible)
    assert list(result.component) == list(responsibilities.argmax(axis=1))
    np.testing.assert_allclose(responsibilities.sum(axis=1), 1)
    assert np.abs(recomputed - responsibilities).mean() < 0.003


def test_model_comparison_matches_scores_recomputed_from_labels(
    spark, data_dir, train, held_out
):
    result = to_pandas(segments.compare_segment_models(spark, data_dir)).merge(
        held_out, how="left"
    )
    scores = {}
    for name, labelled_pdf in result.groupby("model"):
        scores[name] = brute_force.silhouette(
            get_scaled_points(labelled_pdf, train), labelled_pdf.cluster_id.to_numpy()
        )
        assert list(labelled_pdf.silhouette) == pytest.approx(
            [scores[name]] * len(held_out)
        )
    assert set(scores) == {"kmeans", "mixture"}
    assert set(result.verdict) == {max(scores, key=scores.get)}


def test_model_save_load_round_trip(spark, tmp_path):
    model = KMeansModel(
        Scaler(RFM_MEASURES, (0.1, 1 / 3, -2e-9), (1e-7, 0.0, 7.0)),
        ((1 / 7, 2.0, -3e15),),
    )
    model.save(spark, str(tmp_path))
    assert KMeansModel.load(spark, str(tmp_path)) == model
    assert model.label(customers(spark, [make_customer_row()])).first().cluster_id == 0
    with pytest.raises(FileNotFoundError):
        KMeansModel.load(spark, str(tmp_path / "elsewhere"))


def test_ledger_customers_are_scored_with_customer_table_scaler(
    spark, data_dir, eligible
):
    scored_df = segments.score_with_saved_model(spark, data_dir)
    expected_sql = f"SELECT * EXCLUDE (last_purchase_ts) FROM ({CUSTOMER_RFM}) WHERE monetary < 10000"
    assert_matches_sql(
        scored_df.select(*CUSTOMER_KEY, *RFM_MEASURES), expected_sql, data_dir
    )
    result = to_pandas(scored_df)
    centres = get_scaled_centres(result, eligible)
    assert list(result.cluster_id) == list(
        brute_force.assign_clusters(get_scaled_points(result, eligible), centres)
    )
    assert_good_fit(get_scaled_points(eligible, eligible), centres)


@pytest.mark.parametrize("models_per_wave", [100, 2])
def test_fits_segments_for_each_country_with_enough_data(spark, models_per_wave):
    rng = np.random.default_rng(3)
    country_sizes = {"Avalon": 400, "avalon": 30, None: 45, "Too small": 29}
    rows = [
        make_customer_row(
            i,
            int(rng.integers(700)),
            int(rng.geometric(0.3)),
            float(rng.gamma(1, 9 * size)),
            country,
        )
        for country, size in country_sizes.items()
        for i in range(size)
    ]
    rows += [
        make_customer_row(i, recency=i % 2, country="Two points") for i in range(40)
    ]
    customers_df = customers(spark, rows)
    result = to_pandas(
        per_country.fit_segments_per_country(
            customers_df, models_per_wave=models_per_wave
        )
    )
    customers_pdf = to_pandas(customers_df)
    assert set(result.country) == {"Avalon", "avalon", None}
    for country in set(result.country):
        clusters_pdf = result[result.country.isin([country])]
        country_pdf = customers_pdf[customers_pdf.country.isin([country])]
        points = get_scaled_points(country_pdf, country_pdf)
        centres = get_scaled_centres(clusters_pdf, country_pdf)
        assert_good_fit(points, centres)
        labels = brute_force.assign_clusters(points, centres)
        assert list(clusters_pdf.sort_values("cluster_id").customers) == list(
            np.bincount(labels)
        )


def test_stability_metrics_are_consistent_with_returned_centres(
    spark, data_dir, eligible
):
    points = get_scaled_points(eligible, eligible)
    labels = {}
    for seed, clusters_pdf in to_pandas(
        segments.segment_stability(spark, data_dir)
    ).groupby("seed"):
        centres = get_scaled_centres(clusters_pdf, eligible)
        labels[seed] = brute_force.assign_clusters(points, centres)
        assert list(clusters_pdf.customers) == list(
            np.bincount(labels[seed], minlength=4)
        )
        assert list(clusters_pdf.adjusted_rand) == pytest.approx(
            [brute_force.adjusted_rand(labels[42], labels[seed])] * 4
        )
        assert brute_force.cost(points, centres) <= 1.1 * brute_force.best_kmeans_cost(
            points, 4
        )
    assert list(labels) == [42, 43, 44, 45, 46]


def test_risk_mix_is_consistent_with_returned_centres(spark, data_dir, eligible):
    result = to_pandas(segments.segment_risk_mix(spark, data_dir))
    points = get_scaled_points(eligible, eligible)
    centres = get_scaled_centres(result, eligible)
    assert_good_fit(points, centres)
    recency, frequency, monetary = measures(eligible).T
    metrics_pdf = pd.DataFrame(
        {
            "customers": 1,
            "churn_candidates": (recency > 90) & (frequency < 5),
            "total_monetary": monetary,
        }
    )
    group_keys = [
        brute_force.assign_clusters(points, centres),
        assign_risk_tiers(eligible),
    ]
    np.testing.assert_allclose(
        result.sort_values(["cluster_id", "risk_tier"])[metrics_pdf.columns],
        metrics_pdf.groupby(group_keys).sum(),
    )


def test_mllib_kmeans_labels_held_out_rows_and_has_acceptable_cost(
    spark, data_dir, train, held_out
):
    result = to_pandas(steps.fit_kmeans(spark, data_dir))
    points = get_scaled_points(train, train)
    centres = get_scaled_centres(result, train)
    assert len(result) == len(held_out)
    assert list(result.cluster_id) == list(
        brute_force.assign_clusters(get_scaled_points(result, train), centres)
    )
    assert brute_force.cost(points, centres) <= 1.35 * brute_force.best_kmeans_cost(
        points, 4
    )
