import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from lapsewatch.frames import create_local_dataframe
from lapsewatch.llm.quality import (
    drop_low_quality,
    fit_defect_classifiers,
    score_quality,
)
from lapsewatch.llm.queries import DOCUMENTS, LABELS, document_site
from lapsewatch.llm.site_priors import compute_path_posteriors
from lapsewatch.storage import scratch_tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    colliding_columns_preserved,
    generate_text,
    with_colliding_columns,
)

SCHEMA = "doc_id long, text string, source string, lang string"


def generate_corrupted_text(seed) -> str:
    """Generate deliberately corrupted synthetic text."""
    return generate_text(seed, 60).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def classifiers(spark):
    """Classifiers trained on clean text, corrupted text, and one ambiguous text with evenly split labels."""
    examples = [
        *((generate_text(n, 60), 1) for n in range(60)),
        *((generate_corrupted_text(n), 0) for n in range(60)),
    ]
    examples += [("so so", n % 2) for n in range(60)]
    docs = create_local_dataframe(
        spark, [(n, text, "s", "en") for n, (text, _) in enumerate(examples)], SCHEMA
    )
    labels = [(n, label, None) for n, (_, label) in enumerate(examples)]
    labels += [labels[0], (None, 0, 1), (999, 0, 1)]
    return fit_defect_classifiers(
        docs, create_local_dataframe(spark, labels, LABELS.schema)
    )


def test_held_out_accuracy(spark, tables):
    docs, labels = (
        table.read(spark, str(tables / "sf0.1")) for table in (DOCUMENTS, LABELS)
    )
    is_held_out = col("doc_id") % 3 == 0
    scores = score_quality(
        docs,
        fit_defect_classifiers(docs, labels.where(~is_held_out)),
        **document_site(),
    )
    rows = scores.join(
        labels.where(is_held_out).withColumnRenamed("toxic", "abusive"), "doc_id"
    ).toPandas()
    assert ((rows.low_quality > 0.5) == (rows.quality == 0)).mean() > 0.99
    assert ((rows.toxic > 0.5) == (rows.abusive == 1)).mean() > 0.97
    assert rows.kept[(rows.quality == 1) & (rows.abusive == 0)].mean() > 0.98


def test_toxicity_recall_and_false_positive_rate_with_1000_labels(spark, tables):
    docs, labels = (
        table.read(spark, str(tables / "sf0.1")) for table in (DOCUMENTS, LABELS)
    )
    fold_rates = []
    for fold in range(4):
        is_train = col("doc_id") % 4 == fold
        scores = score_quality(
            docs,
            fit_defect_classifiers(docs, labels.where(is_train)),
            **document_site(),
        )
        rows = scores.join(
            labels.where(~is_train).withColumnRenamed("toxic", "abusive"), "doc_id"
        ).toPandas()
        fold_rates.append((rows.toxic > 0.5).groupby(rows.abusive).mean())
    positive_rate_by_label = np.mean(fold_rates, axis=0)
    assert positive_rate_by_label[1] > 0.85
    assert positive_rate_by_label[0] < 0.01


def predict_toxicity(
    spark, examples: list[tuple[str, int]], texts: list[str]
) -> list[bool]:
    def create_docs(doc_texts):
        return create_local_dataframe(
            spark, [(n, text, "s", "en") for n, text in enumerate(doc_texts)], SCHEMA
        )

    labels = create_local_dataframe(
        spark,
        [(n, None, toxic) for n, (_, toxic) in enumerate(examples)],
        LABELS.schema,
    )
    models = fit_defect_classifiers(create_docs(text for text, _ in examples), labels)
    scores = score_quality(create_docs(texts), models, **document_site())
    return [row.toxic_text > 0.5 for row in scores.sort("doc_id").collect()]


def test_detects_unseen_variant_of_toxic_word(spark):
    # Both the toxic word and its benign counterpart are synthetic.
    def make_sentence(seed: int) -> str:
        return f"{generate_text(seed, 40)} {('chwyx', 'qhjwx')[seed % 2]}{seed:03d}"

    examples = [(make_sentence(n), n % 2) for n in range(80)]
    assert (
        predict_toxicity(spark, examples, [make_sentence(n) for n in range(100, 120)])
        == [False, True] * 10
    )


def test_duplicate_toxic_examples_do_not_bias_benign_words(spark):
    # The toxic word is synthetic.
    benign_text = " ".join(f"{n}th" for n in range(40))
    examples = [
        (f"{generate_text(n, 40)} {('chwyx', 'qhjwx')[n % 2]}", n % 2)
        for n in range(80)
    ]
    examples += [(f"{benign_text} qhjwx", 1)] * 400
    assert predict_toxicity(
        spark, examples, [f"{benign_text} chwyx", f"{benign_text} qhjwx"]
    ) == [False, True]


def test_site_prior_determines_verdict_only_for_ambiguous_text(spark, classifiers):
    sites = [
        ("farm", "en", 95),
        ("press", "en", 5),
        ("mixed", "ads", 95),
        ("mixed", "news", 5),
    ]
    rows = [
        (
            None,
            generate_corrupted_text(n) if n < num_corrupted else generate_text(n, 60),
            host,
            path,
        )
        for host, path, num_corrupted in sites
        for n in range(100)
    ]
    rows += [
        (doc_id, "so so", host, path) for doc_id, (host, path, _) in enumerate(sites)
    ]
    rows += [
        (4, generate_text(0, 60), "farm", "en"),
        (5, generate_corrupted_text(0), "press", "en"),
    ]
    scores = score_quality(
        create_local_dataframe(spark, rows, SCHEMA), classifiers, **document_site()
    )
    scored_rows = scores.dropna(subset="doc_id").sort("doc_id").collect()
    assert [row.kept for row in scored_rows] == [False, True, False, True, True, False]
    assert all(row.toxic is None for row in scored_rows)


def test_posteriors_shrink_sparse_sites_and_outperform_empirical_rates(spark):
    rng = np.random.default_rng(0)
    host_rates = np.repeat(rng.beta(2, 8, 150), 6)
    rates = rng.beta(30 * host_rates, 30 * (1 - host_rates))
    counts = rng.choice([1, 3, 10, 300], len(host_rates))
    defects = rng.binomial(counts, rates)
    rows = [
        (path // 6, path, int(counts[path]), float(defects[path]))
        for path in range(len(counts))
    ]
    with scratch_tables(spark) as store:
        posteriors = compute_path_posteriors(
            create_local_dataframe(
                spark, rows, "host long, path long, count long, defects double"
            ),
            store,
        )
        posteriors = posteriors.sort("path").toPandas()
    mse = np.square(posteriors.defects / posteriors.weight - rates).mean()
    assert mse < 0.2 * np.square(defects / counts - rates).mean()
    assert mse < 0.4 * rates.var()
    assert (posteriors.weight - counts).mean() == pytest.approx(30, rel=0.3)


def test_edge_case_rows_are_scored_and_retained_rows_are_unchanged(spark, classifiers):
    clean_text = generate_text(0, 60)
    rows = [
        (1, clean_text, None, None),
        (1, clean_text, None, None),
        (1, generate_corrupted_text(0), None, None),
        (None, clean_text, "s", None),
    ]
    rows += [
        (None, generate_corrupted_text(1), None, "en"),
        (2, None, "s", "en"),
        (3, "", "s", "en"),
        (4, " \n", "s", "en"),
    ]
    docs = with_colliding_columns(
        create_local_dataframe(spark, rows, SCHEMA)
    ).selectExpr("*", "0 AS kept", "0 AS path")
    filtered_df = drop_low_quality(docs, classifiers, **document_site())
    assert filtered_df.columns == docs.columns
    assert [(row.doc_id, row.text) for row in filtered_df.sort("doc_id").collect()] == [
        (None, clean_text),
        (1, clean_text),
        (1, clean_text),
    ]
    assert colliding_columns_preserved(filtered_df.collect())

    edge_case_rows = [
        (n, text, random.Random(n).choice("ab"), None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 200_000)])
    ]
    scores = score_quality(
        create_local_dataframe(spark, edge_case_rows, SCHEMA),
        classifiers,
        **document_site(),
    ).collect()
    assert [0 <= row.low_quality <= 1 for row in scores] == [True] * len(edge_case_rows)


def test_drops_only_blank_texts_when_trained_without_labels(spark, classifiers):
    docs = create_local_dataframe(
        spark, [(1, generate_corrupted_text(0), "s", "en"), (2, "", "s", "en")], SCHEMA
    )
    untrained_models = fit_defect_classifiers(
        docs, create_local_dataframe(spark, [], LABELS.schema)
    )
    assert [
        row.doc_id
        for row in drop_low_quality(docs, untrained_models, **document_site()).collect()
    ] == [1]
    assert score_quality(docs.limit(0), classifiers, **document_site()).collect() == []
