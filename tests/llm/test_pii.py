"""Tests for PII detection and redaction. All addresses, numbers and keys in this file are synthetic."""

import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm.boosting import fit_boosted_trees, fit_platt_scaling, sigmoid
from lapsewatch.llm.pii import fit_span_model, format_spans, with_pii_redaction
from lapsewatch.llm.pii_candidates import find_spans
from lapsewatch.llm.pii_examples import generate_synthetic_examples
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    colliding_columns_preserved,
    generate_text,
    with_colliding_columns,
)


@pytest.fixture(scope="module")
def sentences(spark):
    return documents(
        spark, [*EDGE_CASE_TEXTS, *(generate_text(seed, 60) for seed in range(100))]
    )


@pytest.fixture(scope="module")
def model(sentences):
    return fit_span_model(generate_synthetic_examples(sentences))


_PII_FRAGMENTS = [
    *"@.-+ (\n)aé0",
    "1.2",
    ".255",
    ".256",
    ".007",
    "4111 1111 ",
    "1111",
    "x@y.z",
    "+49",
    "123456",
]


@settings(deadline=None, database=None, derandomize=True, max_examples=1500)
@given(st.lists(st.sampled_from(_PII_FRAGMENTS), max_size=30).map("".join))
def test_high_confidence_spans_match_reference_regexes(text):
    assert find_spans(text)[0] == brute_force.find_high_confidence_pii(text)


def test_redacts_high_confidence_and_model_detected_spans(spark, model):
    cases = {
        "😀 ana@mail.example.com from 10.0.0.255, not 10.0.0.256": "😀 [EMAIL] from [IP], not 10.0.0.256",
        "paid 4111 1111 1111 1111 or ring +44 20 7946 0000.": "paid [CARD] or ring [PHONE].",
        "call (415) 555-0134 or write to jo [at] example [dot] org": "call [PHONE] or write to [EMAIL]",
        "to GB82WEST12345698765432, SSN 078-05-1120": "to [IBAN], SSN [NATIONAL_ID]",
        'token = "0b96a8c8d79c4a5085c919698889f59b72ab7bb7" ends': 'token = "[SECRET]" ends',
    }
    non_pii_texts = [
        "see commit 0b96a8c8d79c4a5085c919698889f59b72ab7bb7 for more",
        "on 2024-03-15 order 4820193756 shipped, ISBN 978-3-16-148410-0",
        "Licensed under the Apache License, Version 2.0. Note: something",
    ]
    redacted_df = with_pii_redaction(documents(spark, [*cases, *non_pii_texts]), model)
    rows = collect_sorted_by_id(redacted_df.withColumn("listed", format_spans("spans")))
    assert [row.redacted for row in rows] == [*cases.values(), *non_pii_texts]
    assert rows[0].listed == "email:2:22,ip:28:38"
    assert [len(row.certain_spans) for row in rows] == [2, 2, 0, 0, 0, 0, 0, 0]


def test_held_out_precision_and_recall(sentences, model):
    examples_df = generate_synthetic_examples(
        sentences, examples=3000, seed=7
    ).withColumnRenamed("spans", "truth")
    rows = [
        row
        for row in with_pii_redaction(examples_df, model).collect()
        if not row.certain_spans
    ]
    true_positives = sum(len(set(row.spans) & set(row.truth)) for row in rows)
    assert true_positives / sum(len(row.spans) for row in rows) > 0.97
    assert true_positives / sum(len(row.truth) for row in rows) > 0.97


def test_redaction_merges_overlapping_high_confidence_spans(spark):
    (row,) = with_pii_redaction(
        documents(spark, ["a +378282246310005 b"]), None
    ).collect()
    assert (row.spans, row.redacted) == (
        [("phone", 2, 18), ("card", 3, 18)],
        "a [PHONE] b",
    )


def test_edge_case_rows_are_not_redacted(spark, model):
    docs_df = with_colliding_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS))
    ).selectExpr("*", "1 AS spans")
    rows = with_pii_redaction(docs_df, model).collect()
    assert [(row.spans, row.redacted) for row in rows] == [
        ([], row.text) for row in rows
    ]
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    assert colliding_columns_preserved(rows)


@pytest.mark.parametrize(
    "unit", ["a", "7", "7 ", "7.", "a:", "a@", "A", "+7", "a.", "=", "a (at) "]
)
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * 200_000 + " 1")
    assert time.process_time() - start_time < 5


def test_empty_input_returns_no_model_and_no_rows(spark):
    empty_df = documents(spark, [])
    assert fit_span_model(generate_synthetic_examples(empty_df)) is None
    assert with_pii_redaction(empty_df, None).collect() == []


def test_trees_learn_feature_interaction_and_platt_scaling_calibrates_probabilities():
    rng = np.random.default_rng(0)
    features = rng.random((12_000, 4))
    true_probs = np.where((features[:, 0] > 0.3) & (features[:, 1] < 0.6), 0.9, 0.2)
    labels = rng.random(len(features)) < true_probs
    trees = fit_boosted_trees(features[:6000], labels[:6000])
    overconfident_logits = 3 * trees.logits(features[6000:]) + 1
    slope, intercept = fit_platt_scaling(overconfident_logits, labels[6000:])
    assert (
        np.abs(
            sigmoid(slope * overconfident_logits + intercept) - true_probs[6000:]
        ).mean()
        < 0.05
    )
