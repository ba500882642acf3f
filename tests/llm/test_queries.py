"""Tests for the predefined corpus queries on the provided tables."""

import hashlib

import pytest

from lapsewatch.llm import queries, queries_sql
from tests.comparing import assert_matches_sql
from tests.llm import brute_force
from tests.llm.corpus import collect_sorted_by_id, documents, generate_text


@pytest.fixture(scope="module")
def corpus_dir(tables) -> str:
    return str(tables / "sf0.01")


def test_site_rules_match_reference_sql(spark, corpus_dir):
    rule_matches_df = queries.url_verdicts(spark, corpus_dir).select(
        "page_id", "host", "path", "rule"
    )
    assert_matches_sql(rule_matches_df, queries_sql.URL_SITE_RULES, corpus_dir)


def test_mined_rules_block_unwanted_hosts_that_no_site_rule_covers(spark, tables):
    unmatched_rows = (
        queries.url_verdicts(spark, str(tables / "sf0.1"))
        .filter("rule IS NULL")
        .collect()
    )
    expected_blocked = [
        any(word in row.host for word in queries.UNWANTED_HOST_WORDS)
        for row in unmatched_rows
    ]
    assert any(expected_blocked)
    assert [row.verdict == "block" for row in unmatched_rows] == expected_blocked


def test_near_duplicates_match_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, corpus_dir),
        queries_sql.NEAR_DUPLICATES,
        corpus_dir,
    )


def test_benchmark_overlap_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.benchmark_overlap(spark, corpus_dir),
        queries_sql.BENCHMARK_OVERLAP,
        corpus_dir,
    )


def test_personal_data_hashes_and_lists_all_high_confidence_spans(spark, corpus_dir):
    docs = collect_sorted_by_id(queries.DOCUMENTS.read(spark, corpus_dir))
    for doc, row in zip(
        docs,
        collect_sorted_by_id(queries.personal_data(spark, corpus_dir)),
        strict=True,
    ):
        expected_spans = [
            ":".join(map(str, span))
            for span in brute_force.find_high_confidence_pii(doc.text)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected_spans)
        assert set(expected_spans) <= set(row.spans.split(","))


def test_removes_repeated_spans_of_one_or_two_lines(spark, tmp_path):
    # The boilerplate line and the passages are synthetic.
    notice = "All rights reserved."
    passage = generate_text("passage", 60)
    two_lines = "first half\nsecond half"
    original = f"{notice}\n{passage}\nown\n{two_lines}"
    cases = [
        (original, original),
        (f"a\n{notice}\nb", "a\nb"),
        (f"c\n{passage}\nd", "c\nd"),
        (f"e\n{two_lines}\nf", "e\nf"),
        (passage, ""),
        ("short\nshort", "short\n"),
        ("g\nshort\nh", "g\nh"),
    ]
    documents(spark, [text for text, _ in cases]).write.parquet(
        queries.DOCUMENTS.path(str(tmp_path))
    )
    rows = collect_sorted_by_id(queries.repeated_lines(spark, str(tmp_path)))
    assert [row.text for row in rows] == [expected for _, expected in cases]
    assert [row.removed_bytes for row in rows] == [
        len(text.encode()) - len(expected.encode()) for text, expected in cases
    ]


def test_keeps_only_first_occurrence_of_each_line(spark, corpus_dir):
    texts = [
        doc.text
        for doc in collect_sorted_by_id(queries.DOCUMENTS.read(spark, corpus_dir))
    ]
    rows = collect_sorted_by_id(queries.repeated_lines(spark, corpus_dir))
    assert [row.text for row in rows] == brute_force.without_repeated_lines(texts, 1)
