import random

import pytest

from lapsewatch.llm.line_dedup import remove_repeated_lines
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    colliding_columns_preserved,
    with_colliding_columns,
)


@pytest.mark.parametrize("min_run", [1, 3, 5])
def test_matches_brute_force(spark, min_run):
    rng = random.Random(min_run)
    lines = ["a", "b é", " b é\r", "c", "d\td", "", "  "]
    texts = [
        "\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(150)
    ] + EDGE_CASE_TEXTS * 2
    rows = collect_sorted_by_id(remove_repeated_lines(documents(spark, texts), min_run))
    assert [row.text for row in rows] == brute_force.without_repeated_lines(
        texts, min_run
    )


def test_removes_duplicate_run_when_lines_first_occur_separately(spark):
    texts = ["c\nx\nb\ny\na\nz\nd", "a\nb\nc\nd", "top\na\nb\n\nc\nd\nend", "a\nb\nnew"]
    rows = collect_sorted_by_id(remove_repeated_lines(documents(spark, texts)))
    assert [row.text for row in rows] == [*texts[:2], "top\nend", texts[3]]
    assert rows[2].removed_spans == [(4, 13)]


def test_handles_documents_with_many_lines(spark):
    long_text = "".join(f"line {i}\n" for i in range(60_000))
    rows = collect_sorted_by_id(
        remove_repeated_lines(
            documents(spark, [long_text, f"new\n{long_text}last", "same\n" * 60_000])
        )
    )
    assert [row.text for row in rows] == [long_text, "new\nlast", "same\n"]


def test_handles_null_ids_duplicate_ids_and_column_collisions(spark):
    text, unique_text = "a\nb\nc", "d\ne\nf"
    docs_df = with_colliding_columns(
        documents(
            spark, [text, text, text, text, text, unique_text], [None, 1, 1, 2, 2, 2]
        )
    )
    rows = remove_repeated_lines(docs_df).sort("doc_id", "text").collect()
    assert [row.text for row in rows] == [text, text, text, "", "", unique_text]
    assert colliding_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
