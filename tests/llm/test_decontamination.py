import numpy as np
import pyarrow as pa
import pytest

from lapsewatch.frames import create_local_dataframe
from lapsewatch.llm.decontamination import (
    MAX_BATCH_BYTES,
    WindowIndex,
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from lapsewatch.llm.texts import IS_ALPHANUMERIC, Texts
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    replace_random_words,
    colliding_columns_preserved,
    generate_text,
    with_colliding_columns,
)
from tests.plans import get_plan_text

QUESTION = generate_text("question", 40)
BENCHMARK_ITEMS = [
    *[(10, QUESTION)] * 2,
    (9, f"{generate_text('other', 5)} {QUESTION}"),
    (3, "Short, but whole?"),
    (4, "emoji"),
    (None, generate_text("nameless", 14)),
    *[(5, None), (6, ""), (7, "?!")],
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_local_dataframe(spark, items, "item_id long, text string")


@pytest.mark.parametrize("wave_bytes", [MAX_BATCH_BYTES, 250])
def test_ngram_overlap_matches_brute_force(spark, wave_bytes):
    words = QUESTION.split()
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(size, 20)} {' '.join(words[5 : 5 + size])} {generate_text(-size - 0.5, 9)}"
            for size in (12, 13, 14)
        ),
        " ".join(words[:7]),
        " ".join(words[7:19]),
        "_\n".join(words).replace("a", "A") + " SHORT but... whole",
        replace_random_words(QUESTION, 1, 0),
        generate_text("nameless", 14),
        f"{generate_text('long', 100_000)} short but whole",
    ]
    rows = collect_sorted_by_id(
        find_contamination(
            documents(spark, texts), benchmark(spark), wave_bytes=wave_bytes
        )
    )
    assert [(row.n_words, row.n_hit, row.item_ids) for row in rows] == [
        brute_force.benchmark_hits(text, BENCHMARK_ITEMS) for text in texts
    ]


def test_drops_documents_at_five_percent_overlap_threshold(spark):
    texts = [
        f"{generate_text(0, 57)} short but whole",
        f"{generate_text(0, 58)} short but whole",
        None,
        "",
        "clean",
        "clean",
    ]
    docs_df = with_colliding_columns(
        documents(spark, texts, [0, 1, 2, None, 4, 4])
    ).selectExpr("*", "7 AS n_hit")
    clean_df = drop_contaminated(docs_df, benchmark(spark))
    assert clean_df.columns == docs_df.columns
    assert [(row.doc_id, row.n_hit) for row in collect_sorted_by_id(clean_df)] == [
        (None, 7),
        (1, 7),
        (2, 7),
        (4, 7),
        (4, 7),
    ]


def test_removes_contaminated_spans_from_original_text(spark):
    docs_df = with_colliding_columns(
        documents(spark, [f"Début: {QUESTION}. Then SHORT but whole!", None, "clean"])
    )
    rows = collect_sorted_by_id(remove_contaminated_spans(docs_df, benchmark(spark)))
    assert [row.text for row in rows] == ["Début: . Then !", None, "clean"]
    assert colliding_columns_preserved(rows)


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        Texts, "hashes", lambda self, spans: np.ones(len(spans.starts), np.uint64)
    )
    index = WindowIndex(pa.table({"item_id": ["1"], "text": ["b c"]}), window=13)
    texts = Texts.of(pa.array(["a b c d"]))
    assert index.occurrences(texts, texts.words(IS_ALPHANUMERIC)) == [(0, 1, 2, {"1"})]


def test_plan_has_single_udf_evaluation_and_no_shuffle(spark):
    docs_df = create_local_dataframe(spark, [(1, "text")], "doc_id long, text string")
    plan = get_plan_text(drop_contaminated(docs_df, benchmark(spark)), "simple")
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []
    (row,) = find_contamination(
        documents(spark, ["two words"]), benchmark(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)
