import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lapsewatch.frames import create_local_dataframe
from lapsewatch.llm.queries import BENCHMARK, DOCUMENTS, LABELS, PACKING_TOKENIZER
from lapsewatch.llm.word_cache import resolve_tokenizer_path
from lapsewatch.storage import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    with_colliding_columns,
)

QUESTION = generate_text("question", 30)
FOOTER = "\n".join(generate_text(f"footer{line}", 6) for line in range(3))

# Synthetic test documents. The "###" symbols are inserted deliberately to simulate corrupted text.
TEXTS = {
    doc_id: generate_text(doc_id, 100).replace(" ", " ### " if doc_id % 2 else " ")
    for doc_id in range(60)
} | {
    100: f"{generate_text(100, 100)}\n{FOOTER}",
    101: f"{generate_text(101, 100)}\n{FOOTER}",
    102: f"{generate_text(100, 100)}\n{FOOTER}",
    103: replace_random_words(generate_text(0, 100), 1, 0),
    104: f"{generate_text(104, 70)} {QUESTION}",
    105: generate_text(105, 100).replace(" ", " ### "),
    106: None,
}


def make_documents_df(spark, rows):
    return create_local_dataframe(
        spark,
        [(doc_id, text, "en", None, len(text or "")) for doc_id, text in rows],
        DOCUMENTS.schema,
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    make_documents_df(spark, TEXTS.items()).write.parquet(DOCUMENTS.path(path))
    create_local_dataframe(
        spark, [(i, 1 - i % 2, 0) for i in range(60)], LABELS.schema
    ).write.parquet(LABELS.path(path))
    create_local_dataframe(spark, [(1, QUESTION)], BENCHMARK.schema).write.parquet(
        BENCHMARK.path(path)
    )
    return path


def test_each_stage_removes_expected_documents(spark, folder):
    docs_df, remaining_ids, removed_by_stage = (
        DOCUMENTS.read(spark, folder),
        set(TEXTS),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder), name)
        assert docs_df.dtypes == DOCUMENTS.read(spark, folder).dtypes
        rows_by_id = {row.doc_id: row for row in docs_df.collect()}
        removed_by_stage[name], remaining_ids = remaining_ids - set(rows_by_id), set(
            rows_by_id
        )
    assert removed_by_stage == {
        "quality": {*range(1, 60, 2), 105, 106},
        "line_dedup": {102},
        "near_dedup": {103},
        "decontamination": {104},
    }
    modified_texts = {
        doc_id: row.text
        for doc_id, row in rows_by_id.items()
        if row.text != TEXTS[doc_id]
    }
    assert modified_texts == {101: generate_text(101, 100) + "\n"}
    assert all(row.n_chars == len(row.text) for row in rows_by_id.values())


def test_line_dedup_removes_single_duplicate_lines_and_keeps_documents(spark, folder):
    # The footer and passage are synthetic test data.
    footer = "All rights reserved."
    passage = generate_text("passage", 60)
    first, second, third = (generate_text(seed, 100) for seed in range(3))
    texts = [
        f"{first}\n{passage}\n{footer}",
        f"{second}\n{footer}",
        f"{passage}\n{third}",
    ]
    rows = corpus_pipeline.remove_repeated_lines(
        spark, make_documents_df(spark, enumerate(texts)), folder
    ).collect()
    assert {row.doc_id: row.text for row in rows} == {
        0: texts[0],
        1: f"{second}\n",
        2: third,
    }
    assert all(row.n_chars == len(row.text) for row in rows)


def test_end_to_end_run_packs_retained_documents(spark, folder):
    rows_by_id = {
        row.doc_id: row for row in corpus_pipeline.run(spark, folder).collect()
    }
    assert set(rows_by_id) == {*range(0, 60, 2), 100, 101}
    token_ids = [
        *Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
        .encode(TEXTS[100])
        .ids,
        0,
    ]
    assert (rows_by_id[100].length, rows_by_id[100].ids_crc32) == (
        len(token_ids),
        zlib.crc32(np.array(token_ids, "<u4")),
    )


def test_exported_sequences_decode_to_retained_texts(spark, folder, tmp_path):
    report = corpus_pipeline.export(spark, folder, str(tmp_path))
    assert list(report["documents"].values()) == [67, 35, 34, 33, 32]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    decoded = {}
    for row in spark.read.parquet(str(tmp_path / "sequences")).collect():
        pieces = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        decoded |= {
            doc_id: tokenizer.decode(token_ids[:-1].tolist())
            for doc_id, token_ids in zip(row.doc_ids, pieces)
        }
    assert decoded == {doc_id: TEXTS[doc_id] for doc_id in [*range(0, 60, 2), 100]} | {
        101: generate_text(101, 100) + "\n"
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    clean_text = generate_text("clean", 100)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text("nameless", 100)),
        (None, None),
        (50, clean_text),
        (50, clean_text),
    ]
    docs_df = with_colliding_columns(make_documents_df(spark, rows))
    doc_ids = [row.doc_id for row in stage(spark, docs_df, folder).collect()]
    assert doc_ids.count(50) == (1 if name == "near_dedup" else 2)
    assert doc_ids.count(None) == (1 if name == "quality" else 2)
    assert stage(spark, docs_df.limit(0), folder).collect() == []
