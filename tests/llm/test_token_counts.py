import pyarrow as pa
import pyarrow.compute as pc
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm.texts import Texts
from lapsewatch.llm.token_counts import count_tokens, with_token_counts
from lapsewatch.llm.word_cache import WordCache, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    colliding_columns_preserved,
    generate_text,
    with_colliding_columns,
)

MODEL = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(MODEL)
    )


@pytest.fixture(scope="module")
def model(library):
    return library.serialized_model_proto()


def test_token_counts_match_sentencepiece(spark, library):
    unspaced_text = generate_text("unbroken", 20_000).replace(" ", "")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        unspaced_text,
        " " * 3000,
        "-" * 999,
        generate_text("long", 200_000),
    ]
    rows = collect_sorted_by_id(
        with_token_counts(
            with_colliding_columns(documents(spark, texts)),
            resolve_tokenizer_path(MODEL),
        )
    )
    assert [row.n_tokens for row in rows] == [
        len(library.encode(text or "")) for text in texts
    ]
    assert colliding_columns_preserved(rows)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.text(" ▁\r\n;)the-=") | st.text("inter.=", min_size=260),
        min_size=1,
        max_size=6,
    )
)
def test_token_counts_match_sentencepiece_for_arbitrary_text(library, model, texts):
    assert count_tokens(model, pa.array(texts)).tolist() == [
        len(ids) for ids in library.encode(texts)
    ]


def test_full_cache_resets_without_changing_results():
    cache = WordCache(lambda words: Texts.of(pc.utf8_upper(words)), max_bytes=100)
    for seed in (0, 1, 0):
        words = generate_text(seed, 30).split()
        texts = Texts.of(pa.array(words))
        assert cache.results(texts, texts.split([])).to_arrow().to_pylist() == [
            word.upper() for word in words
        ]


def test_empty_input_returns_no_token_counts(spark):
    assert (
        with_token_counts(documents(spark, []), resolve_tokenizer_path(MODEL)).collect()
        == []
    )
