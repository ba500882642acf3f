from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lapsewatch.frames import create_local_dataframe
from lapsewatch.llm.grouping_ga import Island
from lapsewatch.llm.packing import EvolutionSettings, assemble_sequences, pack_pieces
from lapsewatch.llm.pieces import ID_TYPE, encode_texts, tokenize_into_pieces
from lapsewatch.llm.word_cache import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    colliding_columns_preserved,
    generate_text,
    with_colliding_columns,
)

TOKENIZER = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))


@pytest.fixture(scope="module")
def definition(library):
    return library.to_str().encode()


def count_sequences(rows, capacity: int) -> int:
    """Assert that each sequence is contiguous and within `capacity`, then return the number of sequences."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
        assert sum(lengths) <= capacity
    return len(sequences)


def make_triplet_packing_case(n_bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Return lengths that best-fit packs poorly, and the optimal assignment: three items totalling 1000 per bin."""
    first, second = (
        np.random.default_rng(0).integers([380, 250], [490, 310], (n_bins, 2)).T
    )
    lengths = np.concatenate([first, second, 1000 - first - second])
    order = np.argsort(-lengths)
    return lengths[order], order % n_bins


def test_documents_round_trip_through_packed_sequences(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * size for size in (63, 64, 127)),
        *(generate_text(seed, seed % 40) for seed in range(200)),
    ]
    pieces_df = tokenize_into_pieces(
        with_colliding_columns(documents(spark, texts)),
        resolve_tokenizer_path(TOKENIZER),
        capacity=64,
    )
    packed_df = pack_pieces(pieces_df, 64, EvolutionSettings(shard_pieces=100))
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE)
        for row in assemble_sequences(packed_df).collect()
    }

    rows = packed_df.sort("doc_id", "piece").collect()
    reconstructed = [[] for _ in texts]
    for row in rows:
        assert row.start == len(reconstructed[row.doc_id])
        assert row.length == 64 or row.piece == 0
        reconstructed[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert reconstructed == [
        [*library.encode(text or "", add_special_tokens=False).ids, 0] for text in texts
    ]
    assert len(rows) == sum(-(-len(token_ids) // 64) for token_ids in reconstructed)
    assert count_sequences(rows, 64) <= 1.03 * sum(map(len, reconstructed)) / 64


_EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        " ",
        " ",
        "\n",
        "\u00a0",
        "a",
        "é",
        "1",
        ".",
        "'s",
        "<|endoftext|>",
        "\x01",
        "x",
        "\x02",
    ]
)


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(
    st.lists(
        st.text() | st.lists(_EDGE_CASE_FRAGMENTS).map("".join), min_size=1, max_size=6
    )
)
def test_per_word_tokenization_matches_reference_tokenizer(library, definition, texts):
    token_ids, offsets = encode_texts(definition, pa.array(texts))
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


def test_crossover_inherits_donor_bins_and_produces_valid_packing():
    lengths, donor = make_triplet_packing_case(40)
    island = Island(lengths, 1000, np.random.default_rng(0))
    child = island.cross(*island.found(1), donor)
    donor_bins = [set(np.flatnonzero(donor == bin_id)) for bin_id in set(donor)]
    assert any(
        set(np.flatnonzero(child == bin_id)) in donor_bins for bin_id in set(child)
    )
    assert 0 < island.fills(child).min() <= island.fills(child).max() <= 1000


def test_island_model_uses_fewer_bins_than_best_fit_decreasing(spark):
    lengths, _ = make_triplet_packing_case(60)
    n_greedy_bins = (
        Island(lengths, 1000, np.random.default_rng(0)).found(1)[0].max() + 1
    )
    packed_df = pack_pieces(
        create_local_dataframe(spark, zip(lengths.tolist()), "length long"), 1000
    )
    assert 60 <= count_sequences(packed_df.collect(), 1000) < n_greedy_bins
    assert sorted(packed_df.collect()) == sorted(packed_df.select("*").collect())


def test_handles_duplicate_rows_null_or_zero_lengths_and_column_collisions(spark):
    pieces_df = create_local_dataframe(
        spark,
        [(None, 5, 1)] * 6 + [(1, None, 1), (2, 0, 1)],
        "doc_id long, length long, offset long",
    )
    rows = pack_pieces(with_colliding_columns(pieces_df), 10).sort("doc_id").collect()
    assert count_sequences(rows[:6], 10) == 3
    assert [(row.sequence_id, row.offset) for row in rows[6:]] == [(None, None)] * 2
    assert colliding_columns_preserved(rows)


def test_rejects_oversized_piece_and_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="11 tokens"):
        pack_pieces(create_local_dataframe(spark, [(11,)], "length long"), 10)
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_into_pieces(
            documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        )


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                documents(spark, []), resolve_tokenizer_path(TOKENIZER)
            )
        ).collect()
        == []
    )
