import random

import numpy as np
import pyarrow as pa
import pytest

from lapsewatch.frames import create_local_dataframe
from lapsewatch.llm import hamming, joins, linking
from lapsewatch.llm.components import connected_components
from lapsewatch.llm.minhash import (
    MinHashSettings,
    drop_near_duplicates,
    near_duplicate_groups,
    compute_signatures,
)
from lapsewatch.llm.texts import shingles
from lapsewatch.storage import scratch_tables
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


def make_near_duplicate_clusters() -> list:
    """Generate exact duplicates, variants on both sides of the Jaccard threshold, a chain and a large loose cluster."""
    texts = [generate_text(seed, 30 + 10 * seed) for seed in range(12)]
    texts += [
        replace_random_words(text, changes, changes)
        for text in texts
        for changes in (0, 1, 3, 6)
    ]
    texts += [
        replace_random_words(generate_text("family", 200), 1 + seed % 9, seed)
        for seed in range(120)
    ]
    for step in range(8):
        texts.append(
            replace_random_words(
                texts[-1] if step else generate_text("chain", 200), 4, step
            )
        )
    texts += EDGE_CASE_TEXTS * 2 + [
        "one two",
        "One  Two",
        "é É\u00a0nbsp \u2003 wide\u3000space  \u0085 x",
    ]
    random.Random(1).shuffle(texts)
    return texts


@pytest.mark.parametrize("block_size", [2048, 16, 4])
def test_groups_match_brute_force(spark, block_size):
    texts = make_near_duplicate_clusters()
    rows = collect_sorted_by_id(
        near_duplicate_groups(
            documents(spark, texts), MinHashSettings(block_size=block_size)
        )
    )
    assert [row.component_id for row in rows] == brute_force.near_duplicate_components(
        texts
    )
    assert [row.n_shingles for row in rows] == [
        len(brute_force.shingle_set(text)) for text in texts
    ]
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


def test_links_only_pairs_at_or_above_jaccard_threshold(spark):
    words_a = [f"w{i}" for i in range(104)]
    words_b = [f"v{i}" for i in range(104)]
    texts = [
        " ".join(words) for words in (words_a, words_a[:79], words_b, words_b[:78])
    ]
    ids = [-5, 2**40, 7, 8]
    rows = collect_sorted_by_id(near_duplicate_groups(documents(spark, texts, ids)))
    assert [tuple(row)[:3] for row in rows] == [
        (-5, 100, -5),
        (7, 100, 7),
        (8, 74, 8),
        (2**40, 75, -5),
    ]


def test_keeps_one_row_per_group_and_preserves_columns(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    long_text = generate_text("long", 200_000)
    ids = [1, 1, 2, 3, 3, None, None, 4, 5]
    texts = [
        long_text,
        long_text,
        replace_random_words(long_text, 50, 0),
        "a",
        generate_text(0, 9),
        long_text,
        "",
        None,
        "",
    ]
    rows = collect_sorted_by_id(
        drop_near_duplicates(with_colliding_columns(documents(spark, texts, ids)))
    )
    assert [row.doc_id for row in rows] == [None, None, 1, 3, 4, 5]
    assert rows[3].text == generate_text(0, 9)
    assert colliding_columns_preserved(rows)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_index_finds_pairs_at_hamming_radius_regardless_of_mismatch_positions(spark):
    settings = MinHashSettings()
    rng = np.random.default_rng(0)
    interleaved_positions = (
        np.arange(settings.symbols).reshape(settings.chunks, -1).T.ravel()
    )
    rows = []
    for pair in range(40):
        signature = rng.integers(2**16, size=settings.symbols, dtype=np.uint16)
        perturbed = signature.copy()
        positions = (
            interleaved_positions if pair < 2 else rng.permutation(settings.symbols)
        )
        perturbed[positions[: settings.radius + pair % 2]] ^= np.uint16(1 << pair % 16)
        rows += [
            (2 * pair, signature.view(np.int64).tolist()),
            (2 * pair + 1, perturbed.view(np.int64).tolist()),
        ]
    with scratch_tables(spark) as store:
        components_df = settings.search.components(
            create_local_dataframe(spark, rows, "id long, signature array<long>"), store
        )
        assert sorted(components_df.collect()) == [
            (base_id + 1, base_id) for base_id in range(0, 80, 4)
        ]


def test_shared_boilerplate_does_not_cause_bucket_skew(spark, monkeypatch):
    original_linked_components = hamming.linked_components
    max_bucket_sizes = []

    def spy_linked_components(members_df, *args):
        max_bucket_sizes.append(
            max(
                (row["count"] for row in members_df.groupBy("group").count().collect()),
                default=0,
            )
        )
        return original_linked_components(members_df, *args)

    monkeypatch.setattr(hamming, "linked_components", spy_linked_components)
    texts = [
        f"{generate_text(seed, 250)} {generate_text('footer', 50)}"
        for seed in range(3000)
    ]
    assert near_duplicate_groups(documents(spark, texts)).filter("kept").count() == len(
        texts
    )
    assert max_bucket_sizes[0] < 30


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of tile rows sent to `linking._edges` in each pass."""
    original_edges, row_counts = linking._edges, []

    def spy_edges(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return original_edges(tiles_df, *args)

    monkeypatch.setattr(linking, "_edges", spy_edges)
    return row_counts


@pytest.mark.parametrize(
    "changes", [1, 5], ids=["all alike", "alike only to the original"]
)
def test_linking_scales_linearly_for_large_cluster(spark, compared, changes):
    texts = [
        replace_random_words(generate_text("original", 200), changes * (i != 777), i)
        for i in range(3000)
    ]
    groups_df = near_duplicate_groups(
        documents(spark, texts), MinHashSettings(block_size=64)
    )
    assert groups_df.select("component_id").distinct().collect() == [(0,)]
    assert sum(compared) < 12 * len(texts), compared


def test_linking_scales_linearly_for_chain_of_overlapping_excerpts(spark, compared):
    # Excerpts offset by 20 words are linked. At 32, Jaccard is just below the threshold but the signatures are close.
    words = generate_text("book", 53_000).split()
    starts = [52 * pair + shift for pair in range(1000) for shift in (0, 20)]
    texts = [" ".join(words[start : start + 200]) for start in starts]
    rows = collect_sorted_by_id(
        near_duplicate_groups(documents(spark, texts), MinHashSettings(block_size=32))
    )
    assert [row.component_id for row in rows] == [
        doc_id - doc_id % 2 for doc_id in range(len(texts))
    ]
    assert sum(compared) < 25 * len(texts), compared


def test_signature_distance_distribution_matches_independent_permutations():
    settings = MinHashSettings()
    texts = [
        " ".join(f"{pair}w{i}" for i in range(size))
        for pair in range(2000)
        for size in (44, 34)
    ]
    signatures = compute_signatures(shingles(pa.array(texts)), settings).view(np.uint16)
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(settings.symbols / 4, abs=0.3)
    assert distances.var() == pytest.approx(settings.symbols * 3 / 16, rel=0.1)
    assert settings.miss_chance() < 2e-6


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path_nodes = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(100, 400)),
    ]
    edges_df = create_local_dataframe(
        spark, [sorted(edge, reverse=True) for edge in edges], "high long, low long"
    )
    with scratch_tables(spark) as store:
        actual = sorted(connected_components(edges_df, store).collect())
    assert actual == [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in [*range(101, 400), 999]
    ]
