import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from lapsewatch.frames import create_local_dataframe
from lapsewatch.llm.simhash import (
    as_hex,
    cluster_by_fingerprint,
    hamming_similarity,
    with_fingerprint,
)
from lapsewatch.llm.texts import shingles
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


def reference_simhash(text) -> int:
    terms = shingles(pa.array([text], pa.string()))
    weighted_terms = [
        (term, count.bit_length())
        for term, count in zip(terms.hashes.tolist(), terms.counts.tolist())
    ]
    bit_sums = [
        sum(weight if term >> bit & 1 else -weight for term, weight in weighted_terms)
        for bit in range(64)
    ]
    return sum(1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0)


def test_fingerprints_match_per_document_reference_simhash(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 50),
        generate_text(0, 50),
        f"{generate_text(1, 8)} " * 9 + generate_text(2, 20),
        generate_text(3, 20_000),
    ]
    fingerprinted_df = with_fingerprint(
        with_colliding_columns(documents(spark, texts)).withColumn(
            "fingerprint", lit("old")
        )
    )
    rows = collect_sorted_by_id(
        fingerprinted_df.withColumn("hex", as_hex(col("fingerprint")))
    )
    assert [row.hex for row in rows] == [
        f"{reference_simhash(text):016x}" for text in texts
    ]
    assert [row.fingerprint for row in rows[:3]] == [0, 0, 0]
    assert colliding_columns_preserved(rows)


def test_near_duplicates_have_higher_similarity_than_unrelated_texts(spark):
    rows = [
        (
            generate_text(seed, 300),
            replace_random_words(generate_text(seed, 300), 3, seed),
            generate_text(-seed - 0.5, 300),
        )
        for seed in range(50)
    ]
    df = create_local_dataframe(spark, rows, "text string, near string, far string")
    df = with_fingerprint(df, {name: name for name in df.columns})
    near_similarity, far_similarity = (
        hamming_similarity(col("text"), col(name)) for name in ("near", "far")
    )
    min_near, max_far, avg_far = df.agg(
        F.min(near_similarity), F.max(far_similarity), avg(far_similarity)
    ).first()
    assert min_near > max_far
    assert avg_far == pytest.approx(0.5, abs=0.04)


@pytest.mark.parametrize(("radius", "blocks", "block_size"), [(3, 6, 2048), (5, 7, 8)])
def test_blocking_finds_all_pairs_within_hamming_radius(
    spark, radius, blocks, block_size
):
    rng, fingerprints = random.Random(radius), []
    for group in range(30):
        centre = rng.getrandbits(64)
        for _ in range(6 if group else 100):
            fingerprints.append(
                centre
                ^ sum(
                    1 << bit
                    for bit in rng.sample(range(64), rng.randint(0, radius + 2))
                )
            )
    rows = [
        (doc_id, value - (value >> 63 << 64))
        for doc_id, value in enumerate(fingerprints)
    ]
    df = create_local_dataframe(
        spark, [*rows, rows[0], (None, 1), (999, None)], "doc_id long, fingerprint long"
    )
    expected = brute_force.components(
        len(fingerprints),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius,
    )
    assert [
        row.cluster_id
        for row in collect_sorted_by_id(
            cluster_by_fingerprint(df, radius, blocks, block_size)
        )
    ] == expected


def test_empty_input_returns_no_clusters(spark):
    assert (
        cluster_by_fingerprint(with_fingerprint(documents(spark, []))).collect() == []
    )


def test_rejects_too_few_blocks(spark):
    with pytest.raises(ValueError, match="more blocks"):
        cluster_by_fingerprint(
            with_fingerprint(documents(spark, [])), radius=4, blocks=4
        )
