"""Near-duplicate detection using b-bit MinHash signatures and a multi-index Hamming join.

Documents with identical shingle sets are deduplicated first. The Hamming join then clusters the
signatures into candidate groups, and only the texts in those groups are re-read to verify each
match against the full shingle sets.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from lapsewatch.frames import require_columns
from lapsewatch.llm.batches import list_array, map_slices
from lapsewatch.llm.hamming import BLOCK_SIGNATURES, HammingSearch, build_block_masks
from lapsewatch.llm.joins import (
    join_lookup,
    broadcast_if_small,
    join_salted,
    select_keyed_texts,
    text_key,
)
from lapsewatch.llm.linking import PairPredicate, linked_components
from lapsewatch.llm.texts import SHINGLE_WORDS, Bags, mix64, shingles
from lapsewatch.storage import Materializer, materialize, scratch_tables

# Shingle budget per signature slot, used to size blocks when comparing full texts.
_SHINGLES_PER_PLACE = 128

# A text may be compared against every block in its candidate group. Above this limit, comparing by bucket is cheaper.
_MAX_NEIGHBOURHOOD_BLOCKS = 16


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for matching documents with at least ``min_percent`` Jaccard similarity on ``shingle_words``-grams.

    A signature has ``chunks`` chunks of ``chunk_symbols`` MinHash values, each truncated to ``symbol_bits``
    bits. By the pigeonhole principle, signatures that differ in at most ``radius`` symbols have more than
    ``spare_chunks`` chunks with at most ``chunk_errors`` mismatches. Indexing each chunk with every
    combination of that many symbols masked therefore finds all such pairs, even if every document skips its
    most frequent spare chunks. The defaults allow 57 mismatches in 132; a pair at 75% similarity averages 33.
    """

    min_percent: int = 75
    shingle_words: int = SHINGLE_WORDS
    chunks: int = 33
    spare_chunks: int = 4
    chunk_symbols: int = 4
    chunk_errors: int = 1
    symbol_bits: int = 16
    block_size: int = BLOCK_SIGNATURES

    def __post_init__(self):
        if (
            self.chunk_symbols * self.symbol_bits > 64
            or not 0 <= self.chunk_errors < self.chunk_symbols
        ):
            raise ValueError(
                "A chunk must fit in 64 bits and have more symbols than allowed errors."
            )

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        return (self.chunks - self.spare_chunks) * (self.chunk_errors + 1) - 1

    @property
    def search(self) -> HammingSearch:
        masks = build_block_masks(
            [self.symbol_bits] * self.chunk_symbols, self.chunk_errors
        )
        return HammingSearch(masks, self.symbol_bits, self.radius, self.spare_chunks)

    def miss_chance(self) -> float:
        """Return the probability that a pair exactly at the similarity threshold falls outside the Hamming radius."""
        n = self.symbols
        p_mismatch = (1 - self.min_percent / 100) * (1 - 2**-self.symbol_bits)
        missed_distances = range(self.radius + 1, n + 1)
        return sum(
            math.comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k)
            for k in missed_distances
        )


def near_duplicate_groups(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component. Documents with no words never match, and
    rows with a null id are dropped. Rows that share an id count as one document; if their texts differ, the
    one with the most shingles is used.
    """
    return _find_duplicate_groups(docs, settings).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group, plus all rows with a null id."""
    groups = _find_duplicate_groups(docs, settings)
    has_duplicate_id = col("rows") > 1
    excluded_ids = groups.filter(~col("kept") | has_duplicate_id).select("doc_id")
    unique_docs = join_lookup(
        docs, excluded_ids, {"doc_id": col("doc_id")}, "left_anti"
    )
    keys_to_dedupe = groups.filter(col("kept") & has_duplicate_id).select(*text_key())
    if keys_to_dedupe.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_lookup(docs, keys_to_dedupe, text_key(), "left_semi").dropDuplicates(
            ["doc_id"]
        )
    )


def _find_duplicate_groups(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    texts = select_keyed_texts(
        require_columns(docs, ["doc_id", "text"], "Near-duplicate search")
    )
    schema = "doc_id long, version int, n_shingles long, digest binary, signature array<long>"
    with scratch_tables(docs.sparkSession) as store:
        signatures = map_slices(texts, partial(_minhash_slice, settings), schema)
        largest_version = F.max(
            struct("n_shingles", "digest", "version", "signature")
        ).alias("fullest")
        by_id = signatures.groupBy("doc_id").agg(
            count("*").alias("rows"), largest_version
        )
        documents = store(by_id.select("doc_id", "rows", "fullest.*"))

        canonical = F.min(
            struct(col("doc_id").alias("id"), "version", "n_shingles", "signature")
        ).alias("first")
        by_digest = documents.groupBy("digest").agg(
            count("*").alias("count"), canonical
        )
        shingle_sets = store(by_digest.select("digest", "count", "first.*"))

        components = _link_similar_sets(
            shingle_sets.filter(col("n_shingles") > 0), texts, settings, store
        )
        min_id = coalesce("component", "id").alias("smallest")
        labels = store(
            shingle_sets.join(components, "id", "left").select(
                "digest", "count", min_id
            )
        )
        labelled = join_salted(
            documents.drop("signature"), labels, "digest", col("doc_id")
        )
        component_id = when(col("n_shingles") > 0, col("smallest")).otherwise(
            col("doc_id")
        )
        groups = labelled.withColumns(
            {"component_id": component_id, "kept": component_id == col("doc_id")}
        )
        return materialize(
            groups.drop("digest", "count", "smallest"), "near-duplicates"
        )


def _link_similar_sets(
    shingle_sets: DataFrame,
    texts: DataFrame,
    settings: MinHashSettings,
    store: Materializer,
) -> DataFrame:
    index = settings.search.index(shingle_sets, store)
    matches = settings.search.link(
        index, shingle_sets, store, settings.block_size
    ).withColumnRenamed("component", "group")
    candidate_groups = matches.union(
        matches.select(col("group").alias("id"), "group").distinct()
    )
    weight = greatest("n_shingles", lit(_SHINGLES_PER_PLACE)).alias("weight")
    members = store(
        candidate_groups.join(shingle_sets, "id").select(
            "group", "id", "version", "signature", weight
        )
    )

    signatures = broadcast_if_small(
        members.select("id", "version", "signature"), 8 * settings.chunks
    )
    candidates = store(
        texts.withColumnRenamed("doc_id", "id")
        .join(signatures, ["id", "version"])
        .dropDuplicates(["id"])
    )
    matcher = partial(_build_jaccard_predicate, settings)
    block_weight = settings.block_size * _SHINGLES_PER_PLACE
    memberships = members.select("group", "id", "weight", lit(True).alias("early"))
    split_memberships = _split_into_buckets(
        memberships, index, _MAX_NEIGHBOURHOOD_BLOCKS * block_weight, store
    )
    return linked_components(
        split_memberships, candidates, matcher, block_weight, store, early=memberships
    )


def _split_into_buckets(
    memberships: DataFrame, index: DataFrame, max_weight: int, store: Materializer
) -> DataFrame:
    """Split each candidate group that exceeds ``max_weight`` into its members' index buckets.

    Every pair within the radius shares a bucket, so no match is lost. This avoids comparing the
    endpoints of long transitive chains in which only adjacent texts are similar.
    """
    group_sizes = memberships.groupBy("group").agg(
        count("*").alias("count"), F.sum("weight").alias("weight")
    )
    large_groups = store(group_sizes.filter(col("weight") > max_weight).drop("weight"))
    if large_groups.isEmpty():
        return memberships
    to_split = store(
        join_salted(memberships, large_groups, "group", col("id")).select(
            "group", "id", "weight"
        )
    )
    entries = to_split.join(index.select("id", col("group").alias("bucket")), "id")
    bucketed = entries.withColumns(
        {"group": xxhash64("group", "bucket"), "early": lit(False)}
    ).drop("bucket")
    return store(memberships.join(to_split, "id", "left_anti").unionByName(bucketed))


def _minhash_slice(
    settings: MinHashSettings, text: pa.Array, doc_id: pa.Array, version: pa.Array
) -> list:
    shingle_sets = shingles(text, settings.shingle_words)
    digests = [
        xxh3_128_digest(shingle_sets.hashes[start:end])
        for start, end in pairwise(shingle_sets.bounds.tolist())
    ]
    chunks = compute_signatures(shingle_sets, settings)
    signature = list_array(
        np.arange(len(text) + 1) * settings.chunks, chunks.view(np.int64).ravel()
    )
    return [doc_id, version, np.diff(shingle_sets.bounds), digests, signature]


def compute_signatures(shingle_sets: Bags, settings: MinHashSettings) -> np.ndarray:
    """Return one signature per shingle set, with each chunk's b-bit MinHash values packed into a 64-bit word."""
    non_empty = np.diff(shingle_sets.bounds) > 0
    hashes = shingle_sets.hashes.astype(np.uint32) | 1
    starts = shingle_sets.bounds[:-1][non_empty]
    minhashes = np.zeros((len(non_empty), settings.symbols), np.uint32)
    # The hashes are already random, so multiplying by an odd number is a sufficient permutation.
    for symbol, multiplier in enumerate(
        mix64(np.arange(settings.symbols)).astype(np.uint32) | 1
    ):
        minhashes[non_empty, symbol] = np.minimum.reduceat(hashes * multiplier, starts)
    symbols = (mix64(minhashes) >> (64 - settings.symbol_bits)).reshape(
        -1, settings.chunks, settings.chunk_symbols
    )
    shifts = np.arange(settings.chunk_symbols, dtype=np.uint64) * settings.symbol_bits
    return np.bitwise_or.reduce(symbols << shifts, axis=2)


def _build_jaccard_predicate(
    settings: MinHashSettings, rows: pa.RecordBatch, tile_bounds: np.ndarray
) -> PairPredicate:
    """Build a predicate that filters pairs by Hamming distance, then by exact Jaccard similarity."""
    within_radius = settings.search.closeness(rows)
    sizes, bitsets = np.zeros(len(rows), np.int64), []
    for start, end in pairwise(tile_bounds.tolist()):
        shingle_sets = shingles(rows["text"][start:end], settings.shingle_words)
        sizes[start:end] = np.diff(shingle_sets.bounds)
        bitsets += _shared_bitsets(shingle_sets)

    def are_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = within_radius(left, right)
        left, right = left[is_match], right[is_match]
        pairs = zip(left.tolist(), right.tolist())
        intersection = np.fromiter(
            ((bitsets[i] & bitsets[j]).bit_count() for i, j in pairs), np.int64
        )
        is_match[is_match] = 100 * intersection >= settings.min_percent * (
            sizes[left] + sizes[right] - intersection
        )
        return is_match

    return are_similar


def _shared_bitsets(shingle_sets: Bags) -> list[int]:
    """Encode each set as an integer bitset over the shingles that occur in more than one set."""
    _, shingle_indices, doc_freqs = np.unique(
        shingle_sets.hashes, return_inverse=True, return_counts=True
    )
    bit_indices = (np.cumsum(doc_freqs > 1) * (doc_freqs > 1))[shingle_indices]
    n_bits = np.count_nonzero(doc_freqs > 1)
    bitsets = []
    for start, end in pairwise(shingle_sets.bounds.tolist()):
        bits = np.zeros(n_bits + 1, bool)
        bits[bit_indices[start:end]] = True
        bitsets.append(int.from_bytes(np.packbits(bits[1:]).tobytes()))
    return bitsets
