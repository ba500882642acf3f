"""64-bit SimHash fingerprinting and near-duplicate clustering by Hamming distance."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_count, coalesce, col, count, lower, lpad

from lapsewatch.frames import require_columns
from lapsewatch.llm.batches import with_computed_columns
from lapsewatch.llm.hamming import BLOCK_SIGNATURES, HammingSearch, build_block_masks
from lapsewatch.llm.joins import join_salted
from lapsewatch.llm.texts import SHINGLE_WORDS, bounds_to_row_indices, shingles
from lapsewatch.storage import materialize, scratch_tables

BITS = 64
DEFAULT_FINGERPRINT_COLUMNS = {"fingerprint": "text"}

# Lookup table from a byte value to the signs of its eight bits: +1 if set, -1 otherwise.
_BIT_SIGNS = 2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) - 1


def with_fingerprint(
    docs: DataFrame,
    columns: Mapping[str, str] = DEFAULT_FINGERPRINT_COLUMNS,
    shingle_size: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add SimHash fingerprints as long columns. ``columns`` maps each output name to its input text column.

    A term is a shingle of ``shingle_size`` words. Each bit of its hash adds or subtracts a weight of
    1 + floor(log2(occurrences)), so a repeated phrase cannot dominate the fingerprint. Tied bits are 0,
    and a text with no words has fingerprint 0. The fingerprint depends only on the text itself.
    """
    require_columns(docs, columns.values(), "Fingerprinting")

    def fingerprint_slice(*texts: pa.Array) -> list[np.ndarray]:
        return [_compute_fingerprints(text, shingle_size) for text in texts]

    return with_computed_columns(
        docs,
        fingerprint_slice,
        [*columns.values()],
        ", ".join(f"`{name}` long" for name in columns),
    )


def _compute_fingerprints(text: pa.Array, shingle_size: int) -> np.ndarray:
    terms = shingles(text, shingle_size)
    _, weights = np.frexp(terms.counts)
    weights, bin_offsets = (
        weights.astype(float),
        bounds_to_row_indices(terms.bounds) * 256,
    )
    bit_sums = [
        np.bincount(bin_offsets + byte, weights, 256 * len(text)).reshape(-1, 256)
        @ _BIT_SIGNS
        for byte in terms.hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(np.hstack(bit_sums) > 0, axis=1).view("<i8").ravel()


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - bit_count(left.bitwiseXOR(right)) / BITS


def as_hex(fingerprint: Column) -> Column:
    return lower(lpad(F.hex(fingerprint), BITS // 4, "0"))


def cluster_by_fingerprint(
    docs: DataFrame,
    radius: int = 3,
    blocks: int = 6,
    block_size: int = BLOCK_SIGNATURES,
) -> DataFrame:
    """Return a ``cluster_id`` per ``doc_id``: the smallest id in its connected component at Hamming ``radius``.

    Fingerprints are split into ``blocks`` blocks. Near duplicates differ in at most ``radius`` blocks, so
    one table per combination of leading blocks finds every such pair (Manku, Jain and Das Sarma, 2007).
    The defaults give 20 tables keyed by about 32 bits; more blocks give more tables and longer keys.

    Fingerprints are deduplicated before the search. Rows with a null id or fingerprint are dropped, and
    an id with multiple fingerprints gets the smallest of their cluster ids.
    """
    require_columns(docs, ["doc_id", "fingerprint"], "Fingerprint search")
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(
            f"There must be more blocks than the radius has bits, and at most {BITS}."
        )
    widths = [(BITS + block) // blocks for block in range(blocks)]
    search = HammingSearch(
        build_block_masks(widths, radius), symbol_bits=1, radius=radius
    )
    with scratch_tables(docs.sparkSession) as store:
        doc_fingerprints = store(
            docs.select(col("doc_id").cast("long"), "fingerprint").dropna()
        )
        distinct = store(
            doc_fingerprints.groupBy("fingerprint").agg(
                count("*").alias("count"), F.min("doc_id").alias("id")
            )
        )
        components = search.components(
            distinct.withColumn("signature", array("fingerprint")), store, block_size
        )
        min_doc_id = coalesce("component", "id").alias("smallest")
        labels = store(
            distinct.join(components, "id", "left").select(
                "fingerprint", "count", min_doc_id
            )
        )
        labelled = join_salted(doc_fingerprints, labels, "fingerprint", col("doc_id"))
        return materialize(
            labelled.groupBy("doc_id").agg(F.min("smallest").alias("cluster_id")),
            "clusters",
        )
