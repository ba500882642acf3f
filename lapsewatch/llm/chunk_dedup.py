"""Passage-level deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and chunk boundaries are placed at words where the hash
is a local minimum. Boundaries depend only on nearby bytes, so an insertion affects only adjacent chunks
and a passage is chunked the same way at any offset. Only digests and offsets are shuffled.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, size, when

from lapsewatch.frames import require_columns
from lapsewatch.llm.batches import map_slices
from lapsewatch.llm.joins import join_salted, select_keyed_texts, text_key
from lapsewatch.llm.spans import remove_spans, merge_adjacent_spans, with_span_lists
from lapsewatch.llm.texts import (
    IS_NON_SPACE,
    Spans,
    Texts,
    mix64,
    bounds_to_row_indices,
)
from lapsewatch.storage import materialize, scratch_tables

# One pseudorandom value per byte value. The hash is 16 bits wide, so it depends only on the last 16 bytes.
GEAR = mix64(np.arange(256)).astype(np.uint16)

# UTF-8 lead bytes for U+0800 and above, which covers the scripts written without spaces.
_IS_WIDE_LEAD_BYTE = bytes(byte >= 0xE0 for byte in range(256))


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 100, reach: int = 3
) -> DataFrame:
    """Remove runs of previously seen chunks spanning at least ``min_bytes`` from each ``text``.

    Occurrences are ordered by ``doc_id``, then by offset within a text. Chunks average ``2 * reach + 1``
    words, and roughly that many words remain at each end of a duplicate passage. Chunks are compared
    by 64-bit digest.

    Returns every row with two lists of byte ranges into the original text: ``removed_spans``, and
    ``repeated_spans``, which also includes first occurrences. Rows with a null id are excluded from matching.
    Rows with the same id do not precede each other, so duplicate rows get the same result as a single row.
    """
    texts = select_keyed_texts(
        require_columns(docs, ["doc_id", "text"], "Passage de-duplication")
    )
    schema = (
        "doc_id long, version int, digest long, start int, end int, seen_above boolean"
    )
    with scratch_tables(docs.sparkSession) as store:
        chunks = store(map_slices(texts, partial(_chunk_slice, reach), schema))
        digest_stats = chunks.groupBy("digest").agg(
            count("*").alias("count"),
            F.min("doc_id").alias("first_id"),
            ((F.max("doc_id") > F.min("doc_id")) | F.max("seen_above")).alias(
                "repeats"
            ),
        )
        repeated = join_salted(
            chunks,
            store(digest_stats.filter("repeats").drop("repeats")),
            "digest",
            col("doc_id"),
        )
        is_duplicate = (col("doc_id") > col("first_id")) | col("seen_above")
        spans = repeated.groupBy(*text_key()).agg(
            _merge_and_filter_spans(is_duplicate, min_bytes).alias("removed_spans"),
            _merge_and_filter_spans(lit(True), min_bytes).alias("repeated_spans"),
        )
        duplicate_spans = materialize(
            spans.filter(size("repeated_spans") > 0), "repeated-passages"
        )
    return remove_spans(with_span_lists(docs, duplicate_spans), "removed_spans")


def _merge_and_filter_spans(condition: Column, min_bytes: int) -> Column:
    starts, ends = (
        collect_set(when(condition, col(name))) for name in ("start", "end")
    )
    return F.filter(
        merge_adjacent_spans(starts, ends),
        lambda span: span["end"] - span["start"] >= min_bytes,
    )


def gear_hashes(texts: Texts) -> np.ndarray:
    """Compute the rolling ``hash = (hash << 1) + GEAR[byte]`` at every byte, resetting for each text.

    Each pass doubles the number of bytes that contribute to a position's hash.
    """
    hashes = GEAR[texts.octets]
    for shift in (1, 2, 4, 8):
        shifted = np.zeros(len(hashes) + shift, np.uint16)
        shifted[shift:] = hashes << shift
        shifted[texts.bounds[:-1, None] + np.arange(shift)] = 0
        hashes += shifted[:-shift]
    return hashes


def content_defined_chunks(texts: Texts, reach: int) -> Spans:
    """Split before each word whose hash is a local minimum over ``reach`` words on either side.

    Unlike testing the hash's top bits, this needs no state to enforce a minimum chunk size and produces
    far fewer long chunks. A consecutively repeated phrase is split at every repetition. In scripts
    without spaces, each character is treated as a word.
    """
    is_start = texts.flags(_IS_WIDE_LEAD_BYTE).copy()
    is_start[texts.words(IS_NON_SPACE).starts] = True
    offsets = np.flatnonzero(is_start)
    hashes = gear_hashes(texts)[offsets]
    row_indices = bounds_to_row_indices(np.searchsorted(offsets, texts.bounds))
    minima = np.arange(reach, len(offsets) - reach)
    minima = minima[row_indices[minima - reach] == row_indices[minima + reach]]
    for step in range(1, reach + 1):
        minima = minima[
            hashes[minima] <= np.minimum(hashes[minima - step], hashes[minima + step])
        ]
    return texts.split(offsets[minima])


def _chunk_slice(
    reach: int, text: pa.Array, doc_id: pa.Array, version: pa.Array
) -> list:
    texts = Texts.of(text)
    chunks = content_defined_chunks(texts, reach)
    digests = texts.hashes(chunks)
    row_indices = bounds_to_row_indices(chunks.bounds)
    is_repeat = np.ones(len(digests), bool)
    is_repeat[np.unique(digests ^ mix64(row_indices), return_index=True)[1]] = False
    # Collapse consecutive repeats of a chunk into one row to reduce shuffle size.
    continues_run = np.append(
        False, is_repeat[1:] & is_repeat[:-1] & (digests[1:] == digests[:-1])
    )[: len(digests)]
    run_first = np.flatnonzero(~continues_run)
    run_last = np.flatnonzero(~np.roll(continues_run, -1))
    rows = row_indices[run_first]
    starts = chunks.starts[run_first] - texts.bounds[rows]
    ends = chunks.ends[run_last] - texts.bounds[rows]
    return [
        doc_id.take(rows),
        version.take(rows),
        digests[run_first].view(np.int64),
        starts,
        ends,
        is_repeat[run_first],
    ]
