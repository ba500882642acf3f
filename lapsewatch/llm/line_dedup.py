"""Deduplicate runs of lines by winnowing over line hashes.

The minimum hash in each window of lines is a fingerprint, so two texts that share a full window are
guaranteed to share a fingerprint (Schleimer, Wilkerson and Aiken, 2003). Only fingerprints that occur
more than once are expanded to full windows.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    inline,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from lapsewatch.frames import require_columns
from lapsewatch.llm.batches import list_array, map_slices
from lapsewatch.llm.joins import join_salted, select_keyed_texts, text_key
from lapsewatch.llm.spans import remove_spans, merge_adjacent_spans, with_span_lists
from lapsewatch.llm.texts import (
    IS_NON_SPACE,
    Spans,
    Texts,
    bounds_to_row_indices,
    concat_ranges,
)
from lapsewatch.storage import Materializer, materialize, scratch_tables


def remove_repeated_lines(docs: DataFrame, min_run: int = 3) -> DataFrame:
    """Remove previously seen runs of ``min_run`` or more lines from each ``text``.

    Occurrences are ordered by ``doc_id``, then by starting line, so the first occurrence of every line
    is kept. Lines are compared by 64-bit hash, ignoring leading and trailing whitespace. Blank lines are
    not counted and are kept or removed with the preceding line.

    Returns every row with ``removed_spans``, the byte ranges removed from the original text. A full duplicate
    becomes empty. Rows with a null id are excluded from matching. Rows with the same id are ordered by
    line number, so duplicate rows get the same result as a single row.
    """
    texts = select_keyed_texts(
        require_columns(docs, ["doc_id", "text"], "Line de-duplication")
    )
    if min_run < 1:
        raise ValueError("A run has at least one line.")
    schema = "doc_id long, version int, hashes array<long>, starts array<int>, ends array<int>, minima array<int>"
    with scratch_tables(docs.sparkSession) as store:
        winnowed = map_slices(texts, partial(_winnow, min_run), schema).filter(
            size("minima") > 0
        )
        lines = store(winnowed.dropDuplicates([*text_key()]))

        minima = lines.select(*text_key(), "hashes", explode("minima").alias("line"))
        fingerprints = minima.select(
            *text_key(), "line", col("hashes")[col("line")].alias("hash")
        )
        # A single-line window is its own fingerprint, so it needs no expansion.
        windows = (
            fingerprints
            if min_run == 1
            else store(
                _expand_to_windows(
                    _find_repeated_hashes(fingerprints, store), lines, min_run
                )
            )
        )
        duplicates = _find_repeated_hashes(windows, store).filter(
            struct("doc_id", "line") > col("first")
        )
        duplicate_spans = materialize(
            _merge_windows_to_spans(duplicates, lines, min_run), "repeated-lines"
        )
    return remove_spans(with_span_lists(docs, duplicate_spans), "removed_spans")


def _find_repeated_hashes(positions: DataFrame, store: Materializer) -> DataFrame:
    """Return the positions whose ``hash`` occurs more than once, with the ``first`` position of that hash."""
    stats = positions.groupBy("hash").agg(
        count("*").alias("count"), F.min(struct("doc_id", "line")).alias("first")
    )
    return join_salted(
        positions,
        store(stats.filter(col("count") > 1)),
        "hash",
        struct("doc_id", "line"),
    )


def _expand_to_windows(matches: DataFrame, lines: DataFrame, min_run: int) -> DataFrame:
    """Expand each matched line to every window that contains it, and hash those windows.

    Grouping by window hash compares a match with all the others at once; extending it against a single
    occurrence would miss runs shared with another. Longer runs are covered by overlapping windows.
    """
    candidates = matches.select(
        *text_key(), explode(sequence(col("line") - min_run + 1, "line")).alias("top")
    )
    per_text = (
        candidates.groupBy(*text_key())
        .agg(collect_set("top").alias("tops"))
        .join(lines, [*text_key()])
    )
    starts = F.filter("tops", lambda pos: pos.between(0, size("hashes") - min_run))
    window_hashes = transform(
        starts,
        lambda pos: struct(
            pos.alias("line"),
            xxhash64(F.slice("hashes", pos + 1, min_run)).alias("hash"),
        ),
    )
    return per_text.select(*text_key(), inline(window_hashes))


def _merge_windows_to_spans(
    windows: DataFrame, lines: DataFrame, min_run: int
) -> DataFrame:
    covered = windows.select(
        *text_key(),
        explode(sequence("line", col("line") + min_run - 1)).alias("number")
    )
    per_text = (
        covered.groupBy(*text_key())
        .agg(collect_set("number").alias("numbers"))
        .join(lines, [*text_key()])
    )
    starts = transform("numbers", lambda line_number: col("starts")[line_number])
    ends = transform("numbers", lambda line_number: col("ends")[line_number])
    return per_text.select(
        *text_key(), merge_adjacent_spans(starts, ends).alias("removed_spans")
    )


def window_minima(hashes: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """Return the sorted, distinct positions of each window's leftmost minimum hash. Windows never span rows."""
    starts = concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - width + 1, 0))
    min_positions = starts
    for step in range(1, width):
        min_positions = np.where(
            hashes[starts + step] < hashes[min_positions], starts + step, min_positions
        )
    return np.unique(min_positions)


def _winnow(min_run: int, text: pa.Array, doc_id: pa.Array, version: pa.Array) -> list:
    texts = Texts.of(text)
    words = texts.words(IS_NON_SPACE)
    all_lines = texts.split(np.flatnonzero(texts.octets == ord("\n")) + 1)
    first_word, next_word = (
        np.searchsorted(words.starts, offsets)
        for offsets in (all_lines.starts, all_lines.ends)
    )
    is_non_blank = next_word > first_word
    starts = all_lines.starts[is_non_blank]
    bounds = np.searchsorted(starts, texts.bounds)
    hashes = texts.hashes(
        Spans(
            words.starts[first_word[is_non_blank]],
            words.ends[next_word[is_non_blank] - 1],
            bounds,
        )
    )

    row_idx = bounds_to_row_indices(bounds)
    row_starts = texts.bounds[row_idx]
    ends = np.minimum(np.append(starts, len(texts.data))[1:], texts.bounds[row_idx + 1])
    minima = window_minima(hashes, bounds, min_run)
    per_line = [
        list_array(bounds, values)
        for values in (hashes.view(np.int64), starts - row_starts, ends - row_starts)
    ]
    return [
        doc_id,
        version,
        *per_line,
        list_array(np.searchsorted(minima, bounds), minima - bounds[row_idx[minima]]),
    ]
