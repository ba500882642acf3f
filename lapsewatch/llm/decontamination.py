"""Detect and remove benchmark contamination in a training corpus.

Hashes of the benchmark's word windows (n-grams) are broadcast. Each task hashes the same windows over
its documents and verifies every hit word by word, which avoids shuffling documents and rules out false
positives from hash collisions.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    flatten,
    floor,
    octet_length,
    sha2,
    size,
    struct,
)

from lapsewatch.frames import require_columns
from lapsewatch.llm.batches import with_computed_columns
from lapsewatch.llm.joins import join_lookup, unique_column_name
from lapsewatch.llm.spans import SPAN_LIST_TYPE, remove_spans
from lapsewatch.llm.texts import (
    IS_ALPHANUMERIC,
    Spans,
    Texts,
    iter_ngram_hashes,
    bounds_to_row_indices,
    concat_ranges,
)
from lapsewatch.operators.ranking import with_exclusive_running_total
from lapsewatch.storage import materialize

WINDOW_WORDS = 13

# Maximum benchmark text per broadcast. The index is about eight times the size of the text.
MAX_BATCH_BYTES = 8 * 2**20

_SCAN_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {SPAN_LIST_TYPE}, item_ids array<string>"
)
_PREFILTER_BITS = 22


class WindowIndex:
    """Index of benchmark n-grams sorted by hash, with the source words kept for verifying hits."""

    def __init__(self, items: pa.Table, window: int):
        self.item_ids = items["item_id"].to_pylist()
        self.texts = Texts.of(items["text"].combine_chunks()).lower()
        self.words = self.texts.words(IS_ALPHANUMERIC)
        word_counts = np.diff(self.words.bounds)
        self.item_widths = np.minimum(word_counts, window)
        self.widths = set(self.item_widths.tolist())

        ngram_counts = np.maximum(word_counts - window + 1, np.minimum(word_counts, 1))
        starts = concat_ranges(self.words.bounds[:-1], ngram_counts)
        widths = np.repeat(self.item_widths, ngram_counts)
        hashes = np.zeros(len(starts), np.uint64)
        for width, ngram_hashes in enumerate(
            iter_ngram_hashes(self.texts.hashes(self.words), window), 1
        ):
            hashes[widths == width] = ngram_hashes[starts[widths == width]]
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.firsts = starts[order]
        self.items = bounds_to_row_indices(self.words.bounds)[self.firsts]
        # A prefilter on the top hash bits rejects most corpus n-grams without a binary search.
        self.screen = np.zeros(2**_PREFILTER_BITS, bool)
        self.screen[hashes >> (64 - _PREFILTER_BITS)] = True

    def occurrences(
        self, texts: Texts, words: Spans
    ) -> list[tuple[int, int, int, frozenset]]:
        """Return (row index, first word index, width, item ids) for each verified n-gram match."""
        matches, ids_by_phrase = [], {}
        for width, ngram_hashes in enumerate(
            iter_ngram_hashes(texts.hashes(words), max(self.widths, default=1)), 1
        ):
            if width not in self.widths:
                continue
            starts = np.flatnonzero(self.screen[ngram_hashes >> (64 - _PREFILTER_BITS)])
            rows = np.searchsorted(words.bounds, starts, "right") - 1
            low, high = (
                np.searchsorted(self.hashes, ngram_hashes[starts], side)
                for side in ("left", "right")
            )
            is_candidate = (high > low) & (starts + width <= words.bounds[rows + 1])
            for row, first_word, *entry_bounds in np.stack(
                [rows, starts, low, high], axis=1
            )[is_candidate].tolist():
                phrase = _window_bytes(texts, words, first_word, width)
                if phrase not in ids_by_phrase:
                    ids_by_phrase[phrase] = self._items_with(
                        phrase, range(*entry_bounds)
                    )
                if ids_by_phrase[phrase]:
                    matches.append((row, first_word, width, ids_by_phrase[phrase]))
        return matches

    def _items_with(self, phrase: bytes, entries: range) -> frozenset:
        return frozenset(
            self.item_ids[item]
            for item, first_word in zip(self.items[entries], self.firsts[entries])
            if _window_bytes(self.texts, self.words, first_word, self.item_widths[item])
            == phrase
        )


def _window_bytes(texts: Texts, words: Spans, first: int, width: int) -> bytes:
    byte_ranges = zip(
        words.starts[first : first + width].tolist(),
        words.ends[first : first + width].tolist(),
    )
    return b" ".join([texts.data[start:end] for start, end in byte_ranges])


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: int = 5,
    wave_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Annotate each row with the overlap between its ``text`` and ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and characters from other scripts; only A to Z are lower-cased.
    A window is ``window`` consecutive words of an item, or the whole item if it is shorter.

    Adds these columns:

    - ``n_words``: the total word count.
    - ``n_hit``: the number of words covered by a matching window.
    - ``hit_spans``: the byte ranges of those words.
    - ``item_ids``: the distinct ids of the matching items, as sorted strings.
    - ``contaminated``: true if there are hits and they cover at least ``min_percent`` of the words.

    Each row's result depends only on its text. Items with no words never match; items with a null id match
    but are not listed. A benchmark larger than ``wave_bytes`` is broadcast in batches, with one corpus scan
    per batch.
    """
    require_columns(docs, ["text"], "Decontamination")
    *prior_batches, last_batch = _split_benchmark(
        require_columns(benchmark, ["item_id", "text"], "A benchmark"), wave_bytes
    )
    prior_col = unique_column_name(docs, "earlier")
    if prior_batches:
        hits = _merge_batch_hits(
            [_find_batch_hits(docs, batch, window) for batch in prior_batches],
            prior_col,
        )
        hit_bytes = 32 * (
            size(col(prior_col)["hit_spans"]) + size(col(prior_col)["item_ids"])
        )
        docs = join_lookup(
            docs, hits, {"digest": sha2("text", 256)}, extra_bytes=hit_bytes
        )
    scanned = _scan_documents(
        docs, last_batch, window, ["text", prior_col] if prior_batches else ["text"]
    ).drop(prior_col)
    meets_threshold = 100 * col("n_hit") >= min_percent * col("n_words")
    return scanned.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    annotated = find_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, **kwargs
    )
    return annotated.filter(~col("contaminated")).select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **kwargs
) -> DataFrame:
    """Run ``find_contamination`` and remove every hit from ``text``, regardless of ``min_percent``."""
    return remove_spans(find_contamination(docs, benchmark, **kwargs), "hit_spans")


def _split_benchmark(benchmark: DataFrame, wave_bytes: int) -> list[DataFrame]:
    """Split the distinct items into batches, each of which may exceed ``wave_bytes`` by less than one item."""
    items = (
        benchmark.filter(col("text").isNotNull())
        .select(col("item_id").cast("string"), "text")
        .distinct()
    )
    item_bytes = octet_length(concat_ws(" ", "item_id", "text")).cast("long")
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= wave_bytes:
        return [items]
    with_offsets = materialize(
        with_exclusive_running_total(items, ["item_id", "text"], item_bytes),
        "benchmark",
    )
    batch_id = floor(col("total_before") / wave_bytes)
    return [
        with_offsets.filter(batch_id == i)
        for i in range(math.ceil(total_bytes / wave_bytes))
    ]


def _find_batch_hits(docs: DataFrame, batch: DataFrame, window: int) -> DataFrame:
    hits = _scan_documents(docs.select("text"), batch, window, ["text"]).filter(
        col("n_hit") > 0
    )
    return materialize(
        hits.select(
            sha2("text", 256).alias("digest"), "hit_spans", "item_ids"
        ).distinct(),
        "hits",
    )


def _merge_batch_hits(batch_hits: list[DataFrame], name: str) -> DataFrame:
    aggs = [
        flatten(collect_list(column)).alias(column)
        for column in ("hit_spans", "item_ids")
    ]
    return materialize(
        reduce(DataFrame.union, batch_hits)
        .groupBy("digest")
        .agg(struct(*aggs).alias(name)),
        "hits",
    )


def _scan_documents(
    docs: DataFrame, batch: DataFrame, window: int, input_cols: list[str]
) -> DataFrame:
    index = docs.sparkSession.sparkContext.broadcast(
        WindowIndex(batch.toArrow(), window)
    )
    return with_computed_columns(
        docs, partial(_scan_slice, index), input_cols, _SCAN_SCHEMA
    )


def _scan_slice(
    index: Broadcast, text: pa.Array, earlier: pa.Array | None = None
) -> list:
    texts = Texts.of(text).lower()
    words = texts.words(IS_ALPHANUMERIC)
    is_hit = np.zeros(len(words.starts), bool)
    item_ids = [set() for _ in range(len(text))]
    for row, first_word, width, ids in index.value.occurrences(texts, words):
        is_hit[first_word : first_word + width] = True
        item_ids[row] |= ids
    for row, prior_hits in enumerate([] if earlier is None else earlier.to_pylist()):
        for span in prior_hits["hit_spans"] if prior_hits else []:
            is_hit[
                slice(
                    *np.searchsorted(
                        words.starts, texts.bounds[row] + [span["start"], span["end"]]
                    )
                )
            ] = True
        item_ids[row].update(prior_hits["item_ids"] if prior_hits else [])

    # Treat the hit mask as a text with one byte per word, so tokenizing it yields the runs of consecutive hits.
    runs = Texts(is_hit.tobytes(), words.bounds).words(
        bytes([False, True]).ljust(256, b"\0")
    )
    rows = bounds_to_row_indices(runs.bounds)
    spans = [[] for _ in range(len(text))]
    starts = words.starts[runs.starts] - texts.bounds[rows]
    ends = words.ends[runs.ends - 1] - texts.bounds[rows]
    for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist()):
        spans[row].append((start, end))
    n_hit = np.bincount(rows, runs.ends - runs.starts, len(text)).astype(np.int64)
    return [
        np.diff(words.bounds),
        n_hit,
        spans,
        [sorted(ids - {None}) for ids in item_ids],
    ]
