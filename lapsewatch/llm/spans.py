"""Utilities for merging byte spans and removing them from text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    length,
    lit,
    size,
    when,
)

from lapsewatch.llm.batches import with_computed_columns
from lapsewatch.llm.joins import join_lookup, text_key, unique_column_name
from lapsewatch.llm.texts import (
    Texts,
    counts_to_bounds,
    bounds_to_row_indices,
    row_sums,
)

# Offsets count the UTF-8 bytes of the original text, and the end is exclusive.
SPAN_LIST_TYPE = "array<struct<start:int,end:int>>"


def merge_adjacent_spans(starts: Column, ends: Column) -> Column:
    """Merge adjacent spans and return a sorted list. Input spans may be in any order but must not overlap."""
    merged_starts = array_sort(array_except(starts, ends))
    merged_ends = array_sort(array_except(ends, starts))
    return arrays_zip(merged_starts, merged_ends).cast(SPAN_LIST_TYPE)


def covered_bytes(spans: Column | str) -> Column:
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def with_span_lists(docs: DataFrame, span_lookup: DataFrame) -> DataFrame:
    """Join span lists from a materialized lookup table keyed by text. Unmatched documents get empty lists."""
    span_columns = [name for name in span_lookup.columns if name not in text_key()]
    joined = join_lookup(
        docs,
        span_lookup,
        text_key(),
        extra_bytes=sum(32 * size(name) for name in span_columns),
    )
    return joined.withColumns(
        {name: coalesce(name, array().cast(SPAN_LIST_TYPE)) for name in span_columns}
    )


def remove_spans(docs: DataFrame, spans: str) -> DataFrame:
    """Remove the disjoint ``spans`` from ``text`` and update ``n_chars`` if that column exists."""
    temp_column = unique_column_name(docs, "rest")
    has_spans = size(spans) > 0
    cleaned = with_computed_columns(
        docs,
        _remove_spans_slice,
        [when(has_spans, col("text")), spans],
        f"{temp_column} string",
    )
    new_values = {"text": col(temp_column)} | (
        {"n_chars": length(temp_column)} if "n_chars" in docs.columns else {}
    )
    updated_columns = {
        name: when(has_spans, value.cast(docs.schema[name].dataType)).otherwise(
            col(name)
        )
        for name, value in new_values.items()
    }
    return cleaned.withColumns(updated_columns).drop(temp_column)


def _remove_spans_slice(text: pa.Array, spans: pa.ListArray) -> list[pa.Array]:
    texts = Texts.of(text)
    span_bounds = counts_to_bounds(spans.value_lengths().to_numpy())
    text_offsets = texts.bounds[bounds_to_row_indices(span_bounds)]
    starts, ends = (
        text_offsets + field.to_numpy() for field in spans.flatten().flatten()
    )
    retained_ranges = zip([0, *ends.tolist()], [*starts.tolist(), len(texts.data)])
    sizes = np.diff(texts.bounds) - row_sums(ends - starts, span_bounds)
    return [
        Texts(
            b"".join(texts.data[start:end] for start, end in retained_ranges),
            counts_to_bounds(sizes),
        ).to_arrow()
    ]
