"""Detect and redact PII and secrets.

Strict patterns with validators produce rule-based matches (``certain_spans``). Loose patterns generate many more
overlapping candidates, which boosted trees score on format and context features. The scores are calibrated on
held-out examples, and the highest-probability candidates above the threshold for their kind are also redacted.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, coalesce, concat_ws, transform, xxhash64

from lapsewatch.frames import require_columns
from lapsewatch.llm.batches import map_slices, with_computed_columns
from lapsewatch.llm.boosting import (
    BoostedTrees,
    fit_boosted_trees,
    fit_platt_scaling,
    sigmoid,
)
from lapsewatch.llm.pii_candidates import (
    PII_KINDS,
    PREFILTER_PATTERN,
    Span,
    coverage_mask,
    features,
    find_spans,
    sort_spans,
)
from lapsewatch.llm.pii_examples import PII_SPANS_TYPE

MAX_TRAINING_CANDIDATES = 50_000

# One in this many annotated texts is held out from training for calibration.
_HOLDOUT_MODULUS = 4


@dataclass(frozen=True)
class SpanModel:
    """Boosted-tree span classifier with Platt scaling parameters and a redaction threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    shift: float
    thresholds: dict[str, float]

    def chances(self, feature_matrix: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self.trees.logits(feature_matrix) + self.shift)


def fit_span_model(
    examples: DataFrame,
    precision: float = 0.98,
    max_candidates: int = MAX_TRAINING_CANDIDATES,
) -> SpanModel | None:
    """Fit a span classifier on ``text`` and ground-truth ``spans``, using at most ``max_candidates`` candidates.

    Each kind's threshold is the lowest probability of at least 0.5 at which its held-out candidates reach
    ``precision``. Returns None if the examples yield no candidates.
    """
    data = require_columns(examples, ["text", "spans"], "Span training").select(
        "text", "spans", xxhash64("text")
    )
    candidates = map_slices(
        data,
        _label_candidates,
        "draw long, kind string, label boolean, row array<double>",
    )
    table = candidates.orderBy(*candidates.columns).limit(max_candidates).toArrow()
    if not len(table):
        return None
    text_hashes, kinds, labels = (
        table[name].to_numpy() for name in ("draw", "kind", "label")
    )
    data = table["row"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    is_holdout = text_hashes % _HOLDOUT_MODULUS == 0

    trees = fit_boosted_trees(data[~is_holdout], labels[~is_holdout], trees=60, depth=5)
    logits, kinds, labels = (
        trees.logits(data[is_holdout]),
        kinds[is_holdout],
        labels[is_holdout],
    )
    slope, intercept = fit_platt_scaling(logits, labels)
    probs = sigmoid(slope * logits + intercept)
    thresholds = {
        kind: _select_threshold(probs[kinds == kind], labels[kinds == kind], precision)
        for kind in PII_KINDS
    }
    return SpanModel(trees, slope, intercept, thresholds)


def _label_candidates(text: pa.Array, spans: pa.Array, draw: pa.Array) -> list[list]:
    rows = []
    for sentence, annotations, text_hash in zip(
        text.fill_null("").to_pylist(), spans.to_pylist(), draw.to_pylist()
    ):
        true_spans = {Span(**span) for span in annotations or []}
        rows += [
            (text_hash, span.kind, span in true_spans, features(sentence, span))
            for span in find_spans(sentence)[1]
        ]
    text_hashes, kinds, labels, feature_vectors = zip(*rows) if rows else [()] * 4
    return [text_hashes, kinds, labels, list(np.array(feature_vectors, float))]


def _select_threshold(probs: np.ndarray, labels: np.ndarray, precision: float) -> float:
    thresholds = np.linspace(0.5, 1, 101).tolist()
    return next(
        t
        for t in thresholds
        if labels[probs > t].sum() >= precision * (probs > t).sum()
    )


def with_pii_redaction(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """Add ``certain_spans`` (rule-based), ``spans`` (rule-based and predicted) and the ``redacted`` text to each row.

    A span has a ``kind`` and code point offsets; lists are sorted by start, then kind. Rule-based spans are always
    kept, even if they overlap. When predicted spans overlap, the one with the higher probability is kept. Spans are
    replaced with a placeholder for their kind, such as ``[EMAIL]``. A null text has no spans and stays null.
    Detection depends only on the row's own text. If ``model`` is None, only rule-based spans are returned.
    """
    require_columns(docs, ["text"], "Redaction")
    schema = f"certain_spans {PII_SPANS_TYPE}, spans {PII_SPANS_TYPE}, redacted string"
    annotated = with_computed_columns(
        docs, partial(_detect_slice, model), ["text"], schema
    )
    return annotated.withColumn("redacted", coalesce("redacted", "text"))


def format_spans(spans: Column | str) -> Column:
    """Format spans as a string, such as ``email:4:19,phone:30:42``."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", *(span[f] for f in Span._fields))),
        ",",
    )


def _detect_slice(model: SpanModel | None, texts: pa.Array) -> list[list]:
    rule_spans = [[]] * len(texts)
    spans = [[]] * len(texts)
    redacted = [None] * len(texts)
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN).fill_null(False)
    ):
        text = texts[row].as_py()
        rule_spans[row], candidates = find_spans(text)
        predicted_spans = (
            _select_accepted_spans(model, text, rule_spans[row], candidates)
            if model and candidates
            else []
        )
        spans[row] = sort_spans(rule_spans[row] + predicted_spans)
        redacted[row] = _redact(text, spans[row]) if spans[row] else None
    return [rule_spans, spans, redacted]


def _select_accepted_spans(
    model: SpanModel, text: str, rule_spans: list[Span], candidates: list[Span]
) -> list[Span]:
    probs = model.chances(
        np.array([features(text, span) for span in candidates], float)
    )
    covered = coverage_mask(text, rule_spans)
    accepted = []
    for i in np.argsort(-probs, kind="stable"):
        span = candidates[i]
        if probs[i] > model.thresholds[span.kind] and not any(
            covered[span.start : span.end]
        ):
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
            accepted.append(span)
    return accepted


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
