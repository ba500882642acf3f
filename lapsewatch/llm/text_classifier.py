"""Text-only defect classification using boosted trees over text statistics and a lexicon of words and stems."""

import string
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from lapsewatch.llm.batches import list_array, map_slices
from lapsewatch.llm.boosting import BoostedTrees, select_tree_count, fit_boosted_trees
from lapsewatch.llm.texts import (
    IS_ALPHANUMERIC,
    Bags,
    Spans,
    Texts,
    bounds_to_row_indices,
    row_sums,
)

MAX_LEXICON_TERMS = 50_000

# Word prefixes of these byte lengths act as stems, so inflections and compounds share counts.
STEM_BYTES = (4, 5, 6, 7, 8)

# A term is predictive when the Wilson lower bound on the defect rate of texts containing it reaches this threshold.
_MIN_WILSON_SCORE = 0.5

_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:",
    "!?",
    "#$%&*+<=>@\\^_`{|}~",
)
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_CHARACTER_CLASSES, 1)
            if chr(byte) in members
        ),
        0,
    )
    for byte in range(256)
)
_TOP_WORD_COUNT = 3


def wilson_lower_bound(positives, negatives):
    """Return the lower bound of the Wilson score interval (z = 2) for the positive rate. Accepts arrays or columns."""
    return (
        positives
        + 2
        - 2 * (positives * negatives / (positives + negatives + 1e-9) + 1) ** 0.5
    ) / (positives + negatives + 4)


class Wording(NamedTuple):
    """Bag-of-words encoding. ``terms`` has a row of word and stem hashes per distinct word; ``bags`` indexes the rows."""

    terms: np.ndarray
    bags: Bags

    @classmethod
    def of(cls, texts: Texts, words: Spans, hashes: np.ndarray) -> "Wording":
        word_ids, unique_hashes = pd.factorize(hashes)
        occurrence_indices = np.zeros(len(unique_hashes), np.intp)
        occurrence_indices[word_ids] = np.arange(len(word_ids))
        starts = words.starts[occurrence_indices]
        ends = words.ends[occurrence_indices]
        stems = [
            texts.hashes(Spans(starts, np.minimum(ends, starts + size), words.bounds))
            for size in STEM_BYTES
        ]
        return cls(
            np.column_stack([unique_hashes, *stems]).view(np.int64),
            Bags.of(word_ids, words.bounds),
        )


@dataclass(frozen=True)
class Lexicon:
    """Word and stem hashes with their document frequencies in defective and non-defective training texts."""

    terms: pd.Index
    defective: np.ndarray
    sound: np.ndarray

    def features(
        self, bag_of_words: Wording, train_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each text's top word scores, total score and mean score per distinct word.

        A word's score is the maximum over its terms. For training texts, pass ``train_labels`` to use
        leave-one-out counts and avoid target leakage.
        """
        bags = bag_of_words.bags
        n_texts = len(bag_of_words.bags.bounds) - 1
        term_indices = self.terms.get_indexer(bag_of_words.terms.ravel()).reshape(
            bag_of_words.terms.shape
        )
        is_known = (term_indices >= 0).any(axis=1)[bags.hashes]
        rows = bounds_to_row_indices(bags.bounds)[is_known]
        term_indices = term_indices[bags.hashes[is_known]]
        # Replace unknown terms with a known term of the same word, which does not change the maximum.
        term_indices = np.where(
            term_indices >= 0, term_indices, term_indices.max(axis=1, keepdims=True)
        )
        positives = self.defective[term_indices]
        negatives = self.sound[term_indices]
        if train_labels is not None:
            positives = positives - train_labels[rows, None]
            negatives = negatives - ~train_labels[rows, None]
        scores = wilson_lower_bound(positives, negatives).max(axis=1)
        scores[scores < _MIN_WILSON_SCORE] = 0

        scores = scores[np.lexsort([-scores, rows])]
        ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
        top_scores = np.zeros((n_texts, _TOP_WORD_COUNT))
        is_top = ranks < _TOP_WORD_COUNT
        top_scores[rows[is_top], ranks[is_top]] = scores[is_top]
        totals = np.bincount(rows, scores, n_texts)
        return np.column_stack(
            [top_scores, totals, totals / np.maximum(np.diff(bags.bounds), 1)]
        )


@dataclass(frozen=True)
class TextClassifier:
    """Binary classifier for a single defect, such as low quality."""

    lexicon: Lexicon
    trees: BoostedTrees

    def logits(self, text_stats: np.ndarray, bag_of_words: Wording) -> np.ndarray:
        return self.trees.logits(
            np.hstack([text_stats, self.lexicon.features(bag_of_words)])
        )


def extract_text_features(text: pa.Array) -> tuple[np.ndarray, Wording]:
    """Return each text's statistics (length, character class ratios, word lengths, repetition) and bag of words."""
    texts = Texts.of(text)
    lowercased = texts.lower()
    words = texts.words(IS_ALPHANUMERIC)
    hashes = lowercased.hashes(words)
    lengths = words.ends - words.starts
    bag_of_words = Wording.of(lowercased, words, hashes)
    bags = bag_of_words.bags
    n_bytes = np.maximum(np.diff(texts.bounds), 1)
    n_words = np.maximum(np.diff(words.bounds), 1)

    n_classes = len(_CHARACTER_CLASSES) + 1
    bins = bounds_to_row_indices(texts.bounds) * n_classes + np.frombuffer(
        texts.data.translate(_CLASS_OF_BYTE), np.uint8
    )
    char_ratios = (
        np.bincount(bins, minlength=len(text) * n_classes).reshape(-1, n_classes)
        / n_bytes[:, None]
    )

    repeats_previous = np.append(hashes == np.roll(hashes, 1), False)
    repeats_previous[words.bounds] = False
    word_means = [
        row_sums(values, words.bounds) / n_words
        for values in (lengths, lengths <= 3, repeats_previous[:-1])
    ]
    diversity = [
        np.diff(bags.bounds) / n_words,
        row_sums(bags.counts * (bags.counts - 1), bags.bounds) / n_words**2,
    ]
    return (
        np.column_stack([np.log(n_words), char_ratios, *word_means, *diversity]),
        bag_of_words,
    )


def fit_text_classifier(
    examples: DataFrame, max_terms: int = MAX_LEXICON_TERMS
) -> TextClassifier:
    """Fit a classifier on a materialized, size-bounded table of ``text`` and boolean ``label`` (true if defective).

    Terms are counted in Spark; only the top ``max_terms`` and one feature row per text are collected to the driver.
    Examples are deduplicated for counting, or every rare word in a heavily duplicated defective text would look predictive.
    """
    examples = examples.select("text", "label")
    by_term = map_slices(
        examples.distinct(), _count_terms, "term long, defective long, sound long"
    ).groupBy("term")
    term_counts = by_term.agg(
        F.sum("defective").alias("defective"), F.sum("sound").alias("sound")
    )
    # A term's leave-one-out score is highest when the held-out text is a negative example.
    max_score = wilson_lower_bound(col("defective"), greatest(col("sound") - 1, lit(0)))
    top_terms = (
        term_counts.where(max_score >= _MIN_WILSON_SCORE)
        .orderBy(max_score.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    terms, positives, negatives = (column.to_numpy() for column in top_terms.columns)
    lexicon = Lexicon(pd.Index(terms, np.int64), positives, negatives)

    table = map_slices(
        examples, partial(_build_training_rows, lexicon), "row array<double>"
    ).toArrow()
    if not len(table):
        raise ValueError("A classifier needs at least one labelled text.")
    rows = table["row"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    rows = rows[np.lexsort(rows.T)]
    labels, features = rows[:, 0], rows[:, 1:]
    return TextClassifier(
        lexicon,
        fit_boosted_trees(features, labels, select_tree_count(features, labels)),
    )


def _count_terms(text: pa.Array, label: pa.Array) -> list[np.ndarray]:
    texts = Texts.of(text).lower()
    words = texts.words(IS_ALPHANUMERIC)
    word_terms, word_bags = Wording.of(texts, words, texts.hashes(words))
    term_ids, terms = pd.factorize(word_terms.ravel())
    bags = Bags.of(
        term_ids.reshape(word_terms.shape)[word_bags.hashes].ravel(),
        word_bags.bounds * word_terms.shape[1],
    )
    is_defective = label.to_numpy(zero_copy_only=False)[
        bounds_to_row_indices(bags.bounds)
    ]
    class_masks = (is_defective, ~is_defective)
    return [
        terms,
        *(np.bincount(bags.hashes[mask], minlength=len(terms)) for mask in class_masks),
    ]


def _build_training_rows(
    lexicon: Lexicon, text: pa.Array, label: pa.Array
) -> list[pa.Array]:
    (text_stats, bag_of_words), labels = extract_text_features(text), label.to_numpy(
        zero_copy_only=False
    )
    rows = np.column_stack([labels, text_stats, lexicon.features(bag_of_words, labels)])
    return [list_array(np.arange(len(rows) + 1) * rows.shape[1], rows.ravel())]
