"""Score document quality by combining text classifiers with site-level priors.

For each defect, a classifier gives the likelihood ratio of the text for defective versus clean documents.
Other documents with the same host and path give the prior defect rate. The two are combined with Bayes' rule.
"""

from collections.abc import Mapping
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    struct,
    xxhash64,
)

from lapsewatch.frames import require_columns
from lapsewatch.llm.batches import map_slices
from lapsewatch.llm.joins import join_lookup, join_salted, text_key
from lapsewatch.llm.site_priors import compute_path_posteriors
from lapsewatch.llm.text_classifier import (
    TextClassifier,
    extract_text_features,
    fit_text_classifier,
)
from lapsewatch.storage import materialize, scratch_tables

MAX_TRAINING_DOCUMENTS = 20_000

# Maps each defect to its column in the label table and the value that marks a positive example.
DEFECTS = {"low_quality": ("quality", 0), "toxic": ("toxic", 1)}


def fit_defect_classifiers(
    docs: DataFrame,
    labels: DataFrame,
    defects: Mapping[str, tuple[str, int]] = DEFECTS,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
) -> dict[str, TextClassifier]:
    """Fit one classifier per defect on at most ``max_documents`` labelled documents, sampled by id hash.

    Null labels are ignored, and conflicting labels for an id resolve to positive. Defects with no
    labelled documents get no classifier.
    """
    require_columns(docs, ["doc_id", "text"], "Quality training")
    label_aggs = [
        F.max(col(column) == value).alias(defect)
        for defect, (column, value) in defects.items()
    ]
    labelled = (
        labels.groupBy("doc_id")
        .agg(*label_aggs)
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = (
        labelled.dropna(how="all", subset=[*defects])
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    with scratch_tables(docs.sparkSession) as store:
        texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
        sample = store(
            texts.groupBy("doc_id", *defects).agg(F.max("text").alias("text"))
        )
        examples = {
            defect: sample.withColumn("label", col(defect)).dropna(subset="label")
            for defect in defects
        }
        return {
            defect: fit_text_classifier(df)
            for defect, df in examples.items()
            if not df.isEmpty()
        }


def score_quality(
    docs: DataFrame,
    classifiers: Mapping[str, TextClassifier],
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, three probabilities per defect and a ``kept`` flag for each row.

    ``<defect>_text`` is the classifier's probability, ``<defect>_site`` is the posterior rate among the other
    documents with the same ``host`` and ``path``, and ``<defect>`` combines the two. A document is kept unless
    any combined probability exceeds ``threshold`` or its text is null or blank.

    A null host or path is treated as a separate site, and every row counts towards its site, even with a null
    or duplicate id. Default defects without a classifier get null scores and never reject a document.
    """
    return _compute_scores(docs, classifiers, host, path, threshold).drop(
        "version", "path"
    )


def drop_low_quality(
    docs: DataFrame,
    classifiers: Mapping[str, TextClassifier],
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the input rows that ``score_quality`` marks as ``kept``, unchanged."""
    rejected = _compute_scores(docs, classifiers, host, path, threshold).filter(
        ~col("kept")
    )
    rejected_keys = rejected.select(struct(*text_key(), "path").alias("key")).distinct()
    join_key = struct(
        *(key.alias(name) for name, key in text_key().items()),
        _site(host, path).alias("path"),
    )
    return join_lookup(
        docs, materialize(rejected_keys, "rejected"), {"key": join_key}, "left_anti"
    )


def _site(*columns: Column) -> Column:
    return xxhash64(*(part for column in columns for part in (column.isNull(), column)))


def _compute_scores(
    docs: DataFrame,
    classifiers: Mapping[str, TextClassifier],
    host: Column,
    path: Column,
    threshold: float,
) -> DataFrame:
    spark = require_columns(docs, ["doc_id", "text"], "Quality scoring").sparkSession
    is_blank = coalesce(~col("text").rlike(r"\S"), lit(True))
    metadata_cols = text_key() | {
        "host": _site(host),
        "path": _site(host, path),
        "is_blank": is_blank,
    }
    rows = docs.select(
        "text", *(column.alias(name) for name, column in metadata_cols.items())
    )
    schema = ", ".join(
        [
            rows.drop("text").schema.toDDL(),
            *(f"{defect}_logit double" for defect in classifiers),
        ]
    )
    models = spark.sparkContext.broadcast(list(classifiers.values()))
    doc_logits = materialize(
        map_slices(rows, partial(_classify_slice, models), schema), "quality"
    )

    site_stats = doc_logits.groupBy("host", "path").agg(
        count("*").alias("count"),
        *(
            F.sum(_sigmoid(col(f"{defect}_logit"))).alias(defect)
            for defect in classifiers
        ),
    )
    with scratch_tables(spark) as store:
        site_stats = store(site_stats)
        posteriors = site_stats.select("path", "count")
        for defect in classifiers:
            rates = compute_path_posteriors(
                site_stats.select(
                    "host", "path", "count", col(defect).alias("defects")
                ),
                store,
            )
            posteriors = posteriors.join(
                rates.select("path", struct("*").alias(f"{defect}_rate")), "path"
            )
        posteriors = materialize(posteriors, "sites")

    probs, is_kept = {}, ~col("is_blank")
    for defect in {**DEFECTS, **classifiers}:
        defect_probs = (
            _apply_site_prior(defect, classifiers[defect])
            if defect in classifiers
            else [lit(None).cast("double")] * 3
        )
        probs |= zip([f"{defect}_text", f"{defect}_site", defect], defect_probs)
        is_kept &= coalesce(probs[defect] <= threshold, lit(True))
    return join_salted(doc_logits, posteriors, "path", col("doc_id")).select(
        *text_key(),
        "path",
        *(prob.alias(name) for name, prob in probs.items()),
        is_kept.alias("kept"),
    )


def _classify_slice(
    models: Broadcast, text: pa.Array, *metadata_cols: pa.Array
) -> list:
    features = extract_text_features(text)
    return [*metadata_cols, *(model.logits(*features) for model in models.value)]


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def _apply_site_prior(defect: str, classifier: TextClassifier) -> list[Column]:
    """Replace the training prior with the leave-one-out site prior; return text, site and combined probabilities."""
    logit = col(f"{defect}_logit")
    rate = col(f"{defect}_rate")
    leave_one_out_rate = (rate["defects"] - _sigmoid(logit)) / (rate["weight"] - 1)
    prior = least(greatest(leave_one_out_rate, lit(1e-9)), lit(1 - 1e-9))
    return [
        _sigmoid(logit),
        prior,
        _sigmoid(logit - classifier.trees.prior_logit + log(prior / (1 - prior))),
    ]
