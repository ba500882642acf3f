"""Corpus queries that run the operators with project defaults on a directory of Parquet tables.

The directory contains ``documents``, their ``labels``, web ``pages`` and the ``benchmark`` to exclude from training.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from lapsewatch.llm import (
    chunk_dedup,
    decontamination,
    line_dedup,
    minhash,
    pii,
    quality,
    url_filter,
)
from lapsewatch.llm.packing import pack_pieces
from lapsewatch.llm.pieces import tokenize_into_pieces
from lapsewatch.llm.pii_examples import generate_synthetic_examples
from lapsewatch.llm.spans import covered_bytes
from lapsewatch.llm.token_counts import with_token_counts
from lapsewatch.llm.url_filter import ALLOW, BLOCK, SiteRule
from lapsewatch.llm.word_cache import resolve_tokenizer_path
from lapsewatch.sources.tables import Table

_ID = LongType()
_TEXT = StringType()
_FLAG = IntegerType()

DOCUMENTS = Table(
    "documents",
    StructType()
    .add("doc_id", _ID)
    .add("text", _TEXT)
    .add("lang", _TEXT)
    .add("source", _TEXT)
    .add("n_chars", _ID),
)
LABELS = Table(
    "labels", StructType().add("doc_id", _ID).add("quality", _FLAG).add("toxic", _FLAG)
)
PAGES = Table(
    "pages", StructType().add("page_id", _ID).add("url", _TEXT).add("html", _TEXT)
)
BENCHMARK = Table("benchmark", StructType().add("item_id", _ID).add("text", _TEXT))

SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)

# Hostname keywords that indicate gambling, drug, adult and advertising sites.
UNWANTED_HOST_WORDS = (
    "casino",
    "poker",
    "bets",
    "pills",
    "viagra",
    "porn",
    "xxx",
    "adult",
    "ads",
)

COUNTING_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 4096

# Deduplicate single lines too, since most boilerplate and many paragraphs are only one line long.
MIN_REPEATED_LINES = 1


def document_site() -> dict[str, Column]:
    """Map ``source`` to the host and ``lang`` to the path (as in ``/en/``), since documents have no URL."""
    return {"host": col("source"), "path": col("lang")}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages as allowed or blocked, mining rules from those blocked by site rules or hostname keywords."""
    pages = PAGES.read(spark, data_dir)
    url = col("url")
    is_unwanted = arrays_overlap(
        url_filter.extract_words(url_filter.extract_host(url)),
        lit(list(UNWANTED_HOST_WORDS)),
    )
    is_blocklisted = url_filter.match_site_rule(url, SITE_RULES)["verdict"].eqNullSafe(
        BLOCK
    )
    mined_rules = url_filter.mine_block_rules(
        pages.select("url", (is_unwanted | is_blocklisted).alias("blocked"))
    )
    classified = url_filter.classify_urls(pages, SITE_RULES, mined_rules)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages and report the removed and repeated byte counts per document."""
    deduplicated = chunk_dedup.remove_repeated_passages(DOCUMENTS.read(spark, data_dir))
    byte_counts = [
        covered_bytes(f"{kind}_spans").alias(f"{kind}_bytes")
        for kind in ("removed", "repeated")
    ]
    return deduplicated.select("doc_id", *byte_counts, "removed_spans", "text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return minhash.near_duplicate_groups(DOCUMENTS.read(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's high-confidence PII counts by kind, along with all spans to redact."""
    docs = DOCUMENTS.read(spark, data_dir)
    detections = pii.with_pii_redaction(
        docs, pii.fit_span_model(generate_synthetic_examples(docs))
    )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("certain_spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detections.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(pii.format_spans("certain_spans"), 256).alias("base_sha256"),
        pii.format_spans("spans").alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context length."""
    counted = with_token_counts(
        DOCUMENTS.read(spark, data_dir), resolve_tokenizer_path(COUNTING_MODEL)
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    return counted.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and runs of lines from each document."""
    deduplicated = line_dedup.remove_repeated_lines(
        DOCUMENTS.read(spark, data_dir), MIN_REPEATED_LINES
    )
    return deduplicated.select(
        "doc_id",
        covered_bytes("removed_spans").alias("removed_bytes"),
        "removed_spans",
        "text",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's low-quality and toxicity probabilities and whether it is kept."""
    docs = DOCUMENTS.read(spark, data_dir)
    classifiers = quality.fit_defect_classifiers(docs, LABELS.read(spark, data_dir))
    return quality.score_quality(docs, classifiers, **document_site())


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and the benchmark items they match."""
    overlap = decontamination.find_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum replacing its token ids."""
    pieces = tokenize_into_pieces(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences, heuristically minimizing the sequence count."""
    return sequence_layout(DOCUMENTS.read(spark, data_dir))
