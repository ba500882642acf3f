"""Pipeline from raw documents to packed training sequences, built on ``lapsewatch.llm``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. Its output
is materialized to shared storage for the next stage, so losing an executor only recomputes part of one stage.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from lapsewatch import storage
from lapsewatch.llm import decontamination, line_dedup, minhash, quality
from lapsewatch.llm.packing import assemble_sequences, pack_pieces
from lapsewatch.llm.pieces import tokenize_into_pieces
from lapsewatch.llm.queries import (
    BENCHMARK,
    DOCUMENTS,
    LABELS,
    MIN_REPEATED_LINES,
    PACKING_TOKENIZER,
    document_site,
    sequence_layout,
)
from lapsewatch.llm.word_cache import resolve_tokenizer_path
from lapsewatch.reporting import publish_report

COLUMNS = DOCUMENTS.schema.names


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank documents and, if labels are available, those classified as junk or toxic."""
    docs = docs.select(COLUMNS)
    classifiers = quality.fit_defect_classifiers(docs, LABELS.read(spark, sf_dir))
    return quality.drop_low_quality(docs, classifiers, **document_site())


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence. Update ``n_chars`` and drop documents this leaves blank."""
    deduped_df = line_dedup.remove_repeated_lines(
        docs.select(COLUMNS), MIN_REPEATED_LINES
    )
    return deduped_df.filter(
        (size("removed_spans") == 0) | col("text").rlike(r"\S")
    ).select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, by lowest id. Documents with no words or no id are not clustered."""
    return minhash.drop_near_duplicates(docs.select(COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark; leave the rest unchanged."""
    return decontamination.drop_contaminated(
        docs.select(COLUMNS), BENCHMARK.read(spark, sf_dir)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece a position in a sequence. Null or empty text yields one end-of-text token."""
    return sequence_layout(docs)


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def _run_filter_stages(
    spark: SparkSession, sf_dir: str, materialize: storage.Materializer
) -> dict[str, DataFrame]:
    """Run every stage before packing and return the input and each stage's output, keyed by name."""
    docs = DOCUMENTS.read(spark, sf_dir)
    docs_by_stage = {"input": docs}
    for name, stage in STAGES[:-1]:
        docs = docs_by_stage[name] = materialize(stage(spark, docs, sf_dir))
    return docs_by_stage


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Intermediate tables are deleted afterwards."""
    name, last_stage = STAGES[-1]
    with storage.scratch_tables(spark) as materialize:
        *_, docs = _run_filter_stages(spark, sf_dir, materialize).values()
        return storage.materialize(last_stage(spark, docs, sf_dir), name)


def export(spark: SparkSession, sf_dir: str, output_path: str) -> dict:
    """Write the ``sequences`` table with token ids and report the document count after each stage."""
    with storage.scratch_tables(spark) as materialize:
        docs_by_stage = _run_filter_stages(spark, sf_dir, materialize)
        *_, docs = docs_by_stage.values()
        packed_df = pack_pieces(
            tokenize_into_pieces(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
        )
        sequences_df = storage.write_table(
            assemble_sequences(packed_df), storage.join(output_path, "sequences")
        )
        doc_counts = {name: df.count() for name, df in docs_by_stage.items()}
    return publish_report(
        spark, output_path, {"documents": doc_counts, "sequences": sequences_df.count()}
    )


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Filter a corpus and write it as packed training sequences."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="folder for the sequences and the report")
    args = parser.parse_args()
    session = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    print(export(session, args.data_dir, args.output))
