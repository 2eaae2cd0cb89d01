"""Corpus pipeline: language filtering, near-deduplication, decontamination, secret redaction and tokenization.

Each stage takes a SparkSession, the previous stage's output and the input data directory. All stages except the last
preserve their input columns, regardless of name. Empty input produces empty output, and nulls in any column pass
through unless a stage documents otherwise. Texts are never truncated.
"""

from __future__ import annotations

import hashlib
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from fitloom.__main__ import run as run_from_arguments
from fitloom.llm.corpus import read_corpus_table
from fitloom.llm.decontamination import decontaminate
from fitloom.llm.languages import fit_language_model
from fitloom.llm.secrets import redacted
from fitloom.llm.sentence_pieces import SentencePieceTokenizer
from fitloom.llm.simhash import drop_near_duplicates
from fitloom.llm.vocabularies import default_model_path
from fitloom.runtime import (
    checkpoint,
    release_checkpoints,
    create_small_dataframe,
    repartition_if_small,
)
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import compute_source_fingerprint


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents with no letters or no clear language.

    Null texts, empty texts and ties between two languages are dropped. Rows with a null `lang` are excluded from
    training but still classified. Duplicate rows are either all kept or all dropped.
    """
    return fit_language_model(docs).accepted(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (SimHash of 4-word shingles, Hamming distance at most 4).

    The document with the smallest id is kept, with nulls ordered last, and duplicate rows are deduplicated. Null,
    empty and blank texts form a single cluster.
    """
    return drop_near_duplicates(repartition_if_small(docs), shingle_words=4, radius=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages.

    Null and empty texts have no words and are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace plaintext and encoded secrets with a placeholder and recompute `n_chars` for modified texts.

    All rows are kept, including duplicates, and null texts remain null.
    """
    redacted_text = redacted("text")
    return docs.withColumns(
        {
            "text": redacted_text,
            "n_chars": when(
                redacted_text != col("text"), length(redacted_text)
            ).otherwise(col("n_chars")),
        }
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece `ids`, its token count and whether the text round-trips exactly.

    Produces one row per input row, including duplicates. Null and empty texts have no ids and count as round-tripping.
    """
    encoded = SentencePieceTokenizer.load(default_model_path()).round_trip("text")
    return repartition_if_small(docs).select(
        "doc_id",
        encoded.ids.alias("ids"),
        size(encoded.ids).cast("bigint").alias("n_tokens"),
        (encoded.decoded == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("sentencepiece_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, checkpointing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        input_docs = docs
        docs = checkpoint(stage(spark, docs, sf_dir))
        release_checkpoints(input_docs)
    return docs


def publish(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Publish each stage's output under the stage name and return its input and output document counts.

    Restarting an interrupted run skips completed stages, unless the documents, the benchmark or the tokenizer have
    changed since.
    """
    output = OutputFolder(spark, output_dir)
    tokenizer_hash = hashlib.sha256(default_model_path().read_bytes()).hexdigest()
    fingerprint = compute_source_fingerprint(
        spark, data_dir, ("documents", "benchmark"), tokenizer=tokenizer_hash
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    stage_counts = []
    for step, (name, stage) in enumerate(STAGES, start=1):
        if not output.has(name, fingerprint):
            output.write_table(name, stage(spark, docs, data_dir), fingerprint)
        input_docs, docs = docs, output.read_table(name)
        stage_counts.append((step, name, input_docs.count(), docs.count()))
    return create_small_dataframe(
        spark, stage_counts, "step int, stage string, docs_in bigint, docs_out bigint"
    )


if __name__ == "__main__":
    print(
        run_from_arguments(["stage_counts", *sys.argv[1:]], {"stage_counts": publish})
    )
