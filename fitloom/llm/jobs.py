"""Jobs that apply the text operators to corpus tables. Each job takes a SparkSession and the input data directory."""

from __future__ import annotations

from importlib import resources
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from fitloom.llm.batches import text_or_empty
from fitloom.llm.corpus import read_corpus_table
from fitloom.llm.decontamination import with_contamination
from fitloom.llm.languages import TEXTS_PER_LANGUAGE, fit_language_model
from fitloom.llm.secrets import RULES, with_secrets
from fitloom.llm.sentence_pieces import SentencePieceTokenizer
from fitloom.llm.sharding import SHARD_BYTES, with_shards, write_shards
from fitloom.llm.simhash import near_duplicate_groups
from fitloom.llm.syncmers import MIN_ANCHORS, find_shared_passages
from fitloom.llm.token_counts import WordPieceCounter, with_token_counts
from fitloom.llm.toxicity import TEXTS_PER_GRADE, fit_toxicity_model
from fitloom.llm.vocabularies import default_model_path
from fitloom.llm.warc import read_archives, resolve_revisits, write_archives
from fitloom.operators.joins import lookup_join
from fitloom.runtime import checkpoint, repartition_if_small
from fitloom.sources.outputs import OutputFolder

__all__ = [
    "archived_pages",
    "contamination_report",
    "encoding_report",
    "language_report",
    "near_duplicate_report",
    "passage_report",
    "secret_report",
    "sharded_documents",
    "token_counts",
    "toxicity_report",
]


def load_sql_definitions() -> dict[str, str]:
    """Load the DuckDB reference queries from this package's `.sql` files, keyed by job name."""
    files = (
        file
        for file in resources.files(__package__).iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _list_digest(values: Column) -> Column:
    return sha2(array_join(values.cast("array<string>"), ","), 256)


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | Path | None = None
) -> DataFrame:
    """Count words, WordPiece tokens and unknown words per document, for budgeting a training mix."""
    counter = WordPieceCounter.load(vocabulary or default_model_path())
    return with_token_counts(_read_texts(spark, data_dir), counter).drop("text")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's plaintext secrets, plus the spans of all its secrets."""

    def format_spans(secrets: Column) -> Column:
        return transform(
            secrets,
            lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("plain", lambda secret: secret.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    scanned_df = with_secrets(_read_texts(spark, data_dir))
    return scanned_df.withColumn(
        "plain", F.filter("secrets", lambda secret: size(secret.encodings) == 0)
    ).select(
        "doc_id",
        *map(count_secrets, RULES),
        _list_digest(format_spans(col("plain"))).alias("base_sha256"),
        array_join(format_spans(col("secrets")), ",").alias("spans"),
        (size("secrets") - size("plain")).cast("bigint").alias("n_encoded"),
        (size("unscanned") == 0).alias("fully_scanned"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to deduplicated WARC files under `archives`, then read them back and return per-page metadata."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    archive_dir = OutputFolder(spark, output_dir).publish(
        "archives", lambda path: write_archives(pages_df, path)
    )
    resolved_df = resolve_revisits(read_archives(spark, archive_dir))
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, matched benchmark items and longest match in words."""
    overlap_df = with_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _list_digest(col("item_ids")).alias("items_sha256"),
        "contaminated",
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
    )


def encoding_report(
    spark: SparkSession, data_dir: str, model: str | Path | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token IDs and decoded text."""
    tokenizer = SentencePieceTokenizer.load(model or default_model_path())
    round_trip_df = _read_texts(spark, data_dir).select(
        "doc_id", tokenizer.round_trip("text").alias("coded")
    )
    return round_trip_df.select(
        "doc_id",
        size("coded.ids").cast("bigint").alias("n_tokens"),
        _list_digest(col("coded.ids")).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def language_report(
    spark: SparkSession, data_dir: str, texts_per_language: int = TEXTS_PER_LANGUAGE
) -> DataFrame:
    """Predict each document's language. About 25% of documents are marked `held_out` and excluded from training."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    train_df = read_corpus_table(spark, data_dir, "documents").filter(~is_held_out)
    model = fit_language_model(train_df, texts_per_language=texts_per_language)
    return model.transform(
        _read_texts(spark, data_dir).withColumn("held_out", is_held_out)
    ).drop("text")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum ID in its near-duplicate group."""
    groups_df = near_duplicate_groups(_read_texts(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def passage_report(
    spark: SparkSession, data_dir: str, least_anchors: int = MIN_ANCHORS
) -> DataFrame:
    """Report passages duplicated from an earlier document, with their word offsets in both documents."""
    return find_shared_passages(
        read_corpus_table(spark, data_dir, "documents"), least_anchors=least_anchors
    )


def sharded_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write documents under `shards`, with at most `shard_bytes` of text per shard, and return shard assignments."""
    sharded_df = with_shards(
        read_corpus_table(spark, data_dir, "documents"), shard_bytes
    )
    shard_dir = OutputFolder(spark, output_dir).publish(
        "shards", lambda path: write_shards(sharded_df, path)
    )
    n_bytes = octet_length(text_or_empty("text")).cast("bigint").alias("n_bytes")
    stored_df = spark.read.schema(sharded_df.schema).parquet(shard_dir)
    return stored_df.select(
        "doc_id", n_bytes, "shard", "prefix", "shard_docs", "shard_bytes", "oversized"
    )


def toxicity_report(
    spark: SparkSession, data_dir: str, texts_per_grade: int = TEXTS_PER_GRADE
) -> DataFrame:
    """Predict whether each document is toxic, and its expected severity (0 = harmless, 1 = mild, 2 = severe).

    The labels are binary, so toxic examples are graded by how much offensive language they contain.
    If a document has multiple labels, the maximum is used.
    """
    labels_df = (
        read_corpus_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("grade"))
    )
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    train_df = lookup_join(docs_df, checkpoint(labels_df), ["doc_id"], "inner")
    model = fit_toxicity_model(
        train_df, texts_per_grade=texts_per_grade, split_top_grade=True
    )
    return model.transform(_read_texts(spark, data_dir)).select(
        "doc_id", "toxic", "severity", "p_toxic", "grade"
    )
