"""Queries that run each operator on a full table of a corpus directory and summarize its output.

The directory contains `documents`, `benchmark`, `pages` and `conversations`, each as `<name>.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.llm import (
    chat,
    decontamination,
    language_model,
    main_text,
    near_duplicates,
    packing,
    pii,
    quality,
    substring_dedup,
    token_files,
)
from gaugelake.sources.files import escape_glob
from gaugelake.sources.workspace import new_temp_path

TOKENIZER_NAME = "word_bpe_49k.json"
FILE_END_ID = 2
SEQUENCE_END_ID = 0


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(
        escape_glob(f"{str(corpus_dir).rstrip('/')}/{name}.parquet")
    )


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the vocabulary file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text statistics, perplexity and keep/drop decision."""
    return quality.assess_quality(read_table(spark, corpus_dir, "documents")).drop(
        "fingerprint"
    )


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's strict PII matches as counts by kind and a checksum, and all spans as `kind:start:end`."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    def count_strict_spans(kind: str) -> Column:
        return (
            F.size(F.filter(strict_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    strict_spans = F.filter("spans", lambda span: span["is_strict"])
    return pii.detect_pii(docs, pii.train_on_synthetic_values(docs)).select(
        "doc_id",
        *map(count_strict_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_export(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each one's offset, length and checksum."""
    output_path = new_temp_path(spark, "tokens")
    token_files.write_tokens(
        read_table(spark, corpus_dir, "documents"),
        output_path,
        tokenizer_file(),
        FILE_END_ID,
    )
    documents = token_files.read_tokens(spark, output_path)
    return documents.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def sequence_packing(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    chunks = packing.chunk_documents(
        read_table(spark, corpus_dir, "documents"), tokenizer_file(), SEQUENCE_END_ID
    )
    return packing.assign_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's shingle count and the first document in its near-duplicate group."""
    return near_duplicates.find_near_duplicate_groups(
        read_table(spark, corpus_dir, "documents")
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return how much of each document duplicates an earlier one, and a checksum of the remaining text."""
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return substring_dedup.remove_repeated_passages(
        read_table(spark, corpus_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def text_likelihoods(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's likelihood under a trigram model trained on 6/7 of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_texts(
        read_table(spark, corpus_dir, "documents"), held_out
    )


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's count of words overlapping the benchmark, and a checksum of the matched item ids."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return decontamination.find_benchmark_spans(
        docs, read_table(spark, corpus_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def chat_transcripts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Format conversations for training, dropping those contained in a longer conversation."""
    return chat.format_conversations(read_table(spark, corpus_dir, "conversations"))


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, corpus_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).withColumn(
        "n_chars", F.length("text").cast("long")
    )
