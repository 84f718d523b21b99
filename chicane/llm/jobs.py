"""Corpus jobs. Each applies one operator to a whole table and reports large outputs as digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    sha2,
    size,
    transform,
)

from chicane.llm import chat, packing
from chicane.llm.corpus import read_documents
from chicane.llm.fertility import evaluate_quality
from chicane.llm.grace_dedup import find_exact_duplicates
from chicane.llm.licenses import scan_licenses
from chicane.llm.near_dedup import SimilarityConfig, find_near_duplicates
from chicane.llm.pii import find_personal_data
from chicane.llm.pii_candidates import HIGH_CONFIDENCE_RECOGNIZERS
from chicane.llm.relative_lz import remove_copied_passages
from chicane.llm.sampled_pieces import sample_segmentations
from chicane.llm.suffix_dedup import remove_repeated_bytes


def near_copies(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept as its representative."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(threshold=threshold)
    ).drop("text_hash")


def fertility_quality(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's word and token metrics and whether it passes the quality filters."""
    return evaluate_quality(
        read_documents(spark, data_dir), tokenizer_dir=tokenizer_dir
    )


def repeated_bytes(
    spark: SparkSession, data_dir: str, min_bytes: int = 400
) -> DataFrame:
    """Remove all long repeated byte sequences and report what was removed from each document."""
    return remove_repeated_bytes(read_documents(spark, data_dir), min_bytes).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences.

    Token ids are reduced to a checksum before packing to avoid shuffling them.
    """
    documents = read_documents(spark, data_dir)
    chunks = packing.tokenize_and_chunk(documents, tokenizer_dir=tokenizer_dir)
    checksummed = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.best_fit_decreasing(checksummed, packing.shard_count(documents))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the group's representative."""
    duplicates = find_exact_duplicates(read_documents(spark, data_dir))
    return duplicates.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one formatted training example, with its loss mask, for every reply in the conversations."""
    return chat.expand_replies(spark.read.parquet(f"{data_dir}/conversations.parquet"))


def sampled_segmentations(
    spark: SparkSession,
    data_dir: str,
    samples: int = 3,
    seed: int = 0,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Sample distinct SentencePiece encodings of each document, with their inclusion scores.

    `ids` holds all of an encoding's token ids, packed as little-endian unsigned 32-bit integers.
    """
    documents = read_documents(spark, data_dir)
    return sample_segmentations(
        documents, samples, seed=seed, tokenizer_dir=tokenizer_dir, packed=True
    )


def copied_passages(
    spark: SparkSession, data_dir: str, min_words: int = 50
) -> DataFrame:
    """Remove passages that appear in earlier documents and report what was removed from each document."""
    deduplicated = remove_copied_passages(read_documents(spark, data_dir), min_words)
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document, with counts and a digest of the high-confidence spans."""
    detections = find_personal_data(read_documents(spark, data_dir))
    return detections.withColumn(
        "certain", F.filter("spans", lambda span: span.certain)
    ).select(
        "doc_id",
        *(
            _count_occurrences(col("certain.kind"), recognizer.kind).alias(
                f"n_{recognizer.kind}"
            )
            for recognizer in HIGH_CONFIDENCE_RECOGNIZERS
        ),
        sha2(_format_spans("certain"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the matched sentence identifiers."""
    return scan_licenses(read_documents(spark, data_dir))


def _count_occurrences(values: Column, target: str) -> Column:
    return size(F.filter(values, lambda value: value == target)).cast("long")


def _format_spans(spans_col: str) -> Column:
    return array_join(
        transform(
            spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
