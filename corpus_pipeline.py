"""Build packed training sequences from raw documents: quality filter, exact and near dedup, PII redaction, packing.

Each stage consumes the previous stage's output, and all but the last preserve the input schema.
Null and empty texts fail the quality rules. Deduplication, including of identical rows, keeps the row with
the smallest id (nulls last). Long texts are not truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from chicane.llm.corpus import read_documents
from chicane.llm.fertility import drop_low_quality
from chicane.llm.grace_dedup import drop_exact_duplicates
from chicane.llm.near_dedup import drop_near_duplicates
from chicane.llm.packing import pack_documents
from chicane.llm.pii import redact_personal_data
from chicane.sources.storage import create_process_workspace


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outside their tokenizer fertility bounds."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text. Null texts are treated as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster. Null texts are treated as empty."""
    return drop_near_duplicates(docs)


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder naming its type. No rows are dropped, and null texts stay null."""
    return redact_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids and position. A null text yields only the EOS token."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("redact_pii", redact_pii),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is materialized as Parquet in shared storage, then the previous stage's output is deleted.
    """
    docs = read_documents(spark, sf_dir)
    previous_workspace = None
    for name, stage in STAGES:
        workspace = create_process_workspace(spark, name)
        docs = workspace.save(stage(spark, docs, sf_dir))
        if previous_workspace:
            previous_workspace.remove()
        previous_workspace = workspace
    return docs
