"""Document schema conventions and cluster execution helpers shared by the corpus operators.

A document is a row with an integer `doc_id` and a `text`. Both may be duplicated or null: rows are
keyed by their id together with a hash of their text, and a null id sorts as the largest 64-bit
integer.
"""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from chicane.llm.vocabulary import dropping_unused_resident
from chicane.session import enable_skew_splitting, get_unset_defaults, overridden
from chicane.sources.storage import Workspace, create_process_workspace, write_bytes

Batches = Iterator[pa.RecordBatch]

MAX_ID = 2**63 - 1

# The JVM and the Python worker hold several off-heap copies of each batch, and their allocators
# retain that memory for the lifetime of the executor.
BATCH_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def id_rank() -> Column:
    """Return `doc_id` as a non-null key, replacing null with `MAX_ID`."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_ID)).alias("id_rank")


def text_hash() -> Column:
    """Hash the text to distinguish rows that share an id. Never used to decide whether documents are duplicates."""
    return xxhash64(text_or_empty()).alias("text_hash")


def filter_documents(documents: DataFrame, selected: DataFrame) -> DataFrame:
    """Semi-join `documents` to `selected` on `doc_id` and `text_hash`, returning one row per key with all columns."""
    join_keys = ["id_rank", "text_hash"]
    keyed = documents.select(id_rank(), text_hash(), struct("*").alias("row"))
    matched = keyed.join(
        selected.select(id_rank(), "text_hash"), join_keys, "left_semi"
    )
    return matched.dropDuplicates(join_keys).select("row.*")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, without requiring this library to be installed on the executors."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(partial(_run_and_release_memory, func), schema)


def _run_and_release_memory(
    func: Callable[[Batches], Batches], batches: Batches
) -> Batches:
    """Apply `func` to a task's batches, then release unused memory because the Python worker is reused."""
    with dropping_unused_resident():
        yield from func(batches)
    pa.default_memory_pool().release_unused()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the Python workers and apply any `BATCH_DEFAULTS` that the session has not set."""
    ship_library(spark)
    for name, value in get_unset_defaults(spark, BATCH_DEFAULTS).items():
        spark.conf.set(name, value)


@cache
def ship_library(spark: SparkSession) -> None:
    """Zip the library to shared storage and register it with `addPyFile` so that tasks can import it."""
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    if archive.namelist():
        path = f"{create_process_workspace(spark, 'library').folder}/{package_dir.name}-{uuid.uuid4().hex}.zip"
        write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)


@contextmanager
def stages(spark: SparkSession, label: str) -> Iterator[Workspace]:
    """Yield a temporary shared workspace for a multi-step operator, and delete it on exit.

    Each step is checkpointed there, so losing an executor recomputes at most the current step. This
    also makes a finished step's shuffle files unnecessary, so shuffle file cleanup is enabled.
    """
    enable_skew_splitting(spark)
    shuffle_cleanup_conf = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
    }
    with overridden(spark, shuffle_cleanup_conf), Workspace(spark, label) as workspace:
        yield workspace
