"""Parquet I/O and scratch directories on the cluster's shared file system."""

from __future__ import annotations

import atexit
import logging
import tempfile
import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from chicane.session import is_local, tune_partitions

logger = logging.getLogger(__name__)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a small directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. Creation is atomic, so the file can serve as a commit marker."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write `content` to a single small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`). Only local sessions default to a temp directory."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chicane-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, grouped by application for easy cleanup."""
    return f"{get_checkpoint_dir(spark)}/chicane-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex[:12]}"


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for `name` under `output_dir`, or a new scratch path if no directory is given."""
    return (
        f"{output_dir.rstrip('/')}/{name}" if output_dir else scratch_path(spark, name)
    )


def to_ddl_schema(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


def read_table(spark: SparkSession, schema: StructType | str, *paths: str) -> DataFrame:
    """Read Parquet with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(schema).parquet(*paths)


def read_input(spark: SparkSession, schema: StructType | str, path: str) -> DataFrame:
    """Read a job's input table and tune the partition count to its size."""
    df = read_table(spark, schema, path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    tune_partitions(
        spark,
        sum(
            fs.getContentSummary(entry.getPath()).getLength()
            for entry in fs.globStatus(hadoop_path)
        ),
    )
    return df


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    return (
        spark.range(0)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by) or None)
    if partition_by and not any(
        "=" in name for name in list_names(df.sparkSession, path)
    ):
        # An empty partitioned write creates no data files. Write unpartitioned so readers can infer the schema.
        return write_table(df.limit(0), path)
    stored_df = read_table(df.sparkSession, df.schema, path)
    return stored_df.select(df.columns) if partition_by else stored_df


def rebalance_by(df: DataFrame, column: str) -> DataFrame:
    """Rebalance by `column` to avoid small output files. Spark splits skewed partitions."""
    return df.hint("rebalance", column)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage until the process exits.

    The stored data survives executor loss, and downstream steps get accurate size statistics
    and column pruning.
    """
    return create_process_workspace(df.sparkSession, "step").save(df)


def create_process_workspace(spark: SparkSession, prefix: str) -> Workspace:
    """Create a workspace that is removed at process exit, so it can back lazily evaluated results."""
    workspace = Workspace(spark, prefix)
    atexit.register(workspace.remove)
    return workspace


class Workspace:
    """A unique scratch directory for intermediate tables, removed on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self.folder = scratch_path(spark, prefix)
        self.paths: list[str] = []
        self._files, self._location = _resolve_hadoop_path(spark, self.folder)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def remove(self) -> None:
        try:
            self._files.delete(self._location, True)
        except (Py4JError, OSError) as error:
            logger.warning(
                "Could not remove the scratch folder %s: %s", self.folder, error
            )

    def save(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write a DataFrame and read it back, truncating its lineage."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        self.paths.append(path)
        return write_table(df, path, partition_by)

    def save_and_measure(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Save a DataFrame and return it with the aggregate metrics observed during the write."""
        observation = Observation()
        stored_df = self.save(
            df.observe(
                observation, *(expr.alias(name) for name, expr in metrics.items())
            )
        )
        return stored_df, observation.get

    def save_and_count(self, df: DataFrame) -> tuple[DataFrame, int]:
        stored_df, metrics = self.save_and_measure(df, rows=count("*"))
        return stored_df, metrics["rows"]
