"""Relational database access through Spark's JDBC data source."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from chicane.session import is_local
from chicane.sources.storage import empty_table

SETTINGS_PREFIX = "spark.chicane.jdbc."

_DEFAULT_OPTIONS = {"numPartitions": "8", "batchsize": "10000", "fetchsize": "10000"}

# Spark ships with Derby, which runs inside the JVM and opens no port.
_EMBEDDED_URL = "jdbc:derby:memory:chicane;create=true"


@dataclass(frozen=True)
class Database:
    """A database configured by JDBC options such as `url`, `user` and `password`. `numPartitions` caps connections."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """Create a `Database` from the `spark.chicane.jdbc.<option>` session settings.

        A local session without a `url` falls back to an embedded database for the lifetime of the process.
        Remote executors cannot reach that database, so `url` is required on a cluster.
        """
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" in options:
            return cls(spark, options)
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SETTINGS_PREFIX}url to a database that every executor can reach"
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, {"url": _EMBEDDED_URL, **options})

    def _options(self, **overrides: object) -> dict[str, object]:
        return {**_DEFAULT_OPTIONS, **self.options, **overrides}

    def reset_table(self, name: str, schema: str) -> None:
        """Create the table, or truncate it if it exists, preserving its indexes and grants."""
        writer = empty_table(self.spark, schema).write.format("jdbc").mode("overwrite")
        writer.options(**self._options(dbtable=name, truncate=True)).save()

    def append(self, name: str, rows: DataFrame) -> None:
        """Insert rows, matching columns by name. Each partition is written in its own transaction."""
        rows.write.format("jdbc").mode("append").options(
            **self._options(dbtable=name)
        ).save()

    def query(
        self, sql: str, partition_spec: tuple[str, int, int] | None = None
    ) -> DataFrame:
        """Push a query down to the database and return its result.

        `partition_spec` gives an integer result column and its approximate bounds for a parallel read.
        """
        options = self._options(dbtable=f"({sql}) result")
        if partition_spec:
            options.update(
                zip(("partitionColumn", "lowerBound", "upperBound"), partition_spec)
            )
        return self.spark.read.format("jdbc").options(**options).load()

    def count(self, name: str) -> int:
        return self.query(f"SELECT COUNT(*) AS stored FROM {name}").first()[0]
