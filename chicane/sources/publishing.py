"""Tables that support reads during writes, stored as plain Parquet directories with empty commit markers.

Data is written before its marker, and readers see only committed data. An interrupted write
is therefore never visible, and a retry overwrites its partial output. Each table
supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from chicane.sources.storage import empty_table, list_names, read_table, touch


def _list_committed_versions(spark: SparkSession, marker_dir: str) -> list[int]:
    return sorted(int(name) for name in list_names(spark, marker_dir) if name.isdigit())


class ReleaseStore:
    """Blue-green publishing: a new release is built alongside the current one, then swapped in atomically."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._spark = spark
        self._folder = base_dir.rstrip("/")
        self._markers = f"{self._folder}/_published"

    def _latest(self) -> int:
        return max(_list_committed_versions(self._spark, self._markers), default=0)

    def _slot(self, version: int) -> str:
        return f"{self._folder}/{'blue' if version % 2 else 'green'}"

    def current(self) -> str | None:
        """Return the directory of the current release, or None if nothing has been published."""
        version = self._latest()
        return self._slot(version) if version else None

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield the directory for the next release, and publish it only if the block exits without an error."""
        version = self._latest() + 1
        yield self._slot(version)
        touch(self._spark, f"{self._markers}/{version}")


class AppendTable:
    """An append-only table of numbered batches. Writes are idempotent per batch id."""

    def __init__(self, spark: SparkSession, table_dir: str, schema: str) -> None:
        self._spark = spark
        self._folder = table_dir
        self._schema = schema

    def batches(self) -> list[int]:
        return _list_committed_versions(self._spark, f"{self._folder}/_committed")

    def last_batch(self) -> int:
        """Return the latest committed batch id, or -1 if the table has never been written."""
        return max(self.batches(), default=-1)

    def commit(self, batch: int) -> None:
        touch(self._spark, f"{self._folder}/_committed/{batch}")

    def append(self, df: DataFrame, batch: int) -> None:
        """Append `df`, matching columns by name, unless this batch is already committed."""
        if batch not in self.batches():
            columns = StructType.fromDDL(self._schema).names
            df.select(columns).write.mode("overwrite").parquet(
                f"{self._folder}/batch-{batch}"
            )
            self.commit(batch)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        paths = [
            f"{self._folder}/batch-{batch}"
            for batch in (self.batches() if batch_ids is None else batch_ids)
        ]
        return (
            read_table(self._spark, self._schema, *paths)
            if paths
            else empty_table(self._spark, self._schema)
        )


class UpsertTable:
    """A keyed merge-on-read table whose write cost scales with the size of the change, not of the table.

    Changes are appended alongside a base snapshot, and reads return the latest row per key. After
    `compact_after` batches, the changes are compacted into a new snapshot. Keys must be non-null.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 24,
    ) -> None:
        self.keys = list(keys)
        self._spark = spark
        self._releases = ReleaseStore(spark, table_dir)
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._compact_after = compact_after

    def _changes(self, release_dir: str) -> AppendTable:
        return AppendTable(
            self._spark,
            f"{release_dir}/_changes",
            f"{self._schema}, _batch bigint, _removed boolean",
        )

    def last_batch(self) -> int:
        """Return the latest committed batch id, or -1 if the table has never been written."""
        release_dir = self._releases.current()
        return self._changes(release_dir).last_batch() if release_dir else -1

    def replace(self, df: DataFrame, batch: int = 0) -> None:
        """Overwrite the table with `df` as the snapshot at `batch`."""
        with self._releases.publish() as release_dir:
            df.select(self._columns).write.mode("overwrite").parquet(release_dir)
            self._changes(release_dir).commit(batch)

    def upsert(
        self, df: DataFrame, removed: DataFrame | None = None, batch: int | None = None
    ) -> None:
        """Upsert `df` and delete the keys in `removed`. Each key may appear only once across both inputs.

        Already committed batches are skipped, so a stream can safely replay them.
        """
        last_batch = self.last_batch()
        batch = last_batch + 1 if batch is None else batch
        if batch <= last_batch:
            return
        if last_batch < 0:
            self.replace(df, batch)
            return
        changes_df = df.select(*self._columns, lit(False).alias("_removed"))
        if removed is not None:
            tombstones_df = removed.select(*self.keys, lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        change_log = self._changes(self._releases.current())
        change_log.append(
            changes_df.withColumn("_batch", lit(batch).cast("bigint")), batch
        )
        if len(change_log.batches()) > self._compact_after:
            self.replace(self.read(), batch)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in `matching`."""
        release_dir = self._releases.current()
        if release_dir is None:
            return empty_table(self._spark, self._schema)

        def filter_by_keys(df: DataFrame) -> DataFrame:
            if matching is None:
                return df
            return df.join(
                matching.select(self.keys).distinct(), self.keys, "left_semi"
            )

        snapshot_df = filter_by_keys(read_table(self._spark, self._schema, release_dir))
        change_log = self._changes(release_dir)
        uncompacted_batches = change_log.batches()[1:]
        if not uncompacted_batches:
            return snapshot_df.select(self._columns)
        changes_df = filter_by_keys(change_log.read(uncompacted_batches))
        unchanged_df = snapshot_df.join(
            changes_df.select(self.keys), self.keys, "left_anti"
        )
        if len(uncompacted_batches) > 1:
            changes_df = (
                changes_df.groupBy(self.keys)
                .agg(max_by(struct("*"), "_batch").alias("row"))
                .select("row.*")
            )
        return unchanged_df.select(self._columns).unionByName(
            changes_df.where(~col("_removed")).select(self._columns)
        )
