"""Helpers for writing streams to tables with exactly-once semantics across restarts."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from chicane.operators.combine import union_all
from chicane.session import is_local, get_unset_defaults, overridden
from chicane.sources.publishing import AppendTable, UpsertTable

# With a trigger interval such as "1 minute", queries run indefinitely. If unset, they process the
# available data and stop, and the next run resumes from the checkpoint.
INTERVAL_SETTING = "spark.chicane.stream.interval"

STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_QUERY_START_LOCK = threading.Lock()


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by `keys`, regardless of how late duplicates arrive.

    Streaming `dropDuplicates` shuffles all rows with the same key to one task. Each Arrow batch is
    deduplicated before the shuffle to limit skew from heavily duplicated keys.
    """
    key_columns = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                ~batch.select(key_columns).to_pandas().duplicated().to_numpy()
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        key_columns
    )


def _run_query(spark: SparkSession, writer: DataStreamWriter, output_dir: str) -> None:
    interval = spark.conf.get(INTERVAL_SETTING, None)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    defaults = dict(STATE_DEFAULTS)
    if is_local(spark):
        # Each partition opens its own state stores, and Spark's default of 200 is meant for a cluster.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # A query copies the session config at startup, so the overrides are only needed until then.
    with _QUERY_START_LOCK, overridden(spark, get_unset_defaults(spark, defaults)):
        query = writer.option("checkpointLocation", f"{output_dir}/progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_batches(
    stream_df: DataFrame,
    output_dir: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call `write_batch(df, batch)` per micro-batch, numbered from 1. A restart may replay the last batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating a batch updates the streaming state. Cache and fully evaluate it once here,
        # because `write_batch` may read it twice or skip it on replay.
        batch_df.persist().count()
        try:
            # Spark disables adaptive query execution (AQE) for stateful streams. Re-enable it because
            # `write_batch` runs regular batch joins, which need it to handle skew.
            with overridden(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                write_batch(batch_df, batch_id + 1)
        finally:
            batch_df.unpersist()

    _run_query(
        stream_df.sparkSession,
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        output_dir,
    )


def upsert_aggregates(
    agg_df: DataFrame, output_dir: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregate into a table, writing only the groups changed by each micro-batch."""
    table = UpsertTable(
        agg_df.sparkSession,
        f"{output_dir}/table",
        agg_df.schema.toNullable().toDDL(),
        keys,
    )
    run_batches(
        agg_df,
        output_dir,
        lambda batch_df, batch: table.upsert(batch_df, batch=batch),
        output_mode="update",
    )
    return table.read()


def append_stream_join(
    left_df: DataFrame,
    right_df: DataFrame,
    output_dir: str,
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Inner-join two streams with `join_fn`, appending each match exactly once however late either side arrives.

    Both sides are buffered in Parquet tables, so each micro-batch runs batch joins in which Spark can
    handle skew. The trade-off is that each micro-batch scans all previously buffered rows.
    """

    def open_table(df: DataFrame, name: str) -> AppendTable:
        return AppendTable(
            df.sparkSession, f"{output_dir}/{name}", df.schema.toNullable().toDDL()
        )

    left_table = open_table(left_df, "left")
    right_table = open_table(right_df, "right")
    sink = open_table(join_fn(left_df, right_df), "table")

    def write_batch(batch_df: DataFrame, batch: int) -> None:
        left_table.append(batch_df.where("_is_left"), batch)
        right_table.append(batch_df.where("NOT _is_left"), batch)
        joined_df = join_fn(left_table.read([batch]), right_table.read())
        if earlier_batches := [
            number for number in left_table.batches() if number < batch
        ]:
            joined_df = joined_df.unionByName(
                join_fn(left_table.read(earlier_batches), right_table.read([batch]))
            )
        sink.append(joined_df, batch)

    tagged_df = union_all(
        [
            left_df.withColumn("_is_left", lit(True)),
            right_df.withColumn("_is_left", lit(False)),
        ],
        fill=True,
    )
    run_batches(tagged_df, output_dir, write_batch)
    return sink.read()
