"""Starting streaming queries with checkpoints and waiting for them.

Sinks are Parquet folders: the file sink for append-mode queries (exactly
once through its commit log), and ``foreachBatch`` writers that overwrite one
folder per micro-batch id, so a batch replayed after a failure rewrites the
same files instead of adding rows.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tvaudience.session import intermediate_tables, materialize, run_dir
from tvaudience.sources.topics import BATCH_COLUMN, RECORD_ID, batch_folder


@dataclass(frozen=True)
class Trigger:
    """How a query is driven: drain what is available (optionally a few files per batch) or run on a timer."""

    processing_time: str | None = None

    @property
    def available_now(self) -> bool:
        return self.processing_time is None

    def apply(self, writer):
        if self.processing_time:
            return writer.trigger(processingTime=self.processing_time)
        return writer.trigger(availableNow=True)


@dataclass(frozen=True)
class StreamPaths:
    """Output and checkpoint folders of one streaming job run."""

    output: str
    checkpoint: str

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> StreamPaths:
        base = run_dir(spark, job)
        return cls(output=f"{base}/output", checkpoint=f"{base}/checkpoint")

    def sub(self, name: str) -> StreamPaths:
        return StreamPaths(output=f"{self.output}/{name}", checkpoint=f"{self.checkpoint}/{name}")


def start_file_sink(
    df: DataFrame, paths: StreamPaths, output_mode: str = "append", trigger: Trigger = Trigger(), name: str | None = None
) -> StreamingQuery:
    """Append a stream's rows to a Parquet folder through the exactly-once file sink."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
        .outputMode(output_mode)
    )
    if name:
        writer = writer.queryName(name)
    return trigger.apply(writer).start()


def write_batch(df: DataFrame, output: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing what a failed attempt left."""
    df.write.mode("overwrite").parquet(batch_folder(output, batch_id))


def start_batch_writer(
    df: DataFrame,
    paths: StreamPaths,
    handle: Callable[[DataFrame, int], None],
    trigger: Trigger = Trigger(),
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Run ``handle(batch, batch_id)`` for each micro-batch, with a checkpoint; its intermediate tables go when it is done."""

    def run(batch: DataFrame, batch_id: int) -> None:
        with intermediate_tables():
            handle(batch, batch_id)

    writer = df.writeStream.foreachBatch(run).option("checkpointLocation", paths.checkpoint).outputMode(
        output_mode
    )
    if name:
        writer = writer.queryName(name)
    return trigger.apply(writer).start()


@contextlib.contextmanager
def state_per_core(spark: SparkSession) -> Iterator[None]:
    """Streams that start inside the block keep their state in two partitions per core, or in the session's number if that is less.

    Every micro-batch writes each partition of the state anew, however few rows came,
    so a stream of many small batches spends its time on partitions.
    """
    setting = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, min(int(usual), 2 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(setting, usual)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for queries driven by ``availableNow`` to drain their input; re-raise failures."""
    for q in queries:
        q.awaitTermination()
        error = q.exception()
        if error is not None:
            raise error


def read_batches(spark: SparkSession, output: str, schema=None) -> DataFrame:
    """Rows written by a batch writer, without the batch folder column."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(output).drop(BATCH_COLUMN)


def read_first_written(spark: SparkSession, output: str) -> DataFrame:
    """One row per log position of what a batch writer wrote: that of the earliest micro-batch.

    A copy of a record that arrives later may have been given another result.  The
    positions written more than once are found from their numbers alone and stored, so
    that only their rows are grouped and, when they are few, no other row is shuffled.
    """
    rows = spark.read.parquet(output)
    columns = [c for c in rows.columns if c != BATCH_COLUMN]
    rest = [c for c in columns if c not in RECORD_ID]
    positions = rows.groupBy(*RECORD_ID).count().where("count > 1").select(*RECORD_ID)
    repeated = materialize(spark, positions, "repeated_positions")
    copies = rows.join(repeated, RECORD_ID, "left_semi").groupBy(*RECORD_ID)
    first = copies.agg(F.min_by(F.struct(*rest), BATCH_COLUMN).alias("first")).select(*RECORD_ID, "first.*")
    return rows.join(repeated, RECORD_ID, "left_anti").select(*columns).unionByName(first)
