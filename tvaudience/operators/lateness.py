"""Stream time along topic partitions, for replaying the late-data rule in batch.

A stream processor reads each topic partition in offset order and keeps a
stream time: the largest record time seen so far.  A window accepts a record
only while ``window_end + grace`` is later than that stream time.  Replaying
this in batch needs a running maximum along each partition.

A running maximum over a whole partition would put the partition in one task.
Instead the offsets are cut into chunks of ``chunk_offsets`` positions: a
window function gives the running maximum inside each chunk, a small table of
per-chunk maxima gives, through a prefix maximum, the stream time reached
before each chunk, and the two are combined.  No task sorts more than one
chunk, and the per-chunk table has one row per chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tvaudience.config import DEFAULT_CHUNK_OFFSETS


def with_stream_time(
    df: DataFrame,
    time_col: str = "ts_ms",
    partition_col: str = "partition",
    order_col: str = "offset",
    out: str = "stream_time",
    chunk_offsets: int = DEFAULT_CHUNK_OFFSETS,
) -> DataFrame:
    """Add ``out``: the largest ``time_col`` among rows of the same partition up to this row.

    Rows are ordered by ``order_col`` (unique within a partition), the row itself included.
    """
    if chunk_offsets <= 0:
        raise ValueError("chunk_offsets must be positive")
    chunk = "__chunk"
    chunked = df.withColumn(chunk, F.col(order_col) - F.pmod(F.col(order_col), F.lit(int(chunk_offsets))))
    running = Window.partitionBy(partition_col, chunk).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = chunked.withColumn("__local_max", F.max(time_col).over(running))
    # Chunk maxima come from the windowed rows, which are already clustered by chunk, so
    # both uses of ``local`` share one shuffle of the input.
    before = Window.partitionBy(partition_col).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        local.groupBy(partition_col, chunk)
        .agg(F.max("__local_max").alias("__chunk_max"))
        .withColumn("__before", F.max("__chunk_max").over(before))
        .select(partition_col, chunk, "__before")
    )
    return (
        local.join(carried, [partition_col, chunk], "left")
        .withColumn(out, F.greatest(F.col("__local_max"), F.col("__before")))
        .drop(chunk, "__local_max", "__before")
    )
