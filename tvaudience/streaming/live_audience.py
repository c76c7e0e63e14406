"""The audience count run live: exact for any arrival of reports, with counts that can be looked up meanwhile.

The late-data rule is the one of the batch report.  Each topic partition has its
own stream time, the largest record time of its kept reports so far, and a report
counts while its window is open at that time.  A window is final once it has closed
on every partition, so no later report can change it.

Between micro-batches the job carries each partition's stream time and the counted
boxes of windows that are not final.  Both are small tables written per micro-batch,
so a repeated micro-batch starts from the same state and gives the same rows.
How reports are cut into micro-batches never changes the final counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tvaudience.config import AudienceSettings
from tvaudience.functions.time import epoch_ms, report_line, window_start_ms
from tvaudience.operators.lateness import with_stream_time
from tvaudience.session import materialize, written_folders
from tvaudience.sources.topic_log import PARTITIONS, append_batch
from tvaudience.sources.topics import batch_folder, batch_numbers
from tvaudience.streaming.runner import StreamPaths, Trigger, start_batch_writer, write_batch

COUNT = "batch long, channel string, window_start long, audience long, final boolean"
_BOX = "partition int, group_id string, mac string, start long"
_TIME = "partition int, time long"
#: The batch that stands for everything counted in earlier micro-batches.
_EARLIER = -1


def _carried(spark: SparkSession, folder: str, batch_id: int, schema: str) -> DataFrame:
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_folder(folder, batch_id - 1))


def _first_reports(reports: DataFrame, boxes: DataFrame, size_ms: int) -> DataFrame:
    """New reports that are the first of their partition, channel, box and window, none of which was counted before."""
    start = window_start_ms(epoch_ms(F.col("ts")), size_ms).alias("start")
    place = F.struct("batch", "offset", epoch_ms(F.col("ts")).alias("ts_ms")).alias("place")
    new = reports.select("partition", "group_id", "mac", start, place)
    old = boxes.withColumn("place", F.struct(F.lit(_EARLIER).cast("long").alias("batch"), F.lit(-1).cast("long").alias("offset"), F.lit(0).cast("long").alias("ts_ms")))
    first = new.unionByName(old).groupBy("partition", "group_id", "mac", "start").agg(F.min("place").alias("place"))
    return first.select("partition", "group_id", "mac", "start", "place.*").where(F.col("batch") != _EARLIER)


def _closing(counted: DataFrame, times: dict[int, int], partitions: int) -> tuple[list[tuple[int, int]], dict[int, int]]:
    """After each arrival batch, the stream time that all partitions have reached, and the times at the end.

    The driver gets one number for each partition and arrival batch of the micro-batch.
    """
    latest = counted.groupBy("batch", "partition").agg(F.max("stream_time").alias("time")).orderBy("batch").collect()
    times, reached = dict(times), {}
    for row in latest:
        times[row.partition] = max(row.time, times.get(row.partition, row.time))
        if len(times) >= partitions:
            reached[row.batch] = min(times.values())
    return sorted(reached.items()), times


def _final_batch(reached: list[tuple[int, int]], closes_at: Column) -> Column:
    """The first arrival batch after which a window is closed everywhere; null while it is open."""
    if not reached:
        return F.lit(None).cast("long")
    table = F.array(*(F.struct(F.lit(b).cast("long").alias("batch"), F.lit(t).cast("long").alias("time")) for b, t in reached))
    return F.get(F.filter(table, lambda at: at.time >= closes_at), F.lit(0)).batch


def _changes(boxes: DataFrame, final_batch: Column) -> DataFrame:
    """Windows per arrival batch in which they gained boxes or became final, with their audience so far."""
    new = boxes.groupBy("group_id", "start", "mac").agg(F.min("batch").alias("batch"))
    gains = new.groupBy("group_id", "start", "batch").agg(F.count("*").alias("gain"))
    ends = gains.select("group_id", "start", final_batch.alias("batch"), F.lit(0).cast("long").alias("gain")).where("batch is not null")
    steps = gains.unionByName(ends.distinct()).groupBy("group_id", "start", "batch").agg(F.sum("gain").alias("gain"))
    so_far = Window.partitionBy("group_id", "start").orderBy("batch")
    final = F.coalesce(F.col("batch") >= final_batch, F.lit(False))
    return steps.select(
        "batch", F.col("group_id").alias("channel"), F.col("start").alias("window_start"),
        F.sum("gain").over(so_far).alias("audience"), final.alias("final"),
    ).where(F.col("batch") != _EARLIER)


def start_live_audience(
    reports: DataFrame,
    paths: StreamPaths,
    settings: AudienceSettings = AudienceSettings(),
    partitions: int = PARTITIONS,
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """Count distinct boxes per channel and window as reports arrive.

    ``reports``: batch, partition, offset, ts, group_id (not null) and mac.  A
    micro-batch may hold several arrival batches, each of them whole; offsets
    rise with arrival.  ``partitions`` is how many partitions the topic has: one that
    has sent nothing yet keeps every window open.

    Written to ``paths.output``: ``counts``, with the windows that changed in each
    arrival batch (see :func:`running_counts`), and ``audience``, a topic that gets the line of each final
    count once, keyed by channel.
    """
    counts, lines, boxes_at, times_at = (f"{paths.output}/{name}" for name in ("counts", "audience", "boxes", "times"))

    def handle(found: DataFrame, batch_id: int) -> None:
        spark = found.sparkSession
        boxes = _carried(spark, boxes_at, batch_id, _BOX)
        times = {r.partition: r.time for r in _carried(spark, times_at, batch_id, _TIME).collect()}
        firsts = materialize(spark, _first_reports(found, boxes, settings.size_ms), "first_reports")
        timed = with_stream_time(firsts, "ts_ms", "partition", "offset")
        if times:
            carried = F.create_map(*(F.lit(x) for pair in times.items() for x in pair))
            timed = timed.withColumn("stream_time", F.greatest("stream_time", F.try_element_at(carried, F.col("partition"))))
        timed = materialize(spark, timed, "timed_reports")
        reached, times = _closing(timed, times, partitions)
        closes_at = F.col("start") + F.lit(settings.close_after_ms)
        counted = timed.where(closes_at > F.col("stream_time")).select("partition", "group_id", "mac", "start", "batch")
        both = counted.unionByName(boxes.withColumn("batch", F.lit(_EARLIER).cast("long")))
        final_batch = _final_batch(reached, closes_at)
        write_batch(both.where(final_batch.isNull()).drop("batch"), boxes_at, batch_id)
        write_batch(spark.createDataFrame(list(times.items()), _TIME).coalesce(1), times_at, batch_id)
        changes = _changes(both, final_batch)
        # Sorted by channel, so that a lookup skips the files and row groups of others.
        write_batch(changes.repartitionByRange("channel", "window_start").sortWithinPartitions("channel", "window_start"), counts, batch_id)
        final = spark.read.schema(COUNT).parquet(batch_folder(counts, batch_id)).where("final")
        end = F.col("window_start") + F.lit(settings.size_ms)
        line = report_line(F.col("channel"), F.col("window_start"), end, F.col("audience"))
        records = final.select(F.col("channel").alias("key"), line.alias("value"), F.timestamp_millis(end).alias("ts"), "batch", "window_start")
        append_batch(records, lines, batch_id, ["batch", "window_start", "key"], partitions)

    return start_batch_writer(reports, paths, handle, trigger)


def audience_changes(spark: SparkSession, output: str) -> DataFrame:
    """Every change of a count that :func:`start_live_audience` has written to ``output``."""
    folder = f"{output}/counts"
    done = [batch_folder(folder, n) for n in batch_numbers(written_folders(spark, folder))]
    return spark.read.schema(COUNT).parquet(*done) if done else spark.createDataFrame([], COUNT)


def running_counts(spark: SparkSession, output: str, channel: str, from_ms: int, to_ms: int) -> DataFrame:
    """One channel's audience so far for windows starting in ``[from_ms, to_ms]``, open ones included.

    Reads the written counts, never the reports.
    """
    own = audience_changes(spark, output).where((F.col("channel") == channel) & F.col("window_start").between(from_ms, to_ms))
    return own.groupBy("window_start").agg(F.max_by("audience", "batch").alias("audience"), F.bool_or("final").alias("final"))
