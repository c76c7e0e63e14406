"""Streaming jobs over viewing reports that arrive in numbered batches.

Each job drains ``tv_event_batches`` and returns what it wrote, read back as a
table.  Given the same :class:`StreamPaths` again it resumes from its checkpoint
with the batches that came since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tvaudience.config import VIEWING_RECORD, AudienceSettings
from tvaudience.functions.time import epoch_ms, window_start_ms
from tvaudience.operators.decode import VIEWING_FIELDS, decode_topic
from tvaudience.operators.enrich import client_versions, owner_changed, with_owner_at
from tvaudience.plans import inputs
from tvaudience.session import materialize, written_folders
from tvaudience.sources.topic_log import PARTITIONS, append_batch, read_log
from tvaudience.sources.topics import BINARY_ENVELOPE, batch_folder, batch_numbers, distinct_records, read_topic, table_path
from tvaudience.streaming.live_audience import audience_changes, start_live_audience
from tvaudience.streaming.runner import StreamPaths, Trigger, await_all, read_batches, start_batch_writer, write_batch

MINUTE = AudienceSettings()
HOUR_MS = 3_600_000

#: Arrival batches are cut every two hours, the first one at midnight UTC of 2026-11-02.
FIRST_BATCH_MS = 1_793_577_600_000
BATCH_MS = 2 * HOUR_MS


def arriving_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stream of decodable reports: envelope, ``batch``, ``group_id``, ``mac`` and the framed ``value``."""
    schema = T.StructType([*BINARY_ENVELOPE.fields, T.StructField("batch", T.LongType())])
    raw = read_topic(spark, table_path(tables_dir, inputs.EVENT_BATCHES), schema, True).withColumn("frame", F.col("value"))
    decoded = decode_topic(raw, VIEWING_FIELDS, inputs.registry_ids(spark, tables_dir, VIEWING_RECORD))
    rows = decoded.where("not deleted and frame_error is null").withColumnRenamed("frame", "value")
    return rows.select("batch", "partition", "offset", "key", "ts", "group_id", "mac", "value")


def live_audience_stream(
    spark: SparkSession, tables_dir: str, settings: AudienceSettings = MINUTE, paths: StreamPaths | None = None,
    partitions: int = PARTITIONS, trigger: Trigger = Trigger(),
) -> DataFrame:
    """Each window's audience whenever it grew or became final, by arrival batch; late reports dropped exactly."""
    paths = paths or StreamPaths.fresh(spark, "live_audience_stream")
    reports = arriving_reports(spark, tables_dir).where("group_id is not null").drop("key", "value")
    await_all(start_live_audience(reports, paths, settings, partitions, trigger))
    return audience_changes(spark, paths.output)


# ---------------------------------------------------------------- reports re-published by channel


_SEEN = "group_id string, mac string, start long, hour long"


def start_channel_topic(
    reports: DataFrame, paths: StreamPaths, size_ms: int = MINUTE.size_ms, partitions: int = PARTITIONS, trigger: Trigger = Trigger()
) -> StreamingQuery:
    """Publish the first report of each channel, box and window in a topic keyed by channel.

    ``reports``: those of :func:`arriving_reports` with a channel.  What was published
    is kept by hour of record time, and a micro-batch reads only the hours that it
    has reports of, however late they come.
    """
    topic, seen_at = f"{paths.output}/topic", f"{paths.output}/seen"

    def handle(found: DataFrame, batch_id: int) -> None:
        spark = found.sparkSession
        start = window_start_ms(epoch_ms(F.col("ts")), size_ms)
        first = F.min(F.struct("batch", F.col("offset").alias("source_offset"), F.col("partition").alias("source_partition"), "ts", "value"))
        firsts = found.groupBy("group_id", "mac", start.alias("start")).agg(first.alias("first"))
        hour = F.col("start") - F.pmod("start", F.lit(HOUR_MS))
        firsts = materialize(spark, firsts.select("group_id", "mac", "start", hour.alias("hour"), "first.*"), "first_reports")
        published = [batch_folder(seen_at, n) for n in batch_numbers(written_folders(spark, seen_at)) if n < batch_id]
        new = firsts
        if published:
            # One number for each hour that the micro-batch has reports of.
            hours = [r.hour for r in firsts.select("hour").distinct().collect()]
            seen = spark.read.schema(_SEEN).option("basePath", seen_at).parquet(*published).where(F.col("hour").isin(hours)).alias("s")
            new = firsts.alias("f").join(
                seen, F.expr("f.group_id = s.group_id and f.start = s.start and f.mac <=> s.mac"), "left_anti"
            )
        keyed = new.withColumnRenamed("group_id", "key").drop("hour", "start")
        append_batch(keyed, topic, batch_id, ["batch", "source_offset", "source_partition"], partitions)
        new.select("group_id", "mac", "start", "hour").write.mode("overwrite").partitionBy("hour").parquet(batch_folder(seen_at, batch_id))

    return start_batch_writer(reports, paths, handle, trigger)


def viewing_by_channel_topic(
    spark: SparkSession, tables_dir: str, size_ms: int = MINUTE.size_ms, paths: StreamPaths | None = None, trigger: Trigger = Trigger()
) -> DataFrame:
    """Each box's first report per channel and minute as a topic keyed by channel, with its place in that topic."""
    paths = paths or StreamPaths.fresh(spark, "viewing_by_channel_topic")
    await_all(start_channel_topic(arriving_reports(spark, tables_dir).where("group_id is not null"), paths, size_ms, trigger=trigger))
    return read_log(spark, f"{paths.output}/topic").select(
        "source_partition", "source_offset", "key", "mac", "ts", "value", "partition", "offset"
    )


# ---------------------------------------------------------------- corrections of the live enrichment


CORRECTION = "batch long, partition int, offset long, mac string, ts timestamp, used_client_id string, client_id string"


def start_enrichment_corrections(
    reports: DataFrame, owners: str, paths: StreamPaths, first_ms: int = FIRST_BATCH_MS, batch_ms: int = BATCH_MS, trigger: Trigger = Trigger()
) -> StreamingQuery:
    """Find reports whose box changed hands between the start of their arrival batch and their own time.

    ``owners`` is a stored table of :func:`client_versions`.  The version of the client
    table that an arrival batch used is the state at the batch's start; ``versions``
    beside the corrections records it, and a repeated micro-batch uses what was recorded.
    """
    versions_at, found_at = f"{paths.output}/versions", f"{paths.output}/corrections"

    def handle(found: DataFrame, batch_id: int) -> None:
        spark = found.sparkSession
        rows = materialize(spark, distinct_records(found.select("batch", "partition", "offset", "mac", "ts")), "arrived_reports")
        if batch_id not in batch_numbers(written_folders(spark, versions_at)):
            start = F.timestamp_millis(F.lit(first_ms) + F.col("batch") * batch_ms)
            used = rows.select("batch").distinct().select("batch", start.alias("version"), F.lit(owners).alias("client_table"))
            write_batch(used, versions_at, batch_id)
        # One row for each arrival batch.
        used = spark.read.parquet(batch_folder(versions_at, batch_id)).select("batch", "version")
        history = spark.read.parquet(owners)
        moved = owner_changed(rows.join(F.broadcast(used), "batch"), history, "version", "ts")
        both = with_owner_at(with_owner_at(moved, history, "version", "used_client_id"), history, "ts", "client_id")
        wrong = both.where(~F.col("used_client_id").eqNullSafe(F.col("client_id")))
        write_batch(wrong.select("batch", "partition", "offset", "mac", "ts", "used_client_id", "client_id"), found_at, batch_id)

    return start_batch_writer(reports, paths, handle, trigger)


def enrichment_corrections(
    spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None, trigger: Trigger = Trigger()
) -> DataFrame:
    """Reports that the live enrichment gave the account owning the box when their batch began, with the right one."""
    paths = paths or StreamPaths.fresh(spark, "enrichment_corrections")
    owners = f"{paths.output}/owners"
    done = batch_numbers(written_folders(spark, owners))
    history = batch_folder(owners, done[-1] + 1 if done else 0)
    client_versions(inputs.client_changes(inputs.decoded_clients(spark, tables_dir))).write.mode("overwrite").parquet(history)
    reports = arriving_reports(spark, tables_dir).where("key is not null and mac is not null")
    await_all(start_enrichment_corrections(reports, history, paths, trigger=trigger))
    return read_batches(spark, f"{paths.output}/corrections", CORRECTION)
