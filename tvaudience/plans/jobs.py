"""Batch jobs over a directory of topic dumps.

Every job reads whole tables and returns a DataFrame; nothing is collected.
Records are log positions: where a job lists or counts records, copies of one
``(partition, offset)`` are folded after projecting to the needed columns.
Where a job counts distinct boxes, copies and retries cannot change the result
and no extra pass removes them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvaudience.config import (
    AUDIENCE_RECORD,
    CLIENT_RECORD,
    ENRICHED_RECORD,
    VIEWING_RECORD,
    AudienceSettings,
)
from tvaudience.functions.avro import LONG, NULLABLE_LONG, NULLABLE_STRING, STRING, AvroField, encode_frame
from tvaudience.functions.json_text import NULL_VALUE
from tvaudience.operators import audience as aud
from tvaudience.operators.changelog import changes_between, latest_by_key
from tvaudience.operators.decode import decode_versions, frame_errors, with_writer
from tvaudience.operators.dedup import first_per_window
from tvaudience.operators.enrich import client_versions, enrich, enrich_as_of, ownership_periods, with_enriched_value
from tvaudience.operators.enrich import unmatched_boxes as boxes_without_client
from tvaudience.operators.ingest import (
    CLIENT_AVRO,
    client_records,
    drop_inactive,
    error_summary,
    flag_records,
    invalid_records,
    valid_records,
    viewing_records,
)
from tvaudience.operators.reach import add_viewer_sets, reach_buildup
from tvaudience.operators.reach import channel_overlap as shared_boxes
from tvaudience.operators.sessions import viewing_sessions as sessions_of
from tvaudience.operators.switches import channel_switches as switches_between
from tvaudience.operators.viewer_sets import export_sets, import_sets
from tvaudience.plans import inputs
from tvaudience.session import materialize, run_dir
from tvaudience.sources.archive import archive_topic, archived_hours
from tvaudience.sources.registry import load_registry, record_versions, writer_schema_id
from tvaudience.sources.topics import distinct_records, read_binary_topic, read_text_topic, table_path, written_topic
from tvaudience.streaming.live_audience import running_counts

MINUTE = AudienceSettings()
HOURLY = AudienceSettings(size_ms=3_600_000, grace_ms=300_000)
DAY_MS = 86_400_000

AUDIENCE_FIELDS = (
    AvroField("channel", STRING),
    AvroField("audience", LONG),
    AvroField("window_start", STRING),
    AvroField("window_end", STRING),
)


# ---------------------------------------------------------------- topics and ingest


def read_topic_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw viewing topic as keyed text records, one per log position."""
    raw = read_text_topic(spark, table_path(tables_dir, inputs.EVENT_JSON))
    return distinct_records(raw).select("partition", "offset", "key", "value", "ts")


def archive_viewing_topic(spark: SparkSession, tables_dir: str, archive: str | None = None) -> DataFrame:
    """The raw viewing topic filed by hour of record time in ``archive``, and what each hour holds."""
    archive = archive or f"{run_dir(spark, 'viewing_archive')}/topic"
    archive_topic(read_text_topic(spark, table_path(tables_dir, inputs.EVENT_JSON)), archive)
    return archived_hours(spark, archive)


def flag_invalid_viewing_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw viewing report marked valid or invalid, with the reason."""
    return distinct_records(flag_records(inputs.parsed_viewing_json(spark, tables_dir)))


def flag_invalid_client_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw client record marked valid or invalid, with the reason."""
    return distinct_records(flag_records(inputs.parsed_client_json(spark, tables_dir)))


def ingest_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid records per raw JSON topic and reason."""
    events = distinct_records(inputs.parsed_viewing_json(spark, tables_dir).select("partition", "offset", "reason"))
    clients = distinct_records(inputs.parsed_client_json(spark, tables_dir).select("partition", "offset", "reason"))
    return error_summary(events, inputs.EVENT_JSON).unionByName(error_summary(clients, inputs.CLIENT_JSON_TOPIC))


def ingest_viewing_events_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid viewing reports as typed records keyed by MAC with framed Avro values."""
    sid = inputs.writer_id(spark, tables_dir, VIEWING_RECORD)
    valid = valid_records(inputs.parsed_viewing_json(spark, tables_dir))
    return viewing_records(distinct_records(valid.select("partition", "offset", "ts", "group_id", "mac")), sid)


def ingest_client_records_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid client records under the producer's key with framed Avro values."""
    sid = inputs.writer_id(spark, tables_dir, CLIENT_RECORD)
    valid = valid_records(inputs.parsed_client_json(spark, tables_dir))
    return client_records(distinct_records(valid.select("partition", "offset", "key", "ts", "client_id", "mac")), sid)


def filter_inactive_devices(spark: SparkSession, tables_dir: str, inactivity_ms: int = 600_000) -> DataFrame:
    """Valid viewing reports from boxes that were not idle."""
    valid = valid_records(inputs.parsed_viewing_json(spark, tables_dir, with_idle=True))
    kept = drop_inactive(valid, "lkp", inactivity_ms)
    return distinct_records(kept.select("partition", "offset", "ts", "group_id", "mac", "lkp"))


# ---------------------------------------------------------------- Avro topics


def set_aside(spark: SparkSession, rejects: str | None, decoded: dict[str, DataFrame]) -> None:
    """Write the undecodable records of the named topics to ``rejects``, each once, with the failing check."""
    if rejects is not None:
        errors = [distinct_records(frame_errors(rows, topic)) for topic, rows in decoded.items()]
        written_topic(spark, reduce(DataFrame.unionByName, errors), rejects)


def decode_viewing_avro(spark: SparkSession, tables_dir: str, rejects: str | None = None) -> DataFrame:
    """The Avro viewing topic as typed rows; undecodable records go to ``rejects`` with the reason."""
    decoded = inputs.decoded_viewing(spark, tables_dir)
    set_aside(spark, rejects, {inputs.EVENT_AVRO: decoded})
    return distinct_records(inputs.viewing_rows(decoded))


def decode_client_avro(spark: SparkSession, tables_dir: str, rejects: str | None = None) -> DataFrame:
    """The Avro client changelog as typed change rows, deletes flagged; undecodable records go to ``rejects``."""
    decoded = inputs.decoded_clients(spark, tables_dir)
    set_aside(spark, rejects, {inputs.CLIENT_AVRO: decoded})
    return distinct_records(inputs.client_changes(decoded))


def avro_frame_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of both Avro topics whose non-null value does not decode."""
    ev = frame_errors(inputs.decoded_viewing(spark, tables_dir), inputs.EVENT_AVRO)
    cl = frame_errors(inputs.decoded_clients(spark, tables_dir), inputs.CLIENT_AVRO)
    return distinct_records(ev).unionByName(distinct_records(cl))


def current_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client changelog folded into one current record per box key."""
    changes = inputs.client_changes(inputs.decoded_clients(spark, tables_dir))
    return latest_by_key(changes).select("key", "client_id", "mac", "ts", "partition", "offset")


def repair_client_topic(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    """The changes that bring the typed client topic in line with the raw JSON one, deletes included.

    They are written to ``topic`` as keyed Avro records; a delete has a null value.
    """
    parsed = inputs.parsed_client_json(spark, tables_dir)
    usable = parsed.where(F.col("reason").isNull() | (F.col("reason") == NULL_VALUE))
    raw = usable.select("key", "offset", "partition", F.col("reason").isNotNull().alias("deleted"), "client_id", "mac")
    typed = inputs.client_changes(inputs.decoded_clients(spark, tables_dir)).drop("ts")
    changes = changes_between(latest_by_key(raw), latest_by_key(typed), ["client_id", "mac"])
    frame = encode_frame(inputs.writer_id(spark, tables_dir, CLIENT_RECORD), CLIENT_AVRO, [F.col("client_id"), F.col("mac")])
    records = changes.withColumn("value", F.when(F.col("change") == "upsert", frame))
    return written_topic(spark, records, topic).select("key", "change", "client_id", "mac")


VERSIONED_FIELDS = (AvroField("group_id", NULLABLE_STRING), AvroField("mac", NULLABLE_STRING), AvroField("lkp", NULLABLE_LONG))


def upgrade_viewing_topic(
    spark: SparkSession, tables_dir: str, topic: str | None = None, rejects: str | None = None
) -> DataFrame:
    """Viewing records of several schema versions, rewritten under the newest one.

    The records go to ``topic`` with their key and time, undecodable ones to
    ``rejects`` with the reason.
    """
    registry = spark.read.parquet(table_path(tables_dir, "viewing_schemas"))
    versions = record_versions(registry, {"groupId": "group_id"})
    newest, fields = list(versions.items())[-1]
    raw = read_binary_topic(spark, table_path(tables_dir, inputs.EVENT_VERSIONS))
    # Stored by writer schema, so that decoding a version reads its own records only.
    stored = materialize(spark, with_writer(distinct_records(raw), versions), "versioned_reports", "writer")
    decoded = decode_versions(stored, versions, VERSIONED_FIELDS)
    failed = decoded.where("frame_error is not null")
    written_topic(spark, failed.select("partition", "offset", "schema_id", F.col("frame_error").alias("reason")), rejects)
    upgraded = decoded.where("frame_error is null").select(
        "partition", "offset", "key", "ts", F.col("schema_id").cast("long").alias("writer_schema_id"), "group_id", "mac", "lkp",
        encode_frame(newest, fields, [F.col(f.column) for f in fields]).alias("value"),
    )
    return written_topic(spark, upgraded, topic)


# ---------------------------------------------------------------- enrichment


def enrich_viewing_events(
    spark: SparkSession, tables_dir: str, topic: str | None = None, rejects: str | None = None
) -> DataFrame:
    """Viewing records tagged with the client currently owning their box, written to ``topic`` under their key.

    Undecodable records of both topics go to ``rejects`` with the reason.
    """
    registry = load_registry(spark, tables_dir)
    events, clients = (read(spark, tables_dir, registry=registry) for read in (inputs.decoded_viewing, inputs.decoded_clients))
    set_aside(spark, rejects, {inputs.EVENT_AVRO: events, inputs.CLIENT_AVRO: clients})
    views = distinct_records(inputs.viewing_rows(events).select("partition", "offset", "key", "ts", "mac"))
    enriched = enrich(views, _client_table(spark, clients))
    return written_topic(spark, with_enriched_value(enriched, writer_schema_id(registry, ENRICHED_RECORD)), topic)


def _client_table(spark: SparkSession, decoded: DataFrame) -> DataFrame:
    """The current clients, written first: only a join with stored rows can split a busy box over tasks."""
    return materialize(spark, latest_by_key(inputs.client_changes(decoded)), "client_table")


def client_channel_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct client accounts and boxes per channel and UTC day, of boxes that a client owns.

    Reports are folded to one row per channel, day and box before the join.
    """
    views = inputs.viewing_rows(inputs.decoded_viewing(spark, tables_dir)).where("key is not null and group_id is not null and mac is not null")
    day = F.unix_millis("ts") - F.pmod(F.unix_millis("ts"), F.lit(DAY_MS))
    boxes = views.select("group_id", day.alias("day_start"), "mac").distinct()
    owners = _client_table(spark, inputs.decoded_clients(spark, tables_dir)).where("client_id is not null").select(F.col("key").alias("mac"), "client_id")
    return (
        boxes.join(owners, "mac")
        .groupBy(F.col("group_id").alias("channel"), "day_start")
        .agg(F.count_distinct("client_id").alias("clients"), F.count(F.lit(1)).alias("boxes"))
    )


def client_ownership_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which account owned each box from when to when."""
    return ownership_periods(inputs.client_changes(inputs.decoded_clients(spark, tables_dir)))


def unmatched_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boxes whose reports the enrichment drops, and the client key that would match but for its spelling."""
    registry = load_registry(spark, tables_dir)
    views = inputs.viewing_rows(inputs.decoded_viewing(spark, tables_dir, registry=registry))
    events = distinct_records(views.select("partition", "offset", "key", "ts", "mac"))
    return boxes_without_client(events, _client_table(spark, inputs.decoded_clients(spark, tables_dir, registry=registry)))


def enrich_events_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewing records tagged with the client version current at their own record time."""
    events = distinct_records(
        inputs.viewing_rows(inputs.decoded_viewing(spark, tables_dir)).select("partition", "offset", "key", "ts", "mac")
    )
    changes = inputs.client_changes(inputs.decoded_clients(spark, tables_dir))
    return enrich_as_of(events, materialize(spark, client_versions(changes), "client_versions"))


def enrich_viewing_json(spark: SparkSession, tables_dir: str, rejects: str | None = None) -> DataFrame:
    """Raw JSON viewing reports tagged with their client, straight from both raw topics.

    Invalid records of both topics go to ``rejects`` with the reason.
    """
    reports, changes = inputs.parsed_viewing_json(spark, tables_dir), inputs.parsed_client_json(spark, tables_dir)
    if rejects is not None:
        bad = [
            distinct_records(invalid_records(rows).select(F.lit(topic).alias("topic"), "partition", "offset", "reason"))
            for topic, rows in ((inputs.EVENT_JSON, reports), (inputs.CLIENT_JSON_TOPIC, changes))
        ]
        written_topic(spark, bad[0].unionByName(bad[1]), rejects)
    events = distinct_records(valid_records(reports))
    clients = valid_records(changes).withColumn("deleted", F.lit(False))
    table = materialize(spark, latest_by_key(clients), "client_table")
    return enrich(events, table, require_key=False).select("partition", "offset", "ts", "client_mac", "iptv_mac", "client_id")


# ---------------------------------------------------------------- audience


def channel_switches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often boxes moved from one channel straight to another, and how many boxes did."""
    views = inputs.viewing_rows(inputs.decoded_viewing(spark, tables_dir)).where("group_id is not null and mac is not null")
    return switches_between(distinct_records(views.select("partition", "offset", "ts", "group_id", "mac")))


def viewing_sessions(spark: SparkSession, tables_dir: str, gap_ms: int = 600_000) -> DataFrame:
    """How long each box stayed on a channel: its reports joined into sessions."""
    views = inputs.viewing_rows(inputs.decoded_viewing(spark, tables_dir)).where("group_id is not null and mac is not null")
    return sessions_of(views, gap_ms)


def channel_reach_buildup(spark: SparkSession, tables_dir: str, sets: str | None = None) -> DataFrame:
    """How each channel's exact daily reach builds up by hour; the viewer sets stay in ``sets`` for longer periods."""
    sets = sets or run_dir(spark, "viewer_sets")
    add_viewer_sets(inputs.viewing_rows(inputs.decoded_viewing(spark, tables_dir)), sets)
    return reach_buildup(spark, sets)


def channel_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boxes that every two channels share per UTC day."""
    return shared_boxes(inputs.viewing_rows(inputs.decoded_viewing(spark, tables_dir)))


def audience_distinct_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct boxes per channel and minute over all decodable records."""
    views = inputs.viewing_rows(inputs.decoded_viewing(spark, tables_dir))
    return aud.distinct_viewers(views, MINUTE.size_ms)


def daily_channel_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct boxes per channel and UTC day."""
    views = inputs.viewing_rows(inputs.decoded_viewing(spark, tables_dir))
    return aud.distinct_viewers(views, DAY_MS, out="reach")


def daily_reach_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct boxes per channel and UTC day, from sketches."""
    views = inputs.viewing_rows(inputs.decoded_viewing(spark, tables_dir))
    return aud.approx_viewers(views, DAY_MS, out="reach_estimate")


def channel_reach_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated hourly and daily reach per channel, merged from per-minute viewer sketches.

    One pass builds a sketch per channel and minute; hours and days are
    unions of those sketches, so longer windows never rescan the reports.
    """
    views = inputs.viewing_rows(inputs.decoded_viewing(spark, tables_dir))
    minutes = materialize(spark, aud.viewer_sketches(views, MINUTE.size_ms), "minute_sketches")
    return aud.reach_rollup(minutes, 3_600_000, "hour").unionByName(aud.reach_rollup(minutes, DAY_MS, "day"))


def windowed_view_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewing records per channel and minute, repeats included."""
    views = inputs.viewing_rows(inputs.decoded_viewing(spark, tables_dir))
    records = distinct_records(views.select("partition", "offset", "group_id", "ts"))
    return aud.view_counts(records, MINUTE.size_ms)


def dedup_within_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first record of each channel and box per minute."""
    views = inputs.viewing_rows(inputs.decoded_viewing(spark, tables_dir)).drop("schema_id")
    kept = first_per_window(views, ["group_id", "mac"], MINUTE.size_ms)
    return kept.select(
        "partition", "offset", "key", "ts", "group_id", "mac",
        F.timestamp_millis("window_start_ms").alias("window_start"),
    )


def dedup_null_id_passthrough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first record of each box per minute; records without a box all pass."""
    views = inputs.viewing_rows(inputs.decoded_viewing(spark, tables_dir)).drop("schema_id")
    kept = first_per_window(views, ["mac"], MINUTE.size_ms, keep_null_ids=True)
    return kept.select(
        "partition", "offset", "key", "ts", "group_id", "mac",
        F.timestamp_millis("window_start_ms").alias("window_start"),
    )


def _replayed(spark: SparkSession, tables_dir: str, settings: AudienceSettings) -> DataFrame:
    """Kept records with the late-data rule applied.

    The kept records are written once to the shared folder: the replay reads
    them three times (rows, chunk maxima, last record time), and the topic is
    decoded and shuffled only once.
    """
    views = inputs.viewing_rows(inputs.decoded_viewing(spark, tables_dir))
    kept = materialize(spark, aud.kept_records(views, settings), "kept_records")
    return aud.replay_kept(kept, settings)


def audience_report(
    spark: SparkSession, tables_dir: str, settings: AudienceSettings = MINUTE, topic: str | None = None, rejects: str | None = None
) -> DataFrame:
    """Distinct boxes per channel per closed window, late reports dropped; the lines go to ``topic`` keyed by channel.

    Undecodable records go to ``rejects`` with the reason.
    """
    if rejects is not None:
        set_aside(spark, rejects, {inputs.EVENT_AVRO: inputs.decoded_viewing(spark, tables_dir)})
    report = aud.closed_audience(_replayed(spark, tables_dir, settings), settings)
    lines = written_topic(spark, report.withColumnsRenamed({"channel": "key", "line": "value"}), topic)
    return lines.withColumnsRenamed({"key": "channel", "value": "line"})


def audience_share(spark: SparkSession, tables_dir: str, settings: AudienceSettings = MINUTE) -> DataFrame:
    """Each channel's share of all active boxes per closed window."""
    return aud.audience_share(_replayed(spark, tables_dir, settings), settings)


def audience_report_records(
    spark: SparkSession, tables_dir: str, settings: AudienceSettings = MINUTE, topic: str | None = None
) -> DataFrame:
    """The closed-window audience as typed records with framed Avro values, written to ``topic`` keyed by channel."""
    sid = inputs.writer_id(spark, tables_dir, AUDIENCE_RECORD)
    report = aud.closed_audience(_replayed(spark, tables_dir, settings), settings)
    recs = report.select(
        "channel",
        "audience",
        F.col("window_start").cast("string").alias("window_start"),
        F.col("window_end").cast("string").alias("window_end"),
    )
    framed = recs.withColumn("value", encode_frame(sid, AUDIENCE_FIELDS, [F.col(f.column) for f in AUDIENCE_FIELDS]))
    records = written_topic(spark, framed.withColumnRenamed("channel", "key"), topic)
    return records.withColumnRenamed("key", "channel")


def audience_replay_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly replay of the audience count, marking final windows."""
    counts = aud.counted_audience(_replayed(spark, tables_dir, HOURLY), HOURLY)
    return counts.select("channel", F.col("window_start_ms").alias("window_start"), "audience", "closed")


def late_viewing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the audience report drops as late, with the stream time that made them late."""
    return aud.late_rows(_replayed(spark, tables_dir, MINUTE))


def provisional_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running audience of windows still open at the end of the data."""
    return aud.provisional_audience(_replayed(spark, tables_dir, MINUTE), MINUTE)


# One channel and hour of the broadcast day: 239.100.0.1 from 18:00 to 19:00 UTC, 2026-11-02.
RANGE_CHANNEL = "239.100.0.1"
RANGE_FROM_MS = 1_793_642_400_000
RANGE_TO_MS = 1_793_646_000_000


def audience_range_lookup(
    spark: SparkSession,
    tables_dir: str,
    channel: str = RANGE_CHANNEL,
    from_ms: int = RANGE_FROM_MS,
    to_ms: int = RANGE_TO_MS,
    live: str | None = None,
) -> DataFrame:
    """One channel's per-minute counted audience for windows starting in a time range, open ones included.

    With ``live``, the output folder of a live audience stream, its counts so far are looked up
    there and the topic is not read.
    """
    if live is not None:
        counts = running_counts(spark, live, channel, from_ms, to_ms)
        return counts.select("window_start", (F.col("window_start") + MINUTE.size_ms).alias("window_end"), "audience")
    return aud.audience_between(_replayed(spark, tables_dir, MINUTE), MINUTE, channel, from_ms, to_ms)


# ---------------------------------------------------------------- viewer sets


def viewer_sets_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and minute, the packed set of boxes that watched it."""
    views = inputs.viewing_rows(inputs.decoded_viewing(spark, tables_dir))
    return export_sets(views, MINUTE.size_ms)


def viewer_sets_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed viewer sets expanded to one row per member."""
    packed = spark.read.parquet(table_path(tables_dir, "packed_viewer_sets"))
    return import_sets(packed)
