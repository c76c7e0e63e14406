"""Loading the topics of a table directory in the shape the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tvaudience.config import CLIENT_RECORD, VIEWING_RECORD
from tvaudience.operators.decode import CLIENT_FIELDS, VIEWING_FIELDS, decode_topic
from tvaudience.operators.ingest import CLIENT_JSON, VIEWING_JSON, parse_json_records
from tvaudience.sources.registry import load_registry, schema_ids, writer_schema_id
from tvaudience.sources.topics import read_binary_topic, read_text_topic, table_path

EVENT_JSON = "tv_event_json"
CLIENT_JSON_TOPIC = "tv_client_json"
EVENT_AVRO = "tv_event_avro"
CLIENT_AVRO = "tv_client_avro"
EVENT_BATCHES = "tv_event_batches"
EVENT_VERSIONS = "tv_event_versions"


def registry_ids(spark: SparkSession, tables_dir: str, record: str, registry: list[Row] | None = None) -> list[int]:
    """Schema ids registered for a record name when the job starts, looked up in ``registry`` if that was read already."""
    return schema_ids(registry or load_registry(spark, tables_dir), record)


def writer_id(spark: SparkSession, tables_dir: str, record: str, registry: list[Row] | None = None) -> int:
    """Schema id to write a record with: its latest registered version."""
    return writer_schema_id(registry or load_registry(spark, tables_dir), record)


def decoded_viewing(
    spark: SparkSession, tables_dir: str, streaming: bool = False, registry: list[Row] | None = None
) -> DataFrame:
    """The viewing Avro topic decoded: envelope, ``schema_id``, ``group_id``, ``mac``, ``frame_error``."""
    ids = registry_ids(spark, tables_dir, VIEWING_RECORD, registry)
    raw = read_binary_topic(spark, table_path(tables_dir, EVENT_AVRO), streaming)
    return decode_topic(raw, VIEWING_FIELDS, ids)


def decoded_clients(
    spark: SparkSession, tables_dir: str, streaming: bool = False, registry: list[Row] | None = None
) -> DataFrame:
    """The client Avro changelog decoded, with ``deleted`` for null values."""
    ids = registry_ids(spark, tables_dir, CLIENT_RECORD, registry)
    raw = read_binary_topic(spark, table_path(tables_dir, CLIENT_AVRO), streaming)
    return decode_topic(raw, CLIENT_FIELDS, ids)


def viewing_rows(decoded: DataFrame) -> DataFrame:
    """Decodable viewing records."""
    return decoded.filter(~F.col("deleted") & F.col("frame_error").isNull()).select(
        "partition", "offset", "key", "ts", "schema_id", "group_id", "mac"
    )


def client_changes(decoded: DataFrame) -> DataFrame:
    """Client changes: decodable values and deletes."""
    return decoded.filter(F.col("frame_error").isNull()).select(
        "partition", "offset", "key", "ts", "deleted", "client_id", "mac"
    )


def parsed_viewing_json(
    spark: SparkSession, tables_dir: str, streaming: bool = False, with_idle: bool = False
) -> DataFrame:
    """The raw viewing topic with field texts and ``reason``; ``lkp`` as a number if asked."""
    raw = read_text_topic(spark, table_path(tables_dir, EVENT_JSON), streaming)
    return parse_json_records(raw, VIEWING_JSON, ["lkp"] if with_idle else [])


def parsed_client_json(spark: SparkSession, tables_dir: str, streaming: bool = False) -> DataFrame:
    raw = read_text_topic(spark, table_path(tables_dir, CLIENT_JSON_TOPIC), streaming)
    return parse_json_records(raw, CLIENT_JSON)
