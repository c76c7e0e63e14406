"""Audience shares, client reach, damaged Avro frames and number notations, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tvaudience.operators.decode import VIEWING_FIELDS, decode_topic
from tvaudience.plans import inputs, jobs


def test_client_reach_counts_accounts_behind_boxes(spark, small_dir):
    found = {(r.channel, r.day_start): (r.clients, r.boxes) for r in jobs.client_channel_reach(spark, small_dir).collect()}
    owner = {r.key: r.client_id for r in jobs.current_clients(spark, small_dir).collect() if r.client_id is not None}
    want: dict = {}
    for r in jobs.decode_viewing_avro(spark, small_dir).select("key", "group_id", "mac", F.unix_millis("ts").alias("ms")).collect():
        if r.key is not None and r.group_id is not None and r.mac in owner:
            want.setdefault((r.group_id, r.ms // 86_400_000 * 86_400_000), set()).add(r.mac)
    assert found == {k: (len({owner[m] for m in macs}), len(macs)) for k, macs in want.items()}


def test_any_bytes_decode_or_get_a_reason(spark):
    rng, head = random.Random(3), bytes([0, 0, 0, 0, 41])
    too_long = bytes([2, 0xFE, 0xFF, 0xFF, 0xFF, 0x0F])
    made = {
        b"\x00\xff\x00\x00\x29" + b"\x00\x00": "unknown_schema", b"\x07\xff\xff\xff\xff" + b"\x00\x00": "bad_magic",
        head + too_long: "bad_body", head + b"\x00\x00": None, b"\x00\x01": "short_frame",
    }
    values = [*made, *(head[: rng.randrange(6)] + rng.randbytes(rng.randrange(20)) for _ in range(500))]
    topic = spark.createDataFrame(
        [(0, i, None, bytearray(v), dt.datetime(2026, 1, 5)) for i, v in enumerate(values)], "partition int, offset long, key string, value binary, ts timestamp"
    )
    found = {r.offset: r.frame_error for r in decode_topic(topic, VIEWING_FIELDS, [41]).collect()}
    assert len(found) == len(values)
    assert [found[i] for i in range(len(made))] == list(made.values())


def test_schema_registered_during_the_session_is_accepted(spark, tmp_path):
    def register(*ids):
        schema = '{"type": "record", "name": "Sample", "fields": []}'
        table = pa.table({"schema_id": pa.array(ids, pa.int32()), "subject": ["s"] * len(ids), "version": pa.array(range(len(ids)), pa.int32()), "schema": [schema] * len(ids)})
        pq.write_table(table, tmp_path / "avro_schemas.parquet")

    register(7)
    assert inputs.registry_ids(spark, str(tmp_path), "Sample") == [7]
    register(7, 8)
    spark.catalog.refreshByPath(str(tmp_path))
    assert inputs.registry_ids(spark, str(tmp_path), "Sample") == [7, 8]


def test_client_table_ignores_unfinished_folders(spark, tmp_path):
    from tvaudience.streaming.client_table import CHANGE_SCHEMA, compact, publish_changes, read_current_clients

    table = f"file://{tmp_path}/clients"
    change = lambda offset, client: spark.createDataFrame([("k", offset, 0, dt.datetime(2026, 1, 5), False, client, "k")], CHANGE_SCHEMA)
    assert read_current_clients(spark, table).count() == 0
    publish_changes(change(1, "A"), table, 0)
    publish_changes(change(2, "B"), table, 1)
    compact(spark, table, 1)
    (tmp_path / "clients" / "_snapshots" / "snapshot=5").mkdir()
    (tmp_path / "clients" / "batch_id=6").mkdir()
    assert [r.client_id for r in read_current_clients(spark, table).collect()] == ["B"]
