"""Streaming jobs: results equal their batch restatements, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from tests.compare import assert_same_rows
from tvaudience.plans import duckdb_sql as q
from tvaudience.plans import inputs
from tvaudience.streaming.runner import StreamPaths


def _split_by_offset(src: str, dest: str, slices: int) -> list[str]:
    """Write a topic as several files, each a range of offsets (arrival order within a partition)."""
    table = pq.read_table(src)
    offsets = table.column("offset").to_pylist()
    top = max(offsets) + 1
    paths = []
    for k in range(slices):
        lo, hi = top * k // slices, top * (k + 1) // slices
        mask = [lo <= o < hi for o in offsets]
        path = os.path.join(dest, f"slice-{k:03d}.parquet")
        pq.write_table(table.filter(mask), path)
        paths.append(path)
    return paths


def test_client_table_compaction_keeps_the_fold(spark, tmp_path):
    import datetime as dt

    from tvaudience.streaming.client_table import compact, publish_changes, read_current_clients

    table = str(tmp_path / "clients")
    t = dt.datetime(2026, 11, 2)
    schema = "key string, offset long, partition int, ts timestamp, deleted boolean, client_id string, mac string"
    batches = [
        [("k1", 0, 0, t, False, "A", "k1"), ("k2", 1, 0, t, False, "B", "k2")],
        [("k1", 2, 0, t, True, None, None), ("k2", 3, 0, t, False, "B2", "k2")],
        [("k3", 4, 0, t, False, "C", "k3")],
        [("k1", 5, 0, t, False, "A2", "k1")],
    ]

    def current():
        return sorted((r.key, r.client_id) for r in read_current_clients(spark, table).collect())

    for i, rows in enumerate(batches[:3]):
        publish_changes(spark.createDataFrame(rows, schema), table, i)
    before = current()
    compact(spark, table, 1)
    assert current() == before == [("k2", "B2"), ("k3", "C")]
    publish_changes(spark.createDataFrame(batches[3], schema), table, 3)
    assert current() == [("k1", "A2"), ("k2", "B2"), ("k3", "C")]


def test_client_table_stream_compacts_as_it_goes(spark, odd_dir, tmp_path):
    from tvaudience.plans import inputs
    from tvaudience.streaming.client_table import read_current_clients, start_client_table
    from tvaudience.streaming.runner import await_all

    src = pq.read_table(os.path.join(odd_dir, "tv_client_avro.parquet"))
    topic = tmp_path / "topic"
    topic.mkdir()
    step = src.num_rows // 4 + 1
    for k in range(4):
        pq.write_table(src.slice(k * step, step), topic / f"part-{k}.parquet")
    ids = inputs.registry_ids(spark, odd_dir, "Client")
    from tvaudience.operators.decode import CLIENT_FIELDS, decode_topic
    from tvaudience.sources.topics import BINARY_ENVELOPE, read_topic

    changes = inputs.client_changes(decode_topic(read_topic(spark, str(topic), BINARY_ENVELOPE, True, 1), CLIENT_FIELDS, ids))
    paths = StreamPaths(output=str(tmp_path / "table"), checkpoint=str(tmp_path / "ck"))
    await_all(start_client_table(changes, paths, compact_every=2))
    assert sorted(os.listdir(tmp_path / "table" / "_snapshots")) == ["snapshot=1", "snapshot=3"]
    got = read_current_clients(spark, paths.output).select("key", "client_id", "mac", "ts", "partition", "offset")
    assert_same_rows(got, odd_dir, q.CURRENT_CLIENTS_SQL)


def test_first_result_of_a_record_stays(spark, tmp_path):
    from tvaudience.streaming.runner import read_first_written, write_batch

    schema = "partition int, offset long, client_id string"
    out = str(tmp_path / "enriched")
    write_batch(spark.createDataFrame([(0, 1, "B"), (0, 2, None)], schema), out, 0)
    write_batch(spark.createDataFrame([(0, 1, "A"), (0, 2, "A"), (1, 1, "A")], schema), out, 10)
    write_batch(spark.createDataFrame([(1, 1, "C")], schema), out, 11)
    got = sorted(tuple(r) for r in read_first_written(spark, out).collect())
    assert got == [(0, 1, "B"), (0, 2, None), (1, 1, "A")]


def test_only_records_written_twice_are_grouped(spark, tmp_path):
    from tvaudience.streaming.runner import read_first_written, write_batch

    out = str(tmp_path / "enriched")
    write_batch(spark.range(100).selectExpr("0 partition", "id offset", "'A' client_id"), out, 0)
    write_batch(spark.range(99, 200).selectExpr("0 partition", "id offset", "'B' client_id"), out, 1)
    rows = read_first_written(spark, out)
    assert sorted((r.offset, r.client_id) for r in rows.collect()) == [(n, "A" if n < 100 else "B") for n in range(200)]
    plan = rows._jdf.queryExecution().toString()
    assert "LeftAnti, BuildRight" in plan and "SortMergeJoin" not in plan
