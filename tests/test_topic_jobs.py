"""Channel switches, late-report streams, client repairs and topic upgrades against a plain reading of the records."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.compare import normalized_rows, spark_frame
from tests.conftest import data_root
from tvaudience.operators.switches import channel_switches
from tvaudience.plans import jobs

TEXTS = ("string", "string")


def records(folder, table):
    rows = pq.read_table(os.path.join(data_root(), folder, f"{table}.parquet")).to_pylist()
    return list({(r["partition"], r["offset"]): r for r in rows}.values())


def varint(body, at):
    raw = shift = 0
    while True:
        byte = body[at]
        raw, at, shift = raw | (byte & 127) << shift, at + 1, shift + 7
        if byte < 128:
            return (raw >> 1) ^ -(raw & 1), at


def decoded(value, versions):
    """(schema id, field values) of a framed value, or None."""
    if value is None or len(value) < 5 or value[0] or int.from_bytes(value[1:5], "big") not in versions:
        return None
    schema_id, at, fields = int.from_bytes(value[1:5], "big"), 5, []
    try:
        for kind in versions[schema_id]:
            branch, at = varint(value, at)
            if branch == 0:
                fields.append(None)
                continue
            number, at = varint(value, at)
            if kind == "string":
                if at + number > len(value):
                    return None
                number, at = value[at : at + number].decode(), at + number
            fields.append(number)
    except IndexError:
        return None
    return schema_id, fields


def millis(ts):
    return int(pd.Timestamp(ts).value // 1_000_000)


def same(got, rows):
    want = pd.DataFrame(rows, columns=got.columns, dtype=object)
    assert normalized_rows(spark_frame(got), got.columns) == normalized_rows(want, got.columns)


def switches(reports):
    """reports: (mac, order, channel)."""
    count, boxes, before = defaultdict(int), defaultdict(set), {}
    for mac, _, channel in sorted(reports):
        if before.get(mac, channel) != channel:
            count[before[mac], channel] += 1
            boxes[before[mac], channel].add(mac)
        before[mac] = channel
    return [(*pair, n, len(boxes[pair])) for pair, n in count.items()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_channel_switches(spark, folder):
    reports = []
    for r in records(folder, "tv_event_avro"):
        found = decoded(r["value"], {41: TEXTS})
        if found and None not in found[1]:
            reports.append((found[1][1], (r["ts"], r["offset"], r["partition"]), found[1][0]))
    same(jobs.channel_switches(spark, os.path.join(data_root(), folder)), switches(reports))


def test_switches_over_short_stretches(spark):
    start = dt.datetime(2026, 1, 1)
    rows = [("m" + str(i % 3), "c" + str(i * i % 5), start + dt.timedelta(seconds=i * i * 7 % 400), i, 0) for i in range(90)]
    views = spark.createDataFrame(rows, "mac string, group_id string, ts timestamp, offset long, partition int")
    want = switches([(m, (t, o, p), c) for m, c, t, o, p in rows])
    for stretch in (1, 20_000, 10_000_000):
        same(channel_switches(views, stretch), want)


def late_rows(folder):
    batches, rows, clock = defaultdict(list), [], None
    for r in records(folder, "tv_event_batches"):
        found = decoded(r["value"], {41: TEXTS})
        if found and found[1][0] is not None:
            batches[r["batch"]].append((r, found[1]))
    for batch in sorted(batches):
        for r, (channel, mac) in batches[batch]:
            at = millis(r["ts"])
            start = at - at % 60_000
            if clock is not None and start + 65_000 <= clock:
                rows.append((batch, r["partition"], r["offset"], channel, mac, r["ts"], start, clock, clock - at))
        clock = max([millis(r["ts"]) for r, _ in batches[batch]] + ([] if clock is None else [clock]))
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_upgrade_viewing_topic(spark, folder, tmp_path):
    versions = {41: TEXTS, 51: ("string", "string", "string", "long"), 52: ("string", "string", "long")}
    names = {41: ("group_id", "mac"), 51: ("group_id", "mac", "shw", "lkp"), 52: ("mac", "group_id", "lkp")}
    want, failed = {}, set()
    for r in records(folder, "tv_event_versions"):
        found = decoded(r["value"], versions)
        if found:
            fields = dict(zip(names[found[0]], found[1], strict=True))
            want[r["partition"], r["offset"]] = (r["key"], found[0], fields["group_id"], fields["mac"], fields.get("lkp"))
        elif r["value"] is not None:
            failed.add((r["partition"], r["offset"]))
    tables = os.path.join(data_root(), folder)
    got = jobs.upgrade_viewing_topic(spark, tables, str(tmp_path / "topic"), str(tmp_path / "rejects")).collect()
    assert len(got) == len(want)
    for r in got:
        key, writer, group_id, mac, lkp = want[r.partition, r.offset]
        assert (r.key, r.writer_schema_id, r.group_id, r.mac, r.lkp) == (key, writer, group_id, mac, lkp)
        assert decoded(bytes(r.value), versions) == (52, [mac, group_id, lkp])
    rejects = spark.read.parquet(str(tmp_path / "rejects")).collect()
    assert {(r.partition, r.offset) for r in rejects} == failed and all(r.reason for r in rejects)


def json_text(value):
    if isinstance(value, str):
        return value
    return "" if isinstance(value, (dict, list)) else json.dumps(value)


def latest(changes):
    """changes: (order, key, fields or None)."""
    table = {key: fields for _, key, fields in sorted(changes, key=lambda c: c[0])}
    return {key: fields for key, fields in table.items() if fields}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repair_client_topic(spark, folder, tmp_path):
    raw, typed = [], []
    for r in records(folder, "tv_client_json"):
        fields = None
        if r["value"] is not None:
            try:
                value, _ = json.JSONDecoder().raw_decode(r["value"].lstrip())
                fields = json_text(value["clientId"]), json_text(value["mac"])
            except (ValueError, KeyError, TypeError):
                continue
        if r["key"] is not None:
            raw.append(((r["offset"], r["partition"]), r["key"], fields))
    for r in records(folder, "tv_client_avro"):
        found = decoded(r["value"], {42: TEXTS})
        if r["key"] is not None and (found or r["value"] is None):
            typed.append(((r["offset"], r["partition"]), r["key"], tuple(found[1]) if found else None))
    raw, typed = latest(raw), latest(typed)
    want = [(k, "upsert", *v) for k, v in raw.items() if typed.get(k) != v] + [(k, "delete", None, None) for k in typed if k not in raw]
    topic = str(tmp_path / "topic")
    same(jobs.repair_client_topic(spark, os.path.join(data_root(), folder), topic), want)
    for r in spark.read.parquet(topic).collect():
        assert (r.value is None) == (r.change == "delete")
        assert r.value is None or decoded(bytes(r.value), {42: TEXTS}) == (42, [r.client_id, r.mac])


def test_a_topic_is_written_once(spark, small_dir, tmp_path):
    topic = str(tmp_path / "lines")
    report = jobs.audience_report(spark, small_dir, topic=topic)
    written = spark.read.parquet(topic)
    assert written.count() == report.count() > 0
    assert {tuple(r) for r in written.select("key", "value").collect()} == {tuple(r) for r in report.select("channel", "line").collect()}
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        jobs.audience_report(spark, small_dir, topic=topic)
