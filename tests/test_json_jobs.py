"""JSON ingest jobs against a plain-Python reading of the same rules, on the real and odd tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from tvaudience.plans import jobs

_WS = " \t\n\r"
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _java_double(x: float) -> str:
    """Text of a double as the JVM prints it: plain between 1e-3 and 1e7, else d.dddE<n>."""
    if x == 0 or 1e-3 <= abs(x) < 1e7:
        return repr(float(x))
    mantissa, exp = f"{x:e}".split("e")
    digits = repr(float(x) / 10 ** int(exp))
    return f"{digits}E{int(exp)}"


def _text(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return ""
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return _java_double(v)
    return v


def _reject(_):
    raise ValueError("not strict JSON")


def classify(value, required):
    """(reason, {field: text}) for one raw value."""
    if value is None:
        return "null_value", {}
    try:
        doc, _ = json.JSONDecoder(parse_constant=_reject).raw_decode(value.lstrip(_WS))
    except ValueError:
        return "not_object", {}
    if not isinstance(doc, dict):
        return "not_object", {}
    if any(f not in doc for f in required):
        return "missing_field", {}
    return None, {k: _text(v) for k, v in doc.items()}


def _records(path):
    table = pq.read_table(path).to_pylist()
    seen = {}
    for r in table:
        seen.setdefault((r["partition"], r["offset"]), r)
    return seen


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_viewing_flags_and_texts(spark, folder):
    tables = os.path.join(data_root(), folder)
    records = _records(os.path.join(tables, "tv_event_json.parquet"))
    want_flags, want_rows, want_active = {}, {}, {}
    for pos, r in records.items():
        reason, fields = classify(r["value"], ["groupId", "mac"])
        want_flags[pos] = reason
        if reason is None:
            want_rows[pos] = (r["key"] if False else fields["mac"], fields["groupId"], fields["mac"])
            doc, _ = json.JSONDecoder().raw_decode(r["value"].lstrip(_WS))
            lkp = doc.get("lkp")
            if isinstance(lkp, str):
                lkp = int(lkp) if lkp.strip().lstrip("-").isdigit() and lkp == lkp.strip() else None
            elif isinstance(lkp, bool) or not isinstance(lkp, int):
                lkp = None
            if lkp is None or lkp < 600_000:
                want_active[pos] = lkp
    got_flags = {(r.partition, r.offset): r.reason for r in jobs.flag_invalid_viewing_json(spark, tables).collect()}
    assert got_flags == want_flags
    got_rows = {(r.partition, r.offset): (r.key, r.group_id, r.mac) for r in jobs.ingest_viewing_events_batch(spark, tables).collect()}
    assert got_rows == want_rows
    got_active = {(r.partition, r.offset): r.lkp for r in jobs.filter_inactive_devices(spark, tables).collect()}
    assert got_active == want_active


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_client_flags_and_fused_enrichment(spark, folder):
    tables = os.path.join(data_root(), folder)
    clients = _records(os.path.join(tables, "tv_client_json.parquet"))
    events = _records(os.path.join(tables, "tv_event_json.parquet"))
    flags, table = {}, {}
    for pos in sorted(clients, key=lambda p: (p[1], p[0])):
        r = clients[pos]
        reason, fields = classify(r["value"], ["clientId", "mac"])
        flags[pos] = reason
        if reason is None and r["key"] is not None:
            table[r["key"]] = (fields["mac"], fields["clientId"])
    got = {(r.partition, r.offset): r.reason for r in jobs.flag_invalid_client_json(spark, tables).collect()}
    assert got == flags
    want = {}
    for pos, r in events.items():
        reason, fields = classify(r["value"], ["groupId", "mac"])
        if reason is None and fields["mac"] in table:
            want[pos] = (fields["mac"], *table[fields["mac"]])
    got = {(r.partition, r.offset): (r.iptv_mac, r.client_mac, r.client_id) for r in jobs.enrich_viewing_json(spark, tables).collect()}
    assert got == want
    summary = {(r.topic, r.reason): r.records for r in jobs.ingest_error_summary(spark, tables).collect()}
    expected = {}
    for topic, recs, req in [("tv_event_json", events, ["groupId", "mac"]), ("tv_client_json", clients, ["clientId", "mac"])]:
        for r in recs.values():
            reason, _ = classify(r["value"], req)
            if reason:
                expected[(topic, reason)] = expected.get((topic, reason), 0) + 1
    assert summary == expected


def _closed_audience(records, keep):
    """Closed one-minute windows of valid reports passing ``keep``, as the streams emit them."""
    kept = []
    for r in records.values():
        reason, fields = classify(r["value"], ["groupId", "mac"])
        if reason is None and keep(r):
            ms = (r["ts"] - _EPOCH) // dt.timedelta(milliseconds=1)
            kept.append((fields["groupId"], fields["mac"], ms - ms % 60000, ms))
    last = max(k[3] for k in kept)
    boxes = {}
    for g, m, ws, _ in kept:
        boxes.setdefault((g, ws), set()).add(m)
    return {(g, ws): len(b) for (g, ws), b in boxes.items() if ws + 65000 <= last}


def _idle(r):
    doc, _ = json.JSONDecoder().raw_decode(r["value"].lstrip(_WS))
    lkp = doc.get("lkp")
    if isinstance(lkp, str):
        lkp = int(lkp) if lkp.isdigit() else None
    elif isinstance(lkp, bool) or not isinstance(lkp, int):
        lkp = None
    return lkp
