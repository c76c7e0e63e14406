"""Hand-built inputs with known answers: ingest, enrichment, windows, lateness, sets."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from tvaudience.config import AudienceSettings
from tvaudience.functions.avro import NULLABLE_STRING, AvroField, encode_frame
from tvaudience.operators.dedup import first_per_window

EPOCH = dt.datetime(1970, 1, 1)


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def envelope(spark, rows):
    """rows: (key, value, seconds, partition, offset)."""
    return spark.createDataFrame(
        [(k, v, at(s), p, o) for k, v, s, p, o in rows],
        "key string, value string, ts timestamp, partition int, offset long",
    )


def views(spark, rows, partition=0):
    """rows: (channel, mac, seconds) in arrival order on one partition."""
    return spark.createDataFrame(
        [(g, m, at(s), partition, i) for i, (g, m, s) in enumerate(rows)],
        "group_id string, mac string, ts timestamp, partition int, offset long",
    )


FOUR_WINDOWS = [
    ("channel1", "mac_001", 30), ("channel1", "mac_001", 35), ("channel1", "mac_001", 35),
    ("channel1", "mac_001", 55), ("channel1", "mac_001", 64), ("channel1", "mac_001", 40),
    ("channel1", "mac_003", 65), ("channel1", "mac_003", 40), ("channel1", "mac_002", 80),
    ("channel2", "mac_001", 80), ("channel2", "mac_002", 80), ("channel2", "mac_003", 124),
    ("channel1", "mac_003", 85), ("channel1", "mac_002", 140), ("channel1", "mac_001", 200),
]


def test_window_size_must_be_positive(spark):
    with pytest.raises(ValueError):
        AudienceSettings(0, 5_000)
    with pytest.raises(ValueError):
        first_per_window(views(spark, [("c", "a", 1)]), ["mac"], 0)


def test_null_ids_pass_through_dedup(spark):
    df = views(spark, [("c", None, 1), ("c", None, 2), ("c", "a", 3), ("d", "a", 4)])
    kept = first_per_window(df, ["mac"], 60_000, keep_null_ids=True).collect()
    assert sorted(r.offset for r in kept) == [0, 1, 2]


JSON_CASES = [
    ('{"groupId":"a","mac":"b"}', None, "a", "b"),
    ('{"groupId":12,"mac":true}', None, "12", "true"),
    ('{"groupId":1.50,"mac":1e3}', None, "1.5", "1000.0"),
    ('{"groupId":null,"mac":"b"}', None, "null", "b"),
    ('{"groupId":{"x":1},"mac":[1,2]}', None, "", ""),
    ('{"groupId":"{not an object}","mac":"b"}', None, "{not an object}", "b"),
    ('{"groupId":"a","MAC":"b"}', "missing_field", None, None),
    ('{"groupId":"a","mac":"b","mac":"c"}', None, "a", "c"),
    ('{"groupId":"a","mac":"b"} trailing text', None, "a", "b"),
    ('{"groupId":"a","mac":" b\\t"}', None, "a", " b\t"),
    ('{"groupId":"a","mac":"raw\ttab"}', "not_object", None, None),
    ("{'groupId':'a','mac':'b'}", "not_object", None, None),
    ('[{"groupId":"a","mac":"b"}]', "not_object", None, None),
    ('{"groupId":"a","mac":"b"', "not_object", None, None),
    ("", "not_object", None, None),
    ("null", "not_object", None, None),
    (None, "null_value", None, None),
]


def test_framed_values_match_known_bytes(spark):
    fields = [AvroField("group_id", NULLABLE_STRING), AvroField("mac", NULLABLE_STRING)]
    df = spark.createDataFrame([("channel1", "mac_001"), (None, "mac9659"), ("é", ""), ("x" * 64, "y")], "g string, m string")
    got = [bytes(r.v).hex() for r in df.select(encode_frame(1, fields, [F.col("g"), F.col("m")]).alias("v")).collect()]
    assert got == [
        "0000000001" + "02106368616e6e656c31020e6d61635f303031",
        "0000000001" + "00020e6d616339363539",
        "0000000001" + "0204c3a90200",
        "0000000001" + "028001" + "78" * 64 + "020279",
    ]


def test_framed_lengths_of_one_to_four_bytes(spark):
    lengths = {0: "00", 63: "7e", 64: "8001", 8191: "fe7f", 8192: "808001", 1048575: "feff7f", 1048576: "80808001"}
    df = spark.createDataFrame([(n,) for n in lengths], "n int").select("n", F.repeat(F.lit("x"), F.col("n")).alias("text"))
    framed = df.select("n", F.hex(encode_frame(1, [AvroField("text", NULLABLE_STRING)], [F.col("text")]).substr(7, 4)).alias("start"))
    for n, start in framed.collect():
        assert start.lower().startswith(lengths[n]), n


def test_framed_length_counts_the_bytes_written(spark):
    # Text made up for the test: its middle byte is not UTF-8 and is written as the three bytes of U+FFFD.
    text = F.unhex(F.lit("61FF62")).cast("string")
    framed = spark.range(1).select(encode_frame(1, [AvroField("text", NULLABLE_STRING)], [text]).alias("v")).first().v
    assert bytes(framed).hex() == "0000000001" + "020a61efbfbd62"


def test_framing_a_record_compiles_to_small_methods(spark, tmp_path, capsys):
    # The JVM interprets methods of more than 8000 bytes, which makes each row about ten times slower.
    spark.range(3).selectExpr("string(id) a", "string(id) b", "string(id) c").write.parquet(str(tmp_path / "rows"))
    fields = [AvroField(c, NULLABLE_STRING) for c in "abc"]
    rows = spark.read.parquet(str(tmp_path / "rows"))
    rows.select("*", encode_frame(1, fields, [F.col(c) for c in "abc"])).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
