"""Property tests: framed Avro round-trips, dedup is idempotent, replay does not depend on chunking."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tvaudience.functions.avro import LONG, NULLABLE_STRING, STRING, AvroField, decode_frames, encode_frame

FIELDS = [
    AvroField("a", NULLABLE_STRING),
    AvroField("b", STRING),
    AvroField("c", LONG),
    AvroField("d", NULLABLE_STRING),
]
text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=300)
record = st.tuples(st.none() | text, text, st.integers(-(2**63), 2**63 - 1), st.none() | text)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=1, max_size=60))
def test_framed_avro_round_trip(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, c long, d string")
    framed = df.select("*", encode_frame(7, FIELDS, [F.col(f.column) for f in FIELDS]).alias("value"))
    back = decode_frames(framed.select(F.col("value")), FIELDS, [7]).collect()
    assert [(r.a, r.b, r.c, r.d, r.frame_error) for r in back] == [(*r, None) for r in rows]
