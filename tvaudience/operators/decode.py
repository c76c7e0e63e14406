"""Decoding the framed Avro topics into typed rows, and listing what fails."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvaudience.functions.avro import LONG, NULLABLE_LONG, NULLABLE_STRING, AvroField, decode_frames

VIEWING_FIELDS = (AvroField("group_id", NULLABLE_STRING), AvroField("mac", NULLABLE_STRING))
CLIENT_FIELDS = (AvroField("client_id", NULLABLE_STRING), AvroField("mac", NULLABLE_STRING))


def decode_topic(df: DataFrame, fields: Sequence[AvroField], accepted_ids: Sequence[int]) -> DataFrame:
    """Envelope rows with ``schema_id``, the decoded fields and ``frame_error``.

    Null values keep a null error and null fields; the raw ``value`` is dropped.
    """
    out = decode_frames(df, fields, accepted_ids)
    return out.withColumn("deleted", F.col("value").isNull()).drop("value")


def with_writer(df: DataFrame, versions: Iterable[int]) -> DataFrame:
    """Envelope rows with ``writer``, the schema id that the value is framed with; 0 for none of ``versions``."""
    written = F.col("value").substr(2, 4)
    writer = F.lit(0)
    for i in versions:
        writer = F.when(written == F.lit(bytearray(i.to_bytes(4, "big"))), i).otherwise(writer)
    return df.withColumn("writer", writer)


def decode_versions(df: DataFrame, versions: Mapping[int, Sequence[AvroField]], fields: Sequence[AvroField]) -> DataFrame:
    """Envelope rows, with their ``writer``, decoded with the schema that each was written under.

    ``versions`` has the fields of each schema id in wire order.  Fields are
    matched by name: those missing from a version are null, those not among
    ``fields`` are left out.  Null values are dropped; other values that do not
    decode keep null fields and their ``frame_error``.
    """
    envelope = [c for c in df.columns if c not in ("value", "writer")]
    other = df.where((F.col("writer") == 0) & F.col("value").isNotNull())
    parts = [(decode_frames(other, (), list(versions)), ())]
    parts += [(decode_frames(df.where(F.col("writer") == i), written, [i]), written) for i, written in versions.items()]

    def column(field: AvroField, written: Sequence[AvroField]):
        value = F.col(field.column) if field in written else F.lit(None)
        return value.cast("long" if field.kind in (LONG, NULLABLE_LONG) else "string").alias(field.column)

    rows = [part.select(*envelope, "schema_id", "frame_error", *(column(f, written) for f in fields)) for part, written in parts]
    return reduce(DataFrame.unionByName, rows)


def frame_errors(decoded: DataFrame, topic: str) -> DataFrame:
    """Records set aside because their non-null value does not decode."""
    return decoded.filter(F.col("frame_error").isNotNull()).select(
        F.lit(topic).alias("topic"),
        "partition",
        "offset",
        "schema_id",
        F.col("frame_error").alias("reason"),
    )
