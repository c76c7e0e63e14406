"""Topics stored as directories (or single files) of envelope Parquet.

Each topic record carries the envelope of a message log: ``key``, ``value``
(text or bytes), ``ts`` (record time), ``partition`` and ``offset``.  A record
is identified by ``(partition, offset)``; a dump written at least once may hold
identical copies of one record, which :func:`distinct_records` folds.

Reads always use an explicit schema, never inference, so that a batch replay
and a stream over the same files see the same columns.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tvaudience.session import local_path

RECORD_ID = ["partition", "offset"]
BATCH_COLUMN = "batch_id"


def batch_folder(output: str, batch_id: int) -> str:
    """Where a job that writes batch by batch puts one batch."""
    return f"{output}/{BATCH_COLUMN}={int(batch_id)}"


def batch_numbers(folders: Iterable[str], column: str = BATCH_COLUMN) -> list[int]:
    """The numbers of the folders ``column=N``, ascending."""
    names = (name.partition("=") for name in folders)
    return sorted(int(number) for found, _, number in names if found == column)


def envelope_schema(value_type: T.DataType) -> T.StructType:
    return T.StructType(
        [
            T.StructField("key", T.StringType()),
            T.StructField("value", value_type),
            T.StructField("ts", T.TimestampType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
        ]
    )


TEXT_ENVELOPE = envelope_schema(T.StringType())
BINARY_ENVELOPE = envelope_schema(T.BinaryType())


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table (topic dump) under a directory of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _stream_path(path: str) -> str:
    """File streams list a directory; a single file is matched through an exact glob."""
    local = local_path(path)
    if local is not None and os.path.isfile(local):
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path


def read_topic(
    spark: SparkSession,
    path: str,
    schema: T.StructType = TEXT_ENVELOPE,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a topic with an explicit envelope schema, as a batch or as a stream; other columns are left out."""
    if not streaming:
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(_stream_path(path)).select(*schema.names)


def read_text_topic(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    return read_topic(spark, path, TEXT_ENVELOPE, streaming)


def read_binary_topic(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    return read_topic(spark, path, BINARY_ENVELOPE, streaming)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per log position: copies of a record share partition and offset.

    A dump written at least once repeats a record as identical rows, so
    removing repeated rows is removing repeated log positions; as a plain
    ``distinct`` it runs as a hash aggregation with no buffer, combining
    copies map-side.  Producer retries carry a new offset and stay separate
    records.  Call this after projecting to the columns a job needs, so the
    shuffle stays narrow.
    """
    if not set(RECORD_ID) <= set(df.columns):
        raise ValueError("records need partition and offset columns")
    return df.distinct()


def written_topic(spark: SparkSession, records: DataFrame, topic: str | None) -> DataFrame:
    """Write keyed records as a topic table, once, and read them back; without ``topic`` they are returned as they are.

    An existing ``topic`` is an error, so a second run neither doubles nor replaces its records.
    """
    if topic is None:
        return records
    records.write.mode("errorifexists").parquet(topic)
    return spark.read.parquet(topic)
