"""A topic filed by hour of record time, so that an hour can be read or replayed without the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tvaudience.functions.time import epoch_ms, window_start_ms
from tvaudience.session import path_exists
from tvaudience.sources.topics import RECORD_ID, distinct_records

HOUR_MS = 3_600_000
#: Partition column of the archive: the hour's start in epoch ms.
HOUR = "hour_start"


def archive_topic(records: DataFrame, archive: str) -> None:
    """File records of a topic under the hour of their ``ts``; those that are there already stay as they are.

    Records are sorted into parts of even size by hour, partition and offset.  A busy
    hour is written by many tasks, and a file holds one stretch of a partition.
    """
    rows = distinct_records(records).withColumn(HOUR, window_start_ms(epoch_ms(F.col("ts")), HOUR_MS))
    by = [HOUR, *RECORD_ID]
    if path_exists(records.sparkSession, archive):
        rows = rows.join(records.sparkSession.read.parquet(archive).select(*by), by, "left_anti")
    rows.repartitionByRange(*by).sortWithinPartitions(*by).write.mode("append").partitionBy(HOUR).parquet(archive)


def read_archived(
    spark: SparkSession, archive: str, schema: T.StructType, from_ms: int, to_ms: int, streaming: bool = False
) -> DataFrame:
    """The records with a time in ``[from_ms, to_ms)``, from the files of the hours they can be in."""
    reader = spark.readStream if streaming else spark.read
    rows = reader.schema(T.StructType([*schema.fields, T.StructField(HOUR, T.LongType())])).parquet(archive)
    ms = epoch_ms(F.col("ts"))
    hours = F.col(HOUR).between(int(from_ms) - int(from_ms) % HOUR_MS, int(to_ms) - 1)
    return rows.where(hours & (ms >= int(from_ms)) & (ms < int(to_ms))).select(*schema.names)


def archived_hours(spark: SparkSession, archive: str) -> DataFrame:
    """What each hour holds of each partition: the number of records, and the offsets they lie between."""
    return spark.read.parquet(archive).groupBy(F.col(HOUR).cast("long").alias(HOUR), "partition").agg(
        F.count("*").alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
    )
