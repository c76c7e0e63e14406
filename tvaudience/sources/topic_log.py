"""Topics that grow batch by batch, with log positions as a message log gives them.

Every record of a key goes to the same partition.  Offsets of a partition run from 0
without gaps, earlier batches first.  A batch is one folder ``batch_id=N`` of the
topic, so appending it again adds nothing, and readers take only complete batches.
``_ends`` beside them has each partition's length after every batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvaudience.operators.numbering import numbered
from tvaudience.session import written_folders
from tvaudience.sources.topics import BATCH_COLUMN, batch_folder, batch_numbers

#: Partitions of a new topic.
PARTITIONS = 12
_ENDS = "partition int, length long"


def _lengths(spark: SparkSession, topic: str, batch_id: int) -> DataFrame:
    """The length of each partition before ``batch_id``."""
    earlier = [n for n in batch_numbers(written_folders(spark, topic)) if n < batch_id]
    if not earlier:
        return spark.createDataFrame([], _ENDS)
    return spark.read.schema(_ENDS).parquet(batch_folder(f"{topic}/_ends", earlier[-1]))


def append_batch(records: DataFrame, topic: str, batch_id: int, order: Sequence[str], partitions: int = PARTITIONS) -> None:
    """Append keyed records to ``topic`` as batch ``batch_id``; a batch that is complete stays as it is.

    ``records`` has ``key``, ``value`` and ``ts``; further columns are stored beside
    them.  Records of a partition stand in the order of ``order``, which should tell
    them apart.  Null keys share a partition.

    A partition that holds most records is still numbered by many tasks.
    """
    spark = records.sparkSession
    if batch_id in batch_numbers(written_folders(spark, topic)):
        return
    place = F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int")
    rows = numbered(records.withColumn("partition", place), order, ["partition"], "offset")
    # One row for each partition of the topic.
    lengths = _lengths(spark, topic, batch_id)
    placed = rows.join(F.broadcast(lengths), "partition", "left")
    placed = placed.withColumn("offset", F.col("offset") + F.coalesce("length", F.lit(0))).drop("length")

    grown = rows.groupBy("partition").agg(F.count("*").alias("length")).unionByName(lengths)
    ends = grown.groupBy("partition").agg(F.sum("length").alias("length"))
    # Lengths first: only a complete batch makes the next one read them.
    ends.coalesce(1).write.mode("overwrite").parquet(batch_folder(f"{topic}/_ends", batch_id))
    placed.write.mode("overwrite").parquet(batch_folder(topic, batch_id))


def read_log(spark: SparkSession, topic: str) -> DataFrame:
    """All records of the complete batches of a topic, with the columns they were appended with."""
    folders = [batch_folder(topic, n) for n in batch_numbers(written_folders(spark, topic))]
    return spark.read.parquet(*folders).drop(BATCH_COLUMN)
