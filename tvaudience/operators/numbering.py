"""Consecutive numbers for sorted rows, without sorting them in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tvaudience.session import materialize


def numbered(rows: DataFrame, order: Sequence[str], within: Sequence[str] = (), out: str = "number") -> DataFrame:
    """Add ``out``: 0, 1, 2 and so on in the order of ``order``, anew for each value of ``within``.

    Rows are sorted by ranges, and the sizes of the sorted parts say where each
    part begins.  So even if one value of ``within`` has most rows, many tasks number them.
    """
    by = [*within, *order]
    placed = rows.repartitionByRange(*by).sortWithinPartitions(*by)
    # The id counts on within a sorted part; its upper bits are the number of the part.
    placed = materialize(rows.sparkSession, placed.withColumn("__id", F.monotonically_increasing_id()), "sorted_rows")
    placed = placed.withColumn("__part", F.shiftright("__id", 33))
    sizes = placed.groupBy(*within, "__part").agg(F.count("*").alias("size"), F.min("__id").alias("first"))
    before = Window.partitionBy(*within).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    shift = (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("__shift")
    joined = placed.join(sizes.select(*within, "__part", shift), [*within, "__part"])
    return joined.withColumn(out, F.col("__id") + F.col("__shift")).drop("__id", "__part", "__shift")
