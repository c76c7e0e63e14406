"""Moves of boxes from one channel straight to another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tvaudience.session import materialize

ORDER = ("ts", "offset", "partition")
HOUR_MS = 3_600_000


def _moved(before: Column) -> Column:
    return before.isNotNull() & (before != F.col("group_id"))


def channel_switches(views: DataFrame, stretch_ms: int = HOUR_MS) -> DataFrame:
    """Switches and boxes for each pair of channels that boxes moved between.

    ``views`` has one row per report: mac, group_id (neither null), ts, offset and
    partition, which together order a box's reports.  A busy box is cut into
    stretches of time that are sorted apart; only the first and last report of
    each stretch then meet those of the box's neighbouring stretches.
    """
    if stretch_ms <= 0:
        raise ValueError("stretch_ms must be positive")
    stretch = F.floor(F.unix_millis("ts") / F.lit(int(stretch_ms))).alias("stretch")
    within = Window.partitionBy("mac", "stretch").orderBy(*ORDER)
    steps = views.select("mac", "group_id", *ORDER, stretch).select(
        "mac", "group_id", *ORDER,
        F.lag("group_id").over(within).alias("before"),
        F.lead("group_id").over(within).isNull().alias("last"),
    )
    # Both the switches inside stretches and their ends are read from here, so the reports are sorted once.
    steps = materialize(views.sparkSession, steps.where(F.col("last") | F.col("before").isNull() | _moved(F.col("before"))), "channel_steps")
    ends = steps.where("last or before is null").withColumn("earlier", F.lag("group_id").over(Window.partitionBy("mac").orderBy(*ORDER)))
    across = ends.where(F.col("before").isNull() & _moved(F.col("earlier"))).select("mac", F.col("earlier").alias("before"), "group_id")
    moves = steps.where(_moved(F.col("before"))).select("mac", "before", "group_id").unionByName(across)
    by_box = moves.groupBy(F.col("before").alias("from_channel"), F.col("group_id").alias("to_channel"), "mac").agg(F.count(F.lit(1)).alias("n"))
    return by_box.groupBy("from_channel", "to_channel").agg(F.sum("n").alias("switches"), F.count(F.lit(1)).alias("boxes"))
