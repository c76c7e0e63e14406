"""Viewing sessions: stretches in which a box stays on one channel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tvaudience.functions.time import epoch_ms
from tvaudience.session import materialize

_PART = ["mac", "channel", "session_start", "session_end", "reports"]


def _goes_on(channel: Column, since: Column, before: Column, gap_ms: int) -> Column:
    """Whether a report or session continues the one before it."""
    near = F.unix_micros(since) - F.unix_micros(before.session_end) <= gap_ms * 1000
    return F.coalesce(before.channel.eqNullSafe(channel) & near, F.lit(False))


def viewing_sessions(views: DataFrame, gap_ms: int = 600_000, stretch_ms: int = 3_600_000) -> DataFrame:
    """Sessions of each box: channel, first and last report, and how many reports.

    ``views``: mac, group_id (neither null) and ts.  Reports equal in all three are one.
    A session ends when the box reports another channel or is silent for more than
    ``gap_ms``.

    A busy box is cut into stretches of time that are sorted apart; only the first and
    last session of each stretch then meet those of the box's neighbouring stretches.
    """
    if gap_ms < 0 or stretch_ms <= 0:
        raise ValueError("gap_ms cannot be negative, and stretch_ms must be positive")
    rows = views.select("mac", F.col("group_id").alias("channel"), F.col("ts").alias("session_end")).distinct()
    rows = rows.withColumn("stretch", F.floor(epoch_ms(F.col("session_end")) / F.lit(int(stretch_ms))))
    by_time = Window.partitionBy("mac", "stretch").orderBy("session_end", "channel")
    before = F.lag(F.struct("channel", "session_end")).over(by_time)
    starts = (~_goes_on(F.col("channel"), F.col("session_end"), F.col("before"), gap_ms)).cast("int")
    parts = rows.withColumn("before", before).withColumn("n", F.sum(starts).over(by_time))
    parts = parts.groupBy("mac", "stretch", "n", "channel").agg(
        F.min("session_end").alias("session_start"), F.max("session_end").alias("session_end"), F.count("*").alias("reports")
    )
    whole = Window.partitionBy("mac", "stretch")
    parts = parts.withColumn("first", F.col("n") == 1).withColumn("last", F.col("n") == F.max("n").over(whole))
    parts = materialize(views.sparkSession, parts, "session_parts")

    of_box = Window.partitionBy("mac").orderBy("stretch", "n")
    ends = parts.where("first or last").withColumn("before", F.lag(F.struct("channel", "session_end")).over(of_box))
    joined = F.col("first") & _goes_on(F.col("channel"), F.col("session_start"), F.col("before"), gap_ms)
    ends = ends.withColumn("session", F.sum((~joined).cast("int")).over(of_box)).groupBy("mac", "session", "channel").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("reports").alias("reports")
    )
    return parts.where("not first and not last").select(*_PART).unionByName(ends.select(*_PART))
