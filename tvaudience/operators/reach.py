"""Exact reach of channels over periods of any length, merged from stored viewer sets.

Every box gets a lasting number.  The boxes that watched a channel in an hour are
bits at their numbers, in bitmaps of fixed size, one for each range of numbers that
has any.  Merging hours into days or weeks is a bitwise or of bitmaps and never
reads reports again.  Storing an hour twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tvaudience.functions.time import epoch_ms, window_start_ms
from tvaudience.operators.numbering import numbered
from tvaudience.session import materialize, written_folders
from tvaudience.sources.topics import batch_folder, batch_numbers

HOUR_MS, DAY_MS = 3_600_000, 86_400_000
_BOXES = "mac string, number long"
_SETS = "channel string, hour_start long, bucket long, boxes binary"


def _stored(spark: SparkSession, folder: str, schema: str) -> tuple[DataFrame, int]:
    """The complete batches of a stored table, and the number of the next one."""
    done = batch_numbers(written_folders(spark, folder))
    found = spark.read.schema(schema).parquet(*(batch_folder(folder, n) for n in done)) if done else spark.createDataFrame([], schema)
    return found, done[-1] + 1 if done else 0


def add_viewer_sets(views: DataFrame, sets: str) -> None:
    """Store which boxes watched each channel in each hour of ``views`` (group_id, mac, ts) under ``sets``.

    Boxes without an id are one box.  Reports without a channel are left out.  One run at
    a time may write to ``sets``.
    """
    spark = views.sparkSession
    hour = window_start_ms(epoch_ms(F.col("ts")), HOUR_MS).alias("hour_start")
    seen = views.where("group_id is not null").select(F.col("group_id").alias("channel"), "mac", hour).distinct()
    seen = materialize(spark, seen, "hourly_viewers")
    known, batch = _stored(spark, f"{sets}/boxes", _BOXES)
    new = seen.select("mac").distinct().alias("n").join(known.alias("k"), F.expr("n.mac <=> k.mac"), "left_anti")
    first = known.agg(F.coalesce(F.max("number") + 1, F.lit(0))).first()[0]
    boxes = numbered(new, ["mac"]).select("mac", (F.col("number") + first).alias("number"))
    boxes.write.mode("overwrite").parquet(batch_folder(f"{sets}/boxes", batch))
    known, _ = _stored(spark, f"{sets}/boxes", _BOXES)
    bits = seen.alias("s").join(known.alias("k"), F.expr("s.mac <=> k.mac")).groupBy("channel", "hour_start", F.bitmap_bucket_number("number").alias("bucket"))
    bits = bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("boxes"))
    _, batch = _stored(spark, f"{sets}/hours", _SETS)
    bits.write.mode("overwrite").parquet(batch_folder(f"{sets}/hours", batch))


def stored_sets(spark: SparkSession, sets: str) -> DataFrame:
    """The viewer sets under ``sets``: channel, hour_start, ``bucket`` (a range of box numbers) and the bitmap ``boxes``."""
    return _stored(spark, f"{sets}/hours", _SETS)[0]


def reach_between(spark: SparkSession, sets: str, from_ms: int, to_ms: int) -> DataFrame:
    """Distinct boxes of each channel in the stored hours that start in ``[from_ms, to_ms)``."""
    hours = stored_sets(spark, sets).where(F.col("hour_start").between(int(from_ms), int(to_ms) - 1))
    merged = hours.groupBy("channel", "bucket").agg(F.bitmap_or_agg("boxes").alias("boxes"))
    return merged.groupBy("channel").agg(F.sum(F.bitmap_count("boxes")).alias("reach"))


def reach_buildup(spark: SparkSession, sets: str) -> DataFrame:
    """How the daily reach of each channel grows: boxes of the hour, those new that day, and the day's boxes so far."""
    hours = stored_sets(spark, sets).groupBy("channel", "hour_start", "bucket").agg(F.bitmap_or_agg("boxes").alias("boxes"))
    day = F.col("hour_start") - F.pmod("hour_start", F.lit(DAY_MS))
    # At most 24 bitmaps of a fixed size for each channel, day and range of boxes.
    by_hour = Window.partitionBy("channel", "day", "bucket").orderBy("hour_start")
    so_far = F.bitmap_count(F.bitmap_or_agg("boxes").over(by_hour))
    hours = hours.withColumn("day", day).select("channel", "day", "bucket", "hour_start", F.bitmap_count("boxes").alias("own"), so_far.alias("so_far"))
    hours = hours.withColumn("new", F.col("so_far") - F.coalesce(F.lag("so_far").over(by_hour), F.lit(0)))
    sums = hours.groupBy("channel", "day", "hour_start").agg(F.sum("own").alias("hour_reach"), F.sum("new").alias("new_boxes"))
    return sums.select(
        "channel", "hour_start", "hour_reach", "new_boxes",
        F.sum("new_boxes").over(Window.partitionBy("channel", "day").orderBy("hour_start")).alias("day_reach"),
    )


def channel_overlap(views: DataFrame) -> DataFrame:
    """Boxes that every two channels share per UTC day, beside the boxes of each; pairs that share none are left out.

    ``views``: group_id, mac and ts.  Boxes that watched the same channels are counted
    together before their pairs are listed, so the pairs grow with the habits of viewers, not with their number.
    """
    day = window_start_ms(epoch_ms(F.col("ts")), DAY_MS).alias("day_start")
    seen = views.where("group_id is not null and mac is not null").select(day, "mac", "group_id").distinct()
    habits = seen.groupBy("day_start", "mac").agg(F.array_sort(F.collect_list("group_id")).alias("channels"))
    habits = materialize(views.sparkSession, habits.groupBy("day_start", "channels").agg(F.count("*").alias("boxes")), "viewing_habits")
    size = habits.select("day_start", F.explode("channels").alias("channel"), "boxes").groupBy("day_start", "channel").agg(F.sum("boxes").alias("boxes"))
    firsts = habits.where("size(channels) > 1").select("day_start", "channels", "boxes", F.posexplode("channels").alias("at", "channel_a"))
    pairs = firsts.select("day_start", "channel_a", F.explode(F.expr("slice(channels, at + 2, size(channels))")).alias("channel_b"), "boxes")
    shared = pairs.groupBy("day_start", "channel_a", "channel_b").agg(F.sum("boxes").alias("shared_boxes"))
    for side in "ab":
        shared = shared.join(size.withColumnsRenamed({"channel": f"channel_{side}", "boxes": f"boxes_{side}"}), ["day_start", f"channel_{side}"])
    return shared.select("day_start", "channel_a", "channel_b", "boxes_a", "boxes_b", "shared_boxes")
