"""Keeping the first report of an id per aligned time window.

The id passes again in the next window; the window is epoch-aligned
``[s, s + size)``.  "First" is the earliest log position, ``(offset,
partition)``.  Ids are kept as separate columns, so ``("ch1", "23")`` and
``("ch12", "3")`` stay apart, and null compares equal to null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tvaudience.functions.time import epoch_ms, event_window, window_start_ms

ARRIVAL_ORDER = ("offset", "partition")

# Log positions packed into one number: offset * 2^31 + partition keeps (offset, partition) order.
_PARTITION_SPAN = 2**31
_FIXED_WIDTH = (T.NumericType, T.TimestampType, T.TimestampNTZType, T.DateType, T.BooleanType)


def log_position(offset: str = "offset", partition: str = "partition") -> F.Column:
    """A single sortable number for a log position, ordered by offset then partition."""
    return F.col(offset).cast("decimal(38,0)") * F.lit(_PARTITION_SPAN) + F.col(partition).cast("decimal(38,0)")


def _fixed_width(df: DataFrame, cols) -> bool:
    return all(isinstance(df.schema[c].dataType, _FIXED_WIDTH) for c in cols)


def _check_size(size_ms: int) -> None:
    if size_ms <= 0:
        raise ValueError("window size must be at least 1 ms")


def first_per_window(
    df: DataFrame,
    ids: Sequence[str],
    size_ms: int,
    order: Sequence[str] = ARRIVAL_ORDER,
    ts: str = "ts",
    window_col: str = "window_start_ms",
    keep_null_ids: bool = False,
) -> DataFrame:
    """Batch dedup: the first row by ``order`` of each id and window.

    Adds ``window_col`` (epoch ms of the window start).  One aggregation keyed
    by id and window; ``min`` over a struct led by the order columns picks the
    first row and combines map-side, so a hot id is pre-aggregated before the
    shuffle.  With ``keep_null_ids`` rows whose id columns are all null pass
    untouched: their log position joins the key, so each is its own group.
    """
    _check_size(size_ms)
    with_w = df.withColumn(window_col, window_start_ms(epoch_ms(F.col(ts)), size_ms))
    keys = [F.col(c) for c in ids] + [F.col(window_col)]
    rest = [c for c in with_w.columns if c not in set(ids) | {window_col} | set(order)]
    if keep_null_ids:
        no_id = F.lit(True)
        for c in ids:
            no_id = no_id & F.col(c).isNull()
        keys += [F.when(no_id, F.col(c)).alias(f"__pass_{c}") for c in order]
    if tuple(order) == ARRIVAL_ORDER and _fixed_width(with_w, rest):
        # Fixed-width columns ride along with min_by, which hash aggregation can combine map-side.
        pos = log_position()
        grouped = with_w.withColumn("__pos", pos).groupBy(*keys).agg(
            F.min("__pos").alias("__pos"), *[F.min_by(c, "__pos").alias(c) for c in rest]
        )
        span = F.lit(_PARTITION_SPAN).cast("decimal(38,0)")
        return grouped.select(
            *[F.col(c) for c in ids],
            F.col(window_col),
            F.floor(F.col("__pos") / span).cast("long").alias("offset"),
            F.pmod(F.col("__pos"), span).cast("int").alias("partition"),
            *rest,
        )
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("__first")
    grouped = with_w.groupBy(*keys).agg(first)
    return grouped.select(
        *[F.col(c) for c in ids], F.col(window_col), *[F.col(f"__first.{c}").alias(c) for c in [*order, *rest]]
    )


def distinct_per_window_stream(
    df: DataFrame, ids: Sequence[str], size_ms: int, grace_ms: int, ts: str = "ts"
) -> DataFrame:
    """Streaming dedup of ids per window.

    The watermark (``grace_ms`` behind the largest time seen) closes windows;
    the dedup state of a window is evicted once it closes, and rows of closed
    windows are dropped as late.  Which row of a repeat group survives within
    one micro-batch is not defined.
    """
    _check_size(size_ms)
    return (
        df.withWatermark(ts, f"{int(grace_ms)} milliseconds")
        .withColumn("window", event_window(F.col(ts), size_ms))
        .dropDuplicates([*ids, "window"])
    )
