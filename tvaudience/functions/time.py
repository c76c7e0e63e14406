"""Epoch-aligned tumbling windows and audience report text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms(ts: Column) -> Column:
    """Milliseconds since the epoch, rounded down."""
    return F.unix_millis(ts)


def window_start_ms(ts_ms: Column, size_ms: int) -> Column:
    """Start of the tumbling window holding an epoch-ms time: floor(t / size) * size."""
    return ts_ms - F.pmod(ts_ms, F.lit(int(size_ms)))


def ms_to_timestamp(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def event_window(ts: Column, size_ms: int) -> Column:
    """``window`` struct of a timestamp; carries the watermark in streaming plans."""
    return F.window(ts, f"{int(size_ms)} milliseconds")


def report_line(channel: Column, start_ms: Column, end_ms: Column, audience: Column) -> Column:
    """The text line the audience topic carries for one channel and window."""
    return F.format_string(
        "Audience for channel: %sfrom %d To %dis : %d", channel, start_ms, end_ms, audience
    )
