"""Defaults shared by the jobs."""

from __future__ import annotations

from dataclasses import dataclass

# Avro record names of the four record types, as registered in the schema registry.
VIEWING_RECORD = "Iptv"
CLIENT_RECORD = "Client"
ENRICHED_RECORD = "ClientIptv"
AUDIENCE_RECORD = "WindowCount"

# Offsets per chunk when a running maximum is computed along a topic partition.
# Each chunk is sorted in one task, so this bounds the rows a single task sorts.
DEFAULT_CHUNK_OFFSETS = 1 << 22


@dataclass(frozen=True)
class AudienceSettings:
    """Window settings of the audience count.

    ``size_ms`` is the tumbling window length, ``grace_ms`` how long after a
    window ends late reports are still accepted, ``inactivity_ms`` the idle time
    beyond which a box is not counted by the activity filter.
    """

    size_ms: int = 60_000
    grace_ms: int = 5_000
    inactivity_ms: int = 600_000

    def __post_init__(self) -> None:
        if self.size_ms <= 0:
            raise ValueError("window size must be at least 1 ms")
        if self.grace_ms < 0:
            raise ValueError("grace period cannot be negative")

    @property
    def close_after_ms(self) -> int:
        """Event time, counted from the window start, at which a window closes."""
        return self.size_ms + self.grace_ms
