"""Sessions and stored viewer sets on small made-up topics."""

from __future__ import annotations

import datetime as dt
import random

from tvaudience.operators.reach import HOUR_MS, add_viewer_sets, reach_between, reach_buildup, stored_sets
from tvaudience.operators.sessions import viewing_sessions

START = dt.datetime(2026, 11, 2)
VIEW = "mac string, group_id string, ts timestamp"


def test_sessions_do_not_depend_on_how_time_is_cut(spark):
    rng = random.Random(5)
    rows = [(rng.choice("mn"), rng.choice("aab"), START + dt.timedelta(seconds=rng.randrange(40_000))) for _ in range(300)]
    views = spark.createDataFrame([*rows, *rows[:20]], VIEW)
    expected = []
    for mac, channel, ts in sorted(set(rows), key=lambda r: (r[0], r[2], r[1])):
        last = expected[-1] if expected else None
        if last and last[:2] == [mac, channel] and ts - last[3] <= dt.timedelta(seconds=600):
            last[3:] = ts, last[4] + 1
        else:
            expected.append([mac, channel, ts, ts, 1])
    for stretch_ms in (60_000, HOUR_MS, 10 * HOUR_MS):
        found = viewing_sessions(views, 600_000, stretch_ms).collect()
        assert sorted(map(list, found)) == sorted(expected)


def test_stored_sets_merge_into_any_period(spark, tmp_path):
    rng, sets = random.Random(6), str(tmp_path / "sets")
    rows = [(rng.choice([None, *(f"m{i}" for i in range(30))]), rng.choice(["a", "b", None]), START + dt.timedelta(minutes=rng.randrange(2000))) for _ in range(500)]
    early, late = ([r for r in rows if (r[2] < START + dt.timedelta(hours=9)) == first] for first in (True, False))
    for part in (early, late, late):  # storing hours again changes nothing
        add_viewer_sets(spark.createDataFrame(part, VIEW), sets)
    low = round(START.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) + 5 * HOUR_MS
    inside = lambda ts: dt.timedelta(hours=5) <= ts - START < dt.timedelta(hours=17)
    expected = {c: len({m for m, channel, ts in rows if channel == c and inside(ts)}) for c in "ab"}
    assert {r.channel: r.reach for r in reach_between(spark, sets, low, low + 12 * HOUR_MS).collect()} == expected
    days = {(r.channel, r.hour_start // (24 * HOUR_MS)): 0 for r in stored_sets(spark, sets).collect()}
    for r in reach_buildup(spark, sets).orderBy("hour_start").collect():
        day = r.channel, r.hour_start // (24 * HOUR_MS)
        days[day] += r.new_boxes
        assert r.day_reach == days[day] >= r.hour_reach
    assert sum(days.values()) == len({(m, c, ts.date()) for m, c, ts in rows if c})
