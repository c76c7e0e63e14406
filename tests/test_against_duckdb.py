"""Batch jobs over the Avro topics agree with their DuckDB restatements."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tvaudience.plans import duckdb_sql as q
from tvaudience.plans import jobs

CASES = [
    (jobs.decode_viewing_avro, q.DECODED_VIEWING_SQL),
    (jobs.decode_client_avro, q.DECODED_CLIENT_CHANGES_SQL),
    (jobs.avro_frame_errors, q.FRAME_ERRORS_SQL),
    (jobs.current_clients, q.CURRENT_CLIENTS_SQL),
    (jobs.enrich_viewing_events, q.ENRICHED_VIEWING_SQL),
    (jobs.enrich_events_as_of, q.ENRICHED_AS_OF_SQL),
    (jobs.audience_distinct_viewers, q.DISTINCT_VIEWERS_PER_MINUTE_SQL),
    (jobs.daily_channel_reach, q.DISTINCT_VIEWERS_PER_DAY_SQL),
    (jobs.windowed_view_count, q.VIEWS_PER_MINUTE_SQL),
    (jobs.dedup_within_window, q.FIRST_PER_CHANNEL_BOX_MINUTE_SQL),
    (jobs.dedup_null_id_passthrough, q.FIRST_PER_BOX_MINUTE_SQL),
    (jobs.audience_report, q.CLOSED_WINDOW_AUDIENCE_SQL),
    (jobs.provisional_audience, q.OPEN_WINDOW_AUDIENCE_SQL),
    (jobs.audience_replay_hourly, q.HOURLY_REPLAY_SQL),
    (jobs.late_viewing_rows, q.LATE_ROWS_SQL),
    (jobs.audience_range_lookup, q.CHANNEL_HOUR_AUDIENCE_SQL),
    (jobs.viewer_sets_export, q.VIEWER_SETS_SQL),
    (jobs.viewer_sets_import, q.EXPANDED_VIEWER_SETS_SQL),
    (jobs.viewing_sessions, q.VIEWING_SESSIONS_SQL),
    (jobs.channel_reach_buildup, q.REACH_BUILDUP_SQL),
    (jobs.channel_overlap, q.CHANNEL_OVERLAP_SQL),
    (jobs.unmatched_boxes, q.UNMATCHED_BOXES_SQL),
    (jobs.client_ownership_history, q.OWNERSHIP_PERIODS_SQL),
    (jobs.archive_viewing_topic, q.ARCHIVED_HOURS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_duckdb(spark, job, sql, folder):
    import os

    from tests.conftest import data_root

    tables = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, tables), tables, sql)


def test_audience_records_match(spark, small_dir):
    df = jobs.audience_report_records(spark, small_dir)
    assert_same_rows(df, small_dir, q.AUDIENCE_RECORDS_SQL)


def test_reach_rollup_within_five_percent(spark, small_dir):
    from tests.compare import duckdb_frame, spark_frame

    got = spark_frame(jobs.channel_reach_rollup(spark, small_dir))
    exact = {}
    for grain, size in [("hour", 3_600_000), ("day", 86_400_000)]:
        sql = q.DISTINCT_VIEWERS_PER_MINUTE_SQL.replace("60000", str(size)).replace(
            "count(DISTINCT mac) + max(CASE WHEN mac IS NULL THEN 1 ELSE 0 END)", "count(DISTINCT mac)"
        )
        for r in duckdb_frame(small_dir, sql).itertuples():
            exact[(r.channel, grain, r.window_start)] = r.audience
    assert len(got) == len(exact)
    for r in got.itertuples():
        want = exact[(r.channel, r.grain, r.window_start.to_pydatetime().replace(tzinfo=None))]
        assert abs(r.reach_estimate - want) <= 0.05 * want
