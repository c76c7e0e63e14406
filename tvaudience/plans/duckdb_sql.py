"""The jobs' results restated as DuckDB SQL over the same tables, for testing.

Each constant is one SELECT over views named like the tables.  The SQL is a
straightforward single-machine restatement: window functions over whole
partitions, no chunking, no sketches.  Framed Avro is decoded with hex text
arithmetic; varint lengths of up to three bytes (strings below 2 MiB) are
read, which covers every value of the topics.
"""

from __future__ import annotations


def _byte(pos: str) -> str:
    return f"TRY_CAST('0x' || substr(h, 2 * ({pos}) - 1, 2) AS INTEGER)"


def _string_field(src: str, dst: str, i: int) -> str:
    """CTEs decoding nullable string number ``i`` that starts at byte ``p{i}`` of ``src``."""
    p = f"p{i}"
    return f"""
{dst}_b AS (
  SELECT *, {_byte(p)} AS u{i}, {_byte(f'{p} + 1')} AS a{i}, {_byte(f'{p} + 2')} AS b{i}, {_byte(f'{p} + 3')} AS c{i}
  FROM {src}
),
{dst}_v AS (
  SELECT *,
         CASE WHEN a{i} < 128 THEN a{i}
              WHEN b{i} < 128 THEN (a{i} & 127) | (b{i} << 7)
              WHEN c{i} < 128 THEN (a{i} & 127) | ((b{i} & 127) << 7) | (c{i} << 14) END AS r{i},
         CASE WHEN a{i} < 128 THEN 1 WHEN b{i} < 128 THEN 2 WHEN c{i} < 128 THEN 3 END AS z{i}
  FROM {dst}_b
),
{dst}_s AS (SELECT *, {p} + 1 + z{i} AS s{i}, r{i} >> 1 AS len{i} FROM {dst}_v),
{dst}_t AS (
  SELECT *, CASE WHEN u{i} = 2 AND r{i} % 2 = 0 AND s{i} + len{i} - 1 <= n
                 THEN TRY(decode(unhex(substr(h, 2 * s{i} - 1, 2 * len{i})))) END AS t{i}
  FROM {dst}_s
),
{dst} AS (
  SELECT *, CASE WHEN u{i} = 0 THEN {p} + 1 WHEN t{i} IS NOT NULL THEN s{i} + len{i} END AS p{i + 1}
  FROM {dst}_t
)"""


def _decoded(name: str, topic: str, record: str, f1: str, f2: str) -> str:
    """CTEs ending in ``{name}`` (one row per distinct record) with schema_id, frame_error, deleted, f1, f2."""
    return f"""
{name}_raw AS (
  SELECT * FROM {topic} QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1
),
{name}_ids AS (
  SELECT schema_id AS known FROM avro_schemas WHERE json_extract_string(schema, '$.name') = '{record}'
),
{name}_head AS (
  SELECT r.*, octet_length(value) AS n, hex(value) AS h,
         CASE WHEN octet_length(value) >= 5 THEN TRY_CAST('0x' || substr(hex(value), 3, 8) AS BIGINT) END AS schema_id
  FROM {name}_raw r
),
{name}_p1 AS (
  SELECT x.*, i.known IS NOT NULL AS known_id,
         CASE WHEN n >= 5 AND substr(h, 1, 2) = '00' AND i.known IS NOT NULL THEN 6 END AS p1
  FROM {name}_head x LEFT JOIN {name}_ids i ON i.known = x.schema_id
),{_string_field(f"{name}_p1", f"{name}_f1", 1)},{_string_field(f"{name}_f1", f"{name}_f2", 2)},
{name} AS (
  SELECT key, ts, "partition", "offset", value IS NULL AS deleted, CAST(schema_id AS INTEGER) AS schema_id,
         epoch_ms(ts) AS ts_ms,
         CASE WHEN value IS NULL THEN NULL
              WHEN n < 5 THEN 'short_frame'
              WHEN substr(h, 1, 2) <> '00' THEN 'bad_magic'
              WHEN NOT known_id THEN 'unknown_schema'
              WHEN p3 IS NULL THEN 'bad_body' END AS frame_error,
         CASE WHEN p3 IS NOT NULL AND u1 = 2 THEN t1 END AS {f1},
         CASE WHEN p3 IS NOT NULL AND u2 = 2 THEN t2 END AS {f2}
  FROM {name}_f2
)"""


_VIEWS = _decoded("ev", "tv_event_avro", "Iptv", "group_id", "mac")
_CLIENTS = _decoded("cl", "tv_client_avro", "Client", "client_id", "mac")
_VIEWING_ROWS = "ev_ok AS (SELECT * FROM ev WHERE NOT deleted AND frame_error IS NULL)"
_CHANGES = "cl_ok AS (SELECT * FROM cl WHERE frame_error IS NULL)"


def _ts(ms: str) -> str:
    return f"make_timestamp(({ms}) * 1000)"


DECODED_VIEWING_SQL = f"""
WITH {_VIEWS}
SELECT "partition", "offset", key, ts, schema_id, group_id, mac
FROM ev WHERE NOT deleted AND frame_error IS NULL
"""

DECODED_CLIENT_CHANGES_SQL = f"""
WITH {_CLIENTS}
SELECT "partition", "offset", key, ts, deleted, client_id, mac
FROM cl WHERE frame_error IS NULL
"""

FRAME_ERRORS_SQL = f"""
WITH {_VIEWS}, {_CLIENTS}
SELECT 'tv_event_avro' AS topic, "partition", "offset", schema_id, frame_error AS reason
FROM ev WHERE frame_error IS NOT NULL
UNION ALL
SELECT 'tv_client_avro', "partition", "offset", schema_id, frame_error
FROM cl WHERE frame_error IS NOT NULL
"""

CURRENT_CLIENTS_SQL = f"""
WITH {_CLIENTS}, {_CHANGES},
latest AS (
  SELECT * FROM cl_ok WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) = 1
)
SELECT key, client_id, mac, ts, "partition", "offset" FROM latest WHERE NOT deleted
"""

def _varint_hex(x: str) -> str:
    """Hex of a varint below 2^21."""
    return (
        f"CASE WHEN {x} < 128 THEN printf('%02X', {x}) "
        f"WHEN {x} < 16384 THEN printf('%02X%02X', ({x} & 127) | 128, {x} >> 7) "
        f"ELSE printf('%02X%02X%02X', ({x} & 127) | 128, (({x} >> 7) & 127) | 128, {x} >> 14) END"
    )


def _avro_string_hex(c: str) -> str:
    return f"{_varint_hex(f'(strlen({c}) * 2)')} || hex(encode({c}))"


def _avro_nullable_string_hex(c: str) -> str:
    """Hex of an Avro ["null","string"] value."""
    return f"CASE WHEN {c} IS NULL THEN '00' ELSE '02' || {_avro_string_hex(c)} END"


ENRICHED_VIEWING_SQL = f"""
WITH {_VIEWS}, {_CLIENTS}, {_VIEWING_ROWS}, {_CHANGES},
latest AS (
  SELECT * FROM cl_ok WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) = 1
)
SELECT e."partition", e."offset", e.key, e.ts, c.mac AS client_mac, e.mac AS iptv_mac, c.client_id,
       unhex('000000002B' || {_avro_nullable_string_hex('c.mac')} || {_avro_nullable_string_hex('e.mac')}
             || {_avro_nullable_string_hex('c.client_id')}) AS value
FROM ev_ok e JOIN latest c ON e.mac = c.key AND NOT c.deleted
WHERE e.key IS NOT NULL
"""

ENRICHED_AS_OF_SQL = f"""
WITH {_VIEWS}, {_CLIENTS}, {_VIEWING_ROWS}, {_CHANGES},
matched AS (
  SELECT e."partition", e."offset", e.key, e.ts, e.mac AS iptv_mac,
         c.mac AS client_mac, c.client_id, c.ts AS version_ts, c.deleted
  FROM ev_ok e JOIN cl_ok c ON c.key = e.mac AND c.ts <= e.ts
  WHERE e.key IS NOT NULL AND c.key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY e."partition", e."offset"
                             ORDER BY c.ts DESC, c."offset" DESC, c."partition" DESC) = 1
)
SELECT "partition", "offset", key, ts, client_mac, iptv_mac, client_id, version_ts
FROM matched WHERE NOT deleted
"""


def _distinct_per_window(size_ms: int, out: str) -> str:
    return f"""
WITH {_VIEWS}, {_VIEWING_ROWS},
w AS (SELECT group_id, mac, ts_ms // {size_ms} * {size_ms} AS ws FROM ev_ok WHERE group_id IS NOT NULL)
SELECT group_id AS channel, {_ts('ws')} AS window_start, {_ts(f'ws + {size_ms}')} AS window_end,
       count(DISTINCT mac) + max(CASE WHEN mac IS NULL THEN 1 ELSE 0 END) AS {out}
FROM w GROUP BY group_id, ws
"""


DISTINCT_VIEWERS_PER_MINUTE_SQL = _distinct_per_window(60_000, "audience")
DISTINCT_VIEWERS_PER_DAY_SQL = _distinct_per_window(86_400_000, "reach")

VIEWS_PER_MINUTE_SQL = f"""
WITH {_VIEWS}, {_VIEWING_ROWS},
w AS (SELECT group_id, ts_ms // 60000 * 60000 AS ws FROM ev_ok WHERE group_id IS NOT NULL)
SELECT group_id AS channel, {_ts('ws')} AS window_start, {_ts('ws + 60000')} AS window_end, count(*) AS views
FROM w GROUP BY group_id, ws
"""

FIRST_PER_CHANNEL_BOX_MINUTE_SQL = f"""
WITH {_VIEWS}, {_VIEWING_ROWS}
SELECT "partition", "offset", key, ts, group_id, mac, {_ts('ts_ms // 60000 * 60000')} AS window_start
FROM ev_ok
QUALIFY row_number() OVER (PARTITION BY group_id, mac, ts_ms // 60000 ORDER BY "offset", "partition") = 1
"""

FIRST_PER_BOX_MINUTE_SQL = f"""
WITH {_VIEWS}, {_VIEWING_ROWS}
SELECT "partition", "offset", key, ts, group_id, mac, {_ts('ts_ms // 60000 * 60000')} AS window_start
FROM ev_ok
QUALIFY mac IS NULL
     OR row_number() OVER (PARTITION BY mac, ts_ms // 60000 ORDER BY "offset", "partition") = 1
"""


def _replay(size_ms: int, grace_ms: int) -> str:
    """CTEs ``kept`` (with stream_time and counted) and ``last_ts`` for the late-data replay."""
    close = size_ms + grace_ms
    return f"""
WITH {_VIEWS}, {_VIEWING_ROWS},
firsts AS (
  SELECT *, ts_ms // {size_ms} * {size_ms} AS ws FROM ev_ok WHERE group_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY group_id, mac, ts_ms // {size_ms} ORDER BY "offset", "partition") = 1
),
kept AS (
  SELECT *, max(ts_ms) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS stream_time,
         ws + {close} > stream_time AS counted
  FROM firsts
),
last_ts AS (SELECT max(ts_ms) AS t FROM kept),
counts AS (
  SELECT group_id AS channel, ws, count(*) AS audience, ws + {close} <= (SELECT t FROM last_ts) AS closed
  FROM kept WHERE counted GROUP BY group_id, ws
)"""


CLOSED_WINDOW_AUDIENCE_SQL = (
    _replay(60_000, 5_000)
    + """
SELECT channel, ws AS window_start, ws + 60000 AS window_end, audience,
       'Audience for channel: ' || channel || 'from ' || ws || ' To ' || (ws + 60000) || 'is : ' || audience AS line
FROM counts WHERE closed
"""
)

OPEN_WINDOW_AUDIENCE_SQL = (
    _replay(60_000, 5_000)
    + """
SELECT channel, ws AS window_start, ws + 60000 AS window_end, audience FROM counts WHERE NOT closed
"""
)

HOURLY_REPLAY_SQL = (
    _replay(3_600_000, 300_000)
    + """
SELECT channel, ws AS window_start, audience, closed FROM counts
"""
)

LATE_ROWS_SQL = (
    _replay(60_000, 5_000)
    + """
SELECT "partition", "offset", group_id AS channel, mac, ts, ws AS window_start, stream_time
FROM kept WHERE NOT counted
"""
)

CHANNEL_HOUR_AUDIENCE_SQL = (
    _replay(60_000, 5_000)
    + """
SELECT ws AS window_start, ws + 60000 AS window_end, audience FROM counts
WHERE channel = '239.100.0.1' AND ws BETWEEN 1793642400000 AND 1793646000000
"""
)

AUDIENCE_RECORDS_SQL = (
    _replay(60_000, 5_000)
    + f"""
SELECT channel, audience, CAST(ws AS VARCHAR) AS window_start, CAST(ws + 60000 AS VARCHAR) AS window_end,
       unhex('000000002C' || {_avro_string_hex('channel')} || {_varint_hex('audience * 2')}
             || {_avro_string_hex('CAST(ws AS VARCHAR)')} || {_avro_string_hex('CAST(ws + 60000 AS VARCHAR)')}) AS value
FROM counts WHERE closed
"""
)

VIEWER_SETS_SQL = f"""
WITH {_VIEWS}, {_VIEWING_ROWS},
w AS (SELECT DISTINCT group_id, mac, ts_ms // 60000 * 60000 AS ws FROM ev_ok WHERE group_id IS NOT NULL)
SELECT group_id AS channel, {_ts('ws')} AS window_start, {_ts('ws + 60000')} AS window_end,
       coalesce(string_agg(mac, '|' ORDER BY mac COLLATE "binary") FILTER (WHERE mac IS NOT NULL), '') AS members,
       count(mac) AS n_members
FROM w GROUP BY group_id, ws
"""

EXPANDED_VIEWER_SETS_SQL = """
WITH s AS (
  SELECT set_id, channel, window_start, members, regexp_replace(members, '\\|+$', '') AS stripped
  FROM packed_viewer_sets WHERE members IS NOT NULL
),
pieces AS (
  SELECT set_id, channel, window_start, unnest(string_split(stripped, '|')) AS member
  FROM s WHERE NOT (length(members) > 0 AND length(stripped) = 0)
)
SELECT DISTINCT set_id, channel, window_start, member FROM pieces
"""

# Streams drain the whole topic in one trigger: a window is emitted once the
# largest record time of rows with a channel passes its end plus the grace.
_LAST_CHANNEL_TS = "(SELECT max(ts_ms) FROM ev_ok WHERE group_id IS NOT NULL)"

CLOSED_DISTINCT_VIEWERS_SQL = f"""
WITH {_VIEWS}, {_VIEWING_ROWS},
w AS (SELECT group_id, mac, ts_ms // 60000 * 60000 AS ws FROM ev_ok WHERE group_id IS NOT NULL),
c AS (
  SELECT group_id AS channel, ws, count(DISTINCT mac) + max(CASE WHEN mac IS NULL THEN 1 ELSE 0 END) AS audience
  FROM w GROUP BY group_id, ws
)
SELECT channel, ws AS window_start, ws + 60000 AS window_end, audience,
       'Audience for channel: ' || channel || 'from ' || ws || ' To ' || (ws + 60000) || 'is : ' || audience AS line
FROM c WHERE ws + 65000 <= {_LAST_CHANNEL_TS}
"""

CLOSED_VIEWS_PER_MINUTE_SQL = f"""
WITH {_VIEWS}, {_VIEWING_ROWS},
w AS (SELECT group_id, ts_ms // 60000 * 60000 AS ws FROM ev_ok WHERE group_id IS NOT NULL)
SELECT group_id AS channel, {_ts('ws')} AS window_start, {_ts('ws + 60000')} AS window_end, count(*) AS views
FROM w GROUP BY group_id, ws HAVING ws + 65000 <= {_LAST_CHANNEL_TS}
"""

DISTINCT_CHANNEL_BOX_MINUTES_SQL = f"""
WITH {_VIEWS}, {_VIEWING_ROWS}
SELECT DISTINCT group_id, mac, {_ts('ts_ms // 60000 * 60000')} AS window_start FROM ev_ok
"""

# ---------------------------------------------------------------- viewers over time

VIEWING_SESSIONS_SQL = f"""
WITH {_VIEWS}, {_VIEWING_ROWS},
r AS (SELECT DISTINCT mac, group_id, ts FROM ev_ok WHERE mac IS NOT NULL AND group_id IS NOT NULL),
b AS (SELECT *, lag(group_id) OVER w AS last_channel, lag(ts) OVER w AS last_ts FROM r WINDOW w AS (PARTITION BY mac ORDER BY ts, group_id)),
n AS (
  SELECT *, sum(CASE WHEN last_channel = group_id AND epoch_us(ts) - epoch_us(last_ts) <= 600000000 THEN 0 ELSE 1 END)
            OVER (PARTITION BY mac ORDER BY ts, group_id) AS session
  FROM b
)
SELECT mac, group_id AS channel, min(ts) AS session_start, max(ts) AS session_end, count(*) AS reports
FROM n GROUP BY mac, group_id, session
"""

REACH_BUILDUP_SQL = f"""
WITH {_VIEWS}, {_VIEWING_ROWS},
h AS (
  SELECT DISTINCT group_id AS channel, mac IS NULL AS unnamed, coalesce(mac, '') AS box, ts_ms // 3600000 * 3600000 AS hour_start
  FROM ev_ok WHERE group_id IS NOT NULL
),
f AS (
  SELECT *, row_number() OVER (PARTITION BY channel, unnamed, box, hour_start // 86400000 ORDER BY hour_start) = 1 AS is_new FROM h
),
c AS (SELECT channel, hour_start, count(*) AS hour_reach, count(*) FILTER (is_new) AS new_boxes FROM f GROUP BY ALL)
SELECT *, sum(new_boxes) OVER (PARTITION BY channel, hour_start // 86400000 ORDER BY hour_start)::BIGINT AS day_reach FROM c
"""

CHANNEL_OVERLAP_SQL = f"""
WITH {_VIEWS}, {_VIEWING_ROWS},
s AS (
  SELECT DISTINCT ts_ms // 86400000 * 86400000 AS day_start, group_id, mac FROM ev_ok WHERE group_id IS NOT NULL AND mac IS NOT NULL
),
n AS (SELECT day_start, group_id, count(*) AS boxes FROM s GROUP BY ALL),
p AS (
  SELECT day_start, a.group_id AS channel_a, b.group_id AS channel_b, count(*) AS shared_boxes
  FROM s a JOIN s b USING (day_start, mac) WHERE a.group_id < b.group_id GROUP BY ALL
)
SELECT p.day_start, channel_a, channel_b, x.boxes AS boxes_a, y.boxes AS boxes_b, shared_boxes
FROM p JOIN n x ON x.day_start = p.day_start AND x.group_id = channel_a JOIN n y ON y.day_start = p.day_start AND y.group_id = channel_b
"""

UNMATCHED_BOXES_SQL = f"""
WITH {_VIEWS}, {_VIEWING_ROWS}, {_CLIENTS}, {_CHANGES},
live AS (
  SELECT key FROM cl_ok WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) = 1 AND NOT deleted
),
plain AS (
  SELECT lower(regexp_replace(key, '[^A-Za-z0-9]', '', 'g')) AS plain, min(key) AS similar_key FROM live GROUP BY 1
),
boxes AS (
  SELECT mac, count(*) AS reports, min(ts) AS first_seen, max(ts) AS last_seen
  FROM ev_ok WHERE key IS NOT NULL AND mac IS NOT NULL AND mac NOT IN (SELECT key FROM live) GROUP BY mac
)
SELECT mac, reports, first_seen, last_seen, similar_key
FROM boxes LEFT JOIN plain ON plain.plain <> '' AND plain.plain = lower(regexp_replace(mac, '[^A-Za-z0-9]', '', 'g'))
"""

OWNERSHIP_PERIODS_SQL = f"""
WITH {_CLIENTS}, {_CHANGES},
s AS (
  SELECT * FROM cl_ok WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key, ts ORDER BY "offset" DESC, "partition" DESC) = 1
),
o AS (SELECT key, ts, deleted, CASE WHEN deleted THEN '-' WHEN client_id IS NULL THEN '?' ELSE '=' || client_id END AS owner, client_id FROM s),
c AS (SELECT * FROM o QUALIFY owner IS DISTINCT FROM lag(owner) OVER (PARTITION BY key ORDER BY ts)),
p AS (SELECT *, lead(ts) OVER (PARTITION BY key ORDER BY ts) AS valid_to FROM c)
SELECT key, client_id, ts AS valid_from, valid_to FROM p WHERE NOT deleted
"""

ARCHIVED_HOURS_SQL = """
WITH r AS (SELECT DISTINCT epoch_ms(ts) // 3600000 * 3600000 AS hour_start, "partition", "offset" FROM tv_event_json)
SELECT hour_start, "partition", count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset
FROM r GROUP BY hour_start, "partition"
"""
