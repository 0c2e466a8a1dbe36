"""DuckDB reference queries for the streaming jobs' final results. See ``chatloom.functions.sql``."""

from chatloom.accounts.sql import build_validation_cte
from chatloom.functions.sql import ROOM_PATH
from chatloom.messaging.sql import NEW_MESSAGE_IDS, RESOLVED, ROOM_LINES
from chatloom.plans.sql import DELETED_ROOMS, REMAINING_MESSAGES

_BY_SOCKET = "PARTITION BY url_room, channel_id ORDER BY ts, action"

_CHANGES = f"""
changes AS (
    SELECT url_room, channel_id, action, ts FROM conn_events
    WHERE action IN ('connect', 'disconnect')
    QUALIFY action <> lag(action, 1, 'disconnect') OVER ({_BY_SOCKET})
)"""

STREAM_INGEST = f"""WITH {RESOLVED}
SELECT frame_id, status, new_id AS id,
       room_id, user_id, message AS content, received_at AS date_added
FROM accepted JOIN {NEW_MESSAGE_IDS} USING (frame_id)
UNION ALL BY NAME SELECT frame_id, status FROM resolved WHERE status <> 'ok'"""

STREAM_HISTORY_VIEW = f"""WITH {RESOLVED}, {ROOM_LINES}
SELECT slug, position::INT AS position, message_id, frame_id, username, content, date_added
FROM lines WHERE position <= 25"""

STREAM_DELETE_CASCADE = f"""
SELECT r.id AS room_id, count(m.id) AS n_messages, count(DISTINCT user_id) AS n_authors,
       max(date_added) AS last_at
FROM rooms r LEFT JOIN ({REMAINING_MESSAGES}) m ON m.room_id = r.id
WHERE r.id NOT IN {DELETED_ROOMS} GROUP BY r.id"""

STREAM_MEMBERSHIP = f"""WITH {_CHANGES}
SELECT *, (sum(CASE action WHEN 'connect' THEN 1 ELSE -1 END)
           OVER (PARTITION BY url_room ORDER BY ts, action, channel_id))::BIGINT AS n_members
FROM changes"""

STREAM_FANOUT = f"""WITH {RESOLVED}, {_CHANGES}
SELECT frame_id, c.channel_id, received_at, message, username, room
FROM accepted f JOIN (SELECT *, lead(ts) OVER ({_BY_SOCKET}) AS next_ts FROM changes) c
  ON c.url_room = f.url_room AND ts <= received_at AND received_at < coalesce(next_ts, 'infinity')
WHERE action = 'connect'"""

STREAM_ROOM_RATES = """
SELECT url_room, to_timestamp(epoch_us(received_at) // 300000000 * 300) AS window_start,
       count(*) AS n_frames, count(DISTINCT channel_id) AS n_channels,
       sum(coalesce(strlen(payload), 0))::BIGINT AS n_bytes
FROM (SELECT DISTINCT * FROM frames) WHERE logged_at <= received_at + INTERVAL 10 MINUTE
GROUP BY ALL"""

STREAM_FLOOD_ALERTS = """
SELECT channel_id, to_timestamp((epoch_us(received_at) // 10000000 - back) * 10) AS window_start,
       count(DISTINCT frame_id) AS n_frames,
       min(received_at) AS first_at, max(received_at) AS last_at
FROM (SELECT *, unnest(range(6)) AS back FROM frames) GROUP BY ALL HAVING n_frames >= 15"""

STREAM_SITE_VISITS = """
WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY session_key ORDER BY ts) + INTERVAL 30 MINUTE AS opens
    FROM (SELECT DISTINCT * FROM requests) WHERE session_key IS NOT NULL
)
SELECT session_key, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_requests,
       count(DISTINCT path) AS n_paths
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY session_key ORDER BY ts) AS visit
      FROM marked)
GROUP BY session_key, visit"""

STREAM_PAGE_TO_SOCKET = f"""
SELECT request_id, path[8:-2] AS slug, first(channel_id ORDER BY c.ts, channel_id) AS channel_id,
       min(epoch_us(c.ts) - epoch_us(r.ts)) AS wait_us
FROM requests r LEFT JOIN (FROM conn_events WHERE action = 'connect') c
  ON c.session_key = r.session_key AND url_room = path[8:-2]
 AND c.ts BETWEEN r.ts AND r.ts + INTERVAL 60 SECOND
WHERE r.session_key IS NOT NULL AND regexp_full_match(path, {ROOM_PATH})
GROUP BY ALL"""

STREAM_USER_REGISTER = f"""WITH {build_validation_cte("submitted_at, signup_id")}
SELECT signup_id, username, errors, errors = '' AS registered FROM verdicts"""
