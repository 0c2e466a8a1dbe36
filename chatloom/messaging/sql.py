"""DuckDB SQL equivalents of the messaging jobs. See ``chatloom.functions.sql``."""

from chatloom.functions.sql import day, new_ids

# DuckDB's parser accepts trailing commas, NaN and Infinity, so reject them outside string literals.
DECODED = r"""
objects AS (
    SELECT DISTINCT frame_id, payload FROM frames
    WHERE json_valid(payload) AND regexp_matches(payload, '^\s*\{') AND NOT regexp_matches(
        regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[}\]]|nan|inf')
),
members AS (
    SELECT frame_id, key, CASE WHEN type = 'VARCHAR' THEN value ->> '$' END AS text
    FROM objects, json_each(payload)
    QUALIFY row_number() OVER (PARTITION BY frame_id, key ORDER BY id DESC) = 1
),
complete AS (
    SELECT frame_id, m.text AS message, u.text AS username, r.text AS room
    FROM members m JOIN members u USING (frame_id) JOIN members r USING (frame_id)
    WHERE (m.key, u.key, r.key) = ('message', 'username', 'room')
      AND m.text IS NOT NULL AND u.text IS NOT NULL AND r.text IS NOT NULL
),
decoded AS (
    SELECT *, CASE WHEN message IS NOT NULL THEN 'ok'
                   WHEN frame_id IN (SELECT frame_id FROM objects) THEN 'bad_field'
                   ELSE 'malformed' END AS status
    FROM (SELECT DISTINCT * FROM frames) LEFT JOIN complete USING (frame_id)
)"""


def build_resolved_ctes(users_table: str, rooms_table: str) -> str:
    """Build the ``resolved`` and ``accepted`` CTEs for the given user and room tables."""
    return f"""{DECODED},
resolved AS (
    SELECT d.* EXCLUDE (status), u.id AS user_id, r.id AS room_id,
           CASE WHEN d.status <> 'ok' THEN d.status WHEN u.id IS NULL THEN 'unknown_user'
                WHEN r.id IS NULL THEN 'unknown_room' ELSE 'ok' END AS status
    FROM decoded d LEFT JOIN {users_table} u ON u.username = d.username
    LEFT JOIN {rooms_table} r ON r.slug = CASE WHEN u.id IS NOT NULL THEN d.room END
),
accepted AS (SELECT * FROM resolved WHERE status = 'ok')"""


RESOLVED = build_resolved_ctes("users", "rooms")

NEW_MESSAGE_IDS = new_ids("frames", "frame_id", "messages")

CONNECTIONS = """
opened AS (
    SELECT channel_id, url_room, min(ts) FILTER (action = 'connect') AS joined_at,
           min(session_key) AS session_key
    FROM conn_events GROUP BY ALL HAVING joined_at IS NOT NULL
),
connections AS (
    SELECT *, coalesce(left_at, 'infinity') AS open_until FROM (
        SELECT *, (SELECT min(ts) FROM conn_events e
                   WHERE e.channel_id = o.channel_id AND e.url_room = o.url_room
                     AND action = 'disconnect' AND ts >= joined_at) AS left_at
        FROM opened o)
)"""

_CONNECTIONS_WITH_USERS = f"""{CONNECTIONS},
identified AS (
    SELECT c.*, s.user_id FROM connections c
    LEFT JOIN (SELECT * FROM sessions WHERE user_id IN (SELECT id FROM users WHERE is_active)) s
      ON s.session_key = c.session_key AND valid_from <= joined_at AND joined_at < valid_to
)"""

_CONNECTION_OPEN_CONDITION = (
    "c.joined_at <= f.received_at AND f.received_at < c.open_until"
)
_DELIVERY_CONDITION = f"c.url_room = f.url_room AND {_CONNECTION_OPEN_CONDITION}"

ROOM_LINES = """
lines AS (
    SELECT *, row_number() OVER (
        PARTITION BY slug ORDER BY date_added, message_id NULLS LAST, frame_id) AS position
    FROM (
        SELECT slug, m.id AS message_id, NULL AS frame_id, username, content, date_added
        FROM messages m JOIN rooms r ON r.id = room_id LEFT JOIN users u ON u.id = user_id
        UNION ALL
        SELECT room, NULL, frame_id, username, message, received_at FROM accepted)
)"""

FRAME_DECODE = f"""WITH {DECODED}
SELECT frame_id, url_room, received_at, message, username, room, status FROM decoded"""

FRAME_RESOLVE = (
    f"WITH {RESOLVED} SELECT frame_id, url_room, status, user_id, room_id FROM resolved"
)

USER_LOOKUP = f"""WITH {DECODED}
SELECT username, id, id IS NOT NULL AS found, count(*) AS n_frames
FROM decoded LEFT JOIN users USING (username) WHERE status = 'ok' GROUP BY ALL"""

INGEST_HEALTH_DAILY = f"""WITH {RESOLVED}
SELECT {day("received_at")} AS day, status, count(*) AS n_frames,
       sum(copies - 1)::BIGINT AS n_repeats,
       count(*) FILTER (logged_at > received_at + INTERVAL 10 MINUTE) AS n_late,
       count(DISTINCT channel_id) AS n_channels,
       sum(coalesce(strlen(payload), 0))::BIGINT AS n_bytes
FROM resolved JOIN (SELECT frame_id, count(*) AS copies FROM frames GROUP BY ALL) USING (frame_id)
GROUP BY ALL"""

MESSAGE_INGEST = f"""WITH {RESOLVED}
SELECT frame_id, new_id AS id,
       room_id, user_id, message AS content, received_at AS date_added
FROM accepted JOIN {NEW_MESSAGE_IDS} USING (frame_id)"""

MESSAGE_APPEND = (
    f"FROM messages UNION ALL SELECT * EXCLUDE (frame_id) FROM ({MESSAGE_INGEST})"
)

MEMBERSHIP_INTERVALS = f"""WITH {CONNECTIONS}
SELECT channel_id, url_room, joined_at, left_at FROM connections"""

ROOM_MEMBERS_AT = f"""WITH {CONNECTIONS}
SELECT 'chat_' || url_room AS group_name, channel_id, joined_at FROM connections
WHERE joined_at <= '2025-04-08 19:00:00+00' AND open_until > '2025-04-08 19:00:00+00'"""

ROOM_PEAK_CONCURRENCY = f"""WITH {CONNECTIONS},
levels AS (
    SELECT *, (SELECT count(*) FROM connections c WHERE c.url_room = j.url_room
               AND c.joined_at <= j.joined_at AND j.joined_at < c.open_until) AS n_open
    FROM connections j
)
SELECT url_room, count(*) AS n_connections, max(n_open) AS peak,
       first(joined_at ORDER BY n_open DESC, joined_at) FILTER (n_open > 0) AS peak_at,
       count(*) - count(left_at) AS n_unclosed
FROM levels GROUP BY ALL"""

MESSAGE_FANOUT = f"""WITH {RESOLVED}, {CONNECTIONS}
SELECT frame_id, c.channel_id, received_at, message, username, room, message <> '' AS visible
FROM accepted f JOIN connections c ON {_DELIVERY_CONDITION}"""

VISIBLE_DELIVERIES = f"SELECT * EXCLUDE (visible) FROM ({MESSAGE_FANOUT}) WHERE visible"

CONNECTION_DELIVERY_TOTALS = f"""WITH {RESOLVED}, {CONNECTIONS}
SELECT c.channel_id, c.url_room, count(frame_id) AS n_delivered,
       count(*) FILTER (message <> '') AS n_visible,
       coalesce(sum(strlen(message)), 0)::BIGINT AS n_bytes, max(received_at) AS last_delivery_at
FROM connections c LEFT JOIN accepted f ON {_DELIVERY_CONDITION} GROUP BY ALL"""

ROOM_FEED = f"""WITH {RESOLVED}, {CONNECTIONS}, {ROOM_LINES},
shown AS (
    SELECT channel_id, url_room, 'history' AS origin, date_added, position AS tie, username, content
    FROM connections JOIN lines ON slug = url_room AND date_added < joined_at AND position <= 25
    UNION ALL
    SELECT c.channel_id, c.url_room, 'live', received_at, frame_id, username, message
    FROM connections c JOIN accepted f ON {_DELIVERY_CONDITION} WHERE message <> ''
)
SELECT channel_id, url_room, row_number() OVER (
           PARTITION BY channel_id, url_room ORDER BY origin, date_added, tie) AS position,
       origin, username, content
FROM shown"""

HISTORY_GAP = f"""WITH {RESOLVED}, {CONNECTIONS}, {ROOM_LINES}
SELECT channel_id, url_room, joined_at, count(slug) AS n_before,
       greatest(count(slug) - 25, 0) AS n_hidden
FROM connections LEFT JOIN lines ON slug = url_room AND date_added < joined_at
WHERE url_room IN (SELECT slug FROM rooms) GROUP BY ALL"""

RECONNECT_LOSSES = f"""WITH {RESOLVED}, {CONNECTIONS},
spans AS (SELECT * FROM connections WHERE joined_at < open_until),
gaps AS (
    SELECT session_key, url_room, a.left_at AS gap_start, min(b.joined_at) AS gap_end
    FROM spans a JOIN spans b USING (session_key, url_room) WHERE b.open_until > a.left_at
    GROUP BY ALL HAVING epoch_us(gap_end) - epoch_us(gap_start) BETWEEN 1 AND 300000000
)
SELECT *, (SELECT count(*) FROM accepted f WHERE f.url_room = gaps.url_room
           AND gap_start <= received_at AND received_at < gap_end) AS n_missed
FROM gaps"""

USER_ONLINE_TIME = f"""WITH {_CONNECTIONS_WITH_USERS},
spans AS (
    SELECT user_id, url_room, epoch_us(joined_at) AS opens,
           epoch_us(coalesce(left_at, (SELECT max(ts) FROM conn_events))) AS closes
    FROM identified WHERE user_id IS NOT NULL
),
marks AS (
    SELECT DISTINCT user_id, unnest(
        [opens, closes] || range(opens - opens % 86400000000, closes, 86400000000)) AS mark
    FROM spans
),
stretches AS (
    SELECT *, lead(mark) OVER (PARTITION BY user_id ORDER BY mark) - mark AS duration FROM marks
),
covered AS (
    SELECT user_id, mark, duration, list(url_room) AS url_rooms
    FROM stretches JOIN spans USING (user_id) WHERE opens <= mark AND mark < closes GROUP BY ALL
)
SELECT user_id, make_timestamp(mark)::DATE AS day, sum(duration)::BIGINT AS online_us,
       len(list_distinct(flatten(list(url_rooms)))) AS n_rooms
FROM covered GROUP BY ALL"""

UNREAD_COUNTS = f"""WITH {RESOLVED}, {_CONNECTIONS_WITH_USERS},
visitors AS (
    SELECT user_id, id AS room_id, nullif(max(open_until), 'infinity') AS last_left_at
    FROM identified JOIN rooms ON slug = url_room WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM accepted f WHERE f.room_id = v.room_id
           AND f.user_id <> v.user_id AND received_at >= last_left_at) AS n_unread
FROM visitors v"""

MISROUTED_FRAMES = f"""WITH {RESOLVED}, {CONNECTIONS}
SELECT frame_id, url_room, room,
       (SELECT count(*) FROM connections c WHERE {_DELIVERY_CONDITION}) AS n_reached,
       (SELECT count(*) FROM connections c
        WHERE c.url_room = f.room AND {_CONNECTION_OPEN_CONDITION}) AS n_bypassed
FROM accepted f WHERE room <> url_room"""

MARKUP_EXPOSURE = f"""WITH {RESOLVED}, {CONNECTIONS}
SELECT frame_id, url_room, user_id,
       regexp_matches(message, '<[sS][cC][rR][iI][pP][tT]') AS has_script,
       (SELECT count(*) FROM connections c WHERE {_DELIVERY_CONDITION}) AS n_recipients
FROM accepted f WHERE regexp_matches(message, '<[A-Za-z/!]')"""

IMPERSONATION_AUDIT = f"""WITH {RESOLVED}, {_CONNECTIONS_WITH_USERS}
SELECT frame_id, CASE WHEN joined_at IS NULL THEN 'no_connection'
                      WHEN c.user_id IS NULL THEN 'anonymous' ELSE 'other_user' END AS verdict,
       f.user_id AS claimed_user_id, c.user_id AS session_user_id
FROM accepted f LEFT JOIN identified c USING (channel_id, url_room)
WHERE c.user_id IS DISTINCT FROM f.user_id"""

UNAUTHENTICATED_LISTENERS = f"""WITH {RESOLVED}, {_CONNECTIONS_WITH_USERS},
exposed AS (SELECT * FROM accepted f SEMI JOIN identified c ON {_DELIVERY_CONDITION} AND c.user_id IS NULL)
SELECT url_room, count(*) AS n_connections, count(*) - count(user_id) AS n_anonymous,
       (SELECT count(*) FROM accepted f WHERE f.url_room = i.url_room) AS n_frames,
       (SELECT count(*) FROM exposed f WHERE f.url_room = i.url_room) AS n_exposed
FROM identified i GROUP BY url_room HAVING n_anonymous > 0"""
