"""DuckDB SQL reference queries for the store-wide jobs. See ``chatloom.functions.sql``."""

from chatloom.accounts.sql import USER_REGISTER
from chatloom.functions.sql import SLUG, day, escape_html, json_string
from chatloom.messaging.sql import (
    DECODED,
    FRAME_RESOLVE,
    NEW_MESSAGE_IDS,
    build_resolved_ctes,
)
from chatloom.rooms.sql import ROOM_HISTORY_ALL, ROOM_UPSERT

DELETED_ROOMS = (
    "(SELECT id FROM rooms WHERE id IN (SELECT room_id FROM delete_requests))"
)
DELETED_USERS = (
    "(SELECT id FROM users WHERE id IN (SELECT user_id FROM delete_requests))"
)

_UNIQUE_KEYS = """rooms.id rooms.slug users.id users.username messages.id sessions.session_key
    frames.frame_id requests.request_id signups.signup_id room_changes.change_id
    delete_requests.delete_id"""

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{key}' AS key_name, {key}::VARCHAR AS key_value,
               count(*) AS n FROM {table} GROUP BY ALL HAVING n > 1"""
    for table, key in (column.split(".") for column in _UNIQUE_KEYS.split())
)

ORPHAN_MESSAGES = """
SELECT id, 'room' AS missing, room_id AS missing_id FROM messages
WHERE room_id NOT IN (SELECT id FROM rooms)
UNION ALL
SELECT id, 'user', user_id FROM messages WHERE user_id NOT IN (SELECT id FROM users)"""

CHAT_STORE_LOAD = rf"""
WITH r AS (
    SELECT 'rooms' AS table_name, id, CASE WHEN len(name) NOT BETWEEN 1 AND 255 THEN 'bad_name'
        WHEN NOT regexp_full_match(slug, {SLUG}) THEN 'bad_slug' ELSE 'loaded' END AS outcome
    FROM rooms
),
u AS (
    SELECT 'users', id, CASE
        WHEN len(username) <= 150 AND regexp_full_match(username, '[\p{{L}}\p{{N}}@.+_-]+')
        THEN 'loaded' ELSE 'bad_username' END AS outcome
    FROM users
),
m AS (
    SELECT 'messages', id, CASE
        WHEN room_id NOT IN (SELECT id FROM r WHERE outcome = 'loaded') THEN 'no_room'
        WHEN user_id NOT IN (SELECT id FROM u WHERE outcome = 'loaded') THEN 'no_user'
        ELSE 'loaded' END
    FROM messages
)
SELECT table_name, outcome, count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id
FROM (FROM r UNION ALL FROM u UNION ALL FROM m) GROUP BY ALL"""

ROOM_DELETE_CASCADE = f"SELECT * FROM messages WHERE room_id NOT IN {DELETED_ROOMS}"

USER_DELETE_CASCADE = f"SELECT * FROM messages WHERE user_id NOT IN {DELETED_USERS}"

REMAINING_MESSAGES = f"{ROOM_DELETE_CASCADE} AND user_id NOT IN {DELETED_USERS}"

DELETE_IMPACT = " UNION ALL ".join(f"""SELECT '{kind}' AS kind, id,
               (SELECT count(*) FROM messages WHERE {kind}_id = parent.id) AS n_messages,
               EXISTS (FROM delete_requests WHERE {kind}_id = parent.id) AS requested
        FROM {kind}s parent""" for kind in ("room", "user"))

USER_LOG_ERASURE = f"""
WITH {DECODED},
sockets AS (SELECT DISTINCT channel_id, user_id FROM conn_events JOIN sessions USING (session_key)),
senders AS (
    SELECT frame_id, user_id FROM frames JOIN sockets USING (channel_id)
    UNION SELECT frame_id, id FROM decoded JOIN users USING (username)
)
SELECT u.id AS user_id,
       (SELECT count(*) FROM sessions s WHERE s.user_id = u.id) AS n_sessions,
       (SELECT count(*) FROM requests JOIN sessions s USING (session_key)
        WHERE s.user_id = u.id) AS n_requests,
       (SELECT count(*) FROM conn_events JOIN sockets s USING (channel_id)
        WHERE s.user_id = u.id) AS n_conn_events,
       (SELECT count(*) FROM frames JOIN senders s USING (frame_id)
        WHERE s.user_id = u.id) AS n_frames,
       (SELECT count(*) FROM spam_labels JOIN messages m ON m.id = message_id
        WHERE m.user_id = u.id) AS n_labels
FROM {DELETED_USERS} u"""

_POSITIONS = """
SELECT room_id, id, row_number() OVER (PARTITION BY room_id ORDER BY date_added, id)::INT AS place
FROM ({}) WHERE room_id IN (SELECT id FROM rooms) QUALIFY place <= 25"""

HISTORY_REFRESH = f"""
WITH earlier AS ({_POSITIONS.format("FROM messages")}),
later AS ({_POSITIONS.format(REMAINING_MESSAGES)})
SELECT room_id, id, CASE WHEN later.place IS NULL THEN 'removed'
                         WHEN earlier.place IS NULL THEN 'added' ELSE 'moved' END AS change,
       earlier.place AS old_position, later.place AS new_position
FROM earlier FULL JOIN later USING (room_id, id)
WHERE earlier.place IS DISTINCT FROM later.place"""

# Ids are compared as strings here, with new room and user ids prefixed to avoid collisions.
CHAT_BATCH_RUN = f"""
WITH all_users AS (
    SELECT id::VARCHAR AS id, username FROM users
    UNION ALL SELECT 'new ' || id, username FROM ({USER_REGISTER})
),
all_rooms AS (
    SELECT coalesce(old_id::VARCHAR, 'new ' || id) AS id, slug, name FROM ({ROOM_UPSERT})
),
{build_resolved_ctes("all_users", "all_rooms")},
posts AS (
    FROM (SELECT room_id::VARCHAR AS room_id, user_id::VARCHAR AS user_id, date_added,
                 false AS is_new FROM messages
          UNION ALL SELECT room_id, user_id, received_at, true FROM accepted)
    WHERE user_id NOT IN (SELECT id::VARCHAR FROM {DELETED_USERS})
)
SELECT slug, name, count(room_id) AS n_messages, count(*) FILTER (is_new) AS n_new,
       count(DISTINCT user_id) AS n_authors, max(date_added) AS last_message_at
FROM all_rooms LEFT JOIN posts ON room_id = id
WHERE id NOT IN (SELECT id::VARCHAR FROM {DELETED_ROOMS}) GROUP BY ALL"""

REJECTED_FRAME_RETRY = f"""
WITH all_users AS (
    SELECT id, username FROM users UNION ALL SELECT id, username FROM ({USER_REGISTER})
),
all_rooms AS ({ROOM_UPSERT}),
{build_resolved_ctes("all_users", "all_rooms")},
rejected AS (
    SELECT frame_id, status AS old_status, row_number() OVER (ORDER BY frame_id)
           + (SELECT max(new_id) FROM {NEW_MESSAGE_IDS}) AS id
    FROM ({FRAME_RESOLVE}) WHERE status <> 'ok'
)
SELECT frame_id, old_status, status, id, username, room AS slug, message AS content,
       received_at AS date_added
FROM rejected JOIN accepted USING (frame_id)
UNION ALL BY NAME
SELECT frame_id, old_status, status FROM rejected JOIN resolved USING (frame_id)
WHERE status <> 'ok'"""

FRAME_ENCODE = f"""
SELECT m.id, '{{"message": ' || {json_string("content")}
          || ', "username": ' || {json_string("username")}
          || ', "room": ' || {json_string("slug")} || '}}' AS payload
FROM messages m JOIN users u ON u.id = user_id JOIN rooms r ON r.id = room_id"""

TRANSCRIPT_EXPORT = f"""
SELECT slug, count(position)::INT AS n_messages, coalesce(string_agg(
           '<p>' || {escape_html("coalesce(username, '')")} || '</p><p>'
                 || {escape_html("content")} || '</p>',
           chr(10) ORDER BY position), '') AS transcript
FROM rooms LEFT JOIN ({ROOM_HISTORY_ALL}) USING (slug) GROUP BY ALL"""

USER_DATA_EXPORT = """
SELECT username, row_number() OVER (PARTITION BY username ORDER BY date_added, m.id) AS position,
       m.id, slug, content, date_added
FROM messages m JOIN users u ON u.id = user_id LEFT JOIN rooms r ON r.id = room_id"""

MESSAGE_ARCHIVE = f"""
SELECT {day("date_added")} AS day, count(*) AS n_messages, count(DISTINCT room_id) AS n_rooms,
       min(id) AS min_id, max(id) AS max_id, min(date_added) AS first_at,
       max(date_added) AS last_at, sum(strlen(content))::BIGINT AS n_bytes
FROM messages GROUP BY ALL"""
