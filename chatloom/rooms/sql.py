"""DuckDB SQL equivalents of the room jobs. See ``chatloom.functions.sql``."""

from chatloom.accounts.sql import REQUEST_GATE
from chatloom.functions.sql import ROOM_PATH, SLUG, new_ids, strip_whitespace

ROOM_HISTORY_ALL = """
SELECT slug, row_number() OVER (PARTITION BY slug ORDER BY date_added, m.id)::INT AS position,
       m.id, username, content, date_added
FROM messages m JOIN rooms r ON r.id = room_id LEFT JOIN users u ON u.id = user_id
QUALIFY position <= 25"""

ROOM_HISTORY = (
    f"SELECT * EXCLUDE (slug) FROM ({ROOM_HISTORY_ALL}) WHERE slug = 'lobby' ORDER BY 1"
)

ROOM_MESSAGES = """
SELECT row_number() OVER (ORDER BY date_added, id) AS position, * FROM messages
WHERE room_id IN (SELECT id FROM rooms WHERE slug = 'lobby')"""

USER_MESSAGES = """
SELECT row_number() OVER (ORDER BY date_added, id) AS position, * FROM messages
WHERE user_id IN (SELECT id FROM users WHERE username = 'helper_bot')"""

MESSAGE_AUTHORS = """
SELECT m.id, room_id, username, content, date_added
FROM messages m JOIN users u ON u.id = user_id"""

ROOM_SCROLLBACK = """
SELECT slug, (rank - 1) // 25 + 1 AS page, count(*)::INT AS n_messages,
       arg_min(id, rank) AS newest_id, arg_min(date_added, rank) AS newest_at,
       arg_max(id, rank) AS oldest_id, arg_max(date_added, rank) AS oldest_at
FROM (SELECT slug, m.id, date_added,
             row_number() OVER (PARTITION BY slug ORDER BY date_added DESC, m.id DESC) AS rank
      FROM messages m JOIN rooms r ON r.id = room_id)
GROUP BY ALL"""

ROOM_DIRECTORY = "SELECT name, slug, '/rooms/' || slug || '/' AS url FROM rooms"

ROOM_LOOKUP = """
SELECT DISTINCT url_room AS slug, id, name, id IS NOT NULL AS found
FROM conn_events LEFT JOIN rooms ON rooms.slug = url_room"""

ROOM_PAGE = """
SELECT skipped // 100 + 1 AS page, (skipped % 100 + 1)::INT AS position, id, name, slug
FROM (SELECT *, row_number() OVER (ORDER BY id DESC) - 1 AS skipped FROM rooms)"""

ROOM_SUMMARY = """
SELECT slug, name, count(m.id) AS n_messages, count(DISTINCT user_id) AS n_authors,
       min(date_added) AS first_at, max(date_added) AS last_at,
       last(username ORDER BY date_added, m.id) AS last_username,
       last(content ORDER BY date_added, m.id) AS last_content
FROM rooms r LEFT JOIN messages m ON r.id = room_id LEFT JOIN users u ON u.id = user_id
GROUP BY ALL"""

ROOM_PAGE_SERVE = f"""
WITH served AS (
    SELECT DISTINCT request_id, ts, slug, name, username AS viewer,
           CASE WHEN NOT allowed THEN 'login' WHEN path = '/rooms/' THEN 'directory'
                WHEN slug IS NULL THEN 'unknown_room' ELSE 'room' END AS outcome
    FROM requests JOIN ({REQUEST_GATE}) USING (request_id)
    LEFT JOIN users ON users.id = user_id LEFT JOIN rooms ON path = '/rooms/' || slug || '/'
    WHERE path = '/rooms/' OR regexp_full_match(path, {ROOM_PATH})
)
SELECT request_id, outcome, viewer, CASE WHEN outcome = 'room' THEN name END AS room_name,
       CASE WHEN outcome = 'room' THEN coalesce(
           (SELECT string_agg(id, ',' ORDER BY position) FROM ({ROOM_HISTORY_ALL}) h
            WHERE h.slug = served.slug AND date_added < ts), '') END AS message_ids
FROM served"""

ROOM_CHANGE_VALIDATE = f"""
WITH room_forms AS (
    SELECT DISTINCT change_id, id, {strip_whitespace("name")} AS name, {strip_whitespace("slug")} AS slug
    FROM room_changes
),
judged AS (
    SELECT *, CASE
        WHEN id IS NOT NULL AND id NOT IN (SELECT id FROM rooms) THEN 'unknown_id'
        WHEN len(name) NOT BETWEEN 1 AND 255 THEN 'bad_name'
        WHEN NOT regexp_full_match(slug, {SLUG}) THEN 'bad_slug'
        WHEN EXISTS (FROM rooms r WHERE r.slug = f.slug AND r.id IS DISTINCT FROM f.id)
            THEN 'slug_taken' END AS fault
    FROM room_forms f
)
SELECT change_id, id, name, slug, coalesce(fault, CASE WHEN EXISTS (
           FROM judged e WHERE e.fault IS NULL AND e.change_id < j.change_id
           AND (e.slug = j.slug OR e.id = j.id)) THEN 'conflict' ELSE 'ok' END) AS status
FROM judged j"""

ROOM_UPSERT = f"""
SELECT coalesce(c.slug, r.slug) AS slug, coalesce(c.name, r.name) AS name,
       coalesce(r.id, new_id) AS id, r.id AS old_id, change_id
FROM rooms r FULL JOIN (
    FROM ({ROOM_CHANGE_VALIDATE})
    JOIN {new_ids("room_changes", "change_id", "rooms")} USING (change_id) WHERE status = 'ok'
) c ON c.id = r.id"""
