"""DuckDB SQL reference queries for the analytics jobs. See ``chatloom.functions.sql``."""

from chatloom.functions.sql import ROOM_PATH, day, pieces, terms, week
from chatloom.messaging.sql import RESOLVED

_DAY = day("date_added")
_ROOM_WINDOW = "PARTITION BY room_id ORDER BY date_added, id"
_TERMS = f"(SELECT *, unnest({terms('content')}) AS term FROM messages)"

_MENTIONS = f"""
mentions AS (
    SELECT DISTINCT u.id AS user_id, m.id AS message_id, room_id, m.user_id AS author_id, date_added
    FROM (SELECT *, unnest({pieces("content")}) AS piece FROM messages) m
    JOIN users u ON piece = '@' || username AND u.id <> m.user_id
),
links AS (
    SELECT author_id AS src, user_id AS dst, count(*) AS weight FROM mentions
    WHERE author_id IN (SELECT id FROM users) GROUP BY ALL
)"""

ACTIVITY_ROLLUP = f"""
SELECT ['room_day', 'room', 'day', 'all'][grouping(room_id, day) + 1] AS level, room_id, day,
       count(*) AS n_messages, count(*) FILTER (content = '') AS n_empty,
       sum(len(content))::BIGINT AS n_chars, count(DISTINCT user_id) AS n_authors
FROM (SELECT *, {_DAY} AS day FROM messages) GROUP BY CUBE (room_id, day) HAVING n_messages > 0"""

ACTIVE_USERS_ROLLING = f"""
WITH posts AS (SELECT DISTINCT user_id, {_DAY} AS posted FROM messages)
SELECT day, count(DISTINCT user_id) FILTER (posted = day) AS users_1d,
       count(DISTINCT user_id) FILTER (posted > day - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT posted AS day FROM posts) JOIN posts ON posted BETWEEN day - 27 AND day
GROUP BY day"""

RETENTION_COHORTS = f"""
WITH members AS (
    SELECT id, {week("date_joined")} AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM users
)
SELECT cohort_week, (({week("date_added")} - cohort_week) // 7)::INT AS week_offset, cohort_size,
       count(DISTINCT user_id) AS n_active, n_active / cohort_size AS share
FROM messages JOIN members ON members.id = user_id WHERE week_offset >= 0 GROUP BY 1, 2, 3"""

USER_SUMMARY = f"""
WITH posts AS (
    SELECT *, {_DAY} AS day, count(*) OVER (PARTITION BY user_id, room_id) AS in_room,
           day - dense_rank() OVER (PARTITION BY user_id ORDER BY day)::INT AS streak
    FROM messages
)
SELECT u.id AS user_id, count(p.id) AS n_messages, count(DISTINCT room_id) AS n_rooms,
       count(DISTINCT day) AS n_days, coalesce(max(streak_days), 0) AS longest_streak,
       first(room_id ORDER BY in_room DESC, room_id) AS top_room_id, max(date_added) AS last_at
FROM users u LEFT JOIN (
    SELECT *, count(DISTINCT day) OVER (PARTITION BY user_id, streak) AS streak_days FROM posts
) p ON p.user_id = u.id
GROUP BY u.id"""

TOP_POSTERS = """
SELECT slug,
       row_number() OVER (PARTITION BY slug ORDER BY n_messages DESC, user_id)::INT AS position,
       username, n_messages, n_messages / n_all AS share
FROM (SELECT room_id, user_id, count(*) AS n_messages,
             sum(count(*)) OVER (PARTITION BY room_id) AS n_all
      FROM messages GROUP BY room_id, user_id)
JOIN rooms r ON r.id = room_id JOIN users u ON u.id = user_id
QUALIFY position <= 3"""

ROOM_TRAFFIC_SPIKES = f"""
WITH daily AS (SELECT room_id, {_DAY} AS day, count(*) AS n FROM messages GROUP BY ALL),
baselines AS (
    SELECT d.*, coalesce(sum(b.n), 0) AS total, coalesce(sum(b.n * b.n), 0) AS squares
    FROM daily d
    LEFT JOIN daily b ON b.room_id = d.room_id AND b.day BETWEEN d.day - 14 AND d.day - 1
    WHERE d.n >= 10 AND d.day >= (SELECT min(day) + 14 FROM daily) GROUP BY ALL
)
SELECT room_id, day, n AS n_messages, total / 14 AS mean,
       sqrt(14 * squares - total * total) / 14 AS stddev
FROM baselines WHERE 14 * n - total > 3 * sqrt(14 * squares - total * total)"""

CONVERSATION_BURSTS = f"""
WITH marked AS (
    SELECT *, date_added > lag(date_added) OVER ({_ROOM_WINDOW}) + INTERVAL 30 MINUTE AS opens
    FROM messages
)
SELECT room_id, first(id ORDER BY date_added, id) AS first_id, min(date_added) AS started_at,
       max(date_added) AS ended_at, count(*) AS n_messages, count(DISTINCT user_id) AS n_authors
FROM (SELECT *, count(*) FILTER (opens) OVER ({_ROOM_WINDOW}) AS burst FROM marked)
GROUP BY room_id, burst"""

REPLY_LATENCY = f"""
WITH responses AS (
    SELECT room_id, epoch_us(date_added) - epoch_us(lag(date_added) OVER ({_ROOM_WINDOW})) AS delay
    FROM messages QUALIFY lag(user_id) OVER ({_ROOM_WINDOW}) <> user_id
)
SELECT room_id, count(*) AS n_responses,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS p50_us,
       list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_us, max(delay) AS max_us
FROM responses GROUP BY room_id"""

DOUBLE_SENDS = """
SELECT id, room_id, user_id, lag(id) OVER alike AS previous_id,
       epoch_us(date_added) - epoch_us(lag(date_added) OVER alike) AS gap_us
FROM messages WINDOW alike AS (PARTITION BY room_id, user_id, content ORDER BY date_added, id)
QUALIFY gap_us <= 5000000"""

REPLY_THREADS = f"""
WITH RECURSIVE ranked AS (SELECT *, row_number() OVER ({_ROOM_WINDOW}) AS rank FROM messages),
replies AS (
    SELECT m.id, arg_max(p.id, p.rank) AS parent_id
    FROM ranked m JOIN users u ON {pieces("m.content")}[1] = '@' || username
    JOIN ranked p ON p.room_id = m.room_id AND p.user_id = u.id AND p.rank < m.rank
    GROUP BY ALL
),
threads AS (
    SELECT id, NULL::BIGINT AS parent_id, id AS root_id, 0 AS depth
    FROM messages ANTI JOIN replies USING (id)
    UNION ALL
    SELECT r.id, r.parent_id, root_id, depth + 1 FROM replies r JOIN threads t ON t.id = r.parent_id
)
FROM threads"""

MENTION_INBOX = f"""WITH {_MENTIONS}
SELECT *, (SELECT min(a.date_added) FROM messages a WHERE a.user_id = m.user_id
           AND a.room_id = m.room_id AND a.date_added > m.date_added) AS answered_at
FROM mentions m"""

MENTION_INFLUENCE = f"""WITH RECURSIVE {_MENTIONS},
nodes AS (SELECT src AS node FROM links UNION SELECT dst FROM links),
shares AS (SELECT src, dst, weight / sum(weight) OVER (PARTITION BY src) AS share FROM links),
ranks AS (
    SELECT 0 AS step, node, 1 / (SELECT count(*) FROM nodes) AS score FROM nodes
    UNION ALL
    SELECT step + 1, node, 0.85 * coalesce(inflow, 0) + (0.15 + 0.85 * (
               SELECT coalesce(sum(score), 0) FROM ranks WHERE node NOT IN (SELECT src FROM links)
           )) / (SELECT count(*) FROM nodes)
    FROM ranks LEFT JOIN (
        SELECT dst, sum(score * share) AS inflow FROM ranks JOIN shares ON src = node GROUP BY dst
    ) ON dst = node
    WHERE step < 20
)
SELECT node AS user_id, score, (SELECT count(*) FROM links WHERE dst = node) AS n_mentioners
FROM ranks WHERE step = 20"""

USER_COMMUNITIES = f"""WITH RECURSIVE {_MENTIONS},
ties AS (
    SELECT src, dst, sum(weight) AS weight
    FROM (FROM links UNION ALL SELECT dst, src, weight FROM links) GROUP BY ALL
),
voters AS (FROM ties UNION ALL SELECT src, src, max(weight) FROM ties GROUP BY src),
held AS (
    SELECT DISTINCT 0 AS step, src AS node, src AS community FROM ties
    UNION ALL
    SELECT step + 1, dst, first(community ORDER BY votes DESC, community)
    FROM (SELECT step, dst, community, sum(weight) AS votes
          FROM held JOIN voters ON src = node WHERE step < 10 GROUP BY ALL)
    GROUP BY step, dst
)
SELECT node AS user_id, community, count(*) OVER (PARTITION BY community) AS community_size
FROM held WHERE step = 10"""

RELATED_ROOMS = """
WITH authors AS (
    SELECT room_id, user_id, count(*) OVER (PARTITION BY room_id) AS size
    FROM messages WHERE room_id IN (SELECT id FROM rooms) GROUP BY room_id, user_id
)
SELECT a.room_id AS room_a, b.room_id AS room_b, count(*) AS n_shared,
       n_shared / (a.size + b.size - n_shared) AS similarity
FROM authors a JOIN authors b ON a.user_id = b.user_id AND a.room_id < b.room_id
GROUP BY room_a, room_b, a.size, b.size HAVING n_shared >= 3 AND similarity >= 0.25"""

MESSAGE_SEARCH = f"""
SELECT row_number() OVER (
           ORDER BY n_terms DESC, n_hits DESC, date_added DESC, id DESC)::INT AS position, *
FROM (SELECT id, room_id, content, date_added, count(DISTINCT term)::INT AS n_terms,
             count(*) AS n_hits
      FROM {_TERMS} WHERE term IN ('release', 'broken', 'tonight') GROUP BY ALL)
ORDER BY position LIMIT 100"""

TRENDING_TERMS = f"""
WITH weekly AS (
    SELECT {week("date_added")} AS week, term, count(DISTINCT id) AS n FROM {_TERMS} GROUP BY ALL
),
rising AS (
    SELECT w.*, coalesce(b.n, 0) AS n_before, (w.n + 1) / (n_before + 1) AS growth
    FROM weekly w LEFT JOIN weekly b ON b.term = w.term AND b.week = w.week - 7
    WHERE w.n >= 5 AND w.n > n_before AND w.week > (SELECT min({_DAY}) FROM messages)
)
SELECT week,
       row_number() OVER (PARTITION BY week ORDER BY growth DESC, n DESC, term)::INT AS position,
       term, n, n_before, growth
FROM rising QUALIFY position <= 20"""

APPROX_FREQUENT_TERMS = f"""
SELECT term, count(*) AS n_estimate, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM {_TERMS} GROUP BY term QUALIFY 1000 * n_estimate >= n_total"""

COPY_PASTE_RINGS = """
WITH RECURSIVE shared AS (
    SELECT content, user_id FROM messages WHERE len(content) >= 60 GROUP BY content, user_id
    QUALIFY count(*) OVER (PARTITION BY content) > 1
),
ties AS (
    SELECT DISTINCT a.user_id AS src, b.user_id AS dst FROM shared a JOIN shared b USING (content)
),
reach AS (
    SELECT src AS origin, src AS user_id FROM ties GROUP BY src HAVING src = min(dst)
    UNION SELECT origin, dst FROM reach JOIN ties ON src = user_id
)
SELECT user_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size, n_shared_texts
FROM (SELECT user_id, min(origin) AS ring_id FROM reach GROUP BY ALL)
JOIN (SELECT user_id, count(*) AS n_shared_texts FROM shared GROUP BY ALL) USING (user_id)"""

VISIT_FUNNEL = f"""WITH {RESOLVED},
connects AS (SELECT * FROM conn_events WHERE action = 'connect'),
listed AS (
    SELECT session_key AS browser, min(ts) AS listed_at FROM requests
    WHERE path = '/rooms/' AND session_key IS NOT NULL GROUP BY ALL
),
paged AS (
    SELECT *, (SELECT min(ts) FROM requests WHERE session_key = browser AND ts >= listed_at
               AND regexp_full_match(path, {ROOM_PATH})) AS paged_at
    FROM listed
),
connected AS (
    SELECT *, (SELECT min(ts) FROM connects
               WHERE session_key = browser AND ts >= paged_at) AS connected_at
    FROM paged
),
sent AS (
    SELECT *, (SELECT min(received_at) FROM accepted JOIN connects USING (channel_id)
               WHERE session_key = browser AND received_at >= connected_at) AS sent_at
    FROM connected
)
SELECT {day("listed_at")} AS day, count(*) AS n_directory, count(paged_at) AS n_room_page,
       count(connected_at) AS n_connected, count(sent_at) AS n_sent
FROM sent GROUP BY ALL"""
