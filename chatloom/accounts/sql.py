"""DuckDB SQL reference queries for the account jobs. See ``chatloom.functions.sql``."""

from chatloom.functions.sql import new_ids, strip_whitespace


def build_validation_cte(order_by: str) -> str:
    """Build the ``verdicts`` CTE, resolving username conflicts in ``order_by`` order."""
    return rf"""
forms AS (
    SELECT DISTINCT signup_id, submitted_at, {strip_whitespace("username")} AS username,
           coalesce(password1, '') AS typed, coalesce(password2, '') AS retyped
    FROM signups
),
name_words AS (
    SELECT DISTINCT signup_id, lower(typed) AS folded, unnest(
        [lower(username)] || regexp_extract_all(lower(username), '[\p{{L}}\p{{N}}_]+')) AS word
    FROM forms
),
too_similar AS (
    SELECT signup_id
    FROM (SELECT DISTINCT *, unnest(regexp_extract_all(word, '(?s).')) AS c FROM name_words)
    GROUP BY signup_id, folded, word
    HAVING 20 * sum(least(len(word) - len(replace(word, c, '')),
                          len(folded) - len(replace(folded, c, ''))))
           >= 7 * (len(word) + len(folded))
),
checked AS (
    SELECT signup_id, submitted_at, username,
           CASE WHEN username = '' THEN 'username_required'
                WHEN len(username) > 150 THEN 'username_too_long'
                WHEN regexp_matches(username, '[^\p{{L}}\p{{N}}@.+_-]') THEN 'username_invalid'
                WHEN lower(username) IN (SELECT lower(username) FROM users) THEN 'username_taken'
           END AS name_error,
           CASE WHEN '' IN (typed, retyped) THEN 'password_required'
                WHEN typed <> retyped THEN 'password_mismatch'
                ELSE nullif(concat_ws(',',
                    CASE WHEN regexp_full_match(typed, '\p{{Nd}}+') THEN 'password_numeric' END,
                    CASE WHEN {strip_whitespace("lower(typed)")} IN (SELECT word FROM common_passwords)
                         THEN 'password_too_common' END,
                    CASE WHEN len(typed) < 8 THEN 'password_too_short' END,
                    CASE WHEN signup_id IN (FROM too_similar) THEN 'password_too_similar' END), '')
           END AS password_errors
    FROM forms
),
verdicts AS (
    SELECT signup_id, submitted_at, username, concat_ws(',', password_errors, coalesce(name_error,
        CASE WHEN bool_or(name_error IS NULL AND password_errors IS NULL) OVER (
            PARTITION BY lower(username) ORDER BY {order_by}
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 'username_taken' END)) AS errors
    FROM checked
)"""


SIGNUP_VALIDATE = f"""WITH {build_validation_cte("signup_id")}
SELECT signup_id, username, errors FROM verdicts"""

USER_REGISTER = f"""WITH {build_validation_cte("signup_id")}
SELECT signup_id, new_id AS id,
       username, true AS is_active, submitted_at AS date_joined, submitted_at AS last_login
FROM verdicts JOIN {new_ids("signups", "signup_id", "users")} USING (signup_id)
WHERE errors = ''"""

REQUEST_GATE = """
SELECT request_id, reason = 'ok' AS allowed, reason, CASE WHEN reason = 'ok' THEN id END AS user_id
FROM (
    SELECT DISTINCT request_id, id,
           CASE WHEN r.session_key IS NULL THEN 'no_key'
                WHEN s.session_key IS NULL THEN 'unknown_session'
                WHEN ts < valid_from OR ts >= valid_to THEN 'not_live'
                WHEN id IS NULL THEN 'no_user' WHEN NOT is_active THEN 'inactive' ELSE 'ok'
           END AS reason
    FROM requests r LEFT JOIN sessions s ON s.session_key = r.session_key
    LEFT JOIN users ON id = s.user_id)"""

LAST_LOGIN_MERGE = """
SELECT id, username, is_active, date_joined, greatest(u.last_login, login) AS last_login,
       greatest(u.last_login, login) IS DISTINCT FROM u.last_login AS changed
FROM users u
LEFT JOIN (SELECT user_id AS id, max(valid_from) AS login FROM sessions GROUP BY ALL) USING (id)"""

# DuckDB's levenshtein counts bytes, so edits are computed explicitly on code points.
LOOKALIKE_USERNAMES = """
WITH folded AS (SELECT id, lower(username) AS name FROM users),
cuts AS (
    SELECT id, name[:place - 1] AS head, name[place + 1:] AS tail
    FROM (SELECT *, unnest(range(1, len(name) + 1)) AS place FROM folded)
),
near AS (
    SELECT a.id AS one, b.id AS other FROM cuts a JOIN cuts b USING (head, tail)
    UNION SELECT a.id, b.id FROM cuts a JOIN folded b ON head || tail = name
)
SELECT DISTINCT a.id AS id_a, b.id AS id_b, a.username AS username_a, b.username AS username_b,
       (lower(a.username) <> lower(b.username))::INT AS distance
FROM near JOIN users a ON a.id = least(one, other) JOIN users b ON b.id = greatest(one, other)
WHERE one <> other"""
