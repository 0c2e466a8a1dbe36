"""Form validation rules for rooms, usernames and passwords."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_union,
    exists,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    when,
)

from chatloom.functions.routes import SLUG_CHARACTER

# Form field length limits, in code points.
MAX_ROOM_NAME_LENGTH = 255
MAX_SLUG_LENGTH = 50
MAX_USERNAME_LENGTH = 150
MIN_PASSWORD_LENGTH = 8
# Reject a password whose character overlap with the username reaches this percentage.
SIMILARITY_THRESHOLD_PERCENT = 70

# A predicate on (password, username) that is true when the password must be rejected.
PasswordRule = Callable[[Column, Column], Column]


def room_error(name: Column, slug: Column) -> Column:
    """Return the first validation error (``bad_name``, then ``bad_slug``), or null if valid."""
    return when(~length(name).between(1, MAX_ROOM_NAME_LENGTH), "bad_name").when(
        ~slug.rlike(rf"\A{SLUG_CHARACTER}{{1,{MAX_SLUG_LENGTH}}}\z"), "bad_slug"
    )


def username_error(username: Column) -> Column:
    """Return the username's first validation error code, or null. Uniqueness is not checked."""
    return (
        when(username == "", "username_required")
        .when(length(username) > MAX_USERNAME_LENGTH, "username_too_long")
        .when(username.rlike(r"[^\p{L}\p{N}@.+_-]"), "username_invalid")
    )


def _count_occurrences(text: Column, character: Column) -> Column:
    return length(text) - length(replace(text, character))


def _is_similar(password: Column, word: Column) -> Column:
    def meets_threshold(overlap: Column) -> Column:
        total_length = length(password).cast("long") + length(word)
        return 200 * overlap.cast("long") >= SIMILARITY_THRESHOLD_PERCENT * total_length

    overlap = aggregate(
        array_distinct(split(word, "")),
        lit(0),
        lambda acc, char: acc
        + least(_count_occurrences(password, char), _count_occurrences(word, char)),
    )
    # The cheap length check short-circuits most words, and any short string paired with a huge one.
    return meets_threshold(least(length(password), length(word))) & meets_threshold(
        overlap
    )


def _is_similar_to_username(password: Column, username: Column) -> Column:
    name = lower(username)
    words = array_union(
        array(name), regexp_extract_all(name, lit(r"[\p{L}\p{N}_]+"), 0)
    )
    return exists(words, lambda word: _is_similar(lower(password), word))


PASSWORD_RULES: Mapping[str, PasswordRule] = {
    "password_too_short": lambda password, _: length(password) < MIN_PASSWORD_LENGTH,
    "password_numeric": lambda password, _: password.rlike(r"\A\p{Nd}++\z"),
    "password_too_similar": _is_similar_to_username,
}


def password_errors(
    password: Column,
    confirmation: Column,
    username: Column,
    rules: Mapping[str, PasswordRule],
) -> Column:
    """Return the password's error codes. ``rules`` apply only if the confirmation matches."""
    violations = [when(rule(password, username), code) for code, rule in rules.items()]
    return (
        when((password == "") | (confirmation == ""), array(lit("password_required")))
        .when(password != confirmation, array(lit("password_mismatch")))
        .otherwise(array_compact(array(*violations)))
    )
