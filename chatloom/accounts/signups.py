"""Signup form validation and account registration.

Only ``validate_form_fields`` reads passwords. It drops them, so no downstream step can write one.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    java_method,
    lit,
    lower,
    replace,
    size,
    sort_array,
    struct,
    when,
)

from chatloom.functions.clock import (
    DAY,
    MAX_TIME_MICROS,
    micros_to_timestamp,
    add_micros,
)
from chatloom.functions.rules import (
    PASSWORD_RULES,
    PasswordRule,
    password_errors,
    username_error,
)
from chatloom.functions.text import strip_whitespace
from chatloom.operators.ids import get_max_id, with_new_ids
from chatloom.operators.incremental import filter_new_records
from chatloom.operators.joins import join_summary
from chatloom.sources.scratch import materialize
from chatloom.sources.store import Store, Transaction
from chatloom.sources.tables import read_tables

SESSION_TTL = 14 * DAY


def validate_form_fields(
    signups: DataFrame,
    common_passwords: DataFrame,
    extra_rules: Mapping[str, PasswordRule] | None = None,
) -> DataFrame:
    """Validate each form's fields without checking username availability.

    Returns one row per ``signup_id``, with ``submitted_at``, the stripped ``username``,
    ``folded_name`` (lowercased; null if the username is invalid) and the array ``form_errors``.
    ``extra_rules`` maps additional error codes to password rules.
    """
    password, confirmation = (
        coalesce(name, lit("")) for name in ("password1", "password2")
    )
    username = col("username")
    rules = {
        **PASSWORD_RULES,
        "password_too_common": lambda *_: col("word").isNotNull(),
        **(extra_rules or {}),
    }
    name_error = username_error(username)
    errors = array_append(
        password_errors(password, confirmation, username, rules), name_error
    )
    return (
        signups.dropDuplicates(["signup_id"])
        .withColumn("username", strip_whitespace(username))
        .join(
            common_passwords, strip_whitespace(lower(password)) == col("word"), "left"
        )
        .select(
            "signup_id",
            "submitted_at",
            username,
            when(name_error.isNull(), lower(username)).alias("folded_name"),
            array_compact(errors).alias("form_errors"),
        )
    )


def get_reserved_usernames(users: DataFrame, until: Column | None = None) -> DataFrame:
    """Return each ``folded_name`` in use and its expiry ``held_until`` (no expiry by default)."""
    until = micros_to_timestamp(MAX_TIME_MICROS) if until is None else until
    return users.groupBy(lower("username").alias("folded_name")).agg(
        F.max(until).alias("held_until")
    )


def resolve_username_conflicts(
    forms: DataFrame, reserved: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Add ``errors`` to validated forms: sorted, comma-separated error codes, or empty if valid.

    A username that is not ``reserved`` is assigned to the first otherwise valid form in
    ``order_by`` order, and all later forms get ``username_taken``. Invalid forms reserve nothing.
    """
    sort_key = struct(*order_by)
    is_reserved = coalesce(col("submitted_at") < col("held_until"), lit(False))
    candidates = join_summary(forms, reserved, "folded_name", "left")
    first_valid = (
        candidates.filter(~is_reserved & (size("form_errors") == 0))
        .groupBy("folded_name")
        .agg(F.min(sort_key).alias("winner"))
    )
    conflict_error = when(is_reserved | (col("winner") < sort_key), "username_taken")
    errors = array_join(sort_array(array_append("form_errors", conflict_error)), ",")
    return join_summary(candidates, first_valid, "folded_name", "left").select(
        *forms.columns, errors.alias("errors")
    )


def validate_signups(
    signups: DataFrame,
    users: DataFrame,
    common_passwords: DataFrame,
    extra_rules: Mapping[str, PasswordRule] | None = None,
) -> DataFrame:
    """Return each form's ``errors``, resolving username conflicts in ``signup_id`` order."""
    forms = materialize(validate_form_fields(signups, common_passwords, extra_rules))
    resolved = resolve_username_conflicts(
        forms, get_reserved_usernames(users), ["signup_id"]
    )
    return resolved.select("signup_id", "submitted_at", "username", "errors")


def to_signup_outcomes(resolved: DataFrame) -> DataFrame:
    """Convert resolved forms to outcome records, keeping the assigned ``id`` only if valid."""
    user_id = when(col("errors") == "", col("id")).alias("id")
    return resolved.select("signup_id", "submitted_at", "username", "errors", user_id)


def to_users(registered: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert valid forms with an assigned ``id`` to active users, logged in at signup time."""
    return registered.select(
        *extra_cols,
        "id",
        "username",
        lit(True).alias("is_active"),
        col("submitted_at").alias("date_joined"),
        col("submitted_at").alias("last_login"),
    )


def create_initial_sessions(registered: DataFrame) -> DataFrame:
    """Create a session per new user. Write the result immediately: keys are nondeterministic."""
    # Spark's uuid() is seeded and therefore predictable; Java's randomUUID() is not.
    random_uuid = java_method(lit("java.util.UUID"), lit("randomUUID"))
    return registered.select(
        replace(random_uuid, lit("-")).alias("session_key"),
        col("id").alias("user_id"),
        col("submitted_at").alias("valid_from"),
        add_micros("submitted_at", SESSION_TTL).alias("valid_to"),
    )


def store_signups(
    txn: Transaction, signups: DataFrame, common_passwords: DataFrame, id_offset: int
) -> None:
    """Register the signups that have not been processed yet.

    Appends to ``users``, ``sessions``, ``rejected_signups`` and ``signup_outcomes``, which tracks
    the processed signups.
    """
    new_signups = filter_new_records(
        txn, "signup_outcomes", signups, ["signup_id"], "submitted_at"
    )
    forms = with_new_ids(
        materialize(validate_form_fields(new_signups, common_passwords)),
        "signup_id",
        id_offset,
    )
    resolved = resolve_username_conflicts(
        forms, get_reserved_usernames(txn.read("users")), ["signup_id"]
    )
    outcomes = txn.append("signup_outcomes", to_signup_outcomes(resolved))
    is_valid = col("errors") == ""
    txn.append("users", to_users(outcomes.filter(is_valid)))
    txn.append("sessions", create_initial_sessions(outcomes.filter(is_valid)))
    txn.append("rejected_signups", outcomes.filter(~is_valid).drop("id"))


def signup_validate(
    spark: SparkSession,
    data_dir: str,
    *,
    extra_rules: Mapping[str, PasswordRule] | None = None
) -> DataFrame:
    """Validate every signup form against the username and password rules and list its errors."""
    tables = read_tables(spark, data_dir, "signups", "users", "common_passwords")
    return validate_signups(*tables, extra_rules).drop("submitted_at")


def user_register(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add valid signups to the user table, create their sessions, and record rejected signups.

    Returns the users created from signups. Reruns against the same output directory are
    incremental and process only new forms.
    """
    signups, users, common_passwords = read_tables(
        spark, data_dir, "signups", "users", "common_passwords"
    )
    with Store(spark, output_dir).transaction() as txn:
        txn.seed("users", users)
        store_signups(txn, signups, common_passwords, get_max_id(txn.read("users")))
    return to_users(
        txn.read("signup_outcomes").filter(col("errors") == ""), "signup_id"
    )
