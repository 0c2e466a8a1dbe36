"""Session validation, request authentication and last-login updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, when

from chatloom.sources.schemas import get_column_names
from chatloom.sources.scratch import materialize
from chatloom.sources.store import Store
from chatloom.sources.tables import read_tables


def validate_sessions(
    df: DataFrame, time_col: str, sessions: DataFrame, users: DataFrame
) -> DataFrame:
    """Validate each row's ``session_key`` as of the timestamp in ``time_col``.

    Adds ``reason``: the first of ``no_key``, ``unknown_session``, ``not_live``, ``no_user`` and
    ``inactive`` that applies, else ``ok``. ``user_id`` and ``username`` are set only for ``ok``.
    """
    accounts = users.select(col("id").alias("user_id"), "username", "is_active")
    user_sessions = sessions.join(accounts, "user_id", "left")
    is_live = (col("valid_from") <= col(time_col)) & (col(time_col) < col("valid_to"))
    reason = (
        when(col("session_key").isNull(), "no_key")
        .when(col("valid_from").isNull(), "unknown_session")
        .when(~is_live, "not_live")
        .when(col("is_active").isNull(), "no_user")
        .when(~col("is_active"), "inactive")
        .otherwise("ok")
    )
    user_cols = [
        when(reason == "ok", col(name)).alias(name) for name in ("user_id", "username")
    ]
    # Salt the many null join keys to avoid skew. They never match, so any partition will do.
    salt = when(col("session_key").isNull(), F.hash(time_col)).otherwise(0)
    salted_sessions = user_sessions.withColumn(
        "_spread", col("session_key").isNull().cast("int")
    )
    return (
        df.withColumn("_spread", salt)
        .join(salted_sessions, ["session_key", "_spread"], "left")
        .select(*df.columns, reason.alias("reason"), *user_cols)
    )


def authenticate_requests(
    requests: DataFrame, sessions: DataFrame, users: DataFrame
) -> DataFrame:
    """Return one row per ``request_id`` with its authentication result, reason and user ID."""
    validated = validate_sessions(
        requests.dropDuplicates(["request_id"]), "ts", sessions, users
    )
    return validated.select(
        "request_id", (col("reason") == "ok").alias("allowed"), "reason", "user_id"
    )


def merge_last_login(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Advance ``last_login`` to each user's latest session start and add a ``changed`` flag."""
    logins = sessions.groupBy(col("user_id").alias("id")).agg(
        F.max("valid_from").alias("login")
    )
    latest = greatest("last_login", "login")
    return (
        users.join(logins, "id", "left")
        .withColumns(
            {"last_login": latest, "changed": ~latest.eqNullSafe(col("last_login"))}
        )
        .select(*get_column_names("users"), "changed")
    )


def request_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authenticate every logged request and report the reason for any denial."""
    return authenticate_requests(
        *read_tables(spark, data_dir, "requests", "sessions", "users")
    )


def last_login_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the user table with each account's latest login, and flag the accounts that changed.

    Logins written to the output directory by a previous run are not flagged as changes again.
    """
    users, sessions = read_tables(spark, data_dir, "users", "sessions")
    output = Store(spark, output_dir)
    if "users" in output.snapshot():
        stored_logins = (
            output.read("users")
            .select("id", "last_login")
            .toDF("user_id", "valid_from")
        )
        users = merge_last_login(users, stored_logins)
    merged = materialize(merge_last_login(users, sessions))
    with output.transaction() as txn:
        txn.replace("users", merged.drop("changed"))
    return merged
