"""Streaming job that registers users from incoming signups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chatloom.accounts.signups import (
    to_signup_outcomes,
    to_users,
    validate_form_fields,
    get_reserved_usernames,
    resolve_username_conflicts,
)
from chatloom.operators.ids import with_next_ids
from chatloom.sources.scratch import materialize
from chatloom.sources.store import Transaction
from chatloom.sources.tables import read_tables
from chatloom.streaming.runner import CATCH_UP, TriggerConfig, StreamJob


def register_in_order(
    store: Transaction, signups: DataFrame, common_passwords: DataFrame
) -> None:
    """Validate signups in submission order and append each to ``users`` or ``rejected_signups``."""
    forms = materialize(validate_form_fields(signups, common_passwords))
    resolved = resolve_username_conflicts(
        with_next_ids(store, "users", forms, "signup_id"),
        get_reserved_usernames(store.read("users")),
        ["submitted_at", "signup_id"],
    )
    outcomes = store.append("signup_outcomes", to_signup_outcomes(resolved))
    is_valid = col("errors") == ""
    store.append("users", to_users(outcomes.filter(is_valid)))
    store.append("rejected_signups", outcomes.filter(~is_valid).drop("id"))


def stream_user_register(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Register incoming signups, assigning each username to the first valid form requesting it.

    Conflicts are resolved across all pending forms, so each batch reads every available file and
    ignores ``pace.files_per_batch``. Accounts are never revoked: a form that arrives after its
    username was assigned is rejected, even if it was submitted earlier.
    """

    def process_batch(store: Transaction, signups: DataFrame) -> None:
        users, common_passwords = read_tables(
            spark, data_dir, "users", "common_passwords"
        )
        store.seed("users", users)
        register_in_order(store, signups, common_passwords)

    job = StreamJob(spark, data_dir, output_dir, TriggerConfig(every=pace.every))
    store = job.run(job.source("signups").dropDuplicates(["signup_id"]), process_batch)
    return store.read("signup_outcomes").select(
        "signup_id", "username", "errors", (col("errors") == "").alias("registered")
    )
