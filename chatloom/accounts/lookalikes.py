"""Detection of similar usernames by edit distance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    lower,
    sequence,
    struct,
    substr,
    xxhash64,
)

from chatloom.sources.scratch import materialize
from chatloom.sources.tables import read_table


def _single_edit_pairs(names: DataFrame) -> DataFrame:
    """Return the hashes ``key, other_key`` of distinct names that differ by one code point.

    Each name is indexed by its single-deletion variants. Names with the same variant at the same
    position differ by a substitution, and a variant that equals another name indicates an
    insertion. The joins therefore produce no false candidates, barring hash collisions.
    """
    name, pos = col("name"), col("place")
    variant_hash = xxhash64(concat(left(name, pos - 1), substr(name, pos + 1)))
    variants = (
        names.filter(name != "")
        .withColumn("place", explode(sequence(lit(1), length(name))))
        .select("key", pos, variant_hash.alias("rest"))
        # Spark's size estimates ignore explodes, so without the hint it might broadcast these rows.
        .hint("merge")
    )
    other_variants = variants.withColumnRenamed("key", "other_key")
    substitutions = variants.join(other_variants, ["rest", "place"]).filter(
        col("key") < col("other_key")
    )
    insertions = names.withColumn("rest", col("key")).join(other_variants, "rest")
    return substitutions.select("key", "other_key").union(
        insertions.select("key", "other_key")
    )


def find_similar_usernames(users: DataFrame) -> DataFrame:
    """Return all pairs of users whose lowercased names are within an edit distance of one."""
    name = lower("username")
    accounts = users.select(
        xxhash64(name).alias("key"), struct("id", "username").alias("user")
    )
    names = materialize(users.groupBy(name.alias("name")).count()).withColumn(
        "key", xxhash64("name")
    )
    exact_matches = names.filter(col("count") > 1).select("key", "key")

    user_a = least("user", "other_user")
    user_b = greatest("user", "other_user")
    distance = levenshtein(lower("user.username"), lower("other_user.username"), 1)
    return (
        _single_edit_pairs(names)
        .union(exact_matches)
        .distinct()
        .join(accounts, "key")
        .join(accounts.toDF("other_key", "other_user"), "other_key")
        .filter(
            (col("key") != col("other_key")) | (col("user.id") < col("other_user.id"))
        )
        .filter(distance.isin(0, 1))
        .select(
            user_a["id"].alias("id_a"),
            user_b["id"].alias("id_b"),
            user_a["username"].alias("username_a"),
            user_b["username"].alias("username_b"),
            distance.alias("distance"),
        )
    )


def lookalike_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts whose names differ only in case or by one character."""
    return find_similar_usernames(read_table(spark, data_dir, "users"))
