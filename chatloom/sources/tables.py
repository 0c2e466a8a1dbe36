"""Readers for the input directory, which has one ``<table>.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, bit_xor, col, xxhash64

from chatloom.session import apply_defaults
from chatloom.sources.schemas import SCHEMAS
from chatloom.sources.store import Transaction


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the input directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one table with its declared schema."""
    apply_defaults(spark)
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables with their declared schemas, in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def files_fingerprint(spark: SparkSession, data_dir: str, table: str) -> int:
    """Hash the paths, sizes and modification times of a table's files without reading their data."""
    files = spark.read.format("binaryFile").load(table_path(data_dir, table))
    return (
        files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
        or 0
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a log table as a file stream with its declared schema."""
    apply_defaults(spark)
    # By default Spark skips files modified more than a week before the newest file.
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a plain path to be a directory; a glob can also match a single file.
    return reader.parquet(table_path(data_dir, "{" + table + "}"))


def link_tables(store: Transaction, data_dir: str, *tables: str) -> None:
    """Initialize tables missing from the store by linking to the input files, without copying."""
    apply_defaults(store.spark)
    for table in tables:
        store.link(table, table_path(data_dir, table), SCHEMAS[table])


def check_schemas(spark: SparkSession, data_dir: str, *tables: str) -> None:
    """Raise ``SchemaError`` listing every missing or mistyped column of the given tables.

    Without this check, Spark silently reads a declared column missing from the files as nulls.
    """
    errors = []
    for table in tables:
        actual_types = dict(spark.read.parquet(table_path(data_dir, table)).dtypes)
        for field in SCHEMAS[table]:
            expected = field.dataType.simpleString()
            actual = actual_types.get(field.name, "missing")
            if actual != expected:
                errors.append(f"{table}.{field.name} is {actual}, expected {expected}")
    if errors:
        raise SchemaError("; ".join(errors))


def require_non_null(df: DataFrame, table: str) -> DataFrame:
    """Add assertions that fail the consuming job if a non-nullable column contains a null.

    This also catches a column that is missing from only some of the table's files.
    """
    for field in SCHEMAS[table]:
        if not field.nullable:
            error_message = f"{table}.{field.name} is missing in some rows"
            df = df.filter(
                assert_true(col(field.name).isNotNull(), error_message).isNull()
            )
    return df
