"""A versioned store that publishes a job's output tables in one atomic commit.

Each write to a table goes to a new data folder, ``<root>/<table>/<piece>``. A small versioned
manifest in ``<root>/_versions`` then lists the data folders of each table. Readers use the
latest manifest, so they see all of a job's writes or none, and a job that fails midway
publishes nothing. The listed folders contain exactly a table's rows, so any Parquet reader can
use them. Data is never overwritten or deleted; see ``Store.unused_folders``.

A store supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from chatloom.sources.files import Folder
from chatloom.sources.scratch import new_scratch_path, scratch_scope


@dataclass
class _ManifestEntry:
    """Table metadata. ``linked`` lists external data folders and ``pieces`` lists managed ones."""

    schema: dict
    file_format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    is_partitioned: bool = False
    linked: list[str] = field(default_factory=list)
    pieces: list[str] = field(default_factory=list)


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


class Snapshot:
    """The tables of a store as of one version. Version 0 is the empty store.

    ``counters`` are integers committed with the tables, such as the last assigned id.
    """

    def __init__(self, spark: SparkSession, root: str, version: int, manifest: dict):
        self.spark = spark
        self.root = root
        self.version = version
        self.counters: dict[str, int] = manifest["counters"]
        self._tables = {
            table: _ManifestEntry(**entry)
            for table, entry in manifest["tables"].items()
        }

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def folders(self, table: str) -> list[str]:
        """Return the paths of a table's data folders."""
        entry = self._tables[table]
        return entry.linked + self._paths(entry.pieces)

    def is_linked(self, table: str) -> bool:
        """Return whether a table references data outside the store."""
        return bool(self._tables[table].linked)

    def read(
        self, table: str, partitions: Collection[str] | None = None, **options: str
    ) -> DataFrame:
        """Read a table, or only the given partitions, using the schema in the manifest."""
        if table not in self:
            raise KeyError(f"{self.root} has no table {table!r}, only {list(self)}")
        entry, folders = self._tables[table], self.folders(table)
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partitions
            ]
        schema = StructType.fromJson(entry.schema)
        return self.spark.read.load(
            folders, entry.file_format, schema, **entry.options | options
        )

    def manifest(self) -> dict:
        """Return this version's manifest as a JSON-serializable dict."""
        tables = {table: asdict(entry) for table, entry in self._tables.items()}
        return {"tables": tables, "counters": self.counters}

    def _paths(self, rel_paths: list[str]) -> list[str]:
        return [f"{self.root}/{rel_path}" for rel_path in rel_paths]


class Transaction(Snapshot):
    """The uncommitted next version of a store, with read-your-writes semantics."""

    def replace(
        self, table: str, df: DataFrame, file_format: str = "parquet", **options: str
    ) -> DataFrame:
        """Replace a table's contents with ``df`` and return the written rows."""
        self._tables[table] = _ManifestEntry(
            df.schema.jsonValue(), file_format, options
        )
        return self.append(table, df)

    def seed(self, table: str, df: DataFrame) -> None:
        """Create a table from ``df`` if it does not exist."""
        if table not in self:
            self.replace(table, df)

    def link(self, table: str, path: str, schema: StructType) -> None:
        """Like ``seed``, but reference the Parquet files at ``path`` without copying them."""
        self._tables.setdefault(
            table, _ManifestEntry(schema.jsonValue(), linked=[path])
        )

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table, creating it if needed, and return the written rows."""
        entry = self._tables.setdefault(table, _ManifestEntry(df.schema.jsonValue()))
        schema = StructType.fromJson(entry.schema)
        rel_path, path = self._new_piece(table)
        df.select(schema.fieldNames()).write.save(
            path, entry.file_format, **entry.options
        )
        entry.pieces.append(rel_path)
        return self.spark.read.load(path, entry.file_format, schema, **entry.options)

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Write ``df`` partitioned by ``partition_expr``, a named date or numeric expression.

        Replaces the whole table or, if ``partitions`` is given, only those partition values.
        """
        rel_path, path = self._new_piece(table)
        output_df = df.select("*", partition_expr)
        partition_col = output_df.columns[-1]
        # Rebalance to write few files per partition while still splitting any too large for a task.
        output_df.hint("rebalance", partition_col).write.partitionBy(
            partition_col
        ).parquet(path)
        names = Folder(self.spark, path).names()
        rel_paths = [
            f"{rel_path}/{name}"
            for name in names
            if name.startswith(f"{partition_col}=")
        ]
        if partitions is not None and table in self:
            rel_paths += [
                old_path
                for old_path in self._tables[table].pieces
                if _parse_partition_value(old_path) not in partitions
            ]
        self._tables[table] = _ManifestEntry(
            df.schema.jsonValue(), is_partitioned=True, pieces=rel_paths
        )

    def new_model_folder(self, name: str) -> str:
        """Return a new path for saving a fitted model, and register it under ``folders(name)``."""
        rel_path, path = self._new_piece(name)
        self._tables[name] = _ManifestEntry(
            StructType().jsonValue(), "model", pieces=[rel_path]
        )
        return path

    def compact(self, table: str) -> None:
        """Compact an unpartitioned table's data folders into one."""
        entry = self._tables[table]
        if not entry.is_partitioned and len(self.folders(table)) > 1:
            self.replace(table, self.read(table), entry.file_format, **entry.options)

    def _new_piece(self, table: str) -> tuple[str, str]:
        rel_path = f"{table}/v{self.version}-{uuid.uuid4().hex[:12]}"
        return rel_path, f"{self.root}/{rel_path}"


class Store:
    """A versioned table store. Without ``root``, it uses scratch space that is deleted on exit."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, log: str = "_versions"
    ):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark)
        self._log = Folder(spark, f"{self.root}/{log}")

    def version(self) -> int:
        """Return the latest version. Versions have no gaps, so exponential search avoids a listing."""
        version, step = 0, 1
        while step:
            if self._log.holds(f"{version + step}.json"):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of ``version`` (default: latest), isolated from later commits."""
        version = self.version() if version is None else version
        return Snapshot(self.spark, self.root, version, self._manifest(version))

    def read(self, table: str, **options: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.snapshot().read(table, **options)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes in the block as one version, unless the block raises.

        Scratch tables created in the block are deleted on exit.
        """
        version = self.version()
        transaction = Transaction(
            self.spark, self.root, version + 1, self._manifest(version)
        )
        with scratch_scope(self.spark):
            yield transaction
        self.publish(transaction, transaction.version)

    def publish(self, snapshot: Snapshot, version: int) -> None:
        """Commit ``snapshot`` as ``version``. Raises ``FileExistsError`` on a write conflict."""
        self._log.create_text(f"{version}.json", json.dumps(snapshot.manifest()))

    def draft(self, name: str) -> "Store":
        """Return a staging branch that starts from the latest version and is hidden from readers.

        A long-running job commits each stage to the draft and publishes the final snapshot. Until
        then, the same name resumes the same draft with its committed stages.
        """
        base = self.snapshot()
        draft = Store(self.spark, self.root, log=f"_drafts/{name}-after-{base.version}")
        if draft.version() == 0:
            draft.publish(base, 1)
        return draft

    def unused_folders(self) -> list[str]:
        """List folders from old versions or aborted runs that the latest version does not reference.

        They are safe to delete only when no job is running or waiting to be resumed.
        """
        unused = []
        for table, entry in self._manifest(self.version())["tables"].items():
            referenced = {rel_path.split("/")[1] for rel_path in entry["pieces"]}
            existing = Folder(self.spark, f"{self.root}/{table}").names()
            unused += [
                f"{self.root}/{table}/{name}"
                for name in existing
                if name not in referenced
            ]
        return unused

    def _manifest(self, version: int) -> dict:
        if version == 0:
            return {"tables": {}, "counters": {}}
        return json.loads(self._log.read_text(f"{version}.json"))
