"""Versioned Parquet tables with atomic commits.

A job cannot overwrite a Parquet directory that it is still reading, and a failed overwrite loses the old
data. Every write therefore goes to a new directory under ``data/`` and becomes visible only once a numbered
manifest under ``versions/`` references it. A manifest can reference several tables, such as a catalog and its
quarantine table, so they are updated atomically. Nothing is ever overwritten or deleted, so a crashed job
leaves only orphaned directories behind and any previous version can be restored.

The store assumes a single writer. A conflicting commit fails with ConcurrentCommitError.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import asdict, dataclass
from functools import partial
from itertools import islice
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwright.errors import CatalogError, ConcurrentCommitError, VersionNotFoundError
from shelfwright.session import run_concurrently
from shelfwright.sources.files import Folder
from shelfwright.sources.scratch import create_scratch_dir


@dataclass(frozen=True)
class Table:
    """Table metadata: the JSON schema and the data directories, as store-relative or absolute paths."""

    schema: dict[str, Any]
    folders: list[str]

    def appended_to(self, existing: Table | None) -> Table:
        """Return this table appended to ``existing``, if given. This is a metadata-only operation."""
        return (
            Table(self.schema, [*existing.folders, *self.folders]) if existing else self
        )

    def parts(self, predicate: Callable[[str], bool]) -> Table:
        """Filter a table from :meth:`Store.write_by` by string partition value. This is a metadata-only operation."""
        return Table(
            self.schema,
            [folder for folder in self.folders if predicate(folder.rpartition("=")[2])],
        )

    def labels(self) -> list[str]:
        """Return the sorted, distinct partition values of a table from :meth:`Store.write_by`, as strings."""
        return sorted({folder.rpartition("=")[2] for folder in self.folders})

    def part(self, partition_value: object) -> Table:
        """Select a single partition. See :meth:`parts`."""
        return self.parts(lambda value: value == str(partition_value))


@dataclass(frozen=True)
class Version:
    """A snapshot of the store. ``notes`` holds the commit metadata set by the job that created it."""

    number: int
    tables: Mapping[str, Table]
    notes: Mapping[str, Any]

    def successor(self, tables: Mapping[str, Table], **notes: Any) -> Version:
        """Build the next, uncommitted version, with ``tables`` replacing any tables of the same name."""
        return Version(self.number + 1, {**self.tables, **tables}, notes)


EMPTY_VERSION = Version(number=0, tables={}, notes={})


class Store:
    """A directory of versioned tables."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._records = Folder(spark, f"{self.location}/versions")

    @classmethod
    def temporary(cls, spark: SparkSession, purpose: str) -> Self:
        """Create an empty store scoped to the lifetime of the application."""
        return cls(spark, create_scratch_dir(spark, purpose))

    def latest(self) -> Version:
        """Return the latest version, or ``EMPTY_VERSION``. Read errors are raised, not treated as an empty store."""
        return next(self.history(), EMPTY_VERSION)

    def current(self) -> Version:
        """Like :meth:`latest`, but raise if nothing has been committed."""
        latest = self.latest()
        if latest is EMPTY_VERSION:
            raise VersionNotFoundError(f"nothing has been committed to {self.location}")
        return latest

    def history(self) -> Iterator[Version]:
        """Iterate over all versions, newest first."""
        return (
            self.version(number)
            for number in range(self._records.count("*.json"), 0, -1)
        )

    def version(self, number: int) -> Version:
        """Load a version by number. Version numbers are consecutive and start at 1."""
        if not self._records.has(_manifest_filename(number)):
            raise VersionNotFoundError(f"{self.location} has no version {number}")
        manifest = json.loads(self._records.read_text(_manifest_filename(number)))
        return Version(
            number,
            {name: Table(**table) for name, table in manifest["tables"].items()},
            manifest["notes"],
        )

    def read(self, name: str, version: Version | None = None) -> DataFrame:
        """Read a table as of ``version``, which defaults to the latest."""
        tables = (version or self.latest()).tables
        if name not in tables:
            raise VersionNotFoundError(
                f"{self.location} has no committed table {name!r}"
            )
        return self.rows(tables[name])

    def rows(self, table: Table) -> DataFrame:
        """Load a written table as a DataFrame, whether or not it has been committed."""
        schema = StructType.fromJson(table.schema)
        if not table.folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*self.addresses(table))

    def addresses(self, table: Table) -> list[str]:
        """Return the full paths of the table's Parquet directories, for use by external readers."""
        return [
            f"{self.location}/{folder}" if folder.startswith("data/") else folder
            for folder in table.folders
        ]

    def require_present(self, table: Table) -> None:
        """Raise if any of the table's directories is missing."""
        for path in self.addresses(table):
            if not Folder(self.spark, path).exists():
                raise CatalogError(f"{path} does not exist")

    def write(self, name: str, df: DataFrame) -> Table:
        """Write a DataFrame to a new directory. The data is not visible to readers until it is committed."""
        folder = _new_data_path(name)
        df.write.parquet(f"{self.location}/{folder}")
        return Table(df.schema.jsonValue(), [folder])

    def write_all(self, dfs: Mapping[str, DataFrame]) -> dict[str, Table]:
        """Write several DataFrames concurrently with :meth:`write`."""
        written = run_concurrently(
            self.spark, *[partial(self.write, name, df) for name, df in dfs.items()]
        )
        return dict(zip(dfs, written))

    def write_by(self, name: str, df: DataFrame, partition_col: str) -> Table:
        """Like :meth:`write`, but partition by ``partition_col``, which is dropped from the table's schema."""
        folder = _new_data_path(name)
        df.write.partitionBy(partition_col).parquet(f"{self.location}/{folder}")
        partitions = Folder(self.spark, f"{self.location}/{folder}").names(
            f"{partition_col}=*"
        )
        return Table(
            df.drop(partition_col).schema.jsonValue(),
            [f"{folder}/{partition}" for partition in partitions],
        )

    def commit(self, version: Version) -> Version:
        """Commit a version, which must be the direct successor of the current one."""
        try:
            self._records.create_text(
                _manifest_filename(version.number), json.dumps(asdict(version))
            )
        except FileExistsError as exc:
            raise ConcurrentCommitError(
                f"{self.location} already has a version {version.number}"
            ) from exc
        return version

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace and commit one table, leaving the others unchanged, and read the committed data back."""
        return self.read(
            name, self.commit(self.latest().successor({name: self.write(name, df)}))
        )

    def restore(self, target: Version) -> Version:
        """Roll back to ``target`` with a metadata-only commit. Intermediate versions remain restorable."""
        for table in target.tables.values():
            self.require_present(table)
        notes = {**target.notes, "restored_from": target.number}
        return self.commit(Version(self.latest().number + 1, target.tables, notes))

    def compact(self) -> Version:
        """Compact each table fragmented by appends into a single directory, preserving rows and commit metadata.

        Tables listed in the ``by_label`` note keep one directory per partition, as their jobs read them by partition.
        """
        base, tables = self.latest(), {}
        for name, table in base.tables.items():
            if name in base.notes.get("by_label", ()):
                if len(table.folders) > len(table.labels()):
                    partition_value = F.regexp_extract(
                        "_metadata.file_path", "=([^/=]*)/[^/]*$", 1
                    )
                    tables[name] = self.write_by(
                        name,
                        self.rows(table).withColumn("label", partition_value),
                        "label",
                    )
            elif len(table.folders) > 1:
                tables[name] = self.write(name, self.rows(table))
        return self.commit(base.successor(tables, **base.notes)) if tables else base

    def unneeded_folders(self, keep_versions: int) -> list[str]:
        """List data directories unreferenced by the last ``keep_versions`` versions. Delete only while no job runs."""
        if keep_versions < 1:
            raise ValueError("at least the current version must be kept")
        retained = islice(self.history(), keep_versions)
        referenced = {
            folder
            for version in retained
            for table in version.tables.values()
            for folder in table.folders
        }
        referenced_names = {
            folder.split("/")[1] for folder in referenced if folder.startswith("data/")
        }
        data_dir = f"{self.location}/data"
        return [
            f"{data_dir}/{name}"
            for name in Folder(self.spark, data_dir).names()
            if name not in referenced_names
        ]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def _manifest_filename(number: int) -> str:
    return f"{number:010d}.json"


def _new_data_path(name: str) -> str:
    return f"data/{name}-{uuid.uuid4().hex}"
