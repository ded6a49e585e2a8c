"""Versioned Parquet tables with atomic multi-table commits.

Each write goes to a new folder, ``<root>/<table>/write=<id>``. A release is a small JSON manifest
listing the folders of each table, and readers use the latest one. Creating the manifest commits the
release, so a job that fails earlier has no visible effect. Rows are never overwritten or deleted.
"""

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from saldomart.functions.names import to_schema_ddl
from saldomart.operators.rows import create_empty_df
from saldomart.storage import files
from saldomart.storage.scratch import create_scratch_folder

_RELEASES_FOLDER = "_releases"


class ConcurrentPublishError(RuntimeError):
    """Raised when another job has published a release since this draft was created."""


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: column types by name, and data folders relative to the table root."""

    columns: dict[str, str]
    folders: list[str]
    partition_by: str | None = None


@dataclass
class Release:
    """A snapshot of all tables, with the progress markers (``marks``) recorded by jobs.

    A marker named after a table is cleared when that table is replaced.
    """

    spark: SparkSession
    root: str
    number: int
    tables: dict[str, StoredTable]
    marks: dict[str, str | int | None]
    _opened: dict[tuple, DataFrame] = field(
        default_factory=dict, compare=False, repr=False
    )

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given partitions."""
        if name not in self.tables:
            raise LookupError(f"No table {name} is published in {self.root}.")
        folders = self.tables[name].folders
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partitions
            ]
        return self._read_folders(name, folders)

    def partitions(self, name: str) -> set[int]:
        """Return the values of a partitioned table's non-empty partitions."""
        return {_parse_partition_value(folder) for folder in self.tables[name].folders}

    def locations(self, name: str) -> list[str]:
        """Return the paths of a table's data folders, oldest first."""
        return [f"{self.root}/{name}/{folder}" for folder in self.tables[name].folders]

    def folder_bytes(self, name: str) -> list[int]:
        """Return the size in bytes of each of a table's data folders, oldest first."""
        return [files.total_bytes(self.spark, path) for path in self.locations(name)]

    def _read_folders(self, name: str, folders: list[str]) -> DataFrame:
        column_types = self.tables[name].columns
        base_path = f"{self.root}/{name}"
        paths = tuple(f"{base_path}/{folder}" for folder in folders)
        if not paths:
            return create_empty_df(self.spark, column_types)
        # Data folders are immutable, so reuse the DataFrame to avoid listing their files again.
        if paths not in self._opened:
            reader = self.spark.read.schema(to_schema_ddl(column_types)).option(
                "basePath", base_path
            )
            self._opened[paths] = reader.parquet(*paths).drop("write")
        return self._opened[paths]


class Draft(Release):
    """An uncommitted release. It reads its own writes, which others cannot see until ``publish``.

    Different tables may be written from different threads. Partition columns must contain non-null
    integers.
    """

    def create(self, name: str, column_types: dict[str, str]) -> None:
        """Create an empty table with the given column types, replacing any existing table."""
        self.marks.pop(name, None)
        self.tables[name] = StoredTable(column_types, [])

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Replace the table's entire contents with ``df``."""
        self.marks.pop(name, None)
        self._write(name, df, partition_by, kept=[])

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        replacing: Collection[int] = (),
    ) -> None:
        """Append ``df`` to the table, dropping any existing partitions listed in ``replacing``.

        Appending an empty DataFrame leaves no folder behind.
        """
        retained_folders = self.tables[name].folders if name in self.tables else []
        if replacing:
            retained_folders = [
                folder
                for folder in retained_folders
                if _parse_partition_value(folder) not in replacing
            ]
        path = self._write(name, df, partition_by, retained_folders)
        folders = self.tables[name].folders
        if self._read_folders(name, folders[len(retained_folders) :]).isEmpty():
            del folders[len(retained_folders) :]
            files.remove_own_folder(self.spark, path)

    def merge_last_folders(
        self, name: str, folder_count: int, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact an unpartitioned table's latest folders by applying ``merge_fn`` to their rows."""
        folders = self.tables[name].folders
        self._write(
            name,
            merge_fn(self._read_folders(name, folders[-folder_count:])),
            None,
            folders[:-folder_count],
        )

    def publish(self) -> Release:
        """Atomically commit all writes and progress markers. The draft must not be reused."""
        tables = {name: asdict(table) for name, table in self.tables.items()}
        manifest_json = json.dumps({"tables": tables, "marks": self.marks}, indent=1)
        try:
            files.create_text(
                self.spark, _release_file_path(self.root, self.number), manifest_json
            )
        except FileExistsError as error:
            raise ConcurrentPublishError(
                f"Release {self.number} of {self.root} exists."
            ) from error
        return Release(
            self.spark, self.root, self.number, self.tables, self.marks, self._opened
        )

    def _write(
        self, name: str, df: DataFrame, partition_by: str | None, kept: list[str]
    ) -> str:
        folder = f"write=r{self.number}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{name}/{folder}"
        df.write.parquet(path, partitionBy=partition_by)
        new_folders = [folder]
        if partition_by:
            children = files.list_names(self.spark, path)
            new_folders = [
                f"{folder}/{child}"
                for child in children
                if child.startswith(partition_by)
            ]
        self.tables[name] = StoredTable(
            dict(df.dtypes), kept + new_folders, partition_by
        )
        return path


class Warehouse:
    """Published tables stored under ``root``, which defaults to a temporary folder for one job."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            create_scratch_folder(spark) if root is None else str(root).rstrip("/")
        )
        self._newest_seen = 0

    def current(self) -> Release:
        """Return the latest release, or an empty release 0 if nothing has been published."""
        return self.release(self.newest_number())

    def release(self, release_number: int) -> Release:
        """Load the snapshot published as ``release_number``."""
        if release_number == 0:
            return Release(self.spark, self.root, 0, {}, {})
        manifest = json.loads(
            files.read_text(self.spark, _release_file_path(self.root, release_number))
        )
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return Release(self.spark, self.root, release_number, tables, manifest["marks"])

    def newest_number(self) -> int:
        """Return the latest release number. Releases are numbered sequentially from 1."""
        if not self._newest_seen:
            file_name = files.find_max_name(
                self.spark, f"{self.root}/{_RELEASES_FOLDER}/*.json"
            )
            self._newest_seen = int(file_name.removesuffix(".json")) if file_name else 0
        # Probe forward from the cached number so streams do not list all releases every micro-batch.
        while files.exists(
            self.spark, _release_file_path(self.root, self._newest_seen + 1)
        ):
            self._newest_seen += 1
        return self._newest_seen

    def draft(self) -> Draft:
        """Create a draft of the next release, based on the current one."""
        base_release = self.current()
        return Draft(
            self.spark,
            self.root,
            base_release.number + 1,
            base_release.tables,
            base_release.marks,
        )

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Replace a table's contents with ``df``, publish the release and read the table back."""
        draft = self.draft()
        draft.replace(name, df, partition_by)
        return draft.publish().read(name)


def parse_release_number(folder: str) -> int:
    """Extract the release number from a data folder's name."""
    return int(folder.removeprefix("write=r").partition("-")[0])


def _release_file_path(root: str, release_number: int) -> str:
    return f"{root}/{_RELEASES_FOLDER}/{release_number:010d}.json"


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])
