"""Atomic publishing of Parquet tables.

A job writes its tables to new subfolders, then publishes a numbered manifest that lists the current folders of
every table. Readers only open folders in the latest manifest, so a failed job exposes no partial writes and needs
no cleanup. Files are never overwritten or deleted::

    <folder>/_releases/0000000007.json
    <folder>/<table>/_write=<id>/[<partition column>=<value>/]part-....parquet

A write that separates marked rows has the subfolders ``_marked=false`` and ``_marked=true``; only the first is
listed in the manifest.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last
from pyspark.sql.types import DateType, DecimalType, IntegralType, StructType

from tillmart.frames import create_literal_df
from tillmart.operators.ranking import top_per_group
from tillmart.schemas import LOADED_AT, PROCESSED_AT, SOURCE_FILE
from tillmart.session import unsorted_partition_writes
from tillmart.sources import files

# Column holding the sequence number of each append to a versioned table. Hidden from readers.
VERSION = "_version"

_RELEASES = "_releases"
_WRITE = "_write"
_MARKED = "_marked"
# Partitioned tables are sorted by date, so small pages let a single-day query skip most of the data.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2_000}
_RAW_TEXT_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}
_LINEAGE_COLUMNS = (SOURCE_FILE, LOADED_AT, PROCESSED_AT)
_PUBLISH_LOCK = threading.Lock()


class UnpublishedTableError(KeyError):
    """The requested table or release has not been published, usually because the upstream job hasn't run."""


class ConcurrentPublishError(RuntimeError):
    """The publish conflicts with another job's; this job must be retried from the latest release."""


@dataclass(frozen=True)
class StoredTable:
    """A table's manifest entry: its schema, data folders and job metadata.

    A table with a ``key`` is versioned: for each key, the row with the highest ``newest_by`` values is current.
    """

    schema: dict
    partition_by: str | None
    folders: list[str]
    notes: dict = field(default_factory=dict)
    compactions: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    newest_by: list[str] = field(default_factory=list)

    def current(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` to the latest version of each key. Filters on the key are still pushed down."""
        if not self.key:
            return df
        group_cols = [*self.key, *filter(None, [self.partition_by])]
        return top_per_group(
            df, group_cols, list(map(desc_nulls_last, self.newest_by)), 1
        ).drop("position")


def write_of(folder: str) -> str:
    """Return the ``_write=<id>`` segment of a data folder's path."""
    return folder.partition("/")[0]


def partition_of(folder: str) -> str:
    """Return the partition segment of a data folder's path, or an empty string if the table is unpartitioned."""
    return folder.removesuffix(f"/{_MARKED}=false").partition("/")[2]


class Release(Mapping[str, DataFrame]):
    """A point-in-time snapshot of a folder's published tables, unaffected by later releases."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        number: int,
        stored: dict[str, StoredTable],
    ):
        self.spark = spark
        self.folder = folder
        self.number = number
        self.stored = stored
        self._opened: dict[tuple[str, ...], DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self.narrowed(name, lambda df: df)

    def __contains__(self, name: object) -> bool:
        return name in self.stored

    def __iter__(self) -> Iterator[str]:
        return iter(self.stored)

    def __len__(self) -> int:
        return len(self.stored)

    def narrowed(
        self, name: str, key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read a table filtered by key. The filter is applied before row versions are deduplicated."""
        if name not in self.stored:
            raise UnpublishedTableError(
                f"no table {name!r} has been published in {self.folder}"
            )
        table = self.stored[name]
        df = key_filter(self._read(name, table.folders))
        if not table.key:
            return df
        is_compacted = len(set(map(partition_of, table.folders))) == len(table.folders)
        return (df if is_compacted else table.current(df)).drop(VERSION)

    def notes(self, name: str) -> dict:
        """Return a table's job metadata, or an empty dict if the table doesn't exist."""
        return self.stored[name].notes if name in self.stored else {}

    def row_count(self, name: str) -> int:
        """Return a table's row count, or 0 if the table doesn't exist."""
        return self[name].count() if name in self else 0

    def rows_added(self, name: str, since: Collection[str]) -> DataFrame | None:
        """Return the rows appended after the folders in ``since``, or None if any of those have been rewritten."""
        folders = self.stored[name].folders
        previous_folders = set(since)
        if not previous_folders.issubset(folders):
            return None
        return self._read(
            name, [folder for folder in folders if folder not in previous_folders]
        )

    def unused_folders(self) -> list[str]:
        """List the folders this release doesn't reference: old versions and orphaned writes from failed jobs.

        They can be expired once no running job reads or writes them.
        """
        referenced = {
            (name, write_of(folder))
            for name, table in self.stored.items()
            for folder in table.folders
        }
        return [
            f"{self.folder}/{table_dir.name}/{write_dir.name}"
            for table_dir in files.list_folder(self.spark, self.folder)
            if table_dir.is_folder
            for write_dir in files.list_folder(
                self.spark, f"{self.folder}/{table_dir.name}", f"{_WRITE}=*"
            )
            if (table_dir.name, write_dir.name) not in referenced
        ]

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self.stored[name].schema)
        if not folders:
            return create_literal_df(self.spark, [], schema)
        # Data folders are immutable, so reuse the DataFrame to avoid listing their files again.
        if tuple(folders) not in self._opened:
            base_path = f"{self.folder}/{name}"
            is_unpartitioned = self.stored[name].partition_by is None
            reader = self.spark.read.schema(schema).options(
                basePath=base_path, recursiveFileLookup=is_unpartitioned
            )
            df = reader.parquet(
                *[files.escape_glob_path(f"{base_path}/{folder}") for folder in folders]
            )
            self._opened[tuple(folders)] = df.drop(_WRITE)
        return self._opened[tuple(folders)]


class Draft(Release):
    """A folder's next release. Staged changes are visible only to this draft until it is published."""

    def __init__(self, spark: SparkSession, folder: str):
        self._base = read_current_release(spark, folder)
        super().__init__(spark, folder, self._base.number, dict(self._base.stored))

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Replace the table's contents with ``df``."""
        self.start_over(name)
        self.append(name, df, partition_by)

    def start_over(self, *names: str) -> None:
        """Drop tables from the draft, including their schemas and metadata, so they can be rebuilt."""
        for name in names:
            self.stored.pop(name, None)

    def append(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append ``df`` to a table, creating it if needed, and return the new rows read back from storage."""
        table = self._table_like(name, df, partition_by)
        new_folders = self._write(name, df, partition_by)
        self.stored[name] = replace(table, folders=table.folders + new_folders)
        return self._read(name, new_folders)

    def append_unmarked(self, name: str, df: DataFrame, marker_col: str) -> DataFrame:
        """Append rows where ``marker_col`` is null and return that column for the other rows, in a single pass."""
        table = self._table_like(name, df.drop(marker_col), None)
        write_dir, path = self._new_write(name)
        writer = df.withColumn(_MARKED, F.col(marker_col).isNotNull()).write.options(
            **_parquet_options(df.schema)
        )
        with unsorted_partition_writes(df.sparkSession):
            writer.partitionBy(_MARKED).parquet(path)
        new_folders = [
            f"{write_dir}/{entry.name}"
            for entry in files.list_folder(self.spark, path, f"{_MARKED}=false")
        ]
        self.stored[name] = replace(table, folders=table.folders + new_folders)

        marker_schema = df.select(marker_col).schema
        if not files.list_folder(self.spark, path, f"{_MARKED}=true"):
            return create_literal_df(self.spark, [], marker_schema)
        return self.spark.read.schema(marker_schema).parquet(
            files.escape_glob_path(f"{path}/{_MARKED}=true")
        )

    def keep_newest(
        self, name: str, key_cols: Sequence[str], order_cols: Sequence[str]
    ) -> None:
        """Deduplicate the table on read, keeping the latest row per key. Keys must be unique within each write."""
        self.stored[name] = replace(
            self.stored[name], key=list(key_cols), newest_by=list(order_cols)
        )

    def rewrite(
        self,
        name: str,
        folders: list[str],
        apply_layout: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the latest row versions in the given folders and record the write as a compaction."""
        table = self.stored[name]
        old_folders = set(folders)
        new_folders = self._write(
            name,
            apply_layout(table.current(self._read(name, folders))),
            table.partition_by,
        )
        retained_folders = [
            folder for folder in table.folders if folder not in old_folders
        ]
        compactions = sorted({*table.compactions, *map(write_of, new_folders)})
        self.stored[name] = replace(
            table, folders=retained_folders + new_folders, compactions=compactions
        )

    def note(self, name: str, **metadata) -> None:
        """Attach small JSON-serializable metadata to a table, such as the last applied batch ID."""
        self.stored[name] = replace(
            self.stored[name], notes={**self.notes(name), **metadata}
        )

    def publish(self) -> Release:
        """Commit the draft's changes atomically. Unchanged tables keep their latest published state."""
        changed = {
            name: table
            for name, table in self.stored.items()
            if table != self._base.stored.get(name)
        }
        with _PUBLISH_LOCK:
            latest = read_current_release(self.spark, self.folder)
            if not changed:
                return latest
            conflicts = [
                name
                for name in changed
                if latest.stored.get(name) != self._base.stored.get(name)
            ]
            if conflicts:
                raise ConcurrentPublishError(
                    f"{', '.join(conflicts)} changed in {self.folder} while this job ran"
                )
            release = Release(
                self.spark, self.folder, latest.number + 1, {**latest.stored, **changed}
            )
            manifest = json.dumps(
                {name: asdict(table) for name, table in release.stored.items()}
            )
            try:
                files.create_text_atomically(
                    self.spark,
                    f"{self.folder}/{_RELEASES}/{release.number:010d}.json",
                    manifest,
                )
            except FileExistsError as error:
                raise ConcurrentPublishError(
                    f"another job is publishing in {self.folder}"
                ) from error
        return release

    def _table_like(
        self, name: str, df: DataFrame, partition_by: str | None
    ) -> StoredTable:
        table = self.stored.get(
            name, StoredTable(df.schema.jsonValue(), partition_by, [])
        )
        expected_dtypes = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromJson(table.schema)
        }
        if expected_dtypes != dict(df.dtypes):
            raise ValueError(
                f"{name} holds the columns {expected_dtypes}, not {dict(df.dtypes)}"
            )
        if table.partition_by != partition_by:
            raise ValueError(
                f"{name} is partitioned by {table.partition_by}, not by {partition_by}"
            )
        return table

    def _new_write(self, name: str) -> tuple[str, str]:
        # The "w" prefix stops Spark's partition discovery from inferring a numeric type for the ID.
        write_dir = f"{_WRITE}=w{uuid.uuid4().hex}"
        return write_dir, f"{self.folder}/{name}/{write_dir}"

    def _write(self, name: str, df: DataFrame, partition_by: str | None) -> list[str]:
        write_dir, path = self._new_write(name)
        writer = df.write.options(**_parquet_options(df.schema))
        if partition_by is None:
            writer.parquet(path)
            return [write_dir]
        writer.options(**_SMALL_PAGE_OPTIONS).partitionBy(partition_by).parquet(path)
        return [
            f"{write_dir}/{entry.name}"
            for entry in files.list_folder(self.spark, path, f"{partition_by}=*")
        ]


def read_current_release(spark: SparkSession, folder: str) -> Release:
    """Return the folder's latest release, or an empty release if nothing has been published."""
    latest_file = files.get_last_entry_name(spark, f"{folder}/{_RELEASES}", "*.json")
    return (
        Release(spark, folder, 0, {})
        if latest_file is None
        else _open_release(spark, folder, latest_file)
    )


def read_release_by_number(spark: SparkSession, folder: str, number: int) -> Release:
    """Return the release with the given 1-based number, provided it has not been expired."""
    file_name = files.get_last_entry_name(
        spark, f"{folder}/{_RELEASES}", f"{number:010d}.json"
    )
    if file_name is None:
        raise UnpublishedTableError(
            f"no release {number} has been published in {folder}"
        )
    return _open_release(spark, folder, file_name)


def _parquet_options(schema: StructType) -> dict[str, str | int]:
    """Build options that avoid the write cost of dictionary encoding and statistics where reads gain little.

    Numeric columns use delta encoding, and raw text skips dictionary encoding. Min/max statistics are disabled for
    lineage columns and for raw text, which sorts lexicographically (``10`` before ``9``).
    """
    numeric_cols = [
        col.name
        for col in schema
        if isinstance(col.dataType, (IntegralType, DecimalType, DateType))
    ]
    return {
        **(_RAW_TEXT_OPTIONS if LOADED_AT in schema.names else {}),
        "parquet.writer.version": "v2" if numeric_cols else "v1",
        "parquet.size.statistics.enabled": False,
        **{f"parquet.enable.dictionary#{name}": False for name in numeric_cols},
        **{f"parquet.column.statistics.enabled#{name}": True for name in numeric_cols},
        **{f"parquet.enable.dictionary#{name}": True for name in _LINEAGE_COLUMNS},
        **{
            f"parquet.column.statistics.enabled#{name}": False
            for name in _LINEAGE_COLUMNS
        },
    }


def _open_release(spark: SparkSession, folder: str, file_name: str) -> Release:
    manifest = json.loads(files.read_text(spark, f"{folder}/{_RELEASES}/{file_name}"))
    stored = {name: StoredTable(**table) for name, table in manifest.items()}
    return Release(spark, folder, int(file_name.removesuffix(".json")), stored)
