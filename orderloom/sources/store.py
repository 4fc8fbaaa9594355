"""Atomic commits across multiple Parquet tables, using the write-audit-publish pattern.

A job stages each table's new rows in a new folder that is not yet visible to readers. It then
commits one small manifest listing the current folders of every table. If the job fails before the
commit, readers still see the previous manifest. Published data is never overwritten or deleted.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.constraints import (
    conform,
    plain_violations,
    require,
    validate_unique_ids,
)
from orderloom.operators.joins import union_all
from orderloom.schema import Table
from orderloom.session import (
    PARQUET_CODEC,
    fits_one_task,
    new_scratch_path,
    create_small_dataframe,
    estimate_task_count,
)
from orderloom.sources import files
from orderloom.sources.manifest import (
    Folder,
    Manifest,
    TableVersion,
    commit_manifest,
    read_manifest,
)

logger = logging.getLogger(__name__)

# Once a table has this many folders, the next append compacts them into one.
MAX_APPENDED_FOLDERS = 64
# Unshuffled data is unevenly distributed, so use more write tasks than the row count suggests.
WRITERS_PER_TASK = 3


class MissingTable(LookupError):
    """The table is neither published in the store nor present as a plain Parquet file."""


class TableStore:
    """A snapshot of the tables published under ``root`` at the time the store was opened.

    An instance sees its own commits, but not those of other jobs until it is reopened, so reads are
    consistent across tables. A table that was never published falls back to
    ``<root>/<name>.parquet``, which makes any folder of Parquet tables a readable store.

    Attributes:
        version: The manifest version of this snapshot. Pass one to read an earlier snapshot.
        progress: The progress of each job as of that version.
    """

    def __init__(
        self, spark: SparkSession, root: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        manifest = read_manifest(spark, self.root, version)
        self.version = manifest.version
        self.progress = manifest.progress
        self._tables = manifest.tables
        self._scans: dict[str, DataFrame] = {}

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> TableStore:
        """Open the store at ``root``, defaulting to a new one under the checkpoint directory."""
        return cls(spark, root or new_scratch_path(spark, "store"))

    def reopened(self) -> TableStore:
        """Return a new instance at the store's latest version."""
        return TableStore(self.spark, self.root)

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self._tables or files.exists(
            self.spark, plain_table_path(self.root, table)
        )

    def definition(self, name: str) -> Table:
        """Return the published schema and constraints of the table ``name``."""
        if name not in self._tables:
            raise MissingTable(f"{self.root} has published no table {name}")
        return self._tables[name].table

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table using its declared schema, optionally filtered to ``partitions``."""
        return self.preview(table, self._current(table), partitions)

    def preview(
        self,
        table: Table,
        version: TableVersion,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a table version, whether or not it has been published."""
        folder_dfs = []
        for folder in version.folders:
            partition_filters = [
                set(values)
                for values in (folder.partitions, partitions)
                if values is not None
            ]
            if not partition_filters:
                folder_dfs.append(self._scan(table, folder))
            elif selected := set.intersection(*partition_filters):
                folder_dfs.append(
                    self._scan(table, folder).filter(
                        _partition_predicate(table, selected)
                    )
                )
        if not folder_dfs:
            return create_small_dataframe(self.spark, [], table.ddl)
        df = union_all(folder_dfs)
        return df if df.columns == list(table.columns) else df.select(*table.columns)

    def last_id(self, table: Table) -> int:
        """Return the high-water mark above which new ids are assigned. Deleted ids are not reused.

        The initial value is computed from the table and the tables that reference it, so that a new
        customer never inherits the orders of a deleted one.
        """
        if not self.has(table):
            return 0
        version = self._current(table)
        if version.last_id is None:
            id_tables = filter(self.has, (table, *table.referrers))
            ids_df = union_all(
                self.read(id_table).select(table.id_column) for id_table in id_tables
            )
            version = self._tables[table.name] = replace(
                version, last_id=_max_id(ids_df, table)
            )
        return version.last_id

    def write(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        about_rows: int = 0,
    ) -> TableVersion:
        """Stage and validate ``df`` as an overwrite of the whole table or of ``partitions``.

        Readers see no change until the returned version is published. Other partitions keep their
        files, except that a table registered with an unpartitioned layout is rewritten partitioned.

        Rows are rebalanced into few files per partition, unless the row count estimate
        ``about_rows`` is too large for one task. In that case the shuffle is skipped and each task
        writes one file for each partition it holds.
        """
        df = _prepare_for_write(df, table)
        if partitions is None:
            return self._checked_version(
                table, self._write_folder(table, df, about_rows)
            )
        predicate = _partition_predicate(table, partitions)
        df = require(
            df, table.partition_column, predicate, "lies outside the named partitions"
        )
        retained_folders = []
        for folder in self._current(table).folders:
            if folder.partitions is None:
                df = df.unionByName(
                    self._scan(table, folder).filter(f"NOT {predicate}")
                )
            elif remaining := sorted(set(folder.partitions) - set(partitions)):
                retained_folders.append(replace(folder, partitions=remaining))
        new_folder = self._write_folder(table, df, about_rows)
        return self._checked_version(
            table,
            new_folder,
            retained_folders,
            replaced=partitions if retained_folders else (),
        )

    def append(
        self,
        table: Table,
        df: DataFrame,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        about_rows: int = 0,
    ) -> TableVersion:
        """Like ``write``, but keep existing rows. ``compact_fn`` may reduce rows on compaction."""
        existing_folders = self._current(table).folders
        if len(existing_folders) >= MAX_APPENDED_FOLDERS:
            return self.write(
                table, compact_fn(self.read(table).unionByName(conform(df, table)))
            )
        new_folder = self._write_folder(
            table, _prepare_for_write(df, table), about_rows
        )
        return self._checked_version(table, new_folder, existing_folders)

    def publish(
        self, *versions: TableVersion, progress: Mapping[str, str | int] | None = None
    ) -> None:
        """Atomically commit ``versions`` together with the job's ``progress``."""
        changed = {version.table.name: version for version in versions}
        tables = self._tables | changed
        progress = {**self.progress, **(progress or {})}
        commit_manifest(
            self.spark, self.root, Manifest(self.version + 1, tables, progress)
        )
        self.version, self._tables, self.progress = self.version + 1, tables, progress
        logger.info(
            "Published version %d of %s: %s",
            self.version,
            self.root,
            ", ".join(changed),
        )

    def create_missing(self, *tables: Table) -> None:
        """Publish an empty version of each table that does not exist yet."""
        missing = [empty(table) for table in tables if not self.has(table)]
        if missing:
            self.publish(*missing)

    def adopt_missing(self, source: TableStore, *tables: Table) -> None:
        """Register missing ``tables`` from ``source`` in place, without copying or changing files."""
        source_root = files.qualify_path(self.spark, source.root)
        external_versions = []
        for table in tables:
            if not self.has(table):
                version = source._current(table)
                folders = [
                    replace(folder, path=folder.location(source_root))
                    for folder in version.folders
                ]
                external_versions.append(replace(version, folders=folders))
        if external_versions:
            self.publish(*external_versions)

    def locations(self) -> dict[str, list[str]]:
        """Return the current data folders of each published table."""
        return {
            name: [folder.location(self.root) for folder in version.folders]
            for name, version in sorted(self._tables.items())
        }

    def same_files(self, other: TableStore, table: Table) -> bool:
        """Return whether the table has the same files in ``other``, a snapshot of this store."""
        return self._current(table).folders == other._current(table).folders

    def not_in(self, other: TableStore, table: Table) -> DataFrame:
        """Read the table's rows from files that the ``other`` snapshot does not reference."""
        other_partitions = {
            folder.path: folder.partitions or ()
            for folder in other._current(table).folders
        }
        diff_folders = []
        for folder in self._current(table).folders:
            if folder.path not in other_partitions:
                diff_folders.append(folder)
            elif remaining := sorted(
                set(folder.partitions or ()).difference(other_partitions[folder.path])
            ):
                diff_folders.append(replace(folder, partitions=remaining))
        return self.preview(table, TableVersion(table, diff_folders))

    def unused_folders(self) -> list[str]:
        """List folders of superseded versions and uncommitted runs, for a retention job to review."""
        return [
            path
            for name, active_paths in self.locations().items()
            for entry in files.list_folder(self.spark, f"{self.root}/{name}")
            if (path := f"{self.root}/{name}/{entry}") not in active_paths
        ]

    def _current(self, table: Table) -> TableVersion:
        if not self.has(table):
            raise MissingTable(f"{self.root} holds no table {table.name}")
        fallback_version = TableVersion(table, [Folder(f"{table.name}.parquet")])
        return self._tables.get(table.name, fallback_version)

    def _scan(self, table: Table, folder: Folder) -> DataFrame:
        """Read a folder with its partition column. Memoized so that files are listed only once."""
        if folder.path not in self._scans:
            partition_from_path = table.partition_sql and folder.partitions is not None
            ddl = (
                f"{table.ddl}, {table.partition_column} string"
                if partition_from_path
                else table.ddl
            )
            df = self.spark.read.schema(ddl).parquet(folder.location(self.root))
            self._scans[folder.path] = (
                df if partition_from_path else _with_partition_column(df, table)
            )
        return self._scans[folder.path]

    def _write_folder(self, table: Table, df: DataFrame, about_rows: int = 0) -> Folder:
        folder = Folder(f"{table.name}/{self.version + 1:06d}-{uuid.uuid4().hex[:12]}")
        partition_column = table.partition_column
        if partition_column and fits_one_task(about_rows):
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            df = df.hint("rebalance", partition_column)
        elif partition_column:
            df = df.coalesce(
                estimate_task_count(self.spark, about_rows) * WRITERS_PER_TASK
            )
        with plain_violations():
            location = folder.location(self.root)
            df.write.parquet(
                location, partitionBy=partition_column, compression=PARQUET_CODEC
            )
        if partition_column is None:
            return folder
        entries = files.list_folder(self.spark, folder.location(self.root))
        values = [
            entry.split("=", 1)[1]
            for entry in entries
            if entry.startswith(f"{partition_column}=")
        ]
        return replace(folder, partitions=values)

    def _checked_version(
        self,
        table: Table,
        new_folder: Folder,
        retained_folders: Sequence[Folder] = (),
        replaced: Collection[str] = (),
    ) -> TableVersion:
        version = TableVersion(table, [new_folder, *retained_folders])
        if table.id_column is None:
            return version
        new_df = self._scan(table, new_folder)
        last_id = self.last_id(table)
        if table.primary_key:
            replaced_df = self.read(table, replaced) if replaced else new_df.limit(0)
            retained_df = (
                self.preview(table, TableVersion(table, list(retained_folders)))
                if retained_folders
                else None
            )
            max_id = validate_unique_ids(
                new_df, replaced_df, retained_df, table, last_id
            )
        else:
            max_id = _max_id(new_df, table)
        return replace(version, last_id=max(max_id, last_id))


def empty(table: Table) -> TableVersion:
    """Return a version with no rows or assigned ids. Publishing it drops and recreates the table."""
    return TableVersion(table, last_id=None if table.referrers else 0)


def plain_table_path(folder: str, table: Table) -> str:
    """Return a table's path in a plain folder: a single Parquet file or a folder of them."""
    return f"{folder}/{table.name}.parquet"


def collect_partition_values(df: DataFrame, table: Table) -> set[str]:
    """Collect the distinct partition values (calendar months) of the rows in ``df``."""
    return set(
        _with_partition_column(df, table)
        .agg(F.collect_set(table.partition_column))
        .first()[0]
    )


def _max_id(df: DataFrame, table: Table) -> int:
    return max(df.agg(F.max(table.id_column)).first()[0] or 0, 0)


def _with_partition_column(df: DataFrame, table: Table) -> DataFrame:
    if table.partition_sql is None:
        return df
    return df.withColumn(table.partition_column, F.expr(table.partition_sql))


def _prepare_for_write(df: DataFrame, table: Table) -> DataFrame:
    return _with_partition_column(conform(df, table), table)


def _partition_predicate(table: Table, partitions: Collection[str]) -> str:
    values = ", ".join(map(repr, sorted(partitions)))
    return f"{table.partition_column} IN ({values})" if partitions else "false"
