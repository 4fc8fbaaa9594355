"""Versioned JSON manifests that list the data folders of each table in a store."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from orderloom.schema import Table
from orderloom.sources import files


class ConcurrentPublish(RuntimeError):
    """Another job published first. Reopen the store and retry the run."""


@dataclass(frozen=True)
class Folder:
    """The data files of a single write, or of an external table registered in place.

    Attributes:
        path: A path relative to the store root, or a full URI for an external table.
        partitions: The active partitions in this folder, or ``None`` if it is unpartitioned.
    """

    path: str
    partitions: list[str] | None = None

    def location(self, root: str) -> str:
        """Resolve the folder's path against the store ``root``."""
        return self.path if ":" in self.path else f"{root}/{self.path}"


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its schema and constraints, data folders and id high-water mark."""

    table: Table
    folders: list[Folder] = field(default_factory=list)
    last_id: int | None = None


@dataclass(frozen=True)
class Manifest:
    """A store snapshot: table versions keyed by name, and the progress of each job."""

    version: int = 0
    tables: dict[str, TableVersion] = field(default_factory=dict)
    progress: dict[str, str | int] = field(default_factory=dict)


def _manifest_path(root: str, version: int) -> str:
    return f"{root}/_manifests/{version:012d}.json"


def manifest_pattern(root: str) -> str:
    """Return the glob that matches all of a store's manifests."""
    return f"{root}/_manifests/*.json"


def _parse_table(entry: dict) -> Table:
    referrers = tuple(map(_parse_table, entry["referrers"]))
    return Table(
        **entry | {"not_null": tuple(entry["not_null"]), "referrers": referrers}
    )


def _parse_table_version(entry: dict) -> TableVersion:
    folders = [Folder(**folder) for folder in entry["folders"]]
    return TableVersion(_parse_table(entry["table"]), folders, entry["last_id"])


def read_manifest(
    spark: SparkSession, root: str, version: int | None = None
) -> Manifest:
    """Read the manifest for ``version``, or the latest one (empty if nothing was published)."""
    pattern = manifest_pattern(root)
    path = (
        files.last_glob_match(spark, pattern)
        if version is None
        else _manifest_path(root, version)
    )
    if path is None:
        return Manifest()
    payload = json.loads(files.read_text(spark, path))
    tables = {
        name: _parse_table_version(entry) for name, entry in payload["tables"].items()
    }
    return Manifest(payload["version"], tables, payload["progress"])


def commit_manifest(spark: SparkSession, root: str, manifest: Manifest) -> None:
    """Atomically write ``manifest``, raising ``ConcurrentPublish`` if its version already exists."""
    try:
        files.create_text_atomically(
            spark, _manifest_path(root, manifest.version), json.dumps(asdict(manifest))
        )
    except FileExistsError as error:
        raise ConcurrentPublish(f"{root} has changed since it was opened") from error
