"""Loader for the reference SQL files stored alongside the jobs.

Each file defines a job's expected output in plain, unoptimised DuckDB SQL, over tables registered
under their own names. The jobs never run these queries; the tests compare job output against them.
"""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE = Path(__file__).parent


def load_sql(name: str, *extra_folders: Path) -> str:
    """Load ``<name>.sql``, expanding each ``${other}`` into a subquery read from ``other.sql``."""
    paths = [
        path
        for folder in (PACKAGE, *extra_folders)
        for path in folder.rglob(f"{name}.sql")
    ]
    if len(paths) != 1:
        raise LookupError(f"Expected one {name}.sql, found {len(paths)}")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{load_sql(match[1], *extra_folders)})",
        paths[0].read_text(encoding="utf-8"),
    )
