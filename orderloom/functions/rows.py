"""Row-level expressions over multiple columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all ``columns`` are non-null, as required for a join key to match."""
    return reduce(operator.and_, map(F.isnotnull, columns))


def fingerprint(columns: Iterable[Column | str]) -> Column:
    """Return a SHA-256 hash of ``columns`` that distinguishes nulls from empty strings."""
    return F.unhex(
        F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "true"}), 256)
    )


def concat_matching_labels(conditions: Mapping[str, Column | str]) -> Column:
    """Return the labels whose condition is true, comma-separated in order, or '' if none match.

    As in ``DataFrame.where``, each condition is a column or a SQL expression string.
    """
    labels = (
        F.when(F.expr(condition) if isinstance(condition, str) else condition, label)
        for label, condition in conditions.items()
    )
    return F.concat_ws(",", *labels)


def explode_rows(*rows: Mapping[str, object]) -> Column:
    """Explode each input row into ``rows``, each mapping output names to columns or literals."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    )
    return F.inline(F.array(*structs))
