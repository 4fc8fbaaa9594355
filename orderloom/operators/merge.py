"""Upsert by natural key: update matched rows and insert the rest. Rows are never deleted."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import stamp
from orderloom.functions.rows import all_not_null
from orderloom.operators.ids import assign_surrogate_ids
from orderloom.operators.joins import (
    estimate_key_skew,
    prepare_skewed_lookup,
    split_by_keys,
    union_all,
)
from orderloom.schema import Entity
from orderloom.session import fits_one_task


class MergeConflict(ValueError):
    """Raised when ``stored_rows`` rows of ``table`` each match multiple incoming rows."""

    def __init__(self, table: str, key_count: int, stored_rows: int) -> None:
        super().__init__(
            f"{key_count} keys of {table} arrive more than once, for {stored_rows} rows"
        )
        self.table, self.stored_rows = table, stored_rows


@dataclass(frozen=True)
class MergeOptions:
    """Options for how a load handles duplicate incoming keys and unchanged rows.

    Attributes:
        strict: Behave like a SQL ``MERGE`` instead of deduplicating: fail if an existing key has
            multiple incoming versions, and insert every version of a new key.
        only_changed: Update a matched row's load timestamp only if the row changes, which keeps
            unchanged rows out of the report's next delta.
    """

    strict: bool = False
    only_changed: bool = False


def max_per_group(
    df: DataFrame, group_by: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each group's lexicographic maximum of the ``order_by`` columns, with nulls lowest.

    Using an aggregate reduces a skewed group before the shuffle, and also works on streams.
    """
    maxima = df.groupBy(*group_by).agg(F.max(F.struct(*order_by)).alias("_best"))
    return maxima.select("*", "_best.*").drop("_best")


def match_target_rows(
    target: DataFrame, incoming: DataFrame, entity: Entity
) -> DataFrame:
    """Add ``matched``, ``differs`` and the incoming ``new_<attribute>`` values to each target row.

    ``incoming`` must have at most one row for each key in the target.
    """
    renames = {name: f"new_{name}" for name in entity.attributes}
    updates = incoming.select(*entity.details, F.lit(True).alias("matched"))
    joined = target.join(updates.withColumnsRenamed(renames), list(entity.key), "left")
    return _with_match_flags(joined, F.isnotnull("matched"), entity)


def _with_match_flags(joined: DataFrame, matched: Column, entity: Entity) -> DataFrame:
    new_values = F.struct(*(f"new_{name}" for name in entity.attributes))
    unchanged = F.struct(*entity.attributes).eqNullSafe(new_values)
    return joined.withColumns({"matched": matched, "differs": matched & ~unchanged})


def unknown(target: DataFrame, incoming: DataFrame, entity: Entity) -> DataFrame:
    """Return the incoming rows that match no target row, including all with a null in the key."""
    target_keys = target.select(*entity.key).distinct()
    has_key = all_not_null(entity.key)
    # Rows with a null in the key bypass the join, where they would all be shuffled to one task.
    unmatched = incoming.filter(has_key).join(target_keys, list(entity.key), "anti")
    return unmatched.unionByName(incoming.filter(~has_key))


def _match_full_outer(
    target: DataFrame, incoming: DataFrame, entity: Entity
) -> tuple[DataFrame, DataFrame]:
    """Compute both ``match_target_rows`` and ``unknown``, for a target without skewed or null keys.

    Each side is packed into a key struct and a payload struct. Spark then cannot prune columns or
    push down filters for just one of the joins, so both reuse one shuffle of each side.
    """
    key = entity.key
    has_key = all_not_null(entity.key)

    def pack_columns(df: DataFrame, name: str) -> DataFrame:
        payload = F.struct(*df.drop(*key).columns)
        return df.filter(has_key).select(
            F.struct(*key).alias("_key"), payload.alias(name)
        )

    existing = pack_columns(target, "_stored")
    updates = pack_columns(incoming, "_offer")
    new_values = (
        F.col("_offer")[name].alias(f"new_{name}") for name in entity.attributes
    )
    joined = existing.join(updates, "_key", "left").select(
        "_key.*", "_stored.*", "_offer", *new_values
    )
    unmatched = updates.join(existing, "_key", "left").filter(F.isnull("_stored"))
    return (
        _with_match_flags(joined, F.isnotnull("_offer"), entity).drop("_offer"),
        unmatched.select("_key.*", "_offer.*").unionByName(incoming.filter(~has_key)),
    )


def upsert(
    target: DataFrame,
    incoming: DataFrame,
    entity: Entity,
    run_time: datetime,
    last_id: int,
    only_changed: bool = False,
) -> DataFrame:
    """Merge ``incoming`` into ``target`` and return the result.

    Every matched row takes the incoming attributes, even nulls, and ``run_time`` as its load
    timestamp. Unmatched rows are inserted with that timestamp and ids above ``last_id``. This uses
    a left join and an anti join, because a full outer join can neither broadcast nor split a hot
    key. For a large target, only rows that may match are shuffled, and only once unless a key is
    skewed.

    Args:
        target: The existing rows.
        incoming: The key, the attributes and any columns that distinguish otherwise equal rows.
            It is read several times, so checkpoint it if it is expensive to compute.
        entity: The table and its merge key.
        run_time: The load timestamp for inserted and updated rows.
        last_id: The highest id assigned so far.
        only_changed: Preserve a matched row's load timestamp unless an attribute changes.
    """
    target_count, max_per_key = estimate_key_skew(target, entity.key)
    is_large, parts = not fits_one_task(target_count), []
    if is_large:
        target, unaffected = split_by_keys(target, incoming.select(*entity.key))
        parts.append(unaffected)
    if is_large and fits_one_task(max_per_key):
        joined, unmatched = _match_full_outer(target, incoming, entity)
    else:
        joined = match_target_rows(target, incoming, entity)
        unmatched = unknown(target, incoming, entity)

    should_update = F.col("differs" if only_changed else "matched")
    new_values = {name: F.col(f"new_{name}") for name in entity.attributes}
    new_values["load_dttm"] = stamp(run_time)
    existing = joined.withColumns(
        {
            name: F.when(should_update, new).otherwise(F.col(name))
            for name, new in new_values.items()
        }
    )
    inserted = assign_surrogate_ids(
        unmatched, entity.id_column, incoming.columns, last_id
    )
    parts += [existing, inserted.withColumn("load_dttm", stamp(run_time))]
    return union_all(part.select(*entity.table.columns) for part in parts)


def check_merge_conflicts(
    target: DataFrame, incoming: DataFrame, entity: Entity
) -> None:
    """Raise if multiple incoming rows match the same target key, as a SQL ``MERGE`` would."""
    keyed = incoming.filter(all_not_null(entity.key))
    duplicate_keys = keyed.groupBy(*entity.key).count().filter(F.col("count") > 1)
    conflicts = (
        target.groupBy(*entity.key)
        .count()
        .join(duplicate_keys, list(entity.key), "semi")
    )
    key_count, row_count = conflicts.agg(F.count("*"), F.sum("count")).first()
    if key_count:
        raise MergeConflict(entity.table.name, key_count, row_count)


def with_merge_actions(
    before: DataFrame,
    after: DataFrame,
    incoming: DataFrame,
    entity: Entity,
    run_time: datetime,
) -> DataFrame:
    """Add ``action`` (inserted, updated or kept) to each row of the merge result ``after``.

    The action is derived from ids and load timestamps without a join. The ``incoming`` keys are
    joined only if some rows in ``before`` already had this run's timestamp.
    """
    matched = F.col("load_dttm") == stamp(run_time)
    last_id, same_timestamp_count = before.agg(
        F.max(entity.id_column), F.count_if(matched)
    ).first()
    if same_timestamp_count:
        keys = incoming.select(*entity.key, F.lit(True).alias("matched")).distinct()
        after = after.join(prepare_skewed_lookup(keys), list(entity.key), "left")
        matched = F.col("matched")
    is_new = F.col(entity.id_column) > (last_id or 0)
    action = F.when(is_new, "inserted").when(matched, "updated").otherwise("kept")
    return after.select(*entity.table.columns, action.alias("action"))
