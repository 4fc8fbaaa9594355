"""Resolve surrogate keys for incoming orders and upsert them into the fact table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import defaults
from orderloom.functions.dates import is_dated
from orderloom.functions.rows import all_not_null, fingerprint
from orderloom.functions.status import status_rank
from orderloom.operators import merge
from orderloom.operators.joins import has_no_hash_collisions
from orderloom.operators.merge import MergeOptions
from orderloom.schema import (
    CRAFTSMAN,
    CUSTOMER,
    DIMENSIONS,
    ORDER,
    PRODUCT,
    UNIFIED_COLUMNS,
)
from orderloom.session import checkpoint_frame, fits_one_task
from orderloom.sources.feeds import union_feeds, read_extract, unify_feeds
from orderloom.sources.manifest import TableVersion
from orderloom.sources.store import TableStore, collect_partition_values
from orderloom.sources.warehouse import Warehouse, create_shallow_clone

KEY_HASHES = {dimension: f"_{dimension.name}_hash" for dimension in DIMENSIONS}


def with_warehouse_ids(
    rows: DataFrame, warehouse: Warehouse, all_known: bool = False
) -> DataFrame:
    """Replace source product, craftsman and customer ids with warehouse surrogate keys.

    Rows are joined on the natural key. Unmatched rows are dropped, and duplicate dimension keys
    produce one row per match. Products are joined first so their long descriptions are shuffled
    only once.

    Set ``all_known`` only if the rows have already been merged into the dimensions. A key hash
    with no collisions in the dimension is then an exact join key, and is shuffled instead of the
    natural key.
    """
    try_hash_keys = all_known and not fits_one_task(rows.count())
    lookups = []
    for dimension in (PRODUCT, CRAFTSMAN, CUSTOMER):
        key = list(dimension.key)
        key_not_null = all_not_null(dimension.key)
        lookup_df = (
            warehouse.rows(dimension)
            .select(dimension.id_column, *key)
            .filter(key_not_null)
        )
        rows = rows.drop(dimension.id_column)
        if try_hash_keys and has_no_hash_collisions(lookup_df.select(key)):
            key_hash = F.xxhash64(*key).alias(KEY_HASHES[dimension])
            key = [KEY_HASHES[dimension]]
            lookup_df = lookup_df.select(dimension.id_column, key_hash)
            rows = rows.filter(key_not_null).select("*", key_hash)
        lookups.append((lookup_df, key))
    for lookup_df, key in lookups:
        rows = rows.join(lookup_df, key)
    return rows.drop(*KEY_HASHES.values())


def get_latest_order_states(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest order state per ``key``, ranked by completion date, then status."""
    order_by = [
        "order_completion_date",
        status_rank().alias("status_rank"),
        "order_status",
    ]
    return merge.max_per_group(rows, key, order_by).drop("status_rank")


def incoming_orders(
    rows: DataFrame, warehouse: Warehouse, all_known: bool = False
) -> DataFrame:
    """Resolve surrogate keys and deduplicate unified rows to the latest state per fact key.

    Undated rows have no usable key, so they are distinguished by their ``source_row`` hash.
    """
    row_hash = F.when(~is_dated(), fingerprint(UNIFIED_COLUMNS))
    resolved_df = with_warehouse_ids(
        rows.withColumn("source_row", row_hash), warehouse, all_known
    )
    return get_latest_order_states(resolved_df, [*ORDER.key, "source_row"])


def competing_orders(
    rows: DataFrame, warehouse: Warehouse, all_known: bool = False
) -> DataFrame:
    """Return every distinct unified row with its fact key, without resolving key conflicts."""
    hashed_df = rows.withColumn("source_row", fingerprint(UNIFIED_COLUMNS))
    resolved_df = with_warehouse_ids(hashed_df, warehouse, all_known)
    return resolved_df.select(*ORDER.details, "source_row").distinct()


def write_orders(
    store: TableStore,
    incoming_df: DataFrame,
    run_time: datetime,
    options: MergeOptions = MergeOptions(),
) -> TableVersion:
    """Upsert orders into the fact table, reading and rewriting only affected month partitions."""
    table = ORDER.table
    incoming_df = checkpoint_frame(incoming_df)
    periods = collect_partition_values(incoming_df, table)
    target_df = store.read(table, periods)
    if options.strict:
        merge.check_merge_conflicts(target_df, incoming_df, ORDER)
    last_id = store.last_id(table)
    merged_df = merge.upsert(
        target_df, incoming_df, ORDER, run_time, last_id, options.only_changed
    )
    return store.write(
        table, merged_df, periods, max(target_df.count(), incoming_df.count())
    )


def resolve_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an extract's orders with their existing warehouse dimension ids."""
    source_df = unify_feeds(read_extract(spark, data_dir))
    resolved_df = with_warehouse_ids(source_df, Warehouse.read(spark, data_dir))
    return resolved_df.select(
        F.col("order_id").alias("source_order_id"), *ORDER.details
    )


def merge_order_fact(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = defaults.LOAD_TIME,
    store_dir: str | None = None,
) -> DataFrame:
    """Upsert orders whose dimension rows exist and return the fact table with merge actions."""
    store = create_shallow_clone(spark, data_dir, store_dir)
    before_df = store.read(ORDER.table)
    orders_df = incoming_orders(
        union_feeds(read_extract(spark, data_dir)), Warehouse.of(store)
    )
    store.publish(write_orders(store, orders_df, run_time))
    return merge.with_merge_actions(
        before_df, store.read(ORDER.table), orders_df, ORDER, run_time
    )
