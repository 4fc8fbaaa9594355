"""Remove duplicate and unused null-key dimension rows left by earlier loads.

Duplicates share a natural key but have different ids, each with its own copy of the orders.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import defaults
from orderloom.functions.dates import is_dated, stamp
from orderloom.functions.rows import all_not_null
from orderloom.operators.joins import prepare_skewed_lookup, union_all
from orderloom.plans.progress import validate_run_time, read_consistent_warehouse
from orderloom.schema import (
    CUSTOMER,
    DIMENSIONS,
    ORDER,
    REPORT,
    REPORT_REJECTS,
    LOAD_TIMESTAMP,
    Entity,
    Table,
)
from orderloom.session import checkpoint_frame, run_in_parallel, repartition_small_scan
from orderloom.sources.manifest import TableVersion
from orderloom.sources.store import TableStore
from orderloom.sources.warehouse import Warehouse, create_shallow_clone

DUPLICATE_ID_MAP = Table(
    "twin_map",
    {"dimension": "string", "removed_id": "bigint", "surviving_id": "bigint"},
)
PURGED_ROWS = Table(
    "purged_rows", {"dimension": "string", "removed_id": "bigint", **LOAD_TIMESTAMP}
)


def _get_removed_ids(log_df: DataFrame, dimension: Entity) -> DataFrame:
    """Filter a removal log to one dimension and rename ``removed_id`` to its join key."""
    removed_df = log_df.filter(F.col("dimension") == dimension.name).drop("dimension")
    return removed_df.withColumnRenamed("removed_id", dimension.id_column)


def _exclude_removed_rows(
    df: DataFrame, log_df: DataFrame, dimension: Entity
) -> DataFrame:
    return df.join(_get_removed_ids(log_df, dimension), dimension.id_column, "anti")


def _write_all(
    store: TableStore, tables: Mapping[Table, DataFrame]
) -> list[TableVersion]:
    writes = (partial(store.write, table, df) for table, df in tables.items())
    return run_in_parallel(store.spark, *writes)


def find_duplicate_ids(df: DataFrame, dimension: Entity) -> DataFrame:
    """Map each duplicate id to the smallest id with the same natural key."""
    surviving_ids_df = (
        df.filter(all_not_null(dimension.key))
        .groupBy(*dimension.key)
        .agg(
            F.min(dimension.id_column).alias("surviving_id"),
            F.count("*").alias("twins"),
        )
        .filter(F.col("twins") > 1)
    )
    return (
        df.join(prepare_skewed_lookup(surviving_ids_df), list(dimension.key))
        .withColumnRenamed(dimension.id_column, "removed_id")
        .filter(F.col("removed_id") != F.col("surviving_id"))
        .select(F.lit(dimension.name).alias("dimension"), "removed_id", "surviving_id")
    )


def remap_order_foreign_keys(
    df: DataFrame, id_map_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Remap orders to the surviving dimension ids and keep the last loaded order per key.

    ``repointed`` flags orders whose foreign keys changed, and ``absorbed`` counts the duplicates
    removed for each order. In either case ``load_dttm`` is set to ``run_time``. Undated orders are
    never deduplicated.
    """
    df = df.withColumn("repointed", F.lit(False))
    for dimension in DIMENSIONS:
        column_updates = {
            dimension.id_column: F.coalesce("surviving_id", dimension.id_column),
            "repointed": F.col("repointed") | F.isnotnull("surviving_id"),
        }
        df = df.join(
            _get_removed_ids(id_map_df, dimension), dimension.id_column, "left"
        )
        df = df.withColumns(column_updates).drop("surviving_id")

    # Bitwise NOT reverses the id ordering, so max() breaks ties by the smallest id.
    order_by = ("load_dttm", F.bitwise_not("order_id"))
    latest_order = F.max(
        F.struct(*order_by, "order_id", *ORDER.attributes, "repointed")
    )
    is_changed = F.col("repointed") | (F.col("absorbed") > 0)
    return (
        df.groupBy(
            *ORDER.key, F.when(~is_dated(), F.col("order_id")).alias("undated_id")
        )
        .agg(latest_order.alias("kept"), (F.count("*") - 1).alias("absorbed"))
        .select(*ORDER.key, "kept.*", "absorbed")
        .withColumn(
            "load_dttm",
            F.when(is_changed, stamp(run_time)).otherwise(F.col("load_dttm")),
        )
        .select(*ORDER.table.columns, "repointed", "absorbed")
    )


def deduplicate_dimensions(store: TableStore, run_time: datetime) -> DataFrame:
    """Publish the deduplicated dimensions and fact table with the id map, and return the orders.

    The next report run picks up surviving customers through their orders' updated load timestamps.
    It would never revisit removed customers, so their rows are deleted from any existing report.
    """
    warehouse = read_consistent_warehouse(store)
    validate_run_time(store, run_time)
    duplicates_df = union_all(
        find_duplicate_ids(warehouse.rows(dim), dim) for dim in DIMENSIONS
    )
    id_map_version = store.write(DUPLICATE_ID_MAP, duplicates_df)
    id_map_df = store.preview(DUPLICATE_ID_MAP, id_map_version)

    orders_df = checkpoint_frame(
        remap_order_foreign_keys(
            repartition_small_scan(warehouse.orders, "order_id"), id_map_df, run_time
        )
    )
    repaired_tables = {ORDER.table: orders_df}
    for dim in DIMENSIONS:
        repaired_tables[dim.table] = _exclude_removed_rows(
            warehouse.rows(dim), id_map_df, dim
        )
    for table in filter(store.has, (REPORT, REPORT_REJECTS)):
        repaired_tables[table] = _exclude_removed_rows(
            store.read(table), id_map_df, CUSTOMER
        )
    store.publish(id_map_version, *_write_all(store, repaired_tables))
    return orders_df


def find_unused_null_key_rows(warehouse: Warehouse, dimension: Entity) -> DataFrame:
    """Find unreferenced rows with a null in their natural key, which no future order can match."""
    referenced_ids_df = warehouse.orders.select(dimension.id_column).distinct()
    return (
        warehouse.rows(dimension)
        .filter(~all_not_null(dimension.key))
        .join(referenced_ids_df, dimension.id_column, "anti")
        .withColumnRenamed(dimension.id_column, "removed_id")
        .select(F.lit(dimension.name).alias("dimension"), "removed_id", "load_dttm")
    )


def purge_unused_null_key_rows(store: TableStore) -> None:
    """Publish the dimensions without their unused null-key rows, along with a removal log.

    Null keys never match in a merge, so every load reinserts these rows and they accumulate.
    """
    warehouse = read_consistent_warehouse(store)
    unused_df = union_all(
        find_unused_null_key_rows(warehouse, dim) for dim in DIMENSIONS
    )
    log_version = store.write(PURGED_ROWS, unused_df)
    log_df = store.preview(PURGED_ROWS, log_version)
    cleaned_tables = {
        dim.table: _exclude_removed_rows(warehouse.rows(dim), log_df, dim)
        for dim in DIMENSIONS
    }
    store.publish(log_version, *_write_all(store, cleaned_tables))


def dimension_twin_repair(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = defaults.LOAD_TIME,
    store_dir: str | None = None,
) -> DataFrame:
    """Deduplicate dimensions and orders in a warehouse clone and return the remaining orders."""
    return deduplicate_dimensions(
        create_shallow_clone(spark, data_dir, store_dir), run_time
    )


def dimension_null_key_purge(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Purge unused null-key dimension rows from a warehouse clone and return the removal log."""
    store = create_shallow_clone(spark, data_dir, store_dir)
    purge_unused_null_key_rows(store)
    return store.read(PURGED_ROWS)
