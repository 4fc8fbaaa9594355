"""Upsert craftsmen, products and customers from the unified feeds into their dimension tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import defaults
from orderloom.functions.dates import stamp
from orderloom.functions.rows import all_not_null
from orderloom.operators import merge
from orderloom.operators.merge import MergeOptions
from orderloom.schema import CRAFTSMAN, CUSTOMER, PRODUCT, LOAD_TIMESTAMP, Entity, Table
from orderloom.session import checkpoint_frame, run_in_parallel
from orderloom.sources.feeds import Extract, union_feeds, read_extract
from orderloom.sources.manifest import TableVersion
from orderloom.sources.store import TableStore
from orderloom.sources.warehouse import create_shallow_clone

CUSTOMER_CHANGES = Table(
    "customer_changes",
    {
        "old_customer_id": "bigint",
        "customer_name": "string",
        "customer_email": "string",
        "old_address": "string",
        "new_address": "string",
        "old_birthday": "date",
        "new_birthday": "date",
        "action": "string",
        **LOAD_TIMESTAMP,
    },
)


def extract_dimension_records(extract: Extract, dimension: Entity) -> DataFrame:
    """Select a dimension's columns and the order creation date from each order in the extract."""
    return union_feeds(extract, (*dimension.details, "order_created_date"))


def get_latest_versions(rows: DataFrame, dimension: Entity) -> DataFrame:
    """Deduplicate by natural key, keeping the version from the latest order.

    Ties are broken by the greatest attribute values. A key containing a null cannot identify an
    entity, so all of its distinct versions are kept.
    """
    null_key_variant = F.when(
        ~all_not_null(dimension.key), F.struct(*dimension.attributes)
    )
    return merge.max_per_group(
        rows,
        [*dimension.key, null_key_variant.alias("variant")],
        ["order_created_date", *dimension.attributes],
    ).select(*dimension.details)


def write_dimension(
    store: TableStore,
    rows: DataFrame,
    dimension: Entity,
    run_time: datetime,
    options: MergeOptions = MergeOptions(),
) -> TableVersion:
    """Upsert the unified ``rows`` into a dimension and write it. Duplicate rows have no effect."""
    target_df = store.read(dimension.table)
    if options.strict:
        source_df = checkpoint_frame(rows.select(*dimension.details).distinct())
        merge.check_merge_conflicts(target_df, source_df, dimension)
    else:
        # Deduplication sorts on long strings, so hash-aggregate to distinct versions first.
        last_seen = F.max("order_created_date").alias("order_created_date")
        versions_df = rows.groupBy(*dimension.details).agg(last_seen)
        source_df = checkpoint_frame(get_latest_versions(versions_df, dimension))
    last_id = store.last_id(dimension.table)
    merged_df = merge.upsert(
        target_df, source_df, dimension, run_time, last_id, options.only_changed
    )
    return store.write(dimension.table, merged_df)


def build_customer_change_feed(
    target_df: DataFrame, source_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Return old and new values for the customers that ``source_df`` changes or inserts."""
    updated_df = (
        merge.match_target_rows(target_df, source_df, CUSTOMER)
        .filter("differs")
        .select(
            F.col("customer_id").alias("old_customer_id"),
            *CUSTOMER.key,
            F.col("customer_address").alias("old_address"),
            F.col("new_customer_address").alias("new_address"),
            F.col("customer_birthday").alias("old_birthday"),
            F.col("new_customer_birthday").alias("new_birthday"),
            F.lit("updated").alias("action"),
        )
    )
    inserted_df = merge.unknown(target_df, source_df, CUSTOMER).select(
        *CUSTOMER.key,
        F.col("customer_address").alias("new_address"),
        F.col("customer_birthday").alias("new_birthday"),
        F.lit("inserted").alias("action"),
    )
    changes_df = updated_df.unionByName(inserted_df, allowMissingColumns=True)
    return changes_df.withColumn("load_dttm", stamp(run_time))


def publish_customer_changes(
    store: TableStore, rows: DataFrame, run_time: datetime
) -> None:
    """Upsert only new or changed customers, and publish the dimension with its change feed.

    Customers with a null name or email are excluded, as they would be reinserted on every run.
    """
    target_df = store.read(CUSTOMER.table)
    source_df = checkpoint_frame(
        get_latest_versions(rows.filter(all_not_null(CUSTOMER.key)), CUSTOMER)
    )
    last_id = store.last_id(CUSTOMER.table)
    merged_df = merge.upsert(
        target_df, source_df, CUSTOMER, run_time, last_id, only_changed=True
    )
    versions = run_in_parallel(
        store.spark,
        lambda: store.write(CUSTOMER.table, merged_df),
        lambda: store.write(
            CUSTOMER_CHANGES, build_customer_change_feed(target_df, source_df, run_time)
        ),
    )
    store.publish(*versions)


def merge_dimension(
    spark: SparkSession,
    data_dir: str,
    dimension: Entity,
    run_time: datetime = defaults.LOAD_TIME,
    store_dir: str | None = None,
) -> DataFrame:
    """Merge the extract into a clone of one dimension and return its rows with merge actions."""
    store = create_shallow_clone(spark, data_dir, store_dir, dimension)
    before_df = store.read(dimension.table)
    rows = extract_dimension_records(read_extract(spark, data_dir), dimension)
    store.publish(write_dimension(store, rows, dimension, run_time))
    return merge.with_merge_actions(
        before_df, store.read(dimension.table), rows, dimension, run_time
    )


def merge_craftsman_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert craftsmen by name and email, overwriting address and birthday."""
    return merge_dimension(spark, data_dir, CRAFTSMAN)


def merge_customer_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customers by name and email, overwriting address and birthday."""
    return merge_dimension(spark, data_dir, CUSTOMER)


def merge_product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert products by name, description and price, overwriting the category."""
    return merge_dimension(spark, data_dir, PRODUCT)


def customer_merge_changed_only(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = defaults.LOAD_TIME,
    store_dir: str | None = None,
) -> DataFrame:
    """Upsert only new or changed customers, and return the change feed."""
    store = create_shallow_clone(spark, data_dir, store_dir, CUSTOMER)
    publish_customer_changes(
        store,
        extract_dimension_records(read_extract(spark, data_dir), CUSTOMER),
        run_time,
    )
    return store.read(CUSTOMER_CHANGES)
