"""Streaming upserts of out-of-order unified rows into the dimension and fact tables.

A streaming aggregation tracks the latest version of each key and passes it to the same merge as
the batch load, so a stale, late-arriving row never overwrites a newer one. The merge is not
idempotent for rows without a usable key, so those are deduplicated and emitted only once.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom import defaults
from orderloom.functions.dates import is_dated
from orderloom.functions.rows import all_not_null, fingerprint
from orderloom.operators import merge
from orderloom.plans.dimensions import get_latest_versions
from orderloom.plans.orders import (
    get_latest_order_states,
    with_warehouse_ids,
    write_orders,
)
from orderloom.schema import (
    CUSTOMER,
    NATURAL_ORDER_KEY,
    ORDER,
    SRC1_ORDERS,
    UNIFIED_COLUMNS,
    Entity,
)
from orderloom.sources.manifest import TableVersion
from orderloom.sources.store import TableStore
from orderloom.sources.warehouse import Warehouse, create_shallow_clone
from orderloom.streaming.repeats import deduplicate_stream, deduplicate_arrow_batches
from orderloom.streaming.runner import (
    TriggerOptions,
    read_stream,
    staged,
    start_publish_stream,
)

# Returns each batch's load timestamp. It must advance for incremental reports to see later batches.
Clock = Callable[[], datetime]


def start_dimension_upsert(
    store: TableStore,
    df: DataFrame,
    dimension: Entity,
    clock: Clock,
    trigger: TriggerOptions = TriggerOptions(),
) -> StreamingQuery:
    """Upsert each micro-batch of the stream ``df`` into a dimension table."""
    has_key = all_not_null(dimension.key)
    null_key_rows = deduplicate_arrow_batches(
        df.filter(~has_key).select(*dimension.details)
    )
    updates = get_latest_versions(df.filter(has_key), dimension).union(
        deduplicate_stream(null_key_rows)
    )

    def upsert_batch(current_store: TableStore, batch: DataFrame) -> list[TableVersion]:
        target = current_store.read(dimension.table)
        last_id = current_store.last_id(dimension.table)
        with staged(current_store.spark, batch) as source:
            merged = merge.upsert(target, source, dimension, clock(), last_id)
            return [current_store.write(dimension.table, merged)]

    return start_publish_stream(
        updates, store, f"{dimension.name}_upsert", upsert_batch, trigger
    )


def start_order_upsert(
    store: TableStore,
    df: DataFrame,
    clock: Clock,
    trigger: TriggerOptions = TriggerOptions(),
) -> StreamingQuery:
    """Upsert streamed orders with a known customer, craftsman and product into the fact table."""
    dated = get_latest_order_states(
        df.filter(all_not_null(NATURAL_ORDER_KEY)), NATURAL_ORDER_KEY
    )
    row_hash = fingerprint(UNIFIED_COLUMNS).alias("source_row")
    undated = deduplicate_stream(
        deduplicate_arrow_batches(
            df.filter(~is_dated()).select(*dated.columns, row_hash)
        )
    )

    def upsert_batch(current_store: TableStore, batch: DataFrame) -> list[TableVersion]:
        with staged(current_store.spark, batch) as source:
            resolved = with_warehouse_ids(source, Warehouse.of(current_store))
            return [
                write_orders(
                    current_store,
                    resolved.select(*ORDER.details, "source_row"),
                    clock(),
                )
            ]

    updates = dated.unionByName(undated, allowMissingColumns=True)
    return start_publish_stream(updates, store, "order_upsert", upsert_batch, trigger)


def stream_customer_upsert(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = defaults.LOAD_TIME,
    store_dir: str | None = None,
) -> DataFrame:
    """Stream the wide feed into a clone of the customer table and return it with merge actions."""
    store = create_shallow_clone(spark, data_dir, store_dir, CUSTOMER)
    stream_df = read_stream(spark, data_dir, SRC1_ORDERS)
    start_dimension_upsert(
        store, stream_df, CUSTOMER, lambda: run_time
    ).awaitTermination()

    input_store = TableStore(spark, data_dir)
    before = input_store.read(CUSTOMER.table)
    after = store.reopened().read(CUSTOMER.table)
    return merge.with_merge_actions(
        before, after, input_store.read(SRC1_ORDERS), CUSTOMER, run_time
    )


def stream_order_upsert(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = defaults.LOAD_TIME,
    store_dir: str | None = None,
) -> DataFrame:
    """Stream the wide feed into a clone of the fact table and return the affected orders."""
    store = create_shallow_clone(spark, data_dir, store_dir)
    stream_df = read_stream(spark, data_dir, SRC1_ORDERS)
    start_order_upsert(store, stream_df, lambda: run_time).awaitTermination()

    input_store = TableStore(spark, data_dir)
    after = Warehouse.of(store.reopened())
    source = with_warehouse_ids(input_store.read(SRC1_ORDERS), after)
    orders = merge.with_merge_actions(
        input_store.read(ORDER.table), after.orders, source, ORDER, run_time
    )
    return orders.filter(F.col("action") != "kept")
