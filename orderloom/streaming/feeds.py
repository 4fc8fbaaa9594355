"""Streaming jobs that join and union the order feeds into the unified schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.schema import EXT_CUSTOMERS, EXT_ORDERS, UNIFIED_COLUMNS, Table
from orderloom.sources import files
from orderloom.sources.feeds import FEEDS, Feed, complete_feed, read_extract
from orderloom.sources.store import TableStore, plain_table_path
from orderloom.streaming.repeats import deduplicate_stream, deduplicate_arrow_batches
from orderloom.streaming.runner import (
    TriggerOptions,
    read_stream,
    start_append_stream,
    start_foreach_batch,
)

JOINED_STREAM = Table("joined_stream", UNIFIED_COLUMNS)
UNIFIED_STREAM = Table("unified_stream", UNIFIED_COLUMNS)
EXTERNAL_STREAM = Table("external_stream", UNIFIED_COLUMNS)

# Number of salted join keys that a hot customer's orders are spread across.
SALT_BUCKETS = 256


def start_feed_joins(
    store: TableStore, folder: str, trigger: TriggerOptions = TriggerOptions()
) -> list[StreamingQuery]:
    """Join each feed's order stream to its static master data and append to ``joined_stream``.

    These streams are stateless, so each micro-batch runs as a regular batch job: Spark splits any
    skewed keys and partially deduplicates before the shuffle. A batch replayed after a restart
    only adds duplicates, which the downstream union removes.
    """
    extract = read_extract(store.spark, folder)
    landing_path = plain_table_path(store.root, JOINED_STREAM)
    files.create_folder(store.spark, landing_path)

    def start_feed_join(feed: Feed) -> StreamingQuery:
        def join_batch(batch: DataFrame, _: int) -> None:
            joined = complete_feed(
                {**extract, feed.orders.name: batch}, feed
            ).distinct()
            joined.write.mode("append").parquet(f"{landing_path}/{feed.name}")

        orders = read_stream(store.spark, folder, feed.orders, trigger)
        return start_foreach_batch(
            orders, store, f"{feed.name}_join", join_batch, trigger
        )

    return [start_feed_join(feed) for feed in FEEDS]


def start_source_union(
    store: TableStore, trigger: TriggerOptions = TriggerOptions()
) -> StreamingQuery:
    """Deduplicate the output of the feed joins and append it to ``unified_stream``."""
    joined = read_stream(
        store.spark, store.root, JOINED_STREAM, trigger, recursiveFileLookup="true"
    )
    return start_append_stream(
        deduplicate_stream(joined), store, UNIFIED_STREAM, trigger
    )


def join_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Deduplicate two streams and join them on ``customer_id``, regardless of arrival order.

    Joining on the customer alone would buffer all of a wholesale buyer's orders in one state
    store. Orders are therefore salted, and customer rows are replicated only to the salt buckets
    their orders use, which are few for most customers.
    """
    salt = F.pmod(F.xxhash64(*orders.columns), SALT_BUCKETS)
    salted_orders = deduplicate_arrow_batches(
        orders.filter(F.isnotnull("customer_id"))
    ).withColumn("slot", salt)
    salted_keys = deduplicate_stream(salted_orders.select("customer_id", "slot"))
    salted_customers = salted_keys.join(
        deduplicate_stream(deduplicate_arrow_batches(customers)), "customer_id"
    )
    return (
        deduplicate_stream(salted_orders)
        .join(salted_customers, ["customer_id", "slot"])
        .drop("slot")
    )


def start_external_join(
    store: TableStore, folder: str, trigger: TriggerOptions = TriggerOptions()
) -> StreamingQuery:
    """Append external orders to ``external_stream`` as soon as they match a customer."""
    streams = (
        read_stream(store.spark, folder, table, trigger)
        for table in (EXT_ORDERS, EXT_CUSTOMERS)
    )
    return start_append_stream(
        join_customers(*streams), store, EXTERNAL_STREAM, trigger
    )


def stream_source_union(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream all available data from the four feeds and return the distinct unified rows."""
    store = TableStore.at(spark, store_dir)
    for query in start_feed_joins(store, data_dir):
        query.awaitTermination()
    start_source_union(store).awaitTermination()
    return store.read(UNIFIED_STREAM)


def stream_order_customer_join(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream all available external orders and customers and return the joined rows."""
    store = TableStore.at(spark, store_dir)
    start_external_join(store, data_dir).awaitTermination()
    return store.read(EXTERNAL_STREAM)
