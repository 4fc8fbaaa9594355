"""The four order feeds and their transformation to the unified 19-column schema."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import schema
from orderloom.operators.constraints import conform
from orderloom.operators.joins import prepare_skewed_lookup, union_all, deduplicate_rows
from orderloom.schema import STAGED_ORDERS, UNIFIED_COLUMNS, Table
from orderloom.sources.store import TableStore

# Source DataFrames keyed by table name.
Extract = Mapping[str, DataFrame]


@dataclass(frozen=True)
class MasterJoin:
    """A join between a feed's orders and one of its master tables."""

    name: str
    master: Table
    key: tuple[str, ...]


@dataclass(frozen=True)
class Feed:
    """A source system's order table and the master table joins that enrich it."""

    name: str
    orders: Table
    links: tuple[MasterJoin, ...] = ()


FEEDS = (
    Feed("src1", schema.SRC1_ORDERS),
    Feed(
        "src2",
        schema.SRC2_ORDERS,
        (
            MasterJoin(
                "src2_product", schema.SRC2_CATALOGUE, ("product_id", "craftsman_id")
            ),
        ),
    ),
    Feed(
        "src3",
        schema.SRC3_ORDERS,
        (
            MasterJoin("src3_craftsman", schema.SRC3_CRAFTSMEN, ("craftsman_id",)),
            MasterJoin("src3_customer", schema.SRC3_CUSTOMERS, ("customer_id",)),
        ),
    ),
    Feed(
        "ext",
        schema.EXT_ORDERS,
        (MasterJoin("ext_customer", schema.EXT_CUSTOMERS, ("customer_id",)),),
    ),
)
SOURCE_TABLES = tuple(
    table
    for feed in FEEDS
    for table in (feed.orders, *(join.master for join in feed.links))
)


def read_extract(spark: SparkSession, folder: str) -> Extract:
    """Read the eight source tables from a folder using their declared schemas."""
    store = TableStore(spark, folder)
    return {table.name: store.read(table) for table in SOURCE_TABLES}


def read_catalog_extract(
    spark: SparkSession, table_names: Mapping[str, str]
) -> Extract:
    """Read the source tables from Spark catalogs, such as a JDBC catalog over the order systems.

    ``table_names`` maps source table names to their catalog identifiers where the two differ.
    """
    return {
        table.name: conform(spark.table(table_names.get(table.name, table.name)), table)
        for table in SOURCE_TABLES
    }


def prepare_master_lookup(
    extract: Extract, join: MasterJoin, columns: Collection[str] = ()
) -> DataFrame:
    """Build a lookup of the join key and any requested ``columns`` that the master table has.

    The lookup is deduplicated so that duplicate master rows do not cause join fan-out.
    """
    value_columns = [
        name for name in join.master.columns if name in columns and name not in join.key
    ]
    lookup_df = extract[join.master.name].select(*join.key, *value_columns).distinct()
    return lookup_df if value_columns else prepare_skewed_lookup(lookup_df)


def complete_feed(
    extract: Extract, feed: Feed, columns: Collection[str] = UNIFIED_COLUMNS
) -> DataFrame:
    """Inner-join a feed's orders to its master tables, without deduplicating the result.

    Passing a subset of the unified ``columns`` prunes the rest before master tables are shuffled.
    """
    orders_df = extract[feed.orders.name]
    for join in feed.links:
        orders_df = orders_df.join(
            prepare_master_lookup(extract, join, columns), list(join.key)
        )
    return orders_df.select(*columns)


def union_feeds(
    extract: Extract, columns: Collection[str] = UNIFIED_COLUMNS
) -> DataFrame:
    """Union the enriched orders of all feeds, adding a ``feed`` column with the feed name."""
    return union_all(
        complete_feed(extract, feed, columns).withColumn("feed", F.lit(feed.name))
        for feed in FEEDS
    )


def unify_feeds(extract: Extract) -> DataFrame:
    """Union and deduplicate all feeds. Row comparison is null-safe and includes source ids.

    Master rows are already deduplicated, so duplicates can only come from orders that match on the
    columns common to all order tables.
    """
    common_columns = [
        name for name in UNIFIED_COLUMNS if all(name in f.orders.columns for f in FEEDS)
    ]
    orders_df = union_all(
        extract[feed.orders.name].select(common_columns) for feed in FEEDS
    )
    return deduplicate_rows(union_feeds(extract).drop("feed"), orders_df)


def source_union(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish an extract's unified rows to the staging table, replacing the previous version."""
    store = TableStore.at(spark, store_dir)
    store.publish(
        store.write(STAGED_ORDERS, unify_feeds(read_extract(spark, data_dir)))
    )
    return store.read(STAGED_ORDERS)
