"""Extract profiling: column statistics, orphan orders and overlap between feeds."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.rows import all_not_null, explode_rows, fingerprint
from orderloom.operators.constraints import declared_columns
from orderloom.operators.joins import union_all
from orderloom.schema import DIMENSIONS, NATURAL_ORDER_KEY, UNIFIED_COLUMNS, Table
from orderloom.sources.feeds import (
    FEEDS,
    SOURCE_TABLES,
    Extract,
    Feed,
    MasterJoin,
    union_feeds,
    prepare_master_lookup,
    read_extract,
)


def _unpivot_distinct_rows(df: DataFrame, table: Table) -> DataFrame:
    """Unpivot distinct rows to string values, with each row's occurrence count in ``copies``."""
    return (
        df.groupBy(*table.columns)
        .agg(F.count("*").alias("copies"))
        .select("copies", *(F.col(name).cast("string") for name in table.columns))
        .unpivot("copies", None, "column_name", "value")
        .withColumn("table_name", F.lit(table.name))
    )


def profile(extract: Extract, tables: Sequence[Table] = SOURCE_TABLES) -> DataFrame:
    """Compute exact statistics for every column in a single scan of each table.

    Blank counts (empty or spaces only) and lengths are reported only for string columns.
    """
    column_key = ["table_name", "column_name"]
    value_count = F.col("all_rows")
    stats_df = (
        union_all(
            _unpivot_distinct_rows(extract[table.name], table) for table in tables
        )
        .groupBy(*column_key, "value")
        .agg(F.sum("copies").alias("all_rows"), F.count("*").alias("distinct_rows"))
        .groupBy(column_key)
        .agg(
            F.sum(value_count).alias("row_count"),
            F.sum(value_count - F.col("distinct_rows")).alias("repeated_rows"),
            F.sum(F.when(F.isnull("value"), value_count)).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.sum(F.when(F.trim("value") == "", value_count)).alias("blank_count"),
            F.max(F.length("value")).alias("max_length"),
        )
    )
    count_columns = ("row_count", "repeated_rows", "null_count", "distinct_count")
    is_string = F.col("data_type") == "string"
    return (
        declared_columns(stats_df.sparkSession, *tables)
        .join(stats_df, column_key, "left")
        .select(
            *column_key,
            *(F.zeroifnull(name).alias(name) for name in count_columns),
            F.when(is_string, F.zeroifnull("blank_count")).alias("blank_count"),
            F.when(is_string, F.col("max_length")).alias("max_length"),
        )
    )


def find_orphan_orders(extract: Extract) -> DataFrame:
    """Find the unmatched order rows for each master table join. The load drops these rows."""
    id_columns = [dim.id_column for dim in DIMENSIONS]

    def find_unmatched(feed: Feed, join: MasterJoin) -> DataFrame:
        return (
            extract[feed.orders.name]
            .join(prepare_master_lookup(extract, join), list(join.key), "anti")
            .withColumns(
                {c: F.lit(None).cast("bigint") for c in id_columns if c not in join.key}
            )
            .select(F.lit(join.name).alias("link"), "order_id", *id_columns)
        )

    orphans_df = union_all(
        find_unmatched(feed, join) for feed in FEEDS for join in feed.links
    )
    return orphans_df.groupBy(orphans_df.columns).agg(F.count("*").alias("row_count"))


def compute_feed_overlap(extract: Extract) -> DataFrame:
    """Count orders per feed, shared orders and identical rows for each pair of feeds.

    Rows and order keys are shuffled as digests, and each digest is aggregated to one flag per
    feed, which avoids joining the feeds to each other.
    """
    feed_names = sorted(feed.name for feed in FEEDS)
    key_digest = F.when(all_not_null(NATURAL_ORDER_KEY), fingerprint(NATURAL_ORDER_KEY))
    digests = explode_rows(
        {"is_key": True, "digest": key_digest},
        {"is_key": False, "digest": fingerprint(UNIFIED_COLUMNS)},
    )
    feed_flags_df = (
        union_feeds(extract)
        .select("feed", digests)
        .filter(F.isnotnull("digest"))
        .groupBy("is_key", "digest")
        .agg(*(F.bool_or(F.col("feed") == name).alias(name) for name in feed_names))
    )

    def compare_feeds(a: str, b: str) -> dict[str, object]:
        is_key = F.col("is_key")
        in_both = F.col(a) & F.col(b)
        return {
            "feed_a": a,
            "feed_b": b,
            "orders_a": F.count_if(is_key & F.col(a)),
            "orders_b": F.count_if(is_key & F.col(b)),
            "shared_orders": F.count_if(is_key & in_both),
            "identical_rows": F.count_if(~is_key & in_both),
        }

    return feed_flags_df.select(
        explode_rows(*(compare_feeds(a, b) for a, b in combinations(feed_names, 2)))
    )


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each extract column for nulls, blanks, distinct values, length and duplicate rows."""
    return profile(read_extract(spark, data_dir))


def source_orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source orders whose product, craftsman or customer has no master row."""
    return find_orphan_orders(read_extract(spark, data_dir))


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders each pair of feeds shares and the exact duplicates their union removes."""
    return compute_feed_overlap(read_extract(spark, data_dir))
