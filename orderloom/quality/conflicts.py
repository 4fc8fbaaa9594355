"""Detect merge conflicts, where multiple source rows map to the same warehouse row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import PRICE
from orderloom.functions.rows import all_not_null
from orderloom.operators.joins import prepare_skewed_lookup, union_all
from orderloom.schema import DIMENSIONS, NATURAL_ORDER_KEY, ORDER, Entity
from orderloom.session import checkpoint_frame
from orderloom.sources.feeds import union_feeds, read_extract, unify_feeds
from orderloom.sources.warehouse import Warehouse


def find_dimension_conflicts(
    df: DataFrame, target_df: DataFrame, dimension: Entity
) -> DataFrame:
    """Find natural keys with conflicting attribute values in the source rows.

    ``outcome`` is the result of a strict merge: ``fails`` if the key already exists in the
    dimension, and ``inserts_twins`` (duplicate rows are inserted) otherwise.
    """
    key = list(dimension.key)
    name_column, detail_column, *price_columns = key
    conflicts_df = (
        df.filter(all_not_null(key))
        .select(*dimension.details)
        .distinct()
        .groupBy(key)
        .agg(F.count("*").alias("versions"))
        .filter(F.col("versions") > 1)
    )
    return conflicts_df.join(target_df.groupBy(key).count(), key, "left").select(
        F.lit(dimension.name).alias("dimension"),
        F.col(name_column).alias("key_name"),
        F.col(detail_column).alias("key_detail"),
        (F.col(price_columns[0]) if price_columns else F.lit(None).cast(PRICE)).alias(
            "key_price"
        ),
        "versions",
        F.zeroifnull("count").alias("target_rows"),
        F.when(F.col("count") > 0, "fails").otherwise("inserts_twins").alias("outcome"),
    )


def find_order_conflicts(df: DataFrame) -> DataFrame:
    """Find order keys shared by multiple distinct unified rows.

    ``kind`` is ``state_conflict`` if the rows differ in status or completion date, ``several_ids``
    if those match but the source ids differ, and ``other`` if only other attributes differ.
    Keys are wide and conflicts rare, so only rows with a duplicate key hash are fully aggregated.
    """
    hashed_df = checkpoint_frame(
        df.filter(all_not_null(NATURAL_ORDER_KEY))
        .select(
            *NATURAL_ORDER_KEY, "order_id", F.struct(*ORDER.attributes).alias("state")
        )
        .withColumn("key_hash", F.xxhash64(*NATURAL_ORDER_KEY))
    )
    duplicate_hashes_df = (
        hashed_df.groupBy("key_hash").count().filter(F.col("count") > 1)
    )
    conflict_type = (
        F.when(F.col("states") > 1, "state_conflict")
        .when(F.col("order_ids") > 1, "several_ids")
        .otherwise("other")
    )
    return (
        hashed_df.join(prepare_skewed_lookup(duplicate_hashes_df), "key_hash", "semi")
        .groupBy(*NATURAL_ORDER_KEY)
        .agg(
            F.count("*").alias("source_rows"),
            F.count_distinct("order_id").alias("order_ids"),
            F.count_distinct("state").alias("states"),
        )
        .filter(F.col("source_rows") > 1)
        .withColumn("kind", conflict_type)
    )


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source natural keys that would fail a strict dimension merge or insert duplicates."""
    extract = read_extract(spark, data_dir)
    warehouse = Warehouse.read(spark, data_dir)
    return union_all(
        find_dimension_conflicts(
            union_feeds(extract, dim.details), warehouse.rows(dim), dim
        )
        for dim in DIMENSIONS
    )


def order_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return key conflicts caused by stale states, duplicate entries or same-day repeat orders."""
    return find_order_conflicts(unify_feeds(read_extract(spark, data_dir)))
