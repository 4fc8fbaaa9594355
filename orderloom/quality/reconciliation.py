"""Reconcile an extract with the warehouse in both directions.

Orders are compared by natural key. The extract's keys are resolved to warehouse ids first, which
avoids joining names and descriptions onto the entire fact table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import defaults
from orderloom.functions.dates import created_month, day, period
from orderloom.functions.money import MONEY, total
from orderloom.functions.rows import all_not_null, fingerprint
from orderloom.functions.status import lifecycle_position
from orderloom.operators import merge
from orderloom.operators.joins import prepare_skewed_lookup
from orderloom.plans.orders import incoming_orders, with_warehouse_ids
from orderloom.schema import DIMENSIONS, NATURAL_ORDER_KEY, ORDER
from orderloom.session import checkpoint_frame
from orderloom.sources.feeds import union_feeds, read_extract
from orderloom.sources.warehouse import Warehouse


def reconcile_months(source_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return monthly source order counts and amounts, with loaded, missing and duplicate totals."""
    source_keys_df = checkpoint_frame(
        source_df.filter(all_not_null(NATURAL_ORDER_KEY))
        .select(*NATURAL_ORDER_KEY)
        .distinct()
        .select("*", created_month(), fingerprint(NATURAL_ORDER_KEY).alias("order_key"))
    )
    expected_df = source_keys_df.groupBy("month").agg(
        F.count("*").alias("source_orders"), total().alias("source_money")
    )
    loaded_df = (
        with_warehouse_ids(source_keys_df, warehouse)
        .join(warehouse.orders, list(ORDER.key))
        .groupBy("month", "order_key", "product_price")
        .count()
        .groupBy("month")
        .agg(
            F.count("*").alias("loaded"),
            F.sum(F.col("count") - 1).alias("surplus"),
            total().alias("loaded_money"),
        )
    )
    return expected_df.join(loaded_df, "month", "left").select(
        period("month").alias("report_period"),
        "source_orders",
        F.zeroifnull("loaded").alias("loaded_orders"),
        (F.col("source_orders") - F.zeroifnull("loaded")).alias("missing_orders"),
        F.zeroifnull("surplus").alias("surplus_rows"),
        "source_money",
        (F.col("source_money") - F.zeroifnull("loaded_money"))
        .cast(MONEY)
        .alias("missing_money"),
    )


def find_orders_missing_from_extract(
    source_df: DataFrame, warehouse: Warehouse, since: date
) -> DataFrame:
    """Find warehouse orders created on or after ``since`` with no matching source row.

    Only orders that match all three dimensions are returned.
    """
    in_range = F.col("order_created_date") >= day(since)
    source_keys_df = (
        with_warehouse_ids(source_df.filter(in_range), warehouse)
        .select(*ORDER.key)
        .distinct()
    )
    missing_df = warehouse.orders.filter(in_range).join(
        prepare_skewed_lookup(source_keys_df), list(ORDER.key), "anti"
    )
    joined_df = warehouse.with_orders(missing_df).joined(*DIMENSIONS)
    return joined_df.select(*ORDER.table.columns, "product_price")


def count_status_transitions(source_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Count the existing orders that the source rows would overwrite, by old and new status."""
    incoming_df = prepare_skewed_lookup(incoming_orders(source_df, warehouse))
    status_delta = lifecycle_position("new_status") - lifecycle_position("old_status")
    direction = (
        F.when(F.col("old_status").eqNullSafe(F.col("new_status")), "same")
        .when(status_delta > 0, "forward")
        .when(status_delta < 0, "backward")
        .otherwise("other")
    )
    same_completion = F.col("order_completion_date").eqNullSafe(
        F.col("new_order_completion_date")
    )
    return (
        merge.match_target_rows(warehouse.orders, incoming_df, ORDER)
        .filter("matched")
        .withColumnsRenamed(
            {"order_status": "old_status", "new_order_status": "new_status"}
        )
        .groupBy("old_status", "new_status")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(~same_completion).alias("completion_changed"),
        )
        .withColumn("direction", direction)
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the extract in ``data_dir`` against its warehouse by month."""
    source_df = union_feeds(read_extract(spark, data_dir), NATURAL_ORDER_KEY)
    return reconcile_months(source_df, Warehouse.read(spark, data_dir))


def orders_missing_from_sources(
    spark: SparkSession, data_dir: str, since: date = defaults.EXTRACT_START
) -> DataFrame:
    """Return warehouse orders no longer present in the sources. The upsert never deletes them."""
    source_df = union_feeds(read_extract(spark, data_dir), NATURAL_ORDER_KEY)
    return find_orders_missing_from_extract(
        source_df, Warehouse.read(spark, data_dir), since
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the status transitions a load would apply to existing orders, including regressions."""
    source_df = union_feeds(read_extract(spark, data_dir))
    return count_status_transitions(source_df, Warehouse.read(spark, data_dir))
