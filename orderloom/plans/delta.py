"""Watermark tracking and detection of warehouse changes (the delta) since the last report run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import defaults
from orderloom.functions.dates import completion_days, created_month, period, stamp
from orderloom.operators.joins import IdSet, broadcast_if_small
from orderloom.schema import (
    CRAFTSMAN,
    CUSTOMER,
    CUSTOMER_COLUMNS,
    DIMENSIONS,
    LOAD_LOG,
    PRODUCT,
    Entity,
)
from orderloom.session import checkpoint_frame, create_small_dataframe
from orderloom.sources.warehouse import Warehouse

# Default watermark for an empty log, so that every order is included in the delta.
INITIAL_WATERMARK = datetime(1900, 1, 1)
# Dimension load timestamps on a fully joined order, in addition to its own ``load_dttm``.
DIMENSION_TIMESTAMP_COLUMNS = {
    dim.name: dim.stamp_column for dim in (CRAFTSMAN, CUSTOMER, PRODUCT)
}


@dataclass(frozen=True)
class Delta:
    """The customers that a run must recompute, with precomputed delta statistics.

    Attributes:
        watermark: Exclusive lower bound on the load timestamps of changed rows.
        orders: The number of changed orders.
        customer_count: The number of customers with changed orders.
        customers: Their ``customer_id`` values, with a broadcast hint if small enough.
        newest_stamp: The latest timestamp to record in the log; ``None`` if nothing changed.
    """

    watermark: datetime
    orders: int
    customer_count: int
    customers: DataFrame
    newest_stamp: datetime | None


def current_watermark(log_df: DataFrame) -> datetime:
    """Return the latest timestamp in the load log, or ``INITIAL_WATERMARK`` if it is empty."""
    return log_df.agg(F.max("load_dttm")).first()[0] or INITIAL_WATERMARK


def with_log_entry(log_df: DataFrame, load_time: datetime, last_id: int) -> DataFrame:
    """Append a row to the load log, rebalancing to avoid adding a small file on every run."""
    entry_df = create_small_dataframe(
        log_df.sparkSession, [(last_id + 1, load_time)], LOAD_LOG.ddl
    )
    return log_df.union(entry_df).hint("rebalance")


def _changed_since(watermark: datetime) -> Column:
    """Check if any of a joined order's four load timestamps is strictly after ``watermark``."""
    return F.greatest("load_dttm", *DIMENSION_TIMESTAMP_COLUMNS.values()) > stamp(
        watermark
    )


def find_affected_orders(
    orders_df: DataFrame, changes: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Return the orders that reference any dimension row in ``changes``, without duplicating them.

    Filtering uses only ids, which usually avoids shuffling the orders.
    """
    flagged_df = orders_df
    for dim, changed_df in changes.items():
        flagged_df = IdSet.of(changed_df, dim.id_column).mark(
            flagged_df, f"{dim.name}_changed"
        )
    is_affected = F.coalesce(*(f"{dim.name}_changed" for dim in changes))
    return flagged_df.filter(is_affected).select(orders_df.columns)


def delta_orders(warehouse: Warehouse, watermark: datetime) -> DataFrame:
    """Return the fully joined orders with any load timestamp strictly after ``watermark``.

    The predicate spans four tables, so it is split: newly loaded orders are filtered at the scan,
    and older ones by changed dimension ids. Only those orders are joined to the wide dimensions.
    """
    is_new = F.col("load_dttm") > stamp(watermark)
    changes = {dim: warehouse.rows(dim).filter(is_new) for dim in DIMENSIONS}
    affected_df = find_affected_orders(warehouse.orders.filter(~is_new), changes)
    orders_df = warehouse.orders.filter(is_new).unionByName(affected_df)
    return warehouse.with_orders(orders_df).joined(CRAFTSMAN, CUSTOMER, PRODUCT)


def summarize_delta(
    orders_df: DataFrame, watermark: datetime, order_stamps: bool = False
) -> Delta:
    """Aggregate the delta orders into affected customers, counts and the next watermark.

    The log records the latest dimension timestamp. Orders often load minutes after their
    dimensions and so reappear in the next delta; ``order_stamps`` includes their timestamps too.
    """
    ts_columns = [
        *DIMENSION_TIMESTAMP_COLUMNS.values(),
        *(["load_dttm"] if order_stamps else []),
    ]
    stats_df = checkpoint_frame(
        orders_df.groupBy("customer_id").agg(
            F.count("*").alias("orders"), F.max(F.greatest(*ts_columns)).alias("stamp")
        )
    )
    customer_count, order_count, max_ts = stats_df.agg(
        F.count("*"), F.sum("orders"), F.max("stamp")
    ).first()
    customers_df = broadcast_if_small(stats_df.select("customer_id"), customer_count)
    return Delta(watermark, order_count or 0, customer_count, customers_df, max_ts)


def plan_run(
    warehouse: Warehouse, report_df: DataFrame, watermark: datetime
) -> DataFrame:
    """Preview an incremental run, with one row per changed customer.

    Each row has the changed and total order counts, the existing row count in ``report_df``, the
    write path (insert or update), and the number of months missing from the report.
    """
    monthly_df = (
        warehouse.joined(CUSTOMER, CRAFTSMAN, PRODUCT)
        .groupBy("customer_id", created_month())
        .agg(
            F.count_if(_changed_since(watermark)).alias("changed"),
            F.count("*").alias("orders"),
        )
        .withColumn("report_period", period("month"))
    )
    reported_df = report_df.select(
        "customer_id", "report_period", F.lit(True).alias("reported")
    )
    return (
        monthly_df.join(reported_df, ["customer_id", "report_period"], "full")
        .groupBy("customer_id")
        .agg(
            F.sum("changed").alias("delta_orders"),
            F.sum("orders").alias("all_orders"),
            F.count("reported").alias("report_rows"),
            F.when(F.count("reported") > 0, "update").otherwise("insert").alias("path"),
            F.count_if(F.isnotnull("month") & F.isnull("reported")).alias(
                "new_periods"
            ),
        )
        .filter(F.col("delta_orders") > 0)
    )


def explain_delta(warehouse: Warehouse, watermark: datetime) -> DataFrame:
    """Count orders, customers and customer-months by which load timestamps exceed ``watermark``."""
    ts_columns = {"order": "load_dttm"} | DIMENSION_TIMESTAMP_COLUMNS
    flags = {
        f"{name}_changed": F.col(col) > stamp(watermark)
        for name, col in ts_columns.items()
    }
    causes_df = checkpoint_frame(
        warehouse.joined(CUSTOMER, CRAFTSMAN, PRODUCT)
        .withColumns(flags)
        .groupBy(*flags, "customer_id", created_month())
        .count()
        .groupBy(*flags)
        .agg(
            F.sum("count").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            F.count("month").alias("customer_months"),
        )
    )
    total_orders = causes_df.agg(F.sum("orders")).first()[0] or 1
    return causes_df.withColumn("order_share", F.col("orders") / total_orders)


def mart_delta(
    spark: SparkSession, data_dir: str, watermark: datetime = defaults.WATERMARK
) -> DataFrame:
    """Return orders affected by changes since ``watermark``, with the report's input columns."""
    return delta_orders(Warehouse.read(spark, data_dir), watermark).select(
        "order_id",
        *CUSTOMER_COLUMNS,
        "craftsman_id",
        "product_id",
        "product_price",
        "product_type",
        "order_status",
        *DIMENSION_TIMESTAMP_COLUMNS.values(),
        completion_days().alias("diff_order_date"),
        period("order_created_date").alias("report_period"),
    )


def delta_causes(
    spark: SparkSession, data_dir: str, watermark: datetime = defaults.WATERMARK
) -> DataFrame:
    """Break down the delta by whether the order itself or one of its dimensions changed."""
    return explain_delta(Warehouse.read(spark, data_dir), watermark)
