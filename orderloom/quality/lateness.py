"""Measure late-arriving orders and the closed report months they restate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import created_month, is_dated, period
from orderloom.schema import ORDER
from orderloom.sources.warehouse import read_entity


def summarize_late_changes(orders_df: DataFrame) -> DataFrame:
    """Summarize late arrivals and restatements of dated orders by their latest load date.

    A load covers the previous day, and an order restates the report if it was created in an
    earlier month than that day. Lag is measured from the event date (creation or completion,
    depending on status) to the load date. An order is late if its lag exceeds one day.
    """
    status = F.col("order_status")
    load_date = F.to_date("load_dttm")
    event_date = F.coalesce(
        F.when(status == "created", F.col("order_created_date")),
        F.when(status == "done", F.col("order_completion_date")),
    )
    is_restatement = created_month() < F.trunc(F.date_sub(load_date, 1), "month")
    return (
        orders_df.filter(is_dated())
        .select(
            load_date.alias("load_date"),
            F.datediff(load_date, event_date).alias("lag"),
            F.when(is_restatement, created_month()).alias("restated_month"),
            F.when(is_restatement, F.col("customer_id")).alias("restated_customer"),
        )
        .groupBy("load_date")
        .agg(
            F.count("*").alias("orders"),
            F.count("restated_month").alias("restating_orders"),
            F.count_distinct("restated_customer", "restated_month").alias(
                "restated_cells"
            ),
            period(F.min("restated_month")).alias("oldest_period"),
            F.count_if(F.col("lag") > 1).alias("late_orders"),
            F.max("lag").alias("max_lag_days"),
        )
    )


def late_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving orders and restated customer months per load date."""
    return summarize_late_changes(read_entity(spark, data_dir, ORDER))
