"""Reproduce the legacy incremental run, including its bugs, for parity checks during migration.

Unlike ``refresh_report``, the legacy run

* derives the top category and top craftsman from the delta alone, regardless of month;
* aggregates only the delta orders for a customer who is new to the report;
* counts each order of an existing customer once per pair of their delta orders and report rows;
* overwrites all rows of an existing customer with their earliest month, and never adds a month.

It maintains its own report and log, seeded from the regular ones, so both can run side by side.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import created_month, is_dated
from orderloom.operators.constraints import conform
from orderloom.operators.ids import assign_surrogate_ids
from orderloom.operators.joins import IdSet, prepare_skewed_lookup, union_all
from orderloom.plans.delta import (
    DIMENSION_TIMESTAMP_COLUMNS,
    current_watermark,
    delta_orders,
    summarize_delta,
    with_log_entry,
)
from orderloom.plans.report import ReportRun
from orderloom.plans.report_rows import (
    SALE_COLUMNS,
    customer_months,
    get_top_craftsmen,
    median_completion_days,
    top_category,
    with_spend_and_fee,
)
from orderloom.schema import (
    LOAD_LOG,
    REPORT,
    REPORT_KEY,
    REPORT_VALUES,
    MAX_PRECISION_MONEY_COLUMNS,
    Table,
)
from orderloom.session import checkpoint_frame, run_in_parallel
from orderloom.sources.store import TableStore, collect_partition_values
from orderloom.sources.warehouse import Warehouse

LEGACY_REPORT = Table(
    "legacy_report",
    {**REPORT.columns, **MAX_PRECISION_MONEY_COLUMNS},
    not_null=("id", *REPORT_KEY),
    id_column="id",
    primary_key=True,
    partition_column="report_period",
)
LEGACY_LOG = replace(LOAD_LOG, name="legacy_load_log")


def _changed_customers(delta_df: DataFrame, report_df: DataFrame) -> DataFrame:
    """Return each customer's top category and top craftsman within the delta.

    ``known`` flags customers already in the report; ``copies`` is the legacy join fan-out factor.
    """
    row_counts_df = report_df.groupBy("customer_id").agg(
        F.count("*").alias("report_rows")
    )
    return (
        delta_df.groupBy("customer_id")
        .agg(F.count("*").alias("delta_orders"), top_category())
        .join(get_top_craftsmen(delta_df), "customer_id")
        .join(row_counts_df, "customer_id", "left")
        .withColumn("known", F.isnotnull("report_rows"))
        .withColumn(
            "copies", F.coalesce(F.col("delta_orders") * F.col("report_rows"), F.lit(1))
        )
    )


def _first_month_sales(warehouse: Warehouse, customers_df: DataFrame) -> DataFrame:
    """Return the sales from the earliest order month of each customer in ``customers_df``."""
    orders_df = IdSet.of(customers_df, "customer_id").join(
        warehouse.orders.filter(is_dated()), "semi"
    )
    joined_df = warehouse.with_orders(orders_df).sales()
    sales_df = checkpoint_frame(joined_df.select(*SALE_COLUMNS, created_month()))
    first_month_df = sales_df.groupBy("customer_id").agg(F.min("month").alias("month"))
    return sales_df.join(
        prepare_skewed_lookup(first_month_df), ["customer_id", "month"], "semi"
    )


def legacy_rows(
    warehouse: Warehouse, delta_df: DataFrame, report_df: DataFrame
) -> DataFrame:
    """Compute the legacy report rows, with ``known`` flagging customers in ``report_df``.

    Duplicating every order equally affects neither the mean nor the median, so sums and counts
    are multiplied by the fan-out factor instead of materializing the duplicates.
    """
    changed_df = checkpoint_frame(_changed_customers(delta_df, report_df))
    existing_sales_df = _first_month_sales(warehouse, changed_df.filter("known"))
    new_customer_ids = IdSet.of(changed_df.filter(~F.col("known")), "customer_id")
    new_sales_df = new_customer_ids.join(delta_df.filter(is_dated()), "semi")
    sales_df = union_all(
        df.select(*SALE_COLUMNS) for df in (existing_sales_df, new_sales_df)
    )

    additive_columns = [
        "paid",
        *(name for name in REPORT_VALUES if name.startswith("count_order")),
    ]
    monthly_df = (
        customer_months(sales_df, median_completion_days())
        .join(changed_df, "customer_id")
        .withColumns({name: F.col(name) * F.col("copies") for name in additive_columns})
    )
    result_df = with_spend_and_fee(monthly_df).join(warehouse.customers, "customer_id")
    return result_df.select(*REPORT_VALUES, "known")


def upsert_legacy_rows(
    report_df: DataFrame, source_df: DataFrame, last_id: int
) -> DataFrame:
    """Insert new customers into the report and overwrite all rows of existing customers."""
    matched_df = source_df.filter("known")
    unchanged_df = IdSet.of(matched_df, "customer_id").join(report_df, "anti")
    updated_df = report_df.select("id", "customer_id").join(matched_df, "customer_id")
    inserted_df = assign_surrogate_ids(
        source_df.filter(~F.col("known")), "id", REPORT_KEY, last_id
    )
    return union_all(
        conform(df, LEGACY_REPORT) for df in (unchanged_df, updated_df, inserted_df)
    )


def refresh_legacy_report(
    store: TableStore, warehouse: Warehouse, run_time: datetime
) -> ReportRun:
    """Run one legacy incremental refresh, and publish the legacy report and its log together."""
    is_initialized = store.has(LEGACY_REPORT)
    report_table, log_table = (
        (LEGACY_REPORT, LEGACY_LOG) if is_initialized else (REPORT, LOAD_LOG)
    )
    store.create_missing(report_table, log_table)
    report_df = store.read(report_table)
    log_df = store.read(log_table)

    watermark = current_watermark(log_df)
    orders_df = checkpoint_frame(
        delta_orders(warehouse, watermark).select(
            *SALE_COLUMNS, *DIMENSION_TIMESTAMP_COLUMNS.values()
        )
    )
    delta, source_df = run_in_parallel(
        store.spark,
        lambda: summarize_delta(orders_df, watermark),
        lambda: checkpoint_frame(legacy_rows(warehouse, orders_df, report_df)),
    )
    run = ReportRun(delta, delta.newest_stamp or run_time, store.last_id(report_table))
    updated_log_df = with_log_entry(log_df, run.logged_dttm, store.last_id(log_table))
    periods = None
    if is_initialized:
        overwritten_df = report_df.join(delta.customers, "customer_id", "semi")
        affected_df = union_all(
            df.select("report_period") for df in (overwritten_df, source_df)
        )
        periods = collect_partition_values(affected_df, LEGACY_REPORT)
    target_df = store.read(report_table, periods)
    merged_df = upsert_legacy_rows(target_df, source_df, run.last_id_before)
    versions = run_in_parallel(
        store.spark,
        lambda: store.write(
            LEGACY_REPORT, merged_df, periods, max(target_df.count(), source_df.count())
        ),
        lambda: store.write(LEGACY_LOG, updated_log_df),
    )
    store.publish(*versions)
    return run


def find_report_drift(legacy_df: DataFrame, correct_df: DataFrame) -> DataFrame:
    """Return customers whose row counts, order counts, spend or months differ between reports."""

    def aggregate_by_month(report_df: DataFrame, prefix: str) -> DataFrame:
        spend = F.col("customer_paid_money").cast(
            MAX_PRECISION_MONEY_COLUMNS["customer_paid_money"]
        )
        return report_df.groupBy(*REPORT_KEY).agg(
            F.count("*").alias(f"{prefix}_rows"),
            F.sum("count_order").alias(f"{prefix}_orders"),
            F.sum(spend).alias(f"{prefix}_paid"),
        )

    pairs = {
        f"legacy_{measure}": f"correct_{measure}"
        for measure in ("rows", "orders", "paid")
    }
    return (
        aggregate_by_month(legacy_df, "legacy")
        .join(aggregate_by_month(correct_df, "correct"), list(REPORT_KEY), "full")
        .groupBy("customer_id")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for pair in pairs.items()
                for name in pair
            ),
            F.count_if(F.isnull("legacy_rows")).alias("lost_periods"),
        )
        .filter(
            (F.struct(*pairs) != F.struct(*pairs.values()))
            | (F.col("lost_periods") > 0)
        )
    )
