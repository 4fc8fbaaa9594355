"""Compute the monthly customer report's metrics for each customer and month."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import completion_days, created_month, period
from orderloom.functions.money import mean_price, platform_fee
from orderloom.functions.status import status_counts
from orderloom.operators.constraints import with_violations
from orderloom.operators.joins import IdSet, union_all
from orderloom.operators.ranking import most_frequent
from orderloom.schema import (
    CRAFTSMAN,
    ORDER,
    ORDER_STATE,
    PRODUCT,
    REPORT,
    REPORT_KEY,
    REPORT_VALUES,
    MAX_PRECISION_MONEY_COLUMNS,
)
from orderloom.session import (
    repartition_for_aggregation,
    repartition_small_scan,
    written_out,
)
from orderloom.sources.warehouse import Warehouse

ACCEPTED = "violations = ''"
REJECTED = "violations != ''"

# Order and product columns required by the report.
SALE_COLUMNS = (
    "customer_id",
    "craftsman_id",
    "product_type",
    "product_price",
    *ORDER_STATE,
)


def median_completion_days() -> Column:
    """Return an aggregate for the exact, interpolated median of non-null completion times.

    Each task reduces a group to a count per distinct duration before the shuffle, so a group's
    aggregation state is bounded by the date range, regardless of its number of orders.
    """
    return F.median(completion_days()).alias("median_time_order_completed")


def top_category() -> Column:
    """Return an aggregate for the most ordered category, breaking ties by the smallest value.

    The aggregation state holds one count per category.
    """
    return F.mode("product_type", deterministic=True).alias("top_product_category")


def customer_months(sales_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate counts, prices, exact spend (``paid``) and ``extra_aggs`` by customer and month."""
    return (
        sales_df.groupBy("customer_id", created_month())
        .agg(
            F.sum("product_price").alias("paid"),
            F.count("*").alias("count_order"),
            mean_price().alias("avg_price_order"),
            *status_counts(),
            *extra_aggs,
        )
        .withColumn("report_period", period("month"))
    )


def with_spend_and_fee(monthly_df: DataFrame) -> DataFrame:
    """Add the spend rounded to whole units and the platform fee on the unrounded spend."""
    fee_type = MAX_PRECISION_MONEY_COLUMNS["platform_received_money"]
    return monthly_df.withColumns(
        {
            "customer_paid_money": F.round("paid"),
            "platform_received_money": platform_fee("paid", fee_type),
        }
    )


def get_top_craftsmen(sales_df: DataFrame) -> DataFrame:
    """Return each customer's ``top_craftsman_id`` by order count, breaking ties by smallest id."""
    top_craftsmen_df = most_frequent(sales_df, ["customer_id"], "craftsman_id")
    return top_craftsmen_df.withColumnRenamed("craftsman_id", "top_craftsman_id")


def enrich_customer_months(
    monthly_df: DataFrame, top_craftsmen_df: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add customer attributes, top craftsman, spend, fee and ``violations`` to monthly rows."""
    lookup_df = top_craftsmen_df.join(customers, "customer_id")
    return with_violations(
        with_spend_and_fee(monthly_df.join(lookup_df, "customer_id")), REPORT
    )


def build_report_rows(
    warehouse: Warehouse,
    customers: DataFrame | None = None,
    periods: Collection[str] | None = None,
    stamps: bool = True,
) -> DataFrame:
    """Build report rows, without surrogate keys, from orders that match all three dimensions.

    ``violations`` lists the reasons a row is rejected, and ``newest_stamp`` is the latest load
    timestamp of its dimension rows. Orders are joined to craftsmen and products once, then
    aggregated before the customer join to avoid skew: a high-volume customer contributes only one
    row per month.

    Args:
        warehouse: The tables to report on.
        customers: Limit the report to these ``customer_id`` values, using all of their orders.
        periods: Limit the report to these months. The top craftsman is still based on all months.
        stamps: Whether to compute ``newest_stamp``, which requires a shuffle of the orders.
    """
    orders_df = repartition_small_scan(warehouse.orders, ORDER.id_column)
    if customers is not None:
        orders_df = IdSet.of(customers, "customer_id").join(orders_df, "semi")
    scoped_warehouse = warehouse.with_orders(orders_df)
    if stamps:
        sale_ts = F.greatest(CRAFTSMAN.stamp_column, PRODUCT.stamp_column).alias(
            "sale_stamp"
        )
        sales_df = scoped_warehouse.joined(CRAFTSMAN, PRODUCT).select(
            *SALE_COLUMNS, sale_ts
        )
        ts_aggs = [F.max("sale_stamp").alias("sale_stamp")]
        ts_columns = [F.greatest("sale_stamp", "load_dttm").alias("newest_stamp")]
    else:
        sales_df, ts_aggs, ts_columns = (
            scoped_warehouse.sales().select(*SALE_COLUMNS),
            [],
            [],
        )

    def aggregate_sales(df: DataFrame) -> DataFrame:
        monthly_df = customer_months(
            (
                df
                if periods is None
                else df.filter(period("order_created_date").isin(*periods))
            ),
            median_completion_days(),
            top_category(),
            *ts_aggs,
        )
        return enrich_customer_months(
            monthly_df, get_top_craftsmen(df), warehouse.customers
        )

    report_df = union_all(
        map(
            aggregate_sales,
            repartition_for_aggregation(written_out(sales_df), "customer_id"),
        )
    )
    return report_df.select(*REPORT_VALUES, *ts_columns, "violations")


def outline(warehouse: Warehouse) -> DataFrame:
    """Return the rows of ``build_report_rows`` with only order counts, spend and violations.

    This is much cheaper because it skips the median, top category and top craftsman. The
    constraints only check that a category is present.
    """
    any_category = F.when(F.count("product_type") > 0, "any").alias(
        "top_product_category"
    )
    monthly_df = customer_months(warehouse.sales(), any_category)
    report_df = with_violations(
        with_spend_and_fee(monthly_df.join(warehouse.customers, "customer_id")), REPORT
    )
    spend = F.col("customer_paid_money").try_cast("bigint").alias("customer_paid_money")
    return report_df.select(*REPORT_KEY, "count_order", "paid", spend, "violations")


def mart_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer months that violate report constraints, with the failing columns."""
    rejected_df = outline(Warehouse.read(spark, data_dir)).filter(REJECTED)
    return rejected_df.select(*REPORT_KEY, "count_order", "violations")
