"""Approximate dashboard metrics from fixed-size sketches that merge without shuffling orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import completion_days, created_month, is_dated, period
from orderloom.functions.money import PRICE
from orderloom.schema import DIMENSIONS, ORDER, PRODUCT, Table
from orderloom.session import repartition_small_scan
from orderloom.sources.store import TableStore
from orderloom.sources.warehouse import join_dimension, read_entity, read_sales

BUYER_SUMMARIES = Table(
    "buyer_summaries",
    {"product_type": "string", "month": "date", "orders": "bigint", "buyers": "binary"},
)

# A theta sketch of 2 ** 14 entries is exact up to that many buyers, then has 0.8% standard error.
THETA_BITS = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# At this capacity, a frequent-items sketch's count error per key is at most 0.03% of all rows.
MAX_TRACKED_KEYS = 10_000
# Number of groups in the first stage of merging the per-task frequent-items sketches.
SKETCH_MERGE_GROUPS = 256


def buyer_summaries(sales: DataFrame) -> DataFrame:
    """Compute the order count and a theta sketch of buyers per category and month.

    The sketch retains the smallest hashes, so it is unaffected by duplicates or row order.
    """
    return (
        sales.filter(is_dated())
        .groupBy("product_type", created_month())
        .agg(
            F.count("*").alias("orders"),
            F.theta_sketch_agg("customer_id", THETA_BITS).alias("buyers"),
        )
    )


def trailing_buyers(summaries: DataFrame) -> DataFrame:
    """Estimate monthly and trailing twelve-month distinct buyers from the summaries alone."""
    is_report_month = F.col("age") == 0
    trailing_year_sketch = F.theta_union_agg("buyers", THETA_BITS)
    return (
        summaries.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(11))))
        .groupBy(
            "product_type", period(F.add_months("month", "age")).alias("report_period")
        )
        .agg(
            F.max(F.when(is_report_month, F.col("orders"))).alias("orders"),
            F.max(F.when(is_report_month, F.theta_sketch_estimate("buyers"))).alias(
                "month_customers"
            ),
            F.theta_sketch_estimate(trailing_year_sketch).alias("year_customers"),
        )
        .filter(F.isnotnull("month_customers"))
    )


def monthly_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the median, p90 and p99 of completion days and price per category and month."""
    measures = (
        completion_days().cast(PRICE).alias("days"),
        F.col("product_price").alias("price"),
    )
    quantiles = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        sales.filter(is_dated())
        .select("product_type", created_month(), *measures)
        .unpivot(["product_type", "month"], None, "measure", "value")
        .filter(F.isnotnull("value"))
        .groupBy("product_type", "month", "measure")
        .agg(F.count("*").alias("value_count"), quantiles.alias("quantiles"))
        .select(
            "product_type",
            period("month").alias("report_period"),
            "measure",
            "value_count",
            *(
                F.col("quantiles")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def find_heavy_hitters(orders: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the customers, craftsmen and products with at least ``min_share`` of all orders.

    The threshold is lowered by 10%, which exceeds the sketch's error bound at the default share,
    so there are no false negatives and no key below 80% of ``min_share`` is returned.
    """
    threshold = 0.9 * min_share
    max_tracked = F.lit(MAX_TRACKED_KEYS)
    sketch = F.col("sketch")
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("id"), max_tracked
    )
    merged_sketch = F.call_function("approx_top_k_combine", sketch, max_tracked)
    top_keys = F.call_function(
        "approx_top_k_estimate", sketch, F.lit(int(2 / threshold))
    )
    return (
        orders.withColumn("group", F.spark_partition_id() % SKETCH_MERGE_GROUPS)
        .unpivot(
            "group",
            [dimension.id_column for dimension in DIMENSIONS],
            "column_name",
            "id",
        )
        .groupBy("column_name", "group")
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("orders"))
        .groupBy("column_name")
        .agg(merged_sketch.alias("sketch"), F.sum("orders").alias("total_orders"))
        .select(
            "column_name",
            F.inline(top_keys).alias("key_value", "estimated_orders"),
            "total_orders",
        )
        .filter(F.col("estimated_orders") >= F.col("total_orders") * threshold)
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store monthly buyer summaries, and estimate monthly and trailing-year buyers from them."""
    store = TableStore.at(spark, store_dir)
    store.publish(
        store.write(BUYER_SUMMARIES, buyer_summaries(read_sales(spark, data_dir)))
    )
    return trailing_buyers(store.read(BUYER_SUMMARIES))


def approx_completion_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate median, p90 and p99 of completion time and order value."""
    orders = repartition_small_scan(
        read_entity(spark, data_dir, ORDER), ORDER.id_column
    )
    return monthly_quantiles(
        join_dimension(orders, read_entity(spark, data_dir, PRODUCT), PRODUCT)
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter keys in the order table without computing a count for every key."""
    return find_heavy_hitters(read_entity(spark, data_dir, ORDER))
