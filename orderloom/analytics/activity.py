"""Monthly customer activity: spend trends, top customers, cohort retention and churn.

Orders are first aggregated to one row per customer and month, so each customer's window partition
is bounded by the number of months, regardless of their order count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.functions.dates import created_month, is_dated, months_apart, period
from orderloom.functions.money import MONEY, ratio, total
from orderloom.operators.ranking import top_n_per_group
from orderloom.schema import CUSTOMER, ORDER
from orderloom.session import checkpoint_frame
from orderloom.sources.warehouse import read_entity, read_sales


def _customer_month_window() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy("month")


def monthly_spend(sales: DataFrame) -> DataFrame:
    """Aggregate dated sales to ``orders`` and ``paid_money`` per customer and creation month."""
    return (
        sales.filter(is_dated())
        .groupBy("customer_id", created_month())
        .agg(F.count("*").alias("orders"), total().alias("paid_money"))
    )


def _fill_missing_months(spend: DataFrame) -> DataFrame:
    """Add a zero-filled row for each inactive month between a customer's active months."""
    gap_months = F.zeroifnull(months_apart("next_month", "month") - 1)
    is_active = F.col("later") == 0
    return (
        spend.withColumn("next_month", F.lead("month").over(_customer_month_window()))
        .withColumn("later", F.explode(F.sequence(F.lit(0), gap_months)))
        .select(
            "customer_id",
            F.add_months("month", "later").alias("month"),
            F.when(is_active, F.col("orders")).otherwise(0).alias("orders"),
            F.when(is_active, F.col("paid_money")).otherwise(0).alias("paid_money"),
        )
    )


def spend_trend(sales: DataFrame) -> DataFrame:
    """Return each customer's monthly spend from first to last active month, with gaps filled."""
    paid = F.col("paid_money")
    customer_window = _customer_month_window()
    trends = {
        "change_money": paid - F.lag(paid).over(customer_window),
        "three_month_money": F.sum(paid).over(customer_window.rowsBetween(-2, 0)),
        "running_money": F.sum(paid).over(
            customer_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    }
    return _fill_missing_months(monthly_spend(sales)).select(
        "customer_id",
        period("month").alias("report_period"),
        "orders",
        "paid_money",
        *(trend.cast(MONEY).alias(name) for name, trend in trends.items()),
    )


def rank_customers_by_month(
    sales: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's ``top_n`` customers by spend, with their share of its revenue."""
    spend = checkpoint_frame(
        monthly_spend(sales.filter(F.isnotnull("product_price"))).join(
            customers.select("customer_id", "customer_name"), "customer_id"
        )
    )
    revenue = spend.groupBy("month").agg(F.sum("paid_money").alias("revenue"))
    top_customers = top_n_per_group(
        spend, ["month"], [F.desc("paid_money"), "customer_id"], top_n
    )
    return top_customers.join(revenue, "month").select(
        period("month").alias("report_period"),
        "place",
        "customer_id",
        "customer_name",
        "orders",
        "paid_money",
        ratio(F.col("paid_money"), F.col("revenue")).alias("month_share"),
    )


def retention_by_cohort(sales: DataFrame) -> DataFrame:
    """Compute retention and spend by first-order month and ``months_since`` that month."""
    cohort_window = Window.partitionBy("first_month").orderBy("months_since")
    return (
        monthly_spend(sales)
        .withColumn("first_month", F.first("month").over(_customer_month_window()))
        .groupBy(
            "first_month", months_apart("month", "first_month").alias("months_since")
        )
        .agg(
            F.count("*").alias("active_customers"),
            total("paid_money").alias("paid_money"),
        )
        .withColumn("cohort_size", F.first("active_customers").over(cohort_window))
        .select(
            period("first_month").alias("cohort"),
            "months_since",
            "cohort_size",
            "active_customers",
            (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
            "paid_money",
        )
    )


def customer_movement(orders: DataFrame) -> DataFrame:
    """Count active (new, retained or reactivated) and churned customers per calendar month."""
    monthly_counts = checkpoint_frame(
        orders.filter(is_dated())
        .select("customer_id", created_month())
        .distinct()
        .withColumn(
            "pause",
            months_apart("month", F.lag("month").over(_customer_month_window())),
        )
        .groupBy("month")
        .agg(
            F.count("*").alias("active_customers"),
            F.count_if(F.isnull("pause")).alias("new_customers"),
            F.count_if(F.col("pause") == 1).alias("retained_customers"),
            F.count_if(F.col("pause") > 1).alias("returned_customers"),
        )
    )
    month_range = F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))
    previous_counts = monthly_counts.select(
        F.add_months("month", 1).alias("month"),
        F.col("active_customers").alias("active_before"),
    )
    return (
        monthly_counts.select(F.explode(month_range).alias("month"))
        .join(monthly_counts, "month", "left")
        .join(previous_counts, "month", "left")
        .fillna(0)
        .select(
            period("month").alias("report_period"),
            "active_customers",
            "new_customers",
            "retained_customers",
            "returned_customers",
            (F.col("active_before") - F.col("retained_customers")).alias(
                "lost_customers"
            ),
        )
    )


def customer_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gap-filled monthly spend, its change, rolling three-month sum and running total."""
    return spend_trend(read_sales(spark, data_dir))


def top_customers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten highest-spending customers of each month."""
    return rank_customers_by_month(
        read_sales(spark, data_dir), read_entity(spark, data_dir, CUSTOMER)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention and spend for cohorts defined by first-order month."""
    return retention_by_cohort(read_sales(spark, data_dir))


def monthly_customer_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly customer acquisition, retention, reactivation and churn."""
    return customer_movement(read_entity(spark, data_dir, ORDER))
