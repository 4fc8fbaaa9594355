"""Platform revenue by category and month, with subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import created_month, is_dated, period
from orderloom.functions.money import platform_fee, total
from orderloom.functions.rows import explode_rows
from orderloom.session import repartition_by_row_count
from orderloom.sources.warehouse import read_sales

# Maps each grouping column to the rollup levels that use it.
ROLLUP_LEVELS_BY_COLUMN = {
    "order_year": ("category", "month", "year"),
    "report_period": ("category", "month"),
    "product_type": ("category",),
}


def _preaggregate_sales(sales: DataFrame) -> DataFrame:
    """Aggregate orders and revenue per ``person``, role (buyer or seller), month and category."""
    role_rows = explode_rows(
        {"is_buyer": True, "person": F.col("customer_id")},
        {"is_buyer": False, "person": F.col("craftsman_id")},
    )
    dated_sales = sales.filter(is_dated())
    return (
        repartition_by_row_count(
            dated_sales,
            dated_sales.count(),
            "customer_id",
            "craftsman_id",
            "order_created_date",
        )
        .select(role_rows, created_month(), "product_type", "product_price")
        .groupBy("is_buyer", "person", "month", "product_type")
        .agg(F.count("*").alias("orders"), F.sum("product_price").alias("money"))
    )


def revenue_rollup(sales: DataFrame) -> DataFrame:
    """Roll up orders, revenue and exact distinct buyer and seller counts at four levels.

    Distinct counts are not additive, and a native Spark rollup would expand each sale to twelve
    rows. Instead, each person is counted in their first (month, category) row per month, per year
    and overall. Those counts are additive, and rows per person are bounded by months x categories.
    """
    person_window = Window.partitionBy("is_buyer", "person").orderBy(
        "month", "product_type"
    )
    month = F.col("month")
    previous_month = F.col("previous_month")
    is_buyer = F.col("is_buyer")
    first_row_flags = {
        "category": F.lit(True),
        "month": ~previous_month.eqNullSafe(month),
        "year": ~F.year(previous_month).eqNullSafe(F.year(month)),
        "total": F.isnull(previous_month),
    }
    level_metrics = (
        _preaggregate_sales(sales)
        .withColumn("previous_month", F.lag(month).over(person_window))
        .groupBy("is_buyer", month.alias("start"), "product_type")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("money").alias("money"),
            *(
                F.count_if(is_first).alias(level)
                for level, is_first in first_row_flags.items()
            ),
        )
        .withColumns({"order_year": F.year("start"), "report_period": period("start")})
        .unpivot(
            ["is_buyer", *ROLLUP_LEVELS_BY_COLUMN, "orders", "money"],
            list(first_row_flags),
            "level",
            "people",
        )
    )
    group_cols = (
        F.when(F.col("level").isin(*levels), F.col(name)).alias(name)
        for name, levels in ROLLUP_LEVELS_BY_COLUMN.items()
    )
    return (
        level_metrics.groupBy("level", *group_cols)
        .agg(
            F.sum(F.when(is_buyer, F.col("orders"))).alias("orders"),
            F.sum(F.when(is_buyer, F.col("people"))).alias("customers"),
            F.sum(F.when(~is_buyer, F.col("people"))).alias("craftsmen"),
            total(F.when(is_buyer, F.col("money"))).alias("paid_money"),
        )
        .withColumn("platform_money", platform_fee("paid_money"))
    )


def platform_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, fees, orders, buyers and sellers by category and month.

    Includes monthly and yearly subtotals and a grand total.
    """
    return revenue_rollup(read_sales(spark, data_dir))
