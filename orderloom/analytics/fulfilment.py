"""Order fulfilment analytics: backlog, overdue orders and completion-time percentiles.

Percentiles are exact. They are computed from a histogram of durations in days, so the rows per
group are bounded by the date range.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom import defaults
from orderloom.functions.dates import completion_days, day, is_dated
from orderloom.functions.money import MONEY, total
from orderloom.functions.rows import explode_rows
from orderloom.functions.status import OPEN_STATUSES
from orderloom.operators.joins import materialize_lookup
from orderloom.session import checkpoint_frame
from orderloom.sources.warehouse import read_sales


def _aggregate_daily_events(events: DataFrame) -> DataFrame:
    return events.groupBy("product_type", "report_date").agg(
        F.zeroifnull(F.sum("opened")).alias("opened"),
        F.zeroifnull(F.sum("completed")).alias("completed"),
        total("money").alias("money"),
    )


def backlog(sales: DataFrame) -> DataFrame:
    """Compute opened, completed and open order counts and open order value per category and day.

    Each order emits a positive delta on creation and a negative delta on completion. A running sum
    gives the daily balance, which avoids exploding an order into one row per day that it is open.
    """
    price = F.col("product_price")
    created = F.col("order_created_date")
    completed = F.col("order_completion_date")
    events = explode_rows(
        {"report_date": created, "opened": 1, "completed": 0, "money": price},
        {"report_date": completed, "opened": 0, "completed": 1, "money": -price},
    )
    valid_sales = sales.filter(
        is_dated() & (F.isnull(completed) | (completed >= created))
    )
    deltas = checkpoint_frame(
        _aggregate_daily_events(valid_sales.select("product_type", events))
    )

    date_range = deltas.filter(F.col("opened") > 0).agg(
        F.min("report_date"), F.max("report_date")
    )
    start, end = (
        day(bound) if bound else F.lit(None).cast("date")
        for bound in date_range.first()
    )
    date_spine = deltas.select("product_type").distinct()
    date_spine = date_spine.withColumn("report_date", F.explode(F.sequence(start, end)))
    filled_deltas = _aggregate_daily_events(
        deltas.filter(F.col("report_date") <= end).unionByName(
            date_spine, allowMissingColumns=True
        )
    )
    running_window = Window.partitionBy("product_type").orderBy("report_date")
    balances = {
        "open_orders": F.sum(F.col("opened") - F.col("completed")).over(running_window),
        "open_money": F.sum("money").over(running_window).cast(MONEY),
    }
    return filled_deltas.withColumns(balances).drop("money")


def _duration_histogram(sales: DataFrame, *group_cols: str) -> DataFrame:
    """Count sales by group and completion ``days``, excluding null and negative durations."""
    valid_sales = sales.withColumn("days", completion_days()).filter(F.col("days") >= 0)
    return valid_sales.groupBy(*group_cols, "days").count()


def overdue_orders(sales: DataFrame, as_of: date, percentile: int = 90) -> DataFrame:
    """Return open orders older than the given ``percentile`` of their category's completion time."""
    category_window = Window.partitionBy("product_type")
    thresholds = (
        _duration_histogram(
            sales.filter(F.col("order_status") == "done"), "product_type"
        )
        .withColumn("within", F.sum("count").over(category_window.orderBy("days")))
        .withColumn("finished", F.sum("count").over(category_window))
        .filter(F.col("within") * 100 >= F.col("finished") * percentile)
        .groupBy("product_type")
        .agg(F.min("days").alias("limit_days"))
    )
    return (
        sales.filter(F.col("order_status").isin(*OPEN_STATUSES))
        .withColumn("age_days", F.datediff(day(as_of), "order_created_date"))
        .join(materialize_lookup(thresholds), "product_type")
        .filter(F.col("age_days") > F.col("limit_days"))
        .select(
            "order_id",
            "customer_id",
            "craftsman_id",
            "product_type",
            "order_status",
            "age_days",
            "limit_days",
        )
    )


def completion_percentiles(sales: DataFrame) -> DataFrame:
    """Compute median, p90 and maximum completion days per craftsman and category.

    Also counts the orders that took longer than the category median.
    """
    histogram = checkpoint_frame(
        _duration_histogram(sales, "craftsman_id", "product_type")
    )
    count = F.col("count")
    medians = histogram.groupBy(F.col("product_type").alias("category")).agg(
        F.percentile("days", 0.5, count).alias("category_median")
    )
    percentiles = F.percentile("days", [0.5, 0.9], count)
    count_above_median = F.when(
        F.col("days") > F.col("category_median"), count
    ).otherwise(0)
    return (
        histogram.join(materialize_lookup(medians), F.expr("product_type <=> category"))
        .groupBy("craftsman_id", "product_type")
        .agg(
            F.sum(count).alias("orders"),
            percentiles[0].alias("median_days"),
            percentiles[1].alias("p90_days"),
            F.max("days").alias("max_days"),
            F.max("category_median").alias("category_median_days"),
            F.sum(count_above_median).alias("slower_orders"),
        )
    )


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the end-of-day backlog of open orders per category."""
    return backlog(read_sales(spark, data_dir))


def overdue_open_orders(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Report open orders older than their category's p90 completion time."""
    return overdue_orders(read_sales(spark, data_dir), as_of)


def completion_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each craftsman's completion times per category, compared with the category median."""
    return completion_percentiles(read_sales(spark, data_dir))
