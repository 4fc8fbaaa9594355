"""Customer lifetime analytics: favourites, totals, RFM scores and spend by age."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom import defaults
from orderloom.functions.dates import (
    completed_years,
    created_month,
    day,
    known_birthday,
)
from orderloom.functions.money import MONEY, mean_price, platform_fee, total
from orderloom.functions.rows import explode_rows
from orderloom.operators.joins import union_all
from orderloom.operators.ranking import running_totals
from orderloom.schema import CUSTOMER
from orderloom.session import (
    checkpoint_frame,
    repartition_for_aggregation,
    fits_one_task,
    written_out,
)
from orderloom.sources.warehouse import Warehouse, read_entity, read_sales

TOP_SCORE = 5


def _top_category_and_craftsman(sales: DataFrame) -> DataFrame:
    """Return each customer's ``orders`` count and top ``category`` and ``craftsman``."""

    def top_item(item_col: str, tie_count_col: str) -> Column:
        return F.max(
            F.when(F.col(tie_count_col) > 0, F.struct("count", item_col, tie_count_col))
        )

    grouping_keys = explode_rows(
        {"product_type": F.col("product_type"), "craftsman_id": None},
        {"product_type": None, "craftsman_id": F.col("craftsman_id")},
    )
    return (
        sales.select("customer_id", grouping_keys)
        .groupBy("customer_id", "product_type", "craftsman_id")
        .count()
        .groupBy("customer_id", "count")
        .agg(
            F.min("product_type").alias("product_type"),
            F.count("product_type").alias("categories"),
            F.min("craftsman_id").alias("craftsman_id"),
            F.count("craftsman_id").alias("craftsmen"),
        )
        .groupBy("customer_id")
        .agg(
            F.sum(F.col("count") * F.col("craftsmen")).alias("orders"),
            top_item("product_type", "categories").alias("category"),
            top_item("craftsman_id", "craftsmen").alias("craftsman"),
        )
    )


def favourites(warehouse: Warehouse) -> DataFrame:
    """Return each customer's top category and craftsman by order count, with tie counts."""
    sales = warehouse.sales().select("customer_id", "product_type", "craftsman_id")
    is_small = fits_one_task(warehouse.orders.count())
    parts = (
        [sales]
        if is_small
        else repartition_for_aggregation(written_out(sales), "customer_id")
    )
    top_items = union_all(map(_top_category_and_craftsman, parts))
    return top_items.join(warehouse.customers, "customer_id").select(
        "customer_id",
        "orders",
        F.col("category.product_type").alias("top_product_category"),
        F.zeroifnull("category.count").alias("category_orders"),
        F.zeroifnull("category.categories").alias("tied_categories"),
        F.col("craftsman.craftsman_id").alias("top_craftsman_id"),
        F.col("craftsman.count").alias("craftsman_orders"),
        F.col("craftsman.craftsmen").alias("tied_craftsmen"),
    )


def lifetime_summary(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarise each customer's spend, order date range, distinct craftsmen and order frequency.

    Includes customers without orders. Gaps between orders use one row per customer and day.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_created_date")
    is_new_month = ~created_month().eqNullSafe(F.trunc("previous_date", "month"))
    order_stats = (
        sales.groupBy("customer_id", "order_created_date")
        .agg(
            F.count("*").alias("day_orders"), F.sum("product_price").alias("day_money")
        )
        .withColumn("previous_date", F.lag("order_created_date").over(customer_window))
        .groupBy("customer_id")
        .agg(
            F.sum("day_orders").alias("orders"),
            total("day_money").alias("paid_money"),
            F.min("order_created_date").alias("first_order_date"),
            F.max("order_created_date").alias("last_order_date"),
            F.count_if(is_new_month).alias("active_months"),
            F.median(F.datediff("order_created_date", "previous_date")).alias(
                "median_gap_days"
            ),
        )
    )
    craftsman_counts = sales.groupBy("customer_id").agg(
        F.count_distinct("craftsman_id").alias("craftsmen")
    )
    return (
        customers.join(
            order_stats.join(craftsman_counts, "customer_id"), "customer_id", "left"
        )
        .fillna(0, ["orders", "paid_money", "craftsmen", "active_months"])
        .select(
            "customer_id",
            "customer_name",
            "orders",
            "paid_money",
            platform_fee("paid_money").alias("platform_money"),
            "craftsmen",
            "first_order_date",
            "last_order_date",
            "active_months",
            F.col("median_gap_days").cast("decimal(10,1)"),
        )
    )


def recency_frequency_money(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's days since last order, order count and spend up to ``as_of``."""
    return (
        sales.filter(F.col("order_created_date") <= day(as_of))
        .groupBy("customer_id")
        .agg(
            F.datediff(day(as_of), F.max("order_created_date")).alias("recency_days"),
            F.count("*").alias("orders"),
            total().alias("paid_money"),
        )
    )


def with_rfm_scores(customers: DataFrame) -> DataFrame:
    """Score each RFM measure from 1 to 5 by the fraction of customers who rank strictly lower.

    A distributed running count over each measure's histogram finds the lower bound of each score.
    Those thresholds (up to 15) are inlined as literals, so customers are neither sorted nor joined.
    """
    customers = checkpoint_frame(customers)
    # Map each score column to its measure. Recency is negated so that higher is always better.
    measures = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("orders"),
        "money_score": F.col("paid_money"),
    }
    values = F.array(*(measure.cast(MONEY) for measure in measures.values()))
    unpivoted = customers.select(F.posexplode(values).alias("measure", "value"))
    cumulative, totals = running_totals(
        unpivoted.groupBy("measure", "value").count(),
        ["measure", "value"],
        so_far=F.col("count"),
    )
    customer_count = F.lit(totals["so_far"] // len(measures)).cast("bigint")
    count_below = F.col("so_far") - F.col("count") - F.col("measure") * customer_count
    score = (F.call_function("div", count_below * TOP_SCORE, customer_count) + 1).alias(
        "score"
    )
    thresholds = (
        cumulative.groupBy("measure", score)
        .agg(F.min("value").alias("start"))
        .collect()
    )

    scores = dict.fromkeys(measures, F.lit(1))
    for row in sorted(thresholds):
        name = list(measures)[row.measure]
        scores[name] = F.when(measures[name] >= row.start, row.score).otherwise(
            scores[name]
        )
    return customers.withColumns(scores)


def spend_by_age(sales: DataFrame) -> DataFrame:
    """Aggregate orders and spend by category and the customer's ten-year age band at order date.

    ``sales`` must have ``customer_birthday``. The band is null where the age is unknown or invalid.
    """
    age = F.col("age")
    return (
        sales.withColumn("born", known_birthday("customer_birthday"))
        .withColumn("age", completed_years("born", "order_created_date"))
        .groupBy(F.when(age >= 0, age - age % 10).alias("age_band"), "product_type")
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("product_price").alias("paid_money"),
            mean_price().alias("avg_price_order"),
        )
    )


def customer_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's top category and craftsman, with order and tie counts."""
    return favourites(Warehouse.read(spark, data_dir))


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report one row of lifetime metrics per customer in the warehouse."""
    return lifetime_summary(
        read_sales(spark, data_dir), read_entity(spark, data_dir, CUSTOMER)
    )


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Score each customer's recency, frequency and spend relative to all other customers."""
    return with_rfm_scores(recency_frequency_money(read_sales(spark, data_dir), as_of))


def customer_age_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders and spend by age band and category."""
    return spend_by_age(read_sales(spark, data_dir, CUSTOMER))
