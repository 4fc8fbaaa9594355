"""Product analytics: category transitions, market basket analysis and price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import created_month, is_dated
from orderloom.functions.money import ratio
from orderloom.functions.rows import all_not_null
from orderloom.operators.ranking import most_frequent
from orderloom.schema import ORDER, PRODUCT
from orderloom.session import checkpoint_frame
from orderloom.sources.warehouse import read_entity, read_sales


def _categorised_sales(sales: DataFrame) -> DataFrame:
    valid_sales = sales.filter(is_dated() & F.isnotnull("product_type"))
    return valid_sales.select("customer_id", created_month(), "product_type")


def category_shifts(sales: DataFrame) -> DataFrame:
    """Count transitions in customers' top category from one active month to their next."""
    next_category = F.lead("from_category").over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    total_shifts = F.sum("shifts").over(Window.partitionBy("from_category"))
    return (
        most_frequent(
            _categorised_sales(sales), ["customer_id", "month"], "product_type"
        )
        .withColumnRenamed("product_type", "from_category")
        .withColumn("to_category", next_category)
        .filter(F.isnotnull("to_category"))
        .groupBy("from_category", "to_category")
        .agg(
            F.count("*").alias("shifts"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .withColumn("share", F.col("shifts") / total_shifts)
    )


def basket_pairs(sales: DataFrame) -> DataFrame:
    """Compute confidence and lift for category pairs bought by a customer in the same month.

    A basket is a set of categories, so its size is bounded regardless of order count. Identical
    baskets are aggregated first, so pairs are generated once per distinct basket.
    """
    baskets = checkpoint_frame(
        _categorised_sales(sales)
        .groupBy("customer_id", "month")
        .agg(F.sort_array(F.collect_set("product_type")).alias("categories"))
        .groupBy("categories")
        .count()
    )
    total_baskets = baskets.agg(F.sum("count")).first()[0] or 1
    basket_items = baskets.withColumn("category_a", F.explode("categories"))
    support_counts = basket_items.groupBy("category_a").agg(
        F.sum("count").alias("holding_a")
    )
    return (
        basket_items.withColumn("category_b", F.explode("categories"))
        .filter(F.col("category_a") != F.col("category_b"))
        .groupBy("category_a", "category_b")
        .agg(F.sum("count").alias("baskets"))
        .join(support_counts, "category_a")
        .join(support_counts.toDF("category_b", "holding_b"), "category_b")
        .withColumn("confidence", F.col("baskets") / F.col("holding_a"))
        .withColumn("lift", F.col("confidence") / (F.col("holding_b") / total_baskets))
        .select("category_a", "category_b", "baskets", "confidence", "lift")
    )


def price_history(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return the prices each item (name and description) sold at, numbered by first order date.

    Orders are aggregated by product id before the join adds the long descriptions, and each item's
    window partition has one row per price.
    """
    product_stats = (
        orders.filter(is_dated())
        .groupBy("product_id")
        .agg(
            F.min("order_created_date").alias("first_order_date"),
            F.max("order_created_date").alias("last_order_date"),
            F.count("*").alias("orders"),
        )
    )
    item_key = ("product_name", "product_description")
    item_window = Window.partitionBy(*item_key).orderBy(
        "first_order_date", "product_price"
    )
    previous_price = F.col("previous_price")
    return (
        product_stats.join(products.filter(all_not_null(PRODUCT.key)), "product_id")
        .groupBy(*PRODUCT.key)
        .agg(
            F.min("first_order_date").alias("first_order_date"),
            F.max("last_order_date").alias("last_order_date"),
            F.sum("orders").alias("orders"),
        )
        .select(
            *item_key,
            F.row_number().over(item_window).alias("price_no"),
            "product_price",
            "first_order_date",
            "last_order_date",
            "orders",
            F.lag("product_price").over(item_window).alias("previous_price"),
        )
        .withColumn(
            "change_ratio",
            ratio(F.col("product_price") - previous_price, previous_price),
        )
    )


def favourite_category_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transitions in customers' top category between successive active months."""
    return category_shifts(read_sales(spark, data_dir))


def category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which categories are bought together, for cross-selling."""
    return basket_pairs(read_sales(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each item's price history, which spans product rows because price is in the key."""
    return price_history(
        read_entity(spark, data_dir, ORDER), read_entity(spark, data_dir, PRODUCT)
    )
