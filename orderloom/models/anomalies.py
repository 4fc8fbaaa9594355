"""Order anomaly scores with reason codes, used to flag likely errors and abuse for review.

Each signal is a z-score against the baseline for the order's category or customer. Category
baselines use medians and quartiles, which are robust to outliers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import completion_days
from orderloom.functions.rows import concat_matching_labels
from orderloom.functions.text import normalise_text
from orderloom.operators.joins import materialize_lookup
from orderloom.quality.validation import TIMELINE_CHECKS
from orderloom.schema import ORDER
from orderloom.session import checkpoint_frame, repartition_small_scan
from orderloom.sources.warehouse import Warehouse

# Minimum absolute z-score at which a signal is reported as a reason.
DEVIATION_THRESHOLD = 3.5
# Equivalent z-score for an order that violates any rule.
RULE_WEIGHT = 5.0
# Floor on the log-scale standard deviation, to avoid false positives in low-variance groups.
MIN_SPREAD = 0.1
# Interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349

RULES = {
    "price_not_positive": "product_price <= 0",
    **TIMELINE_CHECKS,
    "ordered_before_birth": "order_created_date < customer_birthday",
    "bought_from_self": "buyer_email = seller_email",
    "dimension_row_missing": "has_product IS NULL OR has_craftsman IS NULL OR has_customer IS NULL",
}
# Maps each signal column to its reason code.
SIGNALS = {
    "price_deviation": "unusual_price",
    "duration_deviation": "unusual_duration",
    "habit_deviation": "unlike_customer",
    "burst_deviation": "burst_of_orders",
}


def _enrich_orders(warehouse: Warehouse) -> DataFrame:
    """Enrich orders with price, duration and rule violations, including missing dimension rows."""
    products = warehouse.products.select(
        "product_id", "product_type", "product_price", F.lit(True).alias("has_product")
    )
    craftsmen = warehouse.craftsmen.select(
        "craftsman_id",
        normalise_text("craftsman_email").alias("seller_email"),
        F.lit(True).alias("has_craftsman"),
    )
    customers = warehouse.customers.select(
        "customer_id",
        "customer_birthday",
        normalise_text("customer_email").alias("buyer_email"),
        F.lit(True).alias("has_customer"),
    )
    return (
        repartition_small_scan(warehouse.orders, ORDER.id_column)
        .join(products, "product_id", "left")
        .join(craftsmen, "craftsman_id", "left")
        .join(customers, "customer_id", "left")
        .select(
            "order_id",
            *ORDER.key,
            "product_type",
            "product_price",
            concat_matching_labels(RULES).alias("broken_rules"),
            F.ln("product_price").alias("log_price"),
            F.log1p(completion_days()).alias("log_days"),
        )
    )


def _category_quartiles(orders: DataFrame) -> DataFrame:
    """Compute approximate quartiles of log price and log duration per ``category``."""
    return orders.groupBy(F.col("product_type").alias("category")).agg(
        *(
            F.percentile_approx(col_name, [0.25, 0.5, 0.75], 1000).alias(
                f"{col_name}_quartiles"
            )
            for col_name in ("log_price", "log_days")
        )
    )


def _customer_daily_stats(orders: DataFrame) -> DataFrame:
    """Return order counts per ``buyer`` and ``day``, with each buyer's all-time totals."""
    buyer_window = Window.partitionBy("buyer")
    return (
        orders.groupBy(F.col("customer_id").alias("buyer"), "order_created_date")
        .agg(
            F.count("order_created_date").alias("day_orders"),
            F.count("log_price").alias("day_prices"),
            F.sum("log_price").alias("day_log_price"),
        )
        .select(
            "buyer",
            F.col("order_created_date").alias("day"),
            "day_orders",
            F.sum("day_orders").over(buyer_window).alias("all_orders"),
            F.count("order_created_date").over(buyer_window).alias("all_days"),
            F.sum("day_prices").over(buyer_window).alias("all_prices"),
            F.sum("day_log_price").over(buyer_window).alias("all_log_price"),
        )
    )


def _category_z_score(col_name: str) -> Column:
    """Return the robust z-score of ``col_name``, using the category's median and IQR."""
    q1, median, q3 = (F.col(f"{col_name}_quartiles")[index] for index in range(3))
    robust_stddev = F.greatest((q3 - q1) / IQR_PER_STDDEV, F.lit(MIN_SPREAD))
    return (F.col(col_name) - median) / robust_stddev


def _customer_price_z_score(price_stddev: float) -> Column:
    """Return the z-score of the log price against the customer's leave-one-out mean.

    The score is scaled down for customers with few other prices, whose mean is less reliable.
    """
    log_price = F.col("log_price")
    n_others = F.col("all_prices") - 1
    baseline = F.try_divide(F.col("all_log_price") - log_price, n_others)
    return (log_price - baseline) / (
        F.sqrt(F.try_divide("all_prices", n_others)) * price_stddev
    )


def _daily_orders_z_score() -> Column:
    """Return the one-sided z-score of the day's order count against the customer's other days."""
    baseline = (F.col("all_orders") - F.col("day_orders") + 1) / F.greatest(
        "all_days", F.lit(1)
    )
    # The square root of a Poisson count has a standard deviation of about 0.5.
    return F.greatest((F.sqrt("day_orders") - F.sqrt(baseline)) * 2, F.lit(0))


def _anomaly_reasons(sum_squares: Column) -> Column:
    """Return comma-separated reason codes for rule violations and signals reaching the threshold.

    Falls back to ``several_signals`` if only the combined signals reach it.
    """
    signal_codes = concat_matching_labels(
        {code: F.abs(name) >= DEVIATION_THRESHOLD for name, code in SIGNALS.items()}
    )
    codes = F.btrim(F.concat_ws(",", "broken_rules", signal_codes), F.lit(","))
    return F.when(
        (codes == "") & (sum_squares >= DEVIATION_THRESHOLD**2), "several_signals"
    ).otherwise(codes)


def score_orders(warehouse: Warehouse) -> DataFrame:
    """Return one row per order with four z-scores, ``reasons`` and an ``anomaly_score`` in [0, 1].

    The z-scores compare price and duration with the category, price with the customer's other
    orders, and the daily order count with the customer's other days. A single signal at
    ``DEVIATION_THRESHOLD`` gives a score of 0.5.
    """
    orders = checkpoint_frame(_enrich_orders(warehouse))
    price_stddev = max(
        orders.agg(F.stddev_pop("log_price")).first()[0] or 0, MIN_SPREAD
    )
    z_scores = {
        "price_deviation": _category_z_score("log_price"),
        "duration_deviation": _category_z_score("log_days"),
        "habit_deviation": F.when(
            F.isnotnull("log_price"), _customer_price_z_score(price_stddev)
        ),
        "burst_deviation": _daily_orders_z_score(),
    }
    sum_squares = sum(
        (F.zeroifnull(F.pow(name, 2)) for name in SIGNALS),
        start=F.when(F.col("broken_rules") == "", 0).otherwise(RULE_WEIGHT**2),
    )
    return (
        orders.join(
            materialize_lookup(_category_quartiles(orders)),
            F.expr("product_type <=> category"),
        )
        .join(
            _customer_daily_stats(orders),
            F.expr("customer_id = buyer AND order_created_date <=> day"),
        )
        .withColumns(z_scores)
        .select(
            "order_id",
            *ORDER.key,
            "product_price",
            *SIGNALS,
            _anomaly_reasons(sum_squares).alias("reasons"),
            (sum_squares / (sum_squares + DEVIATION_THRESHOLD**2)).alias(
                "anomaly_score"
            ),
        )
    )


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every order for anomalies in price, timing and customer behaviour."""
    return score_orders(Warehouse.read(spark, data_dir))
