"""Churn model: the probability that a customer places no order within the prediction horizon."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import defaults
from orderloom.functions.dates import day
from orderloom.schema import ORDER, PRODUCT
from orderloom.session import checkpoint_frame, repartition_by_row_count
from orderloom.sources.warehouse import read_entity

HORIZON_DAYS = 90
LOOKBACK_DAYS = (14, 30, 90, 365)


def build_feature_snapshots(
    orders: DataFrame, cutoffs: Sequence[date], horizon: int
) -> DataFrame:
    """Build point-in-time ``features`` and a ``churned`` label per customer and ``cutoff``."""
    age = F.col("age")
    before_cutoff = age > 0
    aggregates = {
        "recency": F.min(F.when(before_cutoff, age)),
        "tenure": F.max(age),
        "placed": F.count_if(before_cutoff),
        "spend": F.greatest(
            F.sum(F.when(before_cutoff, F.col("product_price"))), F.lit(0)
        ),
        **{f"last_{days}": F.count_if(age.between(1, days)) for days in LOOKBACK_DAYS},
    }
    # Orders expected since the customer's last order, given their historical order rate.
    expected_orders = (
        F.col("recency")
        * (F.col("placed") - 1)
        / (F.col("tenure") - F.col("recency") + 7)
    )
    features = array_to_vector(F.array(*map(F.log1p, [*aggregates, expected_orders])))
    return (
        orders.withColumn("cutoff", F.explode(F.array(*map(day, cutoffs))))
        .withColumn("age", F.datediff("cutoff", "order_created_date"))
        .filter(age > -horizon)
        .groupBy("cutoff", "customer_id")
        .agg(
            F.bool_and(before_cutoff).alias("churned"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .filter(F.col("placed") > 0)
        .select("cutoff", "customer_id", "churned", features.alias("features"))
    )


def churn_probabilities(
    orders: DataFrame, products: DataFrame, cutoff: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Predict churn for customers who ordered before ``cutoff``, using only pre-cutoff data.

    A logistic regression is trained on the snapshot from one horizon earlier, whose labels are
    known by the cutoff. If either class is missing, every customer gets the smoothed base rate.
    """
    priced_df = orders.join(
        products.select("product_id", "product_price"), "product_id", "left"
    )
    priced_df = repartition_by_row_count(
        priced_df, orders.count(), "customer_id", "product_id", "order_created_date"
    )
    snapshots = checkpoint_frame(
        build_feature_snapshots(
            priced_df, [cutoff - timedelta(days=horizon), cutoff], horizon
        )
    )
    is_current = F.col("cutoff") == day(cutoff)
    train_df = snapshots.filter(~is_current).withColumn(
        "label", F.col("churned").cast("double")
    )
    n_customers, n_churned = train_df.agg(F.count("*"), F.count_if("churned")).first()

    score_df = snapshots.filter(is_current)
    probability = F.lit((n_churned + 1) / (n_customers + 2))
    if 0 < n_churned < n_customers:
        model = LogisticRegression(regParam=0.002, maxIter=30, tol=1e-4).fit(train_df)
        score_df = model.transform(score_df)
        probability = vector_to_array(F.col("probability"))[1]
    return score_df.select(
        "customer_id", "churned", probability.alias("churn_probability")
    )


def customer_churn_model(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.FORECAST_CUTOFF
) -> DataFrame:
    """Predict each customer's probability of not ordering in the 90 days from ``cutoff``."""
    orders, products = (
        read_entity(spark, data_dir, entity) for entity in (ORDER, PRODUCT)
    )
    return churn_probabilities(orders, products, cutoff)
