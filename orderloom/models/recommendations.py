"""Recommend craftsmen who are currently in demand in a customer's preferred categories.

A craftsman's demand is a recency-weighted count of their buyers. Their score for a customer is that
demand, weighted by the customer's affinity for the craftsman's main category. The top N is exact
without scoring every pair: the ranking within a category is the same for all customers, so each
customer needs only its first N entries, plus one per craftsman they have already ordered from.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import defaults
from orderloom.functions.dates import day
from orderloom.operators.joins import materialize_lookup
from orderloom.operators.ranking import most_frequent, running_totals, top_n_per_group
from orderloom.schema import ORDER, PRODUCT
from orderloom.session import checkpoint_frame, shuffle_partitions
from orderloom.sources.warehouse import read_entity

HALF_LIFE_DAYS = 30
# A customer's affinity is smoothed with a global prior, weighted as this many of their orders.
PRIOR_ORDERS = 4
# Number of top positions to broadcast per ranking. Nearly all customers need no more than these.
HEAD = 128
# Positions beyond the head are generated in buckets of this size.
POSITION_BUCKET_SIZE = 1000
# The ``shelf`` (ranking key) of the overall ranking. Category rankings use "/<category>".
ALL_CATEGORIES = "*"


def _aggregate_purchases(
    orders: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Compute the order count and latest order's ``age`` per customer, craftsman and category."""
    return (
        orders.filter(F.col("order_created_date") < day(cutoff))
        .join(products.select("product_id", "product_type"), "product_id", "left")
        .groupBy(
            "customer_id",
            "craftsman_id",
            F.concat(F.lit("/"), "product_type").alias("shelf"),
        )
        .agg(
            F.count("*").alias("orders"),
            F.datediff(day(cutoff), F.max("order_created_date")).alias("age"),
        )
    )


def _category_rankings(purchases: DataFrame, interactions: DataFrame) -> DataFrame:
    """Rank craftsmen by ``demand``, both within their main category and overall.

    ``position`` is numbered across all rankings, by descending demand within each.
    """
    # Integer sums do not depend on the order of addition, so ties break deterministically.
    recency_weight = F.ceil(F.pow(0.5, F.col("age") / HALF_LIFE_DAYS) * 1e6)
    demand = interactions.groupBy("craftsman_id").agg(
        F.sum(recency_weight).alias("demand")
    )
    main_category = most_frequent(purchases, ["craftsman_id"], "shelf")
    category_demand = demand.join(main_category, "craftsman_id", "left").withColumn(
        "shelf", F.explode(F.array_compact(F.array("shelf", F.lit(ALL_CATEGORIES))))
    )
    order_by = ["shelf", F.desc("demand"), "craftsman_id"]
    return running_totals(category_demand, order_by, position=F.lit(1))[0]


def _ranking_bounds(rankings: DataFrame) -> DataFrame:
    """Return each ranking's ``top`` and ``bottom`` positions and its total demand."""
    return rankings.groupBy("shelf").agg(
        F.min("position").alias("top"),
        F.max("position").alias("bottom"),
        F.sum("demand").alias("shelf_demand"),
    )


def _candidate_ranges(
    purchases: DataFrame,
    interactions: DataFrame,
    rankings: DataFrame,
    bounds: DataFrame,
    places: int,
) -> DataFrame:
    """Return the affinity (``taste``) and candidate position range per customer and ranking.

    The range ``top`` to ``last`` covers the best ``places`` craftsmen who are new to the customer.
    """
    total_demand = (
        rankings.filter(F.col("shelf") == ALL_CATEGORIES)
        .agg(F.sum("demand"))
        .first()[0]
        or 1
    )
    affinity = F.col("orders") / F.col("shelf_demand") + PRIOR_ORDERS / total_demand
    return (
        interactions.join(rankings, "craftsman_id")
        .select("customer_id", "shelf", "position")
        .unionByName(purchases, allowMissingColumns=True)
        .groupBy("customer_id", "shelf")
        .agg(
            F.zeroifnull(F.sum("orders")).alias("orders"),
            F.count("position").alias("used"),
        )
        .filter((F.col("orders") > 0) | (F.col("shelf") == ALL_CATEGORIES))
        .join(bounds, "shelf")
        .select(
            "customer_id",
            affinity.alias("taste"),
            "top",
            F.least(F.col("top") + F.col("used") + (places - 1), "bottom").alias(
                "last"
            ),
        )
    )


def _generate_candidates(
    ranges: DataFrame, rankings: DataFrame, bounds: DataFrame
) -> DataFrame:
    """Expand each range into its craftsmen. Only the few long ranges are shuffled by position."""
    head_end = F.col("top") + (HEAD - 1)
    entries = rankings.join(bounds, "shelf").select(
        "position", "craftsman_id", "demand", "top"
    )
    head_lookup = materialize_lookup(
        entries.filter(F.col("position") <= head_end).drop("top")
    )
    head_positions = ranges.withColumn(
        "position", F.explode(F.sequence("top", F.least(head_end, "last")))
    )
    bucket_positions = F.sequence(
        "first", F.least(F.col("first") + (POSITION_BUCKET_SIZE - 1), "last")
    )
    tail_positions = (
        ranges.filter(F.col("last") > head_end)
        .withColumn(
            "first",
            F.explode(F.sequence(head_end + 1, "last", F.lit(POSITION_BUCKET_SIZE))),
        )
        # An explicit partition count stops AQE from coalescing partitions before the explode.
        .repartition(shuffle_partitions(ranges), "customer_id", "first")
        .select(*ranges.columns, F.explode(bucket_positions).alias("position"))
    )
    tail_candidates = tail_positions.join(entries.drop("top").hint("merge"), "position")
    return head_positions.join(head_lookup, "position").unionByName(tail_candidates)


def recommend(
    orders: DataFrame, products: DataFrame, cutoff: date, places: int = 10
) -> DataFrame:
    """Return the top craftsmen who are new to each customer who ordered before ``cutoff``."""
    pair_key = ["customer_id", "craftsman_id"]
    purchases = checkpoint_frame(_aggregate_purchases(orders, products, cutoff))
    interactions = checkpoint_frame(
        purchases.groupBy(pair_key).agg(F.min("age").alias("age"))
    )
    rankings = checkpoint_frame(_category_rankings(purchases, interactions))
    bounds = materialize_lookup(_ranking_bounds(rankings))
    ranges = checkpoint_frame(
        _candidate_ranges(purchases, interactions, rankings, bounds, places)
    )
    scored = (
        _generate_candidates(ranges, rankings, bounds)
        .groupBy(pair_key)
        .agg(F.max(F.col("taste") * F.col("demand")).alias("score"))
        .join(interactions, pair_key, "anti")
    )
    top_n = top_n_per_group(
        scored, ["customer_id"], [F.desc("score"), "craftsman_id"], places
    )
    return top_n.select("customer_id", "place", "craftsman_id", "score")


def craftsman_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.FORECAST_CUTOFF
) -> DataFrame:
    """Recommend up to ten craftsmen per customer, excluding those they have ordered from."""
    orders, products = (
        read_entity(spark, data_dir, entity) for entity in (ORDER, PRODUCT)
    )
    return recommend(orders, products, cutoff)
