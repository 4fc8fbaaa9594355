"""Predict an order's days to completion at the time it is placed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import defaults
from orderloom.functions.dates import completion_days, day
from orderloom.operators.joins import materialize_lookup
from orderloom.session import checkpoint_frame
from orderloom.sources.warehouse import read_sales

# Pseudo-count of zero-residual orders that shrinks each effect towards zero.
SHRINKAGE = 3.0


def _factors() -> dict[str, Column]:
    """Return the categorical predictors of order duration, in fitting order.

    Wrapping a column in a struct makes the join null-safe, so nulls get their own effect.
    """
    price_band = F.floor(F.ln("product_price") * 2).alias("band")
    return {
        "category": F.struct("product_type"),
        "price_band": F.struct("product_type", price_band),
        "craftsman": F.col("craftsman_id"),
        "season": F.month("order_created_date"),
    }


def _with_effect(df: DataFrame, effects: DataFrame, factor: str) -> DataFrame:
    updated_fit = F.col("fitted") + F.zeroifnull("effect")
    return (
        df.join(effects, factor, "left")
        .withColumn("fitted", updated_fit)
        .drop("effect")
    )


def predict_completion(sales: DataFrame, cutoff: date) -> DataFrame:
    """Train on orders completed before ``cutoff`` and predict those created on or after it.

    Log duration is modelled as a global mean plus one effect per factor, each fitted to the
    residuals of the previous ones. Effects are grouped means stored in lookup tables, so the model
    can be arbitrarily large. Unseen factor values have zero effect.
    """
    factors = _factors()
    duration = F.when(completion_days() >= 0, completion_days())
    orders = sales.withColumns({**factors, "actual_days": duration})
    group_stats = checkpoint_frame(
        orders.filter(
            F.isnotnull("actual_days") & (F.col("order_completion_date") < day(cutoff))
        )
        .groupBy(*factors)
        .agg(
            F.count("*").alias("orders"),
            F.sum(F.log1p("actual_days")).alias("log_days"),
        )
    )
    mean = F.lit(group_stats.agg(F.sum("log_days") / F.sum("orders")).first()[0] or 0.0)
    group_stats = group_stats.withColumn("fitted", mean)
    score_df = orders.filter(F.col("order_created_date") >= day(cutoff)).withColumn(
        "fitted", mean
    )

    residual_sum = F.sum(F.col("log_days") - F.col("orders") * F.col("fitted"))
    effect = (residual_sum / (F.sum("orders") + SHRINKAGE)).alias("effect")
    for factor in factors:
        effects = materialize_lookup(group_stats.groupBy(factor).agg(effect))
        group_stats = _with_effect(group_stats, effects, factor)
        score_df = _with_effect(score_df, effects, factor)
    predicted = F.greatest(F.expm1("fitted"), F.lit(0))
    return score_df.select("order_id", "actual_days", predicted.alias("predicted_days"))


def completion_time_model(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.TRAINING_CUTOFF
) -> DataFrame:
    """Return predicted and actual days to completion for orders created on or after ``cutoff``."""
    return predict_completion(read_sales(spark, data_dir), cutoff)
