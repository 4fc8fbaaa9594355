"""Forecast monthly order counts per category from trend and seasonality."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import defaults
from orderloom.functions.dates import created_month, day, months_apart, period
from orderloom.functions.rows import all_not_null
from orderloom.session import checkpoint_frame
from orderloom.sources.warehouse import read_sales

# Half-lives in months of the recency weights, for the total forecast and the category shares.
CURVE_HALF_LIFE = 24
SHARE_HALF_LIFE = 6
# L2 penalty on the annual trend and seasonal coefficients.
RIDGE = 0.01
# Monthly damping factor applied to the trend after the last observed month.
DAMPING = 0.98


def forecast_totals(history: Mapping[int, int], months: int) -> list[float]:
    """Forecast ``months`` totals from offset 0, given a history keyed by negative month offsets.

    Log counts are fitted with a linear trend plus an effect for each calendar month observed at
    least twice; one observation cannot separate seasonality from trend. Months are weighted by
    recency and volume, so an isolated order in the distant past does not skew the fit.
    """
    if not history:
        return [0.0] * months
    offsets, counts = map(np.array, zip(*sorted(history.items())))
    seasonal = np.diag(np.bincount(offsets % 12, minlength=12) >= 2)

    def design_matrix(t: np.ndarray) -> np.ndarray:
        ahead = t - offsets[-1]
        damped = DAMPING * (1 - DAMPING ** ahead.clip(0)) / (1 - DAMPING)
        return np.column_stack(
            [np.ones(len(t)), np.minimum(ahead, damped) / 12, seasonal[t % 12]]
        )

    weights = counts * 0.5 ** ((offsets[-1] - offsets) / CURVE_HALF_LIFE)
    weighted = design_matrix(offsets).T * weights / weights.max()
    penalty = np.diag([0.0] + [RIDGE] * 13)
    coefs = np.linalg.solve(
        weighted @ design_matrix(offsets) + penalty, weighted @ np.log(counts)
    )
    return np.exp(design_matrix(np.arange(months)) @ coefs).tolist()


def forecast_categories(sales: DataFrame, cutoff: date, months: int = 3) -> DataFrame:
    """Return forecast and actual orders per category for ``months`` from the ``cutoff`` month.

    Small categories are too noisy to estimate their own seasonality, so the forecast is top-down:
    monthly totals are forecast first, then allocated by each category's recent share.
    """
    start = day(cutoff.replace(day=1))
    monthly_counts = checkpoint_frame(
        sales.filter(all_not_null(["order_created_date", "product_type"]))
        .groupBy("product_type", created_month())
        .count()
        .withColumn("ahead", months_apart("month", start))
    )
    history_df = monthly_counts.filter(F.col("ahead") < 0)
    history = dict(history_df.groupBy("ahead").sum("count").collect())
    latest_offset = max(history, default=0)
    weight = F.col("count") * F.pow(
        0.5, (latest_offset - F.col("ahead")) / SHARE_HALF_LIFE
    )
    total_weight = history_df.agg(F.sum(weight)).first()[0] or 1
    totals = F.lit(forecast_totals(history, months))
    return (
        history_df.groupBy("product_type")
        .agg((F.sum(weight) / total_weight).alias("share"))
        .select("*", F.posexplode(totals).alias("ahead", "total"))
        .join(monthly_counts, ["product_type", "ahead"], "left")
        .select(
            "product_type",
            period(F.add_months(start, "ahead")).alias("report_period"),
            F.zeroifnull("count").alias("actual_orders"),
            (F.col("share") * F.col("total")).alias("forecast_orders"),
        )
    )


def category_order_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.FORECAST_CUTOFF
) -> DataFrame:
    """Forecast the next three months of orders per category from the months before ``cutoff``."""
    return forecast_categories(read_sales(spark, data_dir), cutoff)
