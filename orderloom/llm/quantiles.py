"""A mergeable quantile sketch, stored as a table of counts per logarithmic bucket.

Implements DDSketch (Masson, Rim and Lee, 2019). Sketches merge by adding counts, so the result does
not depend on partitioning or retries, and a group needs a few hundred rows regardless of its size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The error of a quantile value q is at most RELATIVE_ERROR * (q + RESOLUTION).
RELATIVE_ERROR = 0.01
RESOLUTION = 0.01
BUCKET_WIDTH = 2 * math.log1p(RELATIVE_ERROR)


def sketch(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Count non-null values per group and ``bucket``. Values must be non-negative."""
    bucket = F.round(F.log1p(F.col(value_col) / RESOLUTION) / BUCKET_WIDTH).cast("int")
    return (
        df.filter(F.isnotnull(value_col))
        .groupBy(*group_cols, bucket.alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches into one per group by summing their bucket counts."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, group_cols: Sequence[str], **shares: float
) -> DataFrame:
    """Return each group's ``count`` and a named quantile column per probability in ``shares``."""
    window = Window.partitionBy(*group_cols)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    value = F.expm1(F.col("bucket") * BUCKET_WIDTH) * RESOLUTION
    aggs = (
        F.min(F.when(F.col("reached") >= q, value)).alias(name)
        for name, q in shares.items()
    )
    grouped = sketches.withColumn("reached", cdf).groupBy(*group_cols)
    return grouped.agg(F.sum("count").alias("count"), *aggs)
