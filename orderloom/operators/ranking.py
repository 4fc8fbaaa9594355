"""Mode, top N per group and running totals, without processing a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.session import checkpoint_frame


def most_frequent(df: DataFrame, group_by: Sequence[str], column: str) -> DataFrame:
    """Return each group's most frequent non-null ``column`` value; ties go to the smallest."""
    counts = df.filter(F.isnotnull(column)).groupBy(*group_by, column).count()
    return counts.groupBy(*group_by).agg(
        F.min_by(column, F.struct(-F.col("count"), column)).alias(column)
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    places: int,
) -> DataFrame:
    """Return the first ``places`` rows of each group, numbered from 1 in ``place``.

    If ``places`` is within ``spark.sql.optimizer.windowGroupLimitThreshold``, each task shuffles
    only its local top rows, so group size does not matter.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= places)


def running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **measures: Column
) -> tuple[DataFrame, dict[str, int | Decimal]]:
    """Add a global running sum per measure, sorted by ``order_by``; also return the grand totals.

    Rows are range-partitioned and summed in parallel. Each partition is then offset by the
    subtotals of those before it, collected as one row per shuffle partition. ``order_by`` must
    order the rows uniquely and the measures must not be null.
    """
    # Range partitioning rereads the rows to sample them, and a retry could pick other boundaries.
    with_measures = checkpoint_frame(df.withColumns(measures))
    partitioned = checkpoint_frame(
        with_measures.repartitionByRange(*order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    sums = partitioned.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    subtotals = {row["_range"]: row for row in sums.collect()}
    partition_ids = range(max(subtotals, default=0) + 1)

    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums, totals = {}, {}
    for name in measures:
        amounts = (
            subtotals[pid][name] if pid in subtotals else 0 for pid in partition_ids
        )
        *offsets, totals[name] = accumulate(amounts, initial=0)
        offset = F.lit(offsets)[F.col("_range")].cast(sums.schema[name].dataType)
        running_sums[name] = offset + F.sum(name).over(window)
    return partitioned.withColumns(running_sums).drop("_range"), totals
