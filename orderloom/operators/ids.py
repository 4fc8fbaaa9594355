"""Surrogate id generation without a central sequence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ID_BUCKETS = 16384


def assign_surrogate_ids(
    df: DataFrame,
    id_column: str,
    key_cols: Sequence[str],
    last_id: int,
    lanes: int = ID_BUCKETS,
) -> DataFrame:
    """Assign every row a unique id above ``last_id``, in one shuffle and without counting first.

    Rows are hashed on ``key_cols`` into ``lanes`` buckets, and bucket ``k`` assigns ids from
    ``last_id + k + 1`` in steps of ``lanes``. Ids have gaps, but few in a large batch.
    If ``key_cols`` uniquely identify the rows, the ids are deterministic, so a task that is
    retried after an executor loss assigns the same ones.
    """
    row_index = (
        F.row_number()
        .over(Window.partitionBy("_lane").orderBy(*key_cols))
        .cast("bigint")
        - 1
    )
    return (
        df.withColumn("_lane", F.pmod(F.xxhash64(*key_cols), lanes))
        .withColumn(id_column, row_index * lanes + F.col("_lane") + (last_id + 1))
        .drop("_lane")
    )
