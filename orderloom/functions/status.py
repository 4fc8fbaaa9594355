"""Order status expressions. Matching is exact, so ``'Done'`` is treated as an unknown status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses in lifecycle sequence.
LIFECYCLE = ("created", "in progress", "delivery", "done")
OPEN_STATUSES = LIFECYCLE[:-1]


def lifecycle_position(column: str) -> Column:
    """Return the 1-based position of the status in ``LIFECYCLE``, or null if it is not listed."""
    return F.nullifzero(F.array_position(F.lit(list(LIFECYCLE)), F.col(column)))


def status_rank(column: str = "order_status") -> Column:
    """Rank a status by lifecycle position.

    Unlisted statuses, such as cancellations, rank highest. A null status has a null rank.
    """
    return F.when(
        F.isnotnull(column),
        F.coalesce(lifecycle_position(column), F.lit(len(LIFECYCLE) + 1)),
    )


def status_counts(statuses: Sequence[str] = LIFECYCLE) -> list[Column]:
    """Count the orders in each of ``statuses``, then those not done, ignoring null statuses."""
    order_status = F.col("order_status")
    conditions = {
        status.replace(" ", "_"): order_status == status for status in statuses
    }
    conditions["not_done"] = order_status != "done"
    return [
        F.count_if(condition).alias(f"count_order_{name}")
        for name, condition in conditions.items()
    ]
