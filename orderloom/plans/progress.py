"""Track pipeline progress so that each run is applied once and the report misses no changes.

Each stage records its run time in the same commit as its tables.
"""

from __future__ import annotations

from datetime import datetime
from enum import Enum

from orderloom.sources.store import TableStore
from orderloom.sources.warehouse import Warehouse

NEVER = datetime.min
# Progress key for the store version in which the report was last truncated.
REPORT_RESET = "report_reset"


class RunOutOfOrder(RuntimeError):
    """Raised when an out-of-order run would cause the report to miss changes."""


class PipelineStage(Enum):
    """Stages of the nightly pipeline, each ending in a single commit."""

    DIMENSIONS = "dimensions_loaded"
    ORDERS = "orders_loaded"
    REPORT = "report_refreshed"

    def last_run(self, store: TableStore) -> datetime:
        """Return the run time of this stage's last commit."""
        return datetime.fromisoformat(store.progress.get(self.value, NEVER.isoformat()))

    def done(self, run_time: datetime) -> dict[str, str]:
        """Return the progress entry to publish with this stage's tables."""
        return {self.value: run_time.isoformat()}


def get_pending_load_time(store: TableStore) -> datetime | None:
    """Return the run time of a load that published its dimensions but not its orders, if any."""
    load_time = PipelineStage.DIMENSIONS.last_run(store)
    return None if load_time == PipelineStage.ORDERS.last_run(store) else load_time


def validate_run_time(store: TableStore, run_time: datetime) -> None:
    """Reject a run time that the report's watermark may already cover."""
    last_run_time = max(stage.last_run(store) for stage in PipelineStage)
    if run_time <= last_run_time:
        raise RunOutOfOrder(
            f"The run time {run_time} must lie after the last run, at {last_run_time}"
        )


def read_consistent_warehouse(store: TableStore) -> Warehouse:
    """Return the store's warehouse, raising ``RunOutOfOrder`` if a load is incomplete.

    Otherwise a report run would advance its watermark to the new dimensions' load timestamp and
    miss the orders that the load later adds with the same timestamp.
    """
    pending_load_time = get_pending_load_time(store)
    if pending_load_time is not None:
        raise RunOutOfOrder(f"The load of {pending_load_time} must be finished first")
    return Warehouse.of(store)
