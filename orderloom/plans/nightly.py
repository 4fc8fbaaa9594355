"""The nightly job: load the extract, then refresh the report."""

from __future__ import annotations

from datetime import datetime

from orderloom.operators.merge import MergeOptions
from orderloom.plans.load import run_load
from orderloom.plans.progress import read_consistent_warehouse
from orderloom.plans.report import ReportRun, refresh_report
from orderloom.sources.feeds import Extract
from orderloom.sources.store import TableStore


def run_nightly(
    store: TableStore,
    extract: Extract,
    run_time: datetime,
    options: MergeOptions = MergeOptions(),
) -> ReportRun | None:
    """Run the load and the report refresh. To recover from any failure, resubmit the same run."""
    run_load(store, extract, run_time, options)
    # With ``only_changed``, a run may update no dimension timestamps, so order timestamps are
    # also needed to advance the watermark.
    use_order_timestamps = options.only_changed
    return refresh_report(
        store, read_consistent_warehouse(store), run_time, use_order_timestamps
    )
