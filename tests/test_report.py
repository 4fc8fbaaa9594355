"""Tests for report metrics and incremental refreshes."""

import re
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from orderloom.defaults import WATERMARK
from orderloom.plans.delta import delta_orders, mart_delta, summarize_delta
from orderloom.plans.legacy_report import LEGACY_REPORT, refresh_legacy_report
from orderloom.specs import load_sql
from tests.support import (
    OLD_TIMESTAMP,
    assert_matches_sql,
    customer,
    connect_duckdb,
    order,
    get_physical_plan,
    settings,
    values,
)

MONDAY, TUESDAY, WEDNESDAY = (datetime(2025, 1, day, 5) for day in (6, 7, 8))


def test_watermark_is_exclusive_and_uses_order_timestamps_only_if_enabled(warehouse_of):
    after_watermark = MONDAY + timedelta(microseconds=1)
    delta_df = delta_orders(
        warehouse_of(order(1, stamp=MONDAY), order(2, stamp=after_watermark)), MONDAY
    )
    assert values(delta_df, "order_id") == [(2,)]
    assert summarize_delta(delta_df, MONDAY).newest_stamp == OLD_TIMESTAMP
    assert (
        summarize_delta(delta_df, MONDAY, order_stamps=True).newest_stamp
        == after_watermark
    )


@pytest.mark.parametrize("threshold", ["-1", "10mb"])
def test_delta_filters_old_orders_by_changed_ids_with_or_without_broadcast(
    spark, awkward, threshold
):
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": threshold,
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(spark, conf_overrides):
        delta_df = mart_delta(spark, awkward, WATERMARK)
        assert "customer_changed" in get_physical_plan(delta_df)
        assert re.search(
            r"f_order.*PushedFilters: .*GreaterThan\(load_dttm",
            get_physical_plan(delta_df),
        )
        assert_matches_sql(delta_df, connect_duckdb(awkward), load_sql("mart_delta"))


def test_legacy_refresh_does_not_rewrite_unaffected_partitions(store, warehouse_of):
    customers = [customer(1), customer(2)]
    initial_orders = [order(1, "2024-01-10"), order(2, "2024-02-10", customer=2)]
    refresh_legacy_report(
        store, warehouse_of(*initial_orders, d_customer=customers), MONDAY
    )
    february_files = store.read(LEGACY_REPORT, ["2024-02"]).inputFiles()

    updated_warehouse = warehouse_of(
        *initial_orders, order(3, "2023-12-10", stamp=TUESDAY), d_customer=customers
    )
    refresh_legacy_report(store, updated_warehouse, TUESDAY)
    customer_months = values(store.read(LEGACY_REPORT), "customer_id", "report_period")
    assert customer_months == [(1, "2023-12"), (2, "2024-02")]
    assert store.read(LEGACY_REPORT, ["2024-02"]).inputFiles() == february_files
