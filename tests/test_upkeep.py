"""Tests for the state of the store after repair and export jobs."""

from datetime import datetime
from pathlib import Path

from orderloom.plans.export import ORDER_DETAILS, export_order_details
from orderloom.plans.repairs import purge_unused_null_key_rows
from orderloom.schema import CUSTOMER
from orderloom.sources.warehouse import create_shallow_clone
from tests.support import customer, order, values

MONDAY = datetime(2025, 1, 6, 5)
TUESDAY = datetime(2025, 1, 7, 5)


def test_purge_keeps_referenced_rows_and_id_high_water_mark(spark, tables):
    customers = [customer(1, email=None), customer(2), customer(3, email=None)]
    store = create_shallow_clone(
        spark, tables(f_order=[order(1)], d_customer=customers)
    )
    purge_unused_null_key_rows(store)
    assert values(store.read(CUSTOMER.table), "customer_id") == [(1,), (2,)]
    assert store.reopened().last_id(CUSTOMER.table) == 3


def test_export_partitions_by_month_and_overwrites_previous_export(store, warehouse_of):
    export_order_details(store, warehouse_of(order(1), order(2, "2024-02-10")))
    export_dir = export_order_details(store, warehouse_of(order(1), order(3, None)))
    partition_dirs = sorted(
        path.name for path in Path(export_dir).glob("report_period=*")
    )
    assert partition_dirs == ["report_period=2024-01", "report_period=unknown"]
    assert values(store.read(ORDER_DETAILS), "order_id") == [(1,), (3,)]
