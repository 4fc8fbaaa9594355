"""Tests for the warehouse load's merge rules and failure recovery."""

from datetime import date, datetime

import pytest

from orderloom.operators.merge import MergeConflict, MergeOptions
from orderloom.plans import load
from orderloom.plans.dimensions import (
    customer_merge_changed_only,
    merge_dimension,
    write_dimension,
)
from orderloom.plans.orders import competing_orders, incoming_orders, write_orders
from orderloom.plans.progress import RunOutOfOrder, read_consistent_warehouse
from orderloom.schema import CUSTOMER, ORDER, WAREHOUSE_TABLES
from orderloom.sources.feeds import read_extract, unify_feeds
from orderloom.sources.warehouse import Warehouse, create_shallow_clone
from tests.support import OLD_TIMESTAMP, customer, order, values, make_unified_row

MONDAY = datetime(2025, 1, 6, 5)
TUESDAY = datetime(2025, 1, 7, 5)
STRICT = MergeOptions(strict=True)


def merge_customers(store, extract, run_time=MONDAY, options=MergeOptions()):
    store.publish(
        write_dimension(store, unify_feeds(extract), CUSTOMER, run_time, options)
    )
    return store.read(CUSTOMER.table)


def collect_warehouse_rows(store):
    return [values(store.read(table)) for table in WAREHOUSE_TABLES]


def test_merge_uses_address_from_latest_order_even_if_null(spark, tables, extract_of):
    duplicates = [customer(), customer(id=2)]
    extract = extract_of(
        make_unified_row(order(1, "2024-01-01"), customer(address="Zinc Row")),
        make_unified_row(order(2, "2024-02-01"), customer(address=None)),
        make_unified_row(order(3, None), customer(address="Undated Row")),
    )
    merged_df = merge_customers(
        create_shallow_clone(spark, tables(d_customer=duplicates)), extract
    )
    assert values(merged_df, "customer_id", "customer_address") == [
        (1, None),
        (2, None),
    ]


@pytest.mark.parametrize(
    ("only_changed", "stamp"), [(False, MONDAY), (True, OLD_TIMESTAMP)]
)
def test_unchanged_row_gets_new_timestamp_by_default(
    spark, tables, extract_of, only_changed, stamp
):
    options = MergeOptions(only_changed=only_changed)
    merged_df = merge_customers(
        create_shallow_clone(spark, tables()),
        extract_of(make_unified_row()),
        options=options,
    )
    assert values(merged_df, "customer_id", "load_dttm") == [(1, stamp)]


def test_row_with_current_load_timestamp_is_updated_only_if_matched(spark, tables):
    customers = [customer(1, stamp=MONDAY), customer(2, stamp=MONDAY)]
    folder = tables(
        d_customer=customers, src1_orders_wide=[make_unified_row(customer(1))]
    )
    merged_df = merge_dimension(spark, folder, CUSTOMER, MONDAY)
    assert values(merged_df, "customer_id", "action") == [(1, "updated"), (2, "kept")]


def test_key_containing_null_is_inserted_on_every_load(spark, tables, extract_of):
    store = create_shallow_clone(spark, tables(d_customer=[]))
    extract = extract_of(
        make_unified_row(customer(email=None)),
        make_unified_row(order(2), customer(email=None)),
    )
    merge_customers(store, extract, MONDAY)
    assert values(merge_customers(store, extract, TUESDAY), "load_dttm") == [
        (MONDAY,),
        (TUESDAY,),
    ]


def test_new_customer_does_not_reuse_id_referenced_by_orphaned_orders(
    spark, tables, extract_of
):
    store = create_shallow_clone(spark, tables(f_order=[order(1, customer=10**9)]))
    (_,), (new_id,) = values(
        merge_customers(store, extract_of(make_unified_row(customer(2)))), "customer_id"
    )
    assert new_id > 10**9


def test_strict_merge_inserts_duplicate_keys_then_fails_on_next_run(
    spark, tables, extract_of
):
    store = create_shallow_clone(spark, tables(d_customer=[]))
    extract = extract_of(
        make_unified_row(customer(address="a")), make_unified_row(customer(address="b"))
    )
    merged_df = merge_customers(store, extract, MONDAY, STRICT)
    assert values(merged_df, "customer_address") == [("a",), ("b",)]
    with pytest.raises(MergeConflict, match="1 keys of d_customer"):
        merge_customers(store, extract, TUESDAY, STRICT)


def test_strict_load_fans_out_orders_to_duplicate_customers(store, extract_of):
    rows = (
        make_unified_row(customer(address="a")),
        make_unified_row(order(2, "2024-01-11"), customer(address="b")),
    )
    load.run_load(store, extract_of(*rows), MONDAY, STRICT)
    order_counts_df = store.read(ORDER.table).groupBy("customer_id").count()
    assert values(order_counts_df, "count") == [(2,), (2,)]


def test_strict_load_duplicates_orders_on_empty_target_and_reports_failed_table(
    spark, tables
):
    rows = [
        make_unified_row(customer(address="a")),
        make_unified_row(order(2, "2024-01-11"), customer(address="b")),
    ]
    rows.append(rows[0] | {"order_id": 3})
    folder = tables(
        src1_orders_wide=[*rows, rows[0]], d_customer=[customer(), customer(id=2)]
    )
    result_df = load.warehouse_load_strict(spark, folder)

    columns = (
        "target",
        "failed_table",
        "conflict_rows",
        "customer_address",
        "order_created_date",
    )
    days = [date(2024, 1, 10), date(2024, 1, 10), date(2024, 1, 11)]
    duplicates = [
        ("empty", None, None, address, day) for address in "ab" for day in days
    ]
    assert values(result_df, *columns) == [
        *duplicates,
        ("given", "d_customer", 2, None, None),
    ]
    assert result_df.select("order_id").dropna().distinct().count() == 6


def test_conflicting_order_states_are_resolved_unless_merge_is_strict(
    spark, tables, extract_of
):
    store = create_shallow_clone(spark, tables(f_order=[order(1)]))
    states = [("2024-01-12", "done"), ("2024-01-12", "returned"), (None, "cancelled")]
    source_df = unify_feeds(
        extract_of(
            *(make_unified_row(order(1, "2024-01-10", *state)) for state in states)
        )
    )

    deduplicated_df = incoming_orders(source_df, Warehouse.of(store))
    assert values(deduplicated_df, *ORDER.attributes) == [
        (date(2024, 1, 12), "returned")
    ]
    with pytest.raises(MergeConflict, match="f_order"):
        write_orders(
            store, competing_orders(source_df, Warehouse.of(store)), MONDAY, STRICT
        )


def test_load_rewrites_only_month_partitions_in_extract(store, extract_of):
    january = make_unified_row(order(1, "2024-01-10"))
    march = make_unified_row(order(2, "2024-03-10"))
    load.run_load(store, extract_of(january, march), MONDAY)
    january_files = store.read(ORDER.table, ["2024-01"]).inputFiles()
    original_ids = values(store.read(ORDER.table), "order_created_date", "order_id")

    load.run_load(store, extract_of(march | {"order_status": "delivery"}), TUESDAY)
    orders_df = store.read(ORDER.table)
    assert values(orders_df, "load_dttm", "order_status") == [
        (MONDAY, "created"),
        (TUESDAY, "delivery"),
    ]
    assert values(orders_df, "order_created_date", "order_id") == original_ids
    assert store.read(ORDER.table, ["2024-01"]).inputFiles() == january_files
    with pytest.raises(RunOutOfOrder):
        load.run_load(store, extract_of(january), MONDAY)


def test_load_is_idempotent_with_crash_and_duplicate_rows(
    spark, awkward, vacant, monkeypatch
):
    extract = read_extract(spark, awkward)
    baseline_store = create_shallow_clone(spark, awkward)
    load.run_load(baseline_store, extract, MONDAY)

    def write_and_crash(*args):
        write_orders(*args)
        raise ConnectionError

    store = create_shallow_clone(spark, awkward)
    duplicated_extract = {
        name: df.union(df).repartition(3) for name, df in extract.items()
    }
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(load, "write_orders", write_and_crash)
        load.run_load(store, duplicated_extract, MONDAY)

    store = store.reopened()
    assert values(store.read(ORDER.table)) == values(
        Warehouse.read(spark, awkward).orders
    )
    with pytest.raises(RunOutOfOrder, match="must be finished"):
        read_consistent_warehouse(store)

    load.run_load(store, read_extract(spark, vacant), MONDAY)
    assert collect_warehouse_rows(store) == collect_warehouse_rows(baseline_store)
    load.run_load(store.reopened(), extract, MONDAY)
    assert store.reopened().version == store.version


def test_changed_only_merge_is_idempotent(spark, store, awkward):
    assert not customer_merge_changed_only(spark, awkward, MONDAY, store.root).isEmpty()
    merged_rows = values(store.reopened().read(CUSTOMER.table))
    assert customer_merge_changed_only(spark, awkward, TUESDAY, store.root).isEmpty()
    assert values(store.reopened().read(CUSTOMER.table)) == merged_rows
