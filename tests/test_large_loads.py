"""Tests that the large-table load path matches the small-table results with less shuffling."""

import re

import pytest
from pyspark.sql import functions as F

from orderloom import session
from orderloom.defaults import LOAD_TIME
from orderloom.operators import joins
from orderloom.operators.merge import MergeOptions, upsert
from orderloom.plans import load
from orderloom.plans.orders import with_warehouse_ids
from orderloom.schema import ORDER, WAREHOUSE_TABLES
from orderloom.sources.feeds import union_feeds, read_extract
from orderloom.sources.warehouse import create_shallow_clone
from orderloom.specs import load_sql
from tests.support import (
    assert_matches_sql,
    customer,
    connect_duckdb,
    order,
    get_physical_plan,
    settings,
    values,
    make_unified_row,
)


@pytest.fixture(autouse=True)
def no_table_is_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield


def test_large_and_small_loads_write_same_rows(
    spark, awkward, monkeypatch, inner_plans
):
    def load_and_collect():
        store = create_shallow_clone(spark, awkward)
        extract = read_extract(spark, awkward)
        load.run_load(store, extract, LOAD_TIME, MergeOptions(only_changed=True))
        return [values(store.read(table)) for table in WAREHOUSE_TABLES]

    small_load_rows = load_and_collect()
    monkeypatch.setattr(session, "ROWS_PER_TASK", 6)
    assert load_and_collect() == small_load_rows
    shuffle_keys = re.findall(r"hashpartitioning\((\w+)#", "\n".join(inner_plans))
    assert {"_product_hash", "_craftsman_hash", "_customer_hash", "_key"} <= set(
        shuffle_keys
    )


@pytest.mark.parametrize(("rows_per_task", "shared_shuffles"), [(3, 2), (2, 0)])
def test_large_upsert_reuses_shuffles_unless_key_is_skewed(
    warehouse_of, monkeypatch, rows_per_task, shared_shuffles
):
    target_rows = [
        order(1),
        order(2),
        order(3),
        order(4, customer=2),
        order(5, customer=None),
    ]
    source_rows = [order(1, status="done"), order(2, customer=None), order(3, None)]
    source_rows += [order(4, customer=3), order(5, customer=3, status=None)]
    target_df = warehouse_of(*target_rows).orders.filter(
        "year(order_created_date) = 2024"
    )
    source_df = session.checkpoint_frame(
        warehouse_of(*source_rows).orders.select(*ORDER.details)
    )
    small_merge_rows = values(upsert(target_df, source_df, ORDER, LOAD_TIME, last_id=5))

    monkeypatch.setattr(session, "ROWS_PER_TASK", rows_per_task)
    merged_df = upsert(target_df, source_df, ORDER, LOAD_TIME, last_id=5)
    assert values(merged_df) == small_merge_rows and len(small_merge_rows) == 9
    plan = get_physical_plan(merged_df)
    assert "BroadcastHashJoin [_word" in plan
    assert (
        len(re.findall(r"ReusedExchange .*hashpartitioning\(_key", plan))
        == shared_shuffles
    )


def test_key_prefilter_stays_selective_when_another_day_is_saturated(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "WORDS_PER_DAY", 1)
    day_expr = "date_add(DATE '1969-12-31', int(id >= 1000)) AS day"
    df = spark.range(2000).selectExpr("nullif(id, 0) AS id", day_expr)
    keys_df = spark.range(1001).selectExpr("int(nullif(id, 0)) AS id", day_expr)
    candidates_df, unmatched_df = joins.split_by_keys(df, keys_df)
    assert values(candidates_df.union(unmatched_df)) == values(df)
    assert (
        unmatched_df.join(keys_df, ["id", "day"]).isEmpty()
        and candidates_df.filter("id IS NULL").isEmpty()
    )
    assert candidates_df.count() < 1050


def test_id_lookup_handles_hash_collisions(warehouse_of, extract_of, monkeypatch):
    customers = [customer(1), customer(2), customer(3), customer(4, email=None)]
    warehouse = warehouse_of(d_customer=[*customers, customer(3, id=5)])
    df = union_feeds(
        extract_of(
            *(make_unified_row(order(row["customer_id"]), row) for row in customers)
        )
    )
    original_hash = F.xxhash64
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: F.pmod(original_hash(*columns), 2)
    )
    monkeypatch.setattr(session, "ROWS_PER_TASK", 2)
    resolved_df = with_warehouse_ids(df, warehouse, all_known=True)
    assert values(resolved_df, "order_id", "customer_id") == [
        (1, 1),
        (2, 2),
        (3, 3),
        (3, 5),
    ]


def test_restart_reconciles_counts_without_shuffling_by_order_id(
    spark, tables, inner_plans
):
    orders = [
        order(order_id, f"2024-01-1{day}")
        for day, order_id in enumerate((-65, -1, 0, 63, 64))
    ]
    source_rows = [
        make_unified_row(orders[1]),
        make_unified_row(orders[3]),
        make_unified_row(order(1, "2024-02-01")),
    ]
    folder = tables(f_order=orders, src1_orders_wide=source_rows)
    counts_df = load.warehouse_load_restart(spark, folder)
    assert_matches_sql(
        counts_df, connect_duckdb(folder), load_sql("warehouse_load_restart")
    )
    plans = "\n".join([get_physical_plan(counts_df), *inner_plans])
    assert not re.search(r"hashpartitioning\(order_id#\d+L, \d", plans)


@pytest.mark.parametrize(
    ("old_ids", "new_ids", "figures"),
    [
        ([], [], (0, 0, 0, 0, 0)),
        ([-1, 63, 500], [-1, 63, 2**63 - 1], (3, 1, 2, 3, 3)),
        ([1], [1, 1, 2, 2], (1, 2, 2, 4, 2)),
        ([1, None], [1, None], (2, 1, 1, 2, 2)),
    ],
)
def test_reconciliation_detects_missing_duplicate_and_null_ids(
    warehouse_of, old_ids, new_ids, figures
):
    before = warehouse_of(*map(order, old_ids))
    after = warehouse_of(*(order(order_id, stamp=LOAD_TIME) for order_id in new_ids))
    assert values(load.reconcile_row_counts(before, after, LOAD_TIME))[-1] == (
        "f_order",
        *figures,
    )
