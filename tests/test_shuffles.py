"""Tests for shuffle behavior on large tables, simulated with a few rows and low thresholds."""

import re

import pytest

from orderloom import session
from orderloom.catalog import discover_queries
from orderloom.defaults import LOAD_TIME, WATERMARK
from orderloom.operators import joins
from orderloom.operators.joins import IdSet, deduplicate_rows
from orderloom.plans.delta import find_affected_orders
from orderloom.plans.load import strict_load
from orderloom.plans.report_rows import build_report_rows, outline
from orderloom.schema import CUSTOMER, ORDER
from orderloom.sources.warehouse import Warehouse, create_shallow_clone
from orderloom.specs import load_sql
from orderloom.streaming.follow import find_affected_days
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


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Simulate large tables with a one-byte auto-broadcast threshold and two rows per task."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 2)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield


@pytest.fixture
def shop(tables):
    """Create tables with three old orders for customer 1, and one old and one new for customer 2."""
    orders = [order(month, f"2024-0{month}-10") for month in (1, 2, 3)]
    orders += [order(4, customer=2), order(5, customer=2, stamp=LOAD_TIME)]
    return tables(
        f_order=orders,
        d_customer=[customer(1), customer(2)],
        src1_orders_wide=[make_unified_row()],
    )


def shuffle_keys(*plans):
    """Return the comma-separated partitioning keys of each hash shuffle in ``plans``."""
    plan_text = re.sub(r"#\d+L?", "", "\n".join(plans))
    return re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan_text)


@pytest.mark.parametrize("most_words", [1, 100])
def test_id_set_joins_are_exact_packed_or_unpacked(
    spark, as_if_large, monkeypatch, most_words
):
    monkeypatch.setattr(joins, "MOST_WORDS", most_words)
    member_ids = [-(2**63), -65, -1, 0, 63, 2**63 - 1]
    non_member_ids = [-64, 1, 64, 2**40]

    def make_id_df(ids):
        return spark.sql(f"SELECT explode(array({', '.join(map(str, ids))})) AS id")

    id_set = IdSet.of(make_id_df(member_ids), "id")
    df = make_id_df([*member_ids, *non_member_ids, "NULL"])
    assert id_set.packed == (most_words > 1)
    assert values(id_set.join(df, "semi")) == [(row_id,) for row_id in member_ids]
    assert values(id_set.join(df, "anti")) == [
        (row_id,) for row_id in (None, *non_member_ids)
    ]


def test_only_skewed_customers_are_pre_aggregated_by_month(spark, shop, monkeypatch):
    baseline_df = build_report_rows(Warehouse.read(spark, shop))
    assert set(shuffle_keys(get_physical_plan(baseline_df))) == {"customer_id"}

    monkeypatch.setattr(session, "ROWS_PER_TASK", 2)
    regular_df, skewed_df = session.repartition_for_aggregation(
        Warehouse.read(spark, shop).orders, "customer_id"
    )
    assert values(regular_df, "order_id") == [(4,), (5,)] and not shuffle_keys(
        get_physical_plan(skewed_df)
    )
    assert values(build_report_rows(Warehouse.read(spark, shop))) == values(baseline_df)


def test_large_change_set_filters_orders_without_shuffle(spark, shop, as_if_large):
    warehouse = Warehouse.read(spark, shop)
    changes = {CUSTOMER: warehouse.customers.filter("customer_id = 2")}
    affected_df = find_affected_orders(warehouse.orders, changes)
    assert not shuffle_keys(get_physical_plan(affected_df))
    assert values(affected_df, "order_id") == [(4,), (5,)]


def test_deduplication_keeps_distinct_rows_on_key_or_bitmap_collision(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MOST_WORDS", 1)
    df = spark.range(300).selectExpr("nullif(id % 280, 0) AS key", "id > 290 AS late")
    assert values(deduplicate_rows(df, df.select("key"))) == values(df.distinct())


def test_details_join_on_pair_key_and_left_join_keeps_orphans(
    warehouse_of, as_if_large
):
    warehouse = warehouse_of(order(1), order(2, craftsman=None), order(3, product=9))
    assert "_pair" in shuffle_keys(get_physical_plan(warehouse.detailed()))
    assert values(warehouse.detailed(), "order_id") == [(1,)]
    assert values(
        warehouse.detailed("left"), "order_id", "craftsman_name", "product_name"
    ) == [
        (1, "craftsman 1", "product 1"),
        (2, None, "product 1"),
        (3, "craftsman 1", None),
    ]


def test_strict_load_joins_long_text_columns_last(store, extract_of, as_if_large):
    orders_df = strict_load(store, extract_of(make_unified_row()), LOAD_TIME)
    assert shuffle_keys(get_physical_plan(orders_df))[0] == "_pair"
    assert values(orders_df, "failed_table", "product_name") == [(None, "product 1")]


def test_report_without_timestamps_avoids_shuffle_by_craftsman(
    spark, shop, as_if_large, inner_plans
):
    report_df = build_report_rows(Warehouse.read(spark, shop), stamps=False)
    assert "craftsman_id" not in shuffle_keys(*inner_plans)
    assert values(report_df) == values(
        build_report_rows(Warehouse.read(spark, shop)).drop("newest_stamp")
    )


def test_daily_revenue_change_detection_ignores_unused_columns(spark, shop):
    store = create_shallow_clone(spark, shop)
    snapshot = store.reopened()
    orders_df = store.read(ORDER.table)
    updated_df = orders_df.replace(1, 2, "customer_id").filter("order_id != 3")
    store.publish(store.write(ORDER.table, updated_df))
    assert [str(day) for (day,) in values(find_affected_days(snapshot, store))] == [
        "2024-03-10"
    ]


def test_outline_drops_orphans_without_shuffle_by_craftsman(warehouse_of, as_if_large):
    monthly_df = outline(warehouse_of(order(1), order(2, craftsman=2)))
    assert "craftsman_id" not in shuffle_keys(get_physical_plan(monthly_df))
    assert values(monthly_df, "count_order") == [(1,)]


def test_initial_load_joins_long_text_columns_last(spark, shop, as_if_large):
    orders_df = discover_queries()["warehouse_initial_load"](spark, shop)
    assert shuffle_keys(get_physical_plan(orders_df))[0] == "_pair"
    assert values(orders_df, "customer_name", "product_name") == [
        ("customer 1", "product 1")
    ]


@pytest.fixture
def assert_loads_in_place(spark, tables, as_if_large, inner_plans):
    """Return a check that a load matches its SQL spec without shuffling the fact table by month."""

    def check_load(query_name):
        orders = [order(day, f"2024-01-1{day}") for day in (1, 2, 3)]
        input_dir = tables(
            f_order=orders,
            src1_orders_wide=[
                make_unified_row(),
                make_unified_row(),
                make_unified_row(orders[0]),
            ],
        )
        assert_matches_sql(
            discover_queries()[query_name](spark, input_dir),
            connect_duckdb(input_dir),
            load_sql(query_name),
        )
        assert "created_period" not in shuffle_keys(*inner_plans)

    return check_load


def test_changed_only_load_writes_large_fact_without_shuffle_by_month(
    assert_loads_in_place,
):
    assert_loads_in_place("warehouse_load_changed_only")


def test_restarted_load_writes_large_fact_without_shuffle_by_month(
    assert_loads_in_place,
):
    assert_loads_in_place("warehouse_load_restart")


def test_rollup_repartitions_large_input_before_aggregating(spark, shop, as_if_large):
    rollup_df = discover_queries()["platform_revenue_rollup"](spark, shop)
    assert "customer_id, craftsman_id, order_created_date" in shuffle_keys(
        get_physical_plan(rollup_df)
    )
    assert_matches_sql(
        rollup_df, connect_duckdb(shop), load_sql("platform_revenue_rollup")
    )


def test_churn_features_repartition_large_input(spark, shop, as_if_large, inner_plans):
    scores_df = discover_queries()["customer_churn_model"](spark, shop)
    assert "customer_id, product_id, order_created_date" in shuffle_keys(*inner_plans)
    assert values(scores_df) == [(1, True, 0.75), (2, True, 0.75)]


def test_large_export_is_range_partitioned(spark, shop, as_if_large, inner_plans):
    details_df = discover_queries()["order_detail_export"](spark, shop)
    assert re.search(
        r"rangepartitioning\(report_period.*REPARTITION_BY_NUM", inner_plans[-1]
    )
    assert_matches_sql(
        details_df, connect_duckdb(shop), load_sql("order_detail_export")
    )


def test_favourites_repartition_large_input_before_aggregating(
    spark, shop, as_if_large
):
    favourites_df = discover_queries()["customer_favourites"](spark, shop)
    assert re.search(
        r"hashpartitioning\(customer_id.*REPARTITION_BY_NUM",
        get_physical_plan(favourites_df),
    )
    assert_matches_sql(
        favourites_df, connect_duckdb(shop), load_sql("customer_favourites")
    )
