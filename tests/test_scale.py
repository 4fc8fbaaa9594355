"""Tests for physical plans with auto-broadcast disabled and a third of the orders on one key."""

import re

import pytest
from pyspark.sql import functions as F

from orderloom.analytics.craftsmen import network_rank
from orderloom.analytics.customers import favourites
from orderloom.analytics.fulfilment import overdue_orders
from orderloom.catalog import discover_queries
from orderloom.defaults import AS_OF, LOAD_TIME
from orderloom.operators.merge import upsert
from orderloom.plans import report_rows
from orderloom.plans.delta import (
    DIMENSION_TIMESTAMP_COLUMNS,
    INITIAL_WATERMARK,
    delta_orders,
    find_affected_orders,
)
from orderloom.plans.orders import get_latest_order_states, with_warehouse_ids
from orderloom.plans.report_rows import outline
from orderloom.schema import DIMENSIONS, ORDER, PRODUCT
from orderloom.session import checkpoint_frame
from orderloom.sources.feeds import union_feeds, read_extract
from orderloom.sources.warehouse import Warehouse
from tests.support import assert_plan_scales, get_physical_plan, settings

# Spark defaults, with size thresholds scaled down to suit the sample dataset.
NO_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


@pytest.fixture
def lopsided(spark, sample):
    warehouse = Warehouse.read(spark, sample)
    sample_row = warehouse.joined(*DIMENSIONS).first()
    skewed_columns = {
        name: F.when(F.col("order_id") % 3 == bucket, sample_row[name]).otherwise(
            F.col(name)
        )
        for bucket, name in enumerate(dimension.id_column for dimension in DIMENSIONS)
    }
    with settings(spark, NO_BROADCASTS):
        yield warehouse.with_orders(
            warehouse.orders.repartition(4).withColumns(skewed_columns)
        )


def count_skew_joins(df):
    df.collect()
    return get_physical_plan(df).count("SortMergeJoin(skew=true)")


def test_delta_orders_uses_skew_joins_for_all_dimensions(lopsided):
    delta_df = delta_orders(lopsided, INITIAL_WATERMARK)
    max_timestamp = F.max(
        F.greatest("load_dttm", *DIMENSION_TIMESTAMP_COLUMNS.values())
    )
    assert count_skew_joins(delta_df.groupBy("customer_id").agg(max_timestamp)) == 3


def test_find_affected_orders_uses_skew_joins_for_all_dimensions(lopsided):
    changed_dimensions = {
        dimension: lopsided.rows(dimension) for dimension in DIMENSIONS
    }
    assert (
        count_skew_joins(find_affected_orders(lopsided.orders, changed_dimensions)) == 3
    )


def test_report_uses_skew_joins_for_sales(lopsided, monkeypatch):
    skew_join_counts = []

    def checkpoint_spy(sales_df):
        skew_join_counts.append(count_skew_joins(sales_df))
        return checkpoint_frame(sales_df)

    monkeypatch.setattr(report_rows, "written_out", checkpoint_spy)
    assert_plan_scales(report_rows.build_report_rows(lopsided))
    assert skew_join_counts == [2]


def test_feed_uses_skew_join_for_hot_master_data_key(spark, sample, lopsided):
    extract = read_extract(spark, sample)
    hot_key = extract["ext_customers"].first().customer_id
    skewed_customer_id = F.when(F.col("order_id") % 3 == 0, hot_key).otherwise(
        F.col("order_id")
    )
    orders_df = lopsided.orders.withColumn("customer_id", skewed_customer_id)
    columns = (
        "order_id",
        "order_created_date",
        "order_status",
        "product_id",
        "customer_name",
    )
    assert (
        count_skew_joins(union_feeds({**extract, "ext_orders": orders_df}, columns))
        >= 1
    )


def test_id_lookup_uses_skew_joins_for_all_natural_keys(lopsided):
    df = checkpoint_frame(lopsided.joined(*DIMENSIONS).repartition(8))
    resolved_df = with_warehouse_ids(df, lopsided).select(*ORDER.details)
    assert count_skew_joins(resolved_df) == 3


def test_upsert_uses_skew_join_for_hot_target_key(lopsided):
    sample_row = lopsided.orders.filter("order_created_date IS NOT NULL").first()
    is_duplicate = F.col("order_id") % 3 == 0
    target_df = lopsided.orders.withColumns(
        {
            name: F.when(is_duplicate, sample_row[name]).otherwise(F.col(name))
            for name in ORDER.key
        }
    )
    source_df = checkpoint_frame(get_latest_order_states(target_df, ORDER.key))
    merged_df = upsert(target_df, source_df, ORDER, LOAD_TIME, last_id=10**9)
    assert count_skew_joins(merged_df) >= 1
    assert_plan_scales(merged_df)


@pytest.mark.parametrize(
    "name",
    [
        "order_anomaly_scores",
        "completion_time_model",
        "overdue_open_orders",
        "completion_time_percentiles",
        "craftsman_recommendations",
    ],
)
def test_joins_on_low_cardinality_keys_are_broadcast(spark, awkward, inner_plans, name):
    plans = "\n".join(
        [get_physical_plan(discover_queries()[name](spark, awkward)), *inner_plans]
    )
    join_pattern = r"Join \[[^\]]*\b(product_type|category|price_band|season|shelf)#"
    assert re.search(f"BroadcastHash{join_pattern}", plans)
    assert not re.search(f"(SortMerge|ShuffledHash){join_pattern}", plans)


@pytest.mark.parametrize("job", [outline, favourites])
def test_orders_are_aggregated_before_customer_join(lopsided, job):
    assert count_skew_joins(job(lopsided)) == 2


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample, inner_plans):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        result_df = overdue_orders(Warehouse.read(spark, sample).joined(PRODUCT), AS_OF)
        plan = "\n".join([get_physical_plan(result_df), *inner_plans])
    assert "product_description" not in plan
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(order_status,done\)", plan)


def test_network_rank_limits_task_count_for_small_graph(spark):
    orders_df = spark.range(100).selectExpr(
        "id % 10 AS craftsman_id", "id % 30 AS customer_id"
    )
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "ranking")
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        network_rank(orders_df, iterations=2)
    sc.setLocalProperty("spark.jobGroup.id", None)

    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("ranking"))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numCompletedTasks for stage in stages if stage) < 200
