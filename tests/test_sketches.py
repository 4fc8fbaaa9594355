"""Tests that compare sketch estimates and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderloom.analytics import sketches
from orderloom.quality.audit import mart_audit_sample, sample_periods
from orderloom.specs import load_sql
from tests.support import connect_duckdb, values

DATED_SALES = f"(FROM ({load_sql('sales')}) WHERE month IS NOT NULL)"


def test_active_customer_estimates_are_within_five_percent(spark, folder):
    exact_counts = connect_duckdb(folder).sql(f"""
        WITH sales AS {DATED_SALES}
        SELECT
            cell.product_type, cell.report_period,
            count(*) FILTER (sales.month = cell.month),
            count(DISTINCT customer_id) FILTER (sales.month = cell.month),
            count(DISTINCT customer_id)
        FROM (SELECT DISTINCT product_type, month, report_period FROM sales) AS cell
        JOIN sales ON sales.product_type IS NOT DISTINCT FROM cell.product_type
            AND sales.month BETWEEN cell.month - INTERVAL 11 MONTH AND cell.month
        GROUP BY ALL
    """)
    expected = {
        row[:3]: pytest.approx(row[3:], rel=0.05, abs=2)
        for row in exact_counts.fetchall()
    }
    estimates = values(sketches.approx_active_customers(spark, folder))
    assert len(estimates) == len(expected)
    assert {row[:3]: row[3:] for row in estimates} == expected


def test_large_sketches_merge_and_ignore_duplicates(spark):
    sales_df = spark.range(300_000).select(
        (F.col("id") % 200_000).alias("customer_id"),
        F.make_date(F.lit(2024), F.col("id") % 3 + 1, F.lit(5)).alias(
            "order_created_date"
        ),
        F.lit("toys").alias("product_type"),
    )
    estimates, estimates_with_duplicates = (
        values(sketches.trailing_buyers(sketches.buyer_summaries(df)).drop("orders"))
        for df in (sales_df, sales_df.union(sales_df).repartition(5))
    )
    assert estimates == estimates_with_duplicates
    assert estimates[-1][2:] == pytest.approx((100_000, 200_000), rel=0.05)


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    exact_values = connect_duckdb(folder).sql(f"""
        SELECT product_type, report_period, measure, list(value ORDER BY value)
        FROM (SELECT *, product_price AS price FROM {DATED_SALES})
        UNPIVOT (value FOR measure IN (days, price))
        GROUP BY ALL
    """)
    groups = {row[:3]: row[3] for row in exact_values.fetchall()}
    for row in sketches.approx_completion_quantiles(spark, folder).collect():
        group = groups.pop(row[:3])
        assert row.value_count == len(group) and row.p50 <= row.p90 <= row.p99
        for name, quantile in sketches.QUANTILES.items():
            ranks = range(
                bisect_left(group, row[name]) + 1, bisect_right(group, row[name]) + 1
            )
            assert any(
                abs(rank - quantile * len(group)) <= len(group) / 100 + 1
                for rank in ranks
            )
    assert not groups


def assert_heavy_keys(heavy_hitters_df, orders_df):
    estimates = {row[:2]: row[2:] for row in heavy_hitters_df.collect()}
    assert len(estimates) == heavy_hitters_df.count()
    for column in ("customer_id", "craftsman_id", "product_id"):
        counts = Counter(orders_df.select(column).toArrow()[0].to_pylist())
        total = counts.total()
        for key, count in counts.items():
            if (column, key) in estimates:
                estimate, reported_total = estimates.pop((column, key))
                assert count >= total * 0.004 and reported_total == total
                assert estimate == pytest.approx(count, abs=total * 0.001)
            else:
                assert count < total * 0.005
    assert not estimates


def test_finds_heavy_hitters_in_warehouse(spark, folder):
    orders_df = spark.read.parquet(f"{folder}/f_order.parquet")
    assert_heavy_keys(sketches.approx_heavy_keys(spark, folder), orders_df)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    orders_df = spark.range(400_000, numPartitions=5).select(
        F.when(row_id % 200 == 0, -1).otherwise(row_id).alias("customer_id"),
        F.when(row_id < 2000, -1)
        .when(row_id < 3599, -2)
        .otherwise(row_id)
        .alias("craftsman_id"),
        (row_id % 200).alias("product_id"),
    )
    assert_heavy_keys(sketches.find_heavy_hitters(orders_df), orders_df)


def test_audit_sample_is_deterministic_and_uniform(spark):
    report_df = spark.range(40_000).select(
        (F.col("id") % 40).cast("string").alias("report_period"),
        F.floor(F.col("id") / 40).alias("customer_id"),
        F.col("id").alias("customer_paid_money"),
        F.lit(1).alias("count_order"),
    )
    sample = values(sample_periods(report_df))
    assert values(sample_periods(report_df.repartition(3))) == sample
    assert values(sample_periods(report_df, seed=1)) != sample
    quartile_counts = Counter(customer_id // 250 for _, customer_id, *_ in sample)
    assert sorted(quartile_counts.values()) == pytest.approx([500] * 4, abs=70)
