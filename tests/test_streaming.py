"""Tests that streaming and batch results match regardless of batching, arrival order or restarts."""

import random
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderloom.catalog import discover_queries
from orderloom.schema import CUSTOMER, ORDER, PRODUCT, SRC1_ORDERS
from orderloom.sources.feeds import FEEDS
from orderloom.sources.store import MissingTable, TableStore
from orderloom.sources.warehouse import create_shallow_clone
from orderloom.specs import load_sql
from orderloom.streaming import feeds
from orderloom.streaming.follow import find_affected_customers
from orderloom.streaming.repeats import deduplicate_arrow_batches
from orderloom.streaming.runner import STATE_SETTINGS, read_stream
from tests.awkward import generate_edge_case_tables
from tests.support import (
    TABLES,
    assert_matches_sql,
    customer,
    connect_duckdb,
    order,
    get_physical_plan,
    product,
    values,
    write_file,
)

QUERIES = discover_queries()


def write_incremental_batches(input_dir, streamed_tables, parts):
    """Write the static tables, then add one part file to each streamed table per iteration."""
    table_rows = generate_edge_case_tables(seed=4)
    for name in table_rows.keys() - streamed_tables:
        write_file(input_dir / f"{name}.parquet", TABLES[name], table_rows[name])
    for seed, name in enumerate(sorted(streamed_tables)):
        table_rows[name] = random.Random(seed).sample(
            table_rows[name], len(table_rows[name])
        )
    for part in range(parts):
        for name in streamed_tables:
            path = input_dir / f"{name}.parquet" / f"part-{part}.parquet"
            write_file(path, TABLES[name], table_rows[name][part::parts])
        yield part


def delete_last_commit(store):
    """Delete each checkpoint's last commit to simulate a crash between batch output and commit."""
    commit_dirs = list(Path(store.root).glob("_streams/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(path.name) for path in commit_dir.glob("[0-9]*"))
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def results_after_each_batch(store, input_dir, query_name, streamed_tables):
    """Yield the query result after each of two input batches, forcing a replay on restart."""
    for part in write_incremental_batches(input_dir, streamed_tables, parts=2):
        if part:
            delete_last_commit(store)
        yield QUERIES[query_name](store.spark, str(input_dir), store_dir=store.root)


@pytest.mark.parametrize(
    ("name", "streamed", "sql"),
    [
        ("stream_source_union", {feed.orders.name for feed in FEEDS}, "source_union"),
        ("stream_order_customer_join", {"ext_orders", "ext_customers"}, None),
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(store, tmp_path, name, streamed, sql):
    *_, result_df = results_after_each_batch(store, tmp_path, name, streamed)
    assert_matches_sql(result_df, connect_duckdb(tmp_path), load_sql(sql or name))
    assert all(
        store.spark.conf.get(setting, None) is None for setting in STATE_SETTINGS
    )


def test_feed_joins_use_adaptive_execution_for_skew_handling(
    spark, store, awkward, monkeypatch
):
    batch_plans = []
    original_complete_feed = feeds.complete_feed

    def spy_complete_feed(*args):
        df = original_complete_feed(*args)
        batch_plans.append(get_physical_plan(df.distinct()))
        return df

    monkeypatch.setattr(feeds, "complete_feed", spy_complete_feed)
    for query in feeds.start_feed_joins(store, awkward):
        query.awaitTermination()
    assert len(batch_plans) == len(FEEDS)
    assert all(
        plan.startswith("AdaptiveSparkPlan") and "Arrow" not in plan
        for plan in batch_plans
    )


def test_change_detection_returns_only_affected_customers(spark, tables):
    orders = [
        order(n, f"2024-0{1 + n // 4}-10", customer=n, product=1 + n // 5)
        for n in range(6)
    ]
    dimensions = {
        "d_customer": map(customer, range(6)),
        "d_product": [product(1), product(2)],
    }
    store = create_shallow_clone(spark, tables(f_order=orders, **dimensions))
    store.publish(store.write(ORDER.table, store.read(ORDER.table)))
    snapshot = store.reopened()

    january_df = store.read(ORDER.table, ["2024-01"]).filter("order_id != 1")
    january_df = january_df.withColumn(
        "load_dttm", F.expr("load_dttm + INTERVAL 1 DAY")
    )
    store.publish(
        store.write(ORDER.table, january_df, ["2024-01"]),
        store.write(
            PRODUCT.table, store.read(PRODUCT.table).replace("product 2", "lamp")
        ),
        store.write(
            CUSTOMER.table, store.read(CUSTOMER.table).replace("3 Kiln Lane", None)
        ),
    )
    assert values(find_affected_customers(snapshot, store)) == [(1,), (3,), (5,)]
    assert values(snapshot.not_in(store, ORDER.table), "order_id") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_deduplicates_within_partition_before_shuffle(spark, awkward):
    orders_df = TableStore(spark, awkward).read(SRC1_ORDERS)
    assert (
        values(deduplicate_arrow_batches(orders_df))
        == values(orders_df.distinct())
        != values(orders_df)
    )


def test_read_stream_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(MissingTable):
        read_stream(spark, str(tmp_path), ORDER.table)
