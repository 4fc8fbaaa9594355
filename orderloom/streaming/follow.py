"""Incremental refresh of the report and daily revenue, driven by the load's commits to the store.

The stream reads the store's commit manifests. A load rewrites whole files, so each micro-batch
diffs the removed files against the added ones and recomputes the affected customers or days. Change
detection does not rely on load timestamps, so it also picks up corrections and deletes.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom import defaults
from orderloom.operators.joins import broadcast_if_small, materialize_lookup, union_all
from orderloom.plans.delta import find_affected_orders
from orderloom.plans.load import run_load
from orderloom.plans.progress import REPORT_RESET, get_pending_load_time
from orderloom.plans.report import write_customers
from orderloom.plans.report_rows import build_report_rows
from orderloom.schema import (
    CRAFTSMAN,
    CUSTOMER,
    ORDER,
    PRODUCT,
    REPORT,
    REPORT_KEY,
    REPORT_REJECTS,
    REPORT_VALUES,
    WAREHOUSE_TABLES,
    Entity,
    Table,
)
from orderloom.session import checkpoint_frame
from orderloom.sources.feeds import read_extract
from orderloom.sources.manifest import manifest_pattern
from orderloom.sources.store import TableStore, collect_partition_values
from orderloom.sources.warehouse import Warehouse, join_dimension, create_shallow_clone
from orderloom.streaming.reports import DAILY_REVENUE, add_to_totals
from orderloom.streaming.runner import (
    UNLIMITED_FILE_AGE,
    TriggerOptions,
    build_version_progress,
    start_foreach_batch,
    get_last_seen_version,
)

REPORT_JOB = "report_follow"
REVENUE_JOB = "daily_revenue_follow"
DATE_COLUMN = "order_created_date"


def _diff_snapshots(
    before: TableStore, after: TableStore, entity: Entity, columns: Sequence[str] = ()
) -> DataFrame:
    """Diff two snapshots on ``columns``, defaulting to all columns except the load timestamp.

    Files shared by both snapshots are skipped.
    """
    table = entity.table
    removed = before.not_in(after, table).withColumn("change", F.lit(-1))
    added = after.not_in(before, table).withColumn("change", F.lit(1))
    diff_columns = list(columns) or [
        name for name in table.columns if name != "load_dttm"
    ]
    changes = (
        removed.unionByName(added)
        .groupBy(diff_columns)
        .agg(F.sum("change").alias("change"))
    )
    return changes.filter(F.col("change") != 0)


def find_affected_customers(before: TableStore, after: TableStore) -> DataFrame:
    """Return the ids of customers whose dimension row, orders, craftsmen or products changed."""
    changed_ids = {
        dimension: checkpoint_frame(
            _diff_snapshots(before, after, dimension)
            .select(dimension.id_column)
            .distinct()
        )
        for dimension in (CRAFTSMAN, PRODUCT)
    }
    affected_dfs = [
        _diff_snapshots(before, after, entity) for entity in (CUSTOMER, ORDER)
    ]
    affected_dfs.append(find_affected_orders(after.read(ORDER.table), changed_ids))
    return union_all(df.select("customer_id") for df in affected_dfs).distinct()


def catch_up(store: TableStore) -> None:
    """Refresh the report and record the processed store version in the same commit.

    Nothing is committed while a load is incomplete or if the warehouse is unchanged, so the
    report's own commits do not trigger further ones.
    """
    if get_pending_load_time(store) is not None:
        return
    last_version = get_last_seen_version(store, REPORT_JOB)
    warehouse = Warehouse.of(store)
    if last_version and last_version >= store.progress.get(REPORT_RESET, 0):
        before = TableStore(store.spark, store.root, last_version)
        if all(store.same_files(before, table) for table in WAREHOUSE_TABLES):
            return
        customer_ids = checkpoint_frame(find_affected_customers(before, store))
    else:
        id_sources = (
            warehouse.customers,
            store.read(REPORT),
            store.read(REPORT_REJECTS),
        )
        customer_ids = checkpoint_frame(
            union_all(df.select("customer_id") for df in id_sources).distinct()
        )
    customer_ids = broadcast_if_small(customer_ids, customer_ids.count())
    versions = write_customers(
        store, build_report_rows(warehouse, customer_ids, stamps=False), customer_ids
    )
    store.publish(*versions, progress=build_version_progress(store, REPORT_JOB))


def find_affected_days(before: TableStore, after: TableStore) -> DataFrame:
    """Return the creation dates of orders whose aggregation inputs or product changed."""
    changed_product_ids = checkpoint_frame(
        _diff_snapshots(before, after, PRODUCT).select("product_id").distinct()
    )
    affected_orders = find_affected_orders(
        after.read(ORDER.table), {PRODUCT: changed_product_ids}
    )
    input_columns = (DATE_COLUMN, "product_id", "order_status")
    affected_dfs = (
        _diff_snapshots(before, after, ORDER, input_columns),
        affected_orders,
    )
    return union_all(df.select(DATE_COLUMN) for df in affected_dfs).dropna().distinct()


def catch_up_revenue(store: TableStore) -> None:
    """Refresh ``daily_revenue`` in the same way as ``catch_up``, recomputing only affected days."""
    if get_pending_load_time(store) is not None:
        return
    totals = store.read(DAILY_REVENUE)
    if last_version := get_last_seen_version(store, REVENUE_JOB):
        before = TableStore(store.spark, store.root, last_version)
        if all(store.same_files(before, entity.table) for entity in (ORDER, PRODUCT)):
            return
        days = materialize_lookup(find_affected_days(before, store))
        orders = store.read(
            ORDER.table, collect_partition_values(days, ORDER.table)
        ).join(days, DATE_COLUMN, "semi")
        unchanged_totals = totals.join(days, DATE_COLUMN, "anti")
    else:
        orders = store.read(ORDER.table)
        unchanged_totals = totals.limit(0)
    sales = join_dimension(orders, store.read(PRODUCT.table), PRODUCT)
    version = store.write(DAILY_REVENUE, add_to_totals(unchanged_totals, sales))
    store.publish(version, progress=build_version_progress(store, REVENUE_JOB))


def start_incremental_refresh(
    store: TableStore,
    trigger: TriggerOptions = TriggerOptions(),
    tables: Sequence[Table] = (REPORT,),
) -> StreamingQuery:
    """Incrementally refresh ``tables`` (report, daily revenue or both) to match a full rebuild.

    If a micro-batch and a load commit concurrently, one of them fails and must be restarted.
    """
    refresh_fns = [
        {REPORT: catch_up, DAILY_REVENUE: catch_up_revenue}[table] for table in tables
    ]
    reject_tables = [REPORT_REJECTS] if REPORT in tables else []
    store.create_missing(*WAREHOUSE_TABLES, *tables, *reject_tables)
    reader = store.spark.readStream.schema("version bigint").option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    commits = reader.json(manifest_pattern(store.root))

    def refresh_tables(_batch: DataFrame, _batch_id: int) -> None:
        for refresh_fn in refresh_fns:
            refresh_fn(store.reopened())

    # Each table selection has its own checkpoint, so a newly added table need not wait for a load.
    job = "_".join([*(table.name for table in tables), "follow"])
    return start_foreach_batch(commits, store, job, refresh_tables, trigger)


def with_change_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ``after`` report without ids, adding ``action``: inserted, changed or unchanged."""
    values = F.struct(*REPORT_VALUES)
    action = (
        F.when(F.isnull("earlier"), "inserted")
        .when(values == F.col("earlier"), "unchanged")
        .otherwise("changed")
    )
    previous = before.select(*REPORT_KEY, values.alias("earlier"))
    joined = after.join(previous, list(REPORT_KEY), "left")
    return joined.select(*REPORT_VALUES, action.alias("action"))


def stream_mart_follow_load(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = defaults.LOAD_TIME,
    store_dir: str | None = None,
) -> DataFrame:
    """Run a load on a warehouse clone and return the refreshed report with change actions."""
    store = create_shallow_clone(spark, data_dir, store_dir)
    start_incremental_refresh(store).awaitTermination()
    store = store.reopened()
    before = store.read(REPORT)
    run_load(store, read_extract(spark, data_dir), run_time)
    start_incremental_refresh(store).awaitTermination()
    return with_change_actions(before, store.reopened().read(REPORT))


def stream_revenue_follow_load(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = defaults.LOAD_TIME,
    store_dir: str | None = None,
) -> DataFrame:
    """Run a load on a warehouse clone and return the refreshed totals per day and category."""
    store = create_shallow_clone(spark, data_dir, store_dir)
    start_incremental_refresh(store, tables=[DAILY_REVENUE]).awaitTermination()
    run_load(store.reopened(), read_extract(spark, data_dir), run_time)
    start_incremental_refresh(
        store.reopened(), tables=[DAILY_REVENUE]
    ).awaitTermination()
    return store.reopened().read(DAILY_REVENUE)
