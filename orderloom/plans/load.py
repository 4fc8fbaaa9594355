"""The warehouse load: unify the feeds, merge the dimensions, then merge the orders.

The load commits twice: first the three dimensions and the staged rows, then the fact table, so an
order never references a dimension row that is not yet stored. Each commit records its run time in
the store, which lets a restarted load skip completed stages.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import defaults
from orderloom.functions.dates import stamp
from orderloom.operators.joins import build_id_bitmaps, union_all
from orderloom.operators.merge import MergeConflict, MergeOptions, with_merge_actions
from orderloom.plans.dimensions import write_dimension
from orderloom.plans.orders import (
    competing_orders,
    incoming_orders,
    with_warehouse_ids,
    write_orders,
)
from orderloom.plans.progress import (
    PipelineStage,
    validate_run_time,
    get_pending_load_time,
)
from orderloom.schema import (
    DIMENSIONS,
    NATURAL_ORDER_KEY,
    ORDER,
    STAGED_ORDERS,
    UNIFIED_COLUMNS,
    WAREHOUSE_TABLES,
    Entity,
)
from orderloom.session import checkpoint_frame, run_in_parallel, create_small_dataframe
from orderloom.sources.feeds import Extract, read_extract, unify_feeds
from orderloom.sources.store import TableStore
from orderloom.sources.warehouse import Warehouse, create_shallow_clone


def load_dimensions(
    store: TableStore,
    extract: Extract,
    run_time: datetime,
    options: MergeOptions = MergeOptions(),
) -> None:
    """Run the first load stage: publish the staged rows and the three merged dimensions."""
    validate_run_time(store, run_time)
    store.create_missing(*WAREHOUSE_TABLES)
    staged_version = store.write(STAGED_ORDERS, unify_feeds(extract))
    staged_df = store.preview(STAGED_ORDERS, staged_version)
    tasks = (
        partial(write_dimension, store, staged_df, dim, run_time, options)
        for dim in DIMENSIONS
    )
    dim_versions = run_in_parallel(store.spark, *tasks)
    store.publish(
        staged_version, *dim_versions, progress=PipelineStage.DIMENSIONS.done(run_time)
    )


def finish_load(store: TableStore, options: MergeOptions = MergeOptions()) -> None:
    """Run the second load stage, if pending: merge the staged orders into the fact table."""
    run_time = get_pending_load_time(store)
    if run_time is None:
        return
    select_orders = competing_orders if options.strict else incoming_orders
    source_df = select_orders(
        store.read(STAGED_ORDERS), Warehouse.of(store), all_known=True
    )
    orders_version = write_orders(store, source_df, run_time, options)
    store.publish(orders_version, progress=PipelineStage.ORDERS.done(run_time))


def run_load(
    store: TableStore,
    extract: Extract,
    run_time: datetime,
    options: MergeOptions = MergeOptions(),
) -> None:
    """Load ``extract`` into the store's warehouse, creating the warehouse if it does not exist.

    An interrupted load is completed first, and resubmitting a run is a no-op. A run time earlier
    than the last one is rejected, since the incremental report would miss those load timestamps.
    """
    finish_load(store, options)
    if PipelineStage.ORDERS.last_run(store) != run_time:
        load_dimensions(store, extract, run_time, options)
        finish_load(store, options)


def reconcile_row_counts(
    before: Warehouse, after: Warehouse, run_time: datetime
) -> DataFrame:
    """Return each table's row counts before and after a load, with insert and update counts.

    Ids are compared as bitmaps, falling back to a join on id for tables with duplicate or null ids.
    """
    stamped = F.col("load_dttm") == stamp(run_time)

    def reconcile_table(entity: Entity) -> DataFrame:
        count_args = (
            before.rows(entity),
            after.rows(entity),
            entity.id_column,
            stamped,
        )
        totals_df = checkpoint_frame(_row_counts_from_bitmaps(*count_args))
        if not totals_df.first().exact:
            totals_df = _row_counts_from_ids(*count_args)
        return totals_df.drop("exact").select(
            F.lit(entity.table.name).alias("table_name"), "*"
        )

    tasks = (partial(reconcile_table, entity) for entity in (*DIMENSIONS, ORDER))
    return union_all(run_in_parallel(after.orders.sparkSession, *tasks))


def _row_counts_from_bitmaps(
    before_df: DataFrame, after_df: DataFrame, id_column: str, stamped: Column
) -> DataFrame:
    """Compute row counts from id bitmaps; ``exact`` is true if all ids are unique and non-null."""
    old_df = build_id_bitmaps(before_df, id_column, "old_rows", existed=F.lit(True))
    new_df = build_id_bitmaps(
        after_df, id_column, "new_rows", stored=F.lit(True), stamped=stamped
    )

    def count_ids(bitmap_expr: str) -> Column:
        return F.sum(F.bit_count(F.expr(bitmap_expr)))

    totals_df = _aggregate_totals(
        new_df.join(old_df, "word", "full").fillna(0),
        rows_before=F.sum("old_rows"),
        rows_inserted=count_ids("stored & ~existed"),
        rows_updated=count_ids("stamped & existed"),
        rows_after=F.sum("new_rows"),
        distinct_ids=count_ids("stored"),
        old_ids=count_ids("existed"),
    )
    is_exact = F.expr("rows_before = old_ids AND rows_after = distinct_ids")
    return totals_df.withColumn("exact", is_exact).drop("old_ids")


def _row_counts_from_ids(
    before_df: DataFrame, after_df: DataFrame, id_column: str, stamped: Column
) -> DataFrame:
    old_ids_df = before_df.select(id_column, F.lit(True).alias("existed"))
    counts = (F.count("*").alias("stored"), F.count_if(stamped).alias("stamped"))
    return _aggregate_totals(
        after_df.groupBy(id_column).agg(*counts).join(old_ids_df, id_column, "full"),
        rows_before=F.count("existed"),
        rows_inserted=F.sum(F.when(F.isnull("existed"), F.col("stored"))),
        rows_updated=F.sum(F.when(F.col("existed"), F.col("stamped"))),
        rows_after=F.sum("stored"),
        distinct_ids=F.count("stored"),
    )


def _aggregate_totals(df: DataFrame, **metrics: Column) -> DataFrame:
    return df.agg(
        *(F.zeroifnull(metric).alias(name) for name, metric in metrics.items())
    )


def strict_load(store: TableStore, extract: Extract, run_time: datetime) -> DataFrame:
    """Load with strict MERGE semantics, and return the stored orders joined to their dimensions.

    On a merge conflict, the load stops and returns a single row with the ``failed_table`` and its
    ``conflict_rows``: the number of target rows matched by multiple source rows.
    """
    conflict_schema = "failed_table string, conflict_rows bigint"
    conflicts = []
    try:
        run_load(store, extract, run_time, MergeOptions(strict=True))
    except MergeConflict as conflict:
        conflicts.append((conflict.table, conflict.stored_rows))
    orders_df = Warehouse.of(store).detailed("left").filter(F.lit(not conflicts))
    return create_small_dataframe(store.spark, conflicts, conflict_schema).unionByName(
        orders_df.select(*UNIFIED_COLUMNS, "load_dttm"), allowMissingColumns=True
    )


def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = defaults.LOAD_TIME,
    store_dir: str | None = None,
) -> DataFrame:
    """Load the extract in ``data_dir`` into a shallow clone of its warehouse.

    Returns every order after the load, with its natural keys and merge action.
    """
    store = create_shallow_clone(spark, data_dir, store_dir)
    before_df = store.read(ORDER.table)
    run_load(store, read_extract(spark, data_dir), run_time)

    warehouse = Warehouse.of(store)
    source_df = with_warehouse_ids(store.read(STAGED_ORDERS), warehouse)
    orders_df = with_merge_actions(
        before_df, warehouse.orders, source_df, ORDER, run_time
    )
    orders_df = warehouse.with_orders(orders_df).detailed("left")
    return orders_df.select(
        "order_id", *NATURAL_ORDER_KEY, *ORDER.attributes, "load_dttm", "action"
    )


def warehouse_initial_load(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = defaults.LOAD_TIME,
    store_dir: str | None = None,
) -> DataFrame:
    """Build a warehouse from the extract alone, and return its fully joined orders."""
    store = TableStore.at(spark, store_dir)
    run_load(store, read_extract(spark, data_dir), run_time)
    orders_df = Warehouse.of(store).detailed()
    return orders_df.select(*UNIFIED_COLUMNS, "load_dttm")


def warehouse_load_strict(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.LOAD_TIME
) -> DataFrame:
    """Return strict load results for both an empty warehouse and a clone of the existing one."""
    extract = read_extract(spark, data_dir)
    targets = {
        "empty": TableStore.at(spark, None),
        "given": create_shallow_clone(spark, data_dir),
    }
    tasks = (
        partial(strict_load, store, extract, run_time) for store in targets.values()
    )
    results = zip(targets, run_in_parallel(spark, *tasks))
    return union_all(
        df.select(F.lit(name).alias("target"), "*") for name, df in results
    )


def warehouse_load_changed_only(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = defaults.LOAD_TIME,
    store_dir: str | None = None,
) -> DataFrame:
    """Load an extract, timestamping only new or changed rows, and return row counts per table."""
    store = create_shallow_clone(spark, data_dir, store_dir)
    before = Warehouse.of(store)
    run_load(
        store, read_extract(spark, data_dir), run_time, MergeOptions(only_changed=True)
    )
    return reconcile_row_counts(before, Warehouse.of(store), run_time)


def warehouse_load_restart(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.LOAD_TIME
) -> DataFrame:
    """Simulate recovery on a clone: interrupt, resume and resubmit a load; return row counts."""
    extract = read_extract(spark, data_dir)
    store = create_shallow_clone(spark, data_dir)
    before = Warehouse.of(store)
    load_dimensions(store, extract, run_time)
    run_load(store.reopened(), extract, run_time)
    run_load(store.reopened(), extract, run_time)
    return reconcile_row_counts(before, Warehouse.of(store.reopened()), run_time)
