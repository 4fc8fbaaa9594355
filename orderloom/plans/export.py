"""Export a denormalized order table for drill-down analysis of the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import completion_days
from orderloom.schema import ORDER, ORDER_COLUMNS, Table
from orderloom.session import fits_one_task, repartition_small_scan, estimate_task_count
from orderloom.sources.store import TableStore
from orderloom.sources.warehouse import Warehouse

ORDER_DETAILS = Table(
    "order_details",
    {
        **ORDER_COLUMNS,
        "customer_id": "bigint",
        "customer_name": "string",
        "craftsman_id": "bigint",
        "craftsman_name": "string",
        "product_id": "bigint",
        "product_name": "string",
        "product_type": "string",
        "product_price": "decimal(12,2)",
        "diff_order_date": "int",
        "report_period": "string",
    },
    partition_column="report_period",
)


def export_order_details(store: TableStore, warehouse: Warehouse) -> str:
    """Publish the fully joined orders, replacing the last export, and return the output path.

    The output is partitioned by creation month, with undated orders in the ``unknown`` partition.
    """
    orders_df = repartition_small_scan(warehouse.orders, ORDER.id_column)
    joined_df = warehouse.with_orders(orders_df).detailed()
    details_df = joined_df.withColumns(
        {
            "diff_order_date": completion_days(),
            "report_period": F.expr(ORDER.table.partition_sql),
        }
    )
    row_count = warehouse.orders.count()
    if not fits_one_task(row_count):
        # Repeated strings compress well, so size write tasks by row count, not compressed bytes.
        num_partitions = estimate_task_count(store.spark, row_count)
        details_df = details_df.repartitionByRange(
            num_partitions, "report_period", ORDER.id_column
        )
    store.publish(store.write(ORDER_DETAILS, details_df, about_rows=row_count))
    return store.locations()[ORDER_DETAILS.name][0]


def order_detail_export(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Export the star schema as a denormalized table partitioned by month, and read it back."""
    store = TableStore.at(spark, store_dir)
    export_order_details(store, Warehouse.read(spark, data_dir))
    return store.read(ORDER_DETAILS)
