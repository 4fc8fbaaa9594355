"""Validate unified source rows and quarantine those that fail."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.rows import concat_matching_labels
from orderloom.functions.status import LIFECYCLE
from orderloom.schema import DIMENSIONS, UNIFIED_COLUMNS, Table
from orderloom.session import checkpoint_frame, run_in_parallel
from orderloom.sources.feeds import read_extract, unify_feeds
from orderloom.sources.store import TableStore

CLEAN_ORDERS = Table("clean_orders", UNIFIED_COLUMNS)
QUARANTINED_ORDERS = Table(
    "quarantined_orders", UNIFIED_COLUMNS | {"reasons": "string"}
)

TIMELINE_CHECKS = {
    "completed_before_created": "order_completion_date < order_created_date",
    "done_without_completion": "order_status = 'done' AND order_completion_date IS NULL",
}
# Maps each quarantine reason to its failure condition. Reasons are reported in this order.
QUARANTINE_RULES = {
    "missing_key": " OR ".join(
        f"{name} IS NULL" for dim in DIMENSIONS for name in dim.key
    ),
    "missing_created_date": "order_created_date IS NULL",
    "missing_report_field": (
        "customer_address IS NULL OR customer_birthday IS NULL OR product_type IS NULL"
    ),
    "bad_price": "product_price <= 0",
    "unknown_status": f"order_status IS NULL OR order_status NOT IN {LIFECYCLE}",
    **TIMELINE_CHECKS,
}


def publish_validated(store: TableStore, df: DataFrame) -> None:
    """Publish valid rows to the clean table and quarantine the rest with all failure reasons."""
    checked_df = checkpoint_frame(
        df.withColumn("reasons", concat_matching_labels(QUARANTINE_RULES))
    )
    is_valid = F.col("reasons") == ""
    versions = run_in_parallel(
        store.spark,
        partial(store.write, CLEAN_ORDERS, checked_df.filter(is_valid)),
        partial(store.write, QUARANTINED_ORDERS, checked_df.filter(~is_valid)),
    )
    store.publish(*versions)


def source_validation(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the rows that would be dropped, be rejected or distort the report."""
    store = TableStore.at(spark, store_dir)
    publish_validated(store, unify_feeds(read_extract(spark, data_dir)))
    return store.read(QUARANTINED_ORDERS)
