"""Reconstruct the SCD Type 2 history of addresses and birthdays, which the load overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import is_dated
from orderloom.functions.rows import all_not_null
from orderloom.operators.joins import union_all
from orderloom.operators.merge import max_per_group
from orderloom.schema import CRAFTSMAN, CUSTOMER, ORDER, Entity
from orderloom.sources.feeds import FEEDS
from orderloom.sources.store import TableStore


def build_scd2_history(snapshots_df: DataFrame, dimension: Entity) -> DataFrame:
    """Build a dimension's SCD Type 2 history from the attribute snapshots recorded on orders.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive. Snapshots are first deduplicated to
    one per key and day, which bounds each window partition by the number of days.
    """
    daily_key = [*dimension.key, "order_created_date"]
    attributes = F.struct(*dimension.attributes)
    window = Window.partitionBy(*dimension.key).orderBy("order_created_date")
    return (
        max_per_group(
            snapshots_df.filter(all_not_null(daily_key)),
            daily_key,
            dimension.attributes,
        )
        .withColumn("changed", ~attributes.eqNullSafe(F.lag(attributes).over(window)))
        .filter("changed")
        .select(
            *dimension.key,
            F.row_number().over(window).alias("version_no"),
            *dimension.attributes,
            F.col("order_created_date").alias("valid_from"),
            F.lead("order_created_date").over(window).alias("valid_to"),
        )
        .withColumn("is_current", F.isnull("valid_to"))
    )


def read_history(store: TableStore, dimension: Entity) -> DataFrame:
    """Build a dimension's history from the feeds that denormalize its attributes onto each order.

    The other feeds keep these attributes in master tables, which hold only the current state.
    """
    columns = (*dimension.details, "order_created_date")
    tables = (
        feed.orders for feed in FEEDS if feed.orders.columns.keys() >= set(columns)
    )
    snapshots_df = union_all(store.read(table).select(*columns) for table in tables)
    return build_scd2_history(snapshots_df, dimension)


def with_address_as_of_order(orders_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Add the customer's ``version_no`` and ``address_then`` as of each order's creation date.

    Both are null before the first version. To avoid joining each order to every version, order
    dates and change dates are unioned into one timeline and the latest version is forward-filled.
    """
    join_keys = ["customer_id", "order_created_date"]
    changes_df = versions_df.select(
        "customer_id",
        F.col("valid_from").alias("order_created_date"),
        F.struct("version_no", F.col("customer_address").alias("address_then")).alias(
            "version"
        ),
    )
    order_dates_df = orders_df.filter(is_dated()).select(join_keys).distinct()
    window = Window.partitionBy("customer_id").orderBy("order_created_date")
    timeline_df = (
        order_dates_df.unionByName(changes_df, allowMissingColumns=True)
        .withColumn("valid", F.last("version", ignorenulls=True).over(window))
        .filter(F.isnull("version") & F.isnotnull("valid"))
    )
    return orders_df.join(timeline_df.select(*join_keys, "valid.*"), join_keys, "left")


def customer_dim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of customer addresses and birthdays."""
    return read_history(TableStore(spark, data_dir), CUSTOMER)


def craftsman_dim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of craftsman addresses and birthdays."""
    return read_history(TableStore(spark, data_dir), CRAFTSMAN)


def order_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the customer's address at the time and whether it has changed."""
    store = TableStore(spark, data_dir)
    customers_df = store.read(CUSTOMER.table).withColumnRenamed(
        "customer_address", "address_now"
    )
    versions_df = read_history(store, CUSTOMER).join(customers_df, list(CUSTOMER.key))
    has_moved = ~F.col("address_then").eqNullSafe(F.col("address_now"))
    return (
        with_address_as_of_order(store.read(ORDER.table), versions_df)
        .join(customers_df, "customer_id", "left")
        .select(
            "order_id",
            "customer_id",
            "order_created_date",
            "version_no",
            "address_then",
            "address_now",
            F.when(F.isnotnull("version_no"), has_moved).alias("moved_since"),
        )
    )
