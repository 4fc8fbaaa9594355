"""Craftsman analytics: monthly earnings, ABC revenue classification and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import created_month, is_dated, period
from orderloom.functions.money import MONEY, PRICE, mean_price, platform_fee, ratio
from orderloom.functions.status import status_counts
from orderloom.operators.graphs import bipartite_rank
from orderloom.operators.ranking import running_totals
from orderloom.plans.report_rows import (
    SALE_COLUMNS,
    median_completion_days,
    top_category,
)
from orderloom.schema import CUSTOMER, ORDER, PRODUCT, Table
from orderloom.session import checkpoint_frame, repartition_small_scan
from orderloom.sources.store import TableStore
from orderloom.sources.warehouse import Warehouse, read_entity, read_sales

CRAFTSMAN_REPORT = Table(
    "craftsman_report",
    {
        "craftsman_id": "bigint",
        "report_period": "string",
        "craftsman_name": "string",
        "platform_money": MONEY,
        "craftsman_money": MONEY,
        "avg_price_order": PRICE,
        "count_order": "bigint",
        "customers": "bigint",
        "median_time_order_completed": "decimal(10,1)",
        "top_product_category": "string",
        "count_order_done": "bigint",
        "count_order_not_done": "bigint",
    },
    partition_column="report_period",
)

# Cumulative revenue thresholds in percent. A craftsman is assigned the first class whose threshold
# exceeds the combined share of all higher-ranked craftsmen.
REVENUE_CLASSES = {"A": 80, "B": 95, "C": 100}


def craftsman_monthly_metrics(warehouse: Warehouse) -> DataFrame:
    """Compute craftsmen's monthly net earnings, orders, buyers, lead time and top category."""
    dated = warehouse.with_orders(
        repartition_small_scan(warehouse.orders, ORDER.id_column).filter(is_dated())
    )
    sales = checkpoint_frame(dated.joined(CUSTOMER, PRODUCT).select(*SALE_COLUMNS))
    grouped_sales = sales.groupBy("craftsman_id", created_month())
    metrics = grouped_sales.agg(
        F.sum("product_price").alias("paid"),
        mean_price().alias("avg_price_order"),
        F.count("*").alias("count_order"),
        median_completion_days(),
        top_category(),
        *status_counts(["done"]),
    )
    # Run the distinct count separately to avoid median and mode aggregation buffers per customer.
    customer_counts = grouped_sales.agg(
        F.count_distinct("customer_id").alias("customers")
    )
    return (
        metrics.join(customer_counts, ["craftsman_id", "month"])
        .join(warehouse.craftsmen, "craftsman_id")
        .withColumns(
            {"report_period": period("month"), "platform_money": platform_fee("paid")}
        )
        .withColumn("craftsman_money", F.col("paid") - F.col("platform_money"))
        .select(*CRAFTSMAN_REPORT.columns)
    )


def revenue_classes(sales: DataFrame) -> DataFrame:
    """Rank craftsmen by revenue from positive prices and assign ABC classes by cumulative share."""
    revenues = (
        sales.filter(F.col("product_price") > 0)
        .groupBy("craftsman_id")
        .agg(F.sum("product_price").alias("revenue"))
    )
    ranked, totals = running_totals(
        revenues,
        [F.desc("revenue"), "craftsman_id"],
        place=F.lit(1),
        so_far=F.col("revenue"),
    )
    total_revenue = F.lit(totals["so_far"])
    preceding_revenue = F.col("so_far") - F.col("revenue")
    class_exprs = (
        F.when(preceding_revenue * 100 < total_revenue * percentage, name)
        for name, percentage in REVENUE_CLASSES.items()
    )
    return ranked.select(
        "craftsman_id",
        "revenue",
        "place",
        ratio(F.col("so_far"), total_revenue).alias("cumulative_share"),
        F.coalesce(*class_exprs).alias("revenue_class"),
    )


def network_rank(
    orders: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each craftsman's PageRank in the craftsman-customer graph, weighted by orders."""
    edges = orders.groupBy("craftsman_id", "customer_id").agg(
        F.count("*").alias("weight")
    )
    ranks = bipartite_rank(edges, "craftsman_id", "customer_id", iterations, damping)
    return ranks.withColumnsRenamed({"links": "customers", "weight": "orders"})


def craftsman_month_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build and publish the craftsman counterpart of the monthly customer report."""
    store = TableStore.at(spark, store_dir)
    store.publish(
        store.write(
            CRAFTSMAN_REPORT, craftsman_monthly_metrics(Warehouse.read(spark, data_dir))
        )
    )
    return store.read(CRAFTSMAN_REPORT)


def craftsman_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ABC analysis of revenue concentration among craftsmen."""
    return revenue_classes(read_sales(spark, data_dir))


def craftsman_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank craftsmen by PageRank in the craftsman-customer graph, rather than by order count."""
    return network_rank(read_entity(spark, data_dir, ORDER))
