"""Report audits: sampling for manual review, order coverage and restatements between runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import created_month, period
from orderloom.functions.money import total
from orderloom.functions.rows import concat_matching_labels
from orderloom.operators.ranking import top_n_per_group
from orderloom.plans.report_rows import ACCEPTED, outline
from orderloom.schema import REPORT_KEY, REPORT_VALUES
from orderloom.session import checkpoint_frame
from orderloom.sources.warehouse import Warehouse


def sample_periods(
    report_df: DataFrame, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of up to ``sample_size`` rows per period, without replacement.

    Rows are ordered by a seeded hash of their key, so the sample is reproducible and uniform
    within each period. A period's weights sum to its total row count.
    """
    population_df = checkpoint_frame(
        report_df.select(
            "report_period", "customer_id", "customer_paid_money", "count_order"
        )
    )
    sample_order = [F.xxhash64(F.lit(seed), *REPORT_KEY), "customer_id"]
    period_counts_df = population_df.groupBy("report_period").agg(
        F.count("*").alias("period_rows")
    )
    return (
        top_n_per_group(population_df, ["report_period"], sample_order, sample_size)
        .drop("place")
        .join(period_counts_df, "report_period")
        .withColumn(
            "weight", F.col("period_rows") / F.least("period_rows", F.lit(sample_size))
        )
    )


def compute_report_coverage(warehouse: Warehouse) -> DataFrame:
    """Summarize reported, rejected and unjoined orders by creation month (null if undated).

    An order is rejected if its customer month is, and unjoined if a dimension row is missing.
    """
    is_accepted = F.expr(ACCEPTED)
    order_counts_df = warehouse.orders.groupBy(created_month()).count()
    return (
        order_counts_df.withColumn("report_period", period("month"))
        .unionByName(outline(warehouse), allowMissingColumns=True)
        .groupBy("report_period")
        .agg(
            F.sum("count").alias("orders"),
            F.sum(F.when(is_accepted, F.col("count_order")).otherwise(0)).alias(
                "reported_orders"
            ),
            total(F.when(is_accepted, F.col("paid"))).alias("reported_money"),
            F.sum(F.when(~is_accepted, F.col("count_order")).otherwise(0)).alias(
                "rejected_orders"
            ),
            total(F.when(~is_accepted, F.col("paid"))).alias("rejected_money"),
        )
        .withColumn(
            "unjoined_orders",
            F.col("orders") - F.col("reported_orders") - F.col("rejected_orders"),
        )
    )


def find_restatements(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Find the customer months added, removed or restated between two report snapshots.

    A run rewrites all months of a changed customer. This returns only the months that differ,
    with the changed columns and the deltas in order count and spend.
    """
    value_columns = sorted(REPORT_VALUES.keys() - REPORT_KEY)
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(F.isnull(old), "added")
        .when(F.isnull(new), "removed")
        .otherwise("restated")
    )
    changed_columns = concat_matching_labels(
        {name: ~old[name].eqNullSafe(new[name]) for name in value_columns}
    )
    delta_columns = {
        "order_change": "count_order",
        "money_change": "customer_paid_money",
    }
    return (
        before_df.select(*REPORT_KEY, F.struct(*value_columns).alias("old"))
        .join(
            after_df.select(*REPORT_KEY, F.struct(*value_columns).alias("new")),
            list(REPORT_KEY),
            "full",
        )
        .filter(~old.eqNullSafe(new))
        .select(
            *REPORT_KEY,
            change_type.alias("change"),
            F.when(change_type == "restated", changed_columns).alias("changed_columns"),
            *(
                (F.zeroifnull(new[column]) - F.zeroifnull(old[column])).alias(name)
                for name, column in delta_columns.items()
            ),
        )
    )


def mart_audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a reproducible random sample of up to 50 report rows per month."""
    return sample_periods(
        outline(Warehouse.read(spark, data_dir)).filter(ACCEPTED), seed=seed
    )


def mart_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly order counts and amounts included in and excluded from the report."""
    return compute_report_coverage(Warehouse.read(spark, data_dir))
