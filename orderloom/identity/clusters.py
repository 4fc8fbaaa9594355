"""Cluster accounts by shared match keys and build a golden record for each cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import known_birthday
from orderloom.functions.money import total
from orderloom.functions.text import normalise_text
from orderloom.operators.graphs import connected_components
from orderloom.operators.joins import prepare_skewed_lookup
from orderloom.schema import CUSTOMER
from orderloom.session import checkpoint_frame
from orderloom.sources.warehouse import read_entity, read_sales


def normalised_accounts(customers: DataFrame) -> DataFrame:
    """Return normalised ``name``, ``birthday`` and ``email``, with blanks and sentinels as null."""
    return customers.select(
        "customer_id",
        normalise_text("customer_name").alias("name"),
        known_birthday("customer_birthday").alias("birthday"),
        normalise_text("customer_email").alias("email"),
    )


def _match_edges(customers: DataFrame) -> DataFrame:
    """Build edges from each account to the lowest ID sharing its email, or name and birthday."""
    email_key = F.concat(F.lit("email "), "email")
    birthday_name_key = F.concat(
        F.lit("born "), F.col("birthday").cast("string"), F.lit(" "), "name"
    )
    match_keys = checkpoint_frame(
        normalised_accounts(customers)
        .select(
            "customer_id",
            F.explode(F.array(email_key, birthday_name_key)).alias("detail"),
        )
        .filter(F.isnotnull("detail"))
    )
    shared_keys = (
        match_keys.groupBy("detail")
        .agg(F.min("customer_id").alias("smallest"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    linked = match_keys.join(prepare_skewed_lookup(shared_keys), "detail")
    return linked.select(F.col("customer_id").alias("a"), F.col("smallest").alias("b"))


def with_clusters(customers: DataFrame) -> DataFrame:
    """Add ``cluster_id`` (the lowest ID in the connected component) and ``accounts`` (its size)."""
    components = checkpoint_frame(connected_components(_match_edges(customers)))
    clusters = components.groupBy("component").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    members = components.join(prepare_skewed_lookup(clusters), "component")
    return customers.join(
        members, F.col("customer_id") == F.col("node"), "left"
    ).select(
        *customers.columns,
        F.coalesce("smallest", "customer_id").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("accounts"),
    )


def golden_records(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Build one record per cluster with each field's last loaded valid value and sales totals."""
    validity_checks = {
        "customer_name": F.trim("customer_name") != "",
        "customer_address": F.trim("customer_address") != "",
        "customer_birthday": F.isnotnull(known_birthday("customer_birthday")),
        "customer_email": F.trim("customer_email") != "",
    }
    # Bitwise NOT reverses the ID sort order, so ties resolve to the lowest ID.
    precedence = F.struct("load_dttm", F.bitwise_not("customer_id"))
    sales_totals = sales.groupBy("customer_id").agg(
        F.count("*").alias("placed"), total().alias("paid")
    )
    return (
        with_clusters(customers)
        .join(sales_totals, "customer_id", "left")
        .groupBy("cluster_id", "accounts")
        .agg(
            *(
                F.max_by(name, F.when(is_valid, precedence)).alias(name)
                for name, is_valid in validity_checks.items()
            ),
            F.zeroifnull(F.sum("placed")).alias("orders"),
            total("paid").alias("paid_money"),
        )
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster transitively linked accounts that the exact name and email key treats as distinct."""
    clustered = with_clusters(read_entity(spark, data_dir, CUSTOMER))
    return clustered.select("customer_id", "cluster_id", "accounts")


def customer_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge linked accounts into one golden record per person or household."""
    return golden_records(
        read_entity(spark, data_dir, CUSTOMER), read_sales(spark, data_dir)
    )
