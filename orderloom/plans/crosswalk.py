"""Crosswalk from source system ids to warehouse ids, which the load does not persist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.joins import union_all
from orderloom.schema import DIMENSIONS, Entity
from orderloom.sources.feeds import Extract, union_feeds, read_extract
from orderloom.sources.warehouse import Warehouse


def build_crosswalk(
    extract: Extract, warehouse: Warehouse, dimension: Entity
) -> DataFrame:
    """Map each feed's source ids to warehouse ids, with a distinct order count per mapping.

    ``warehouse_id`` is null for orders whose natural key is missing from the dimension.
    """
    dim_df = warehouse.rows(dimension).withColumnRenamed(
        dimension.id_column, "warehouse_id"
    )
    return (
        union_feeds(extract, ("order_id", dimension.id_column, *dimension.key))
        .withColumnRenamed(dimension.id_column, "source_id")
        .filter(F.isnotnull("source_id"))
        .join(dim_df, list(dimension.key), "left")
        .groupBy(
            "feed", F.lit(dimension.name).alias("entity"), "source_id", "warehouse_id"
        )
        .agg(F.count_distinct("order_id").alias("orders"))
    )


def source_id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each source system's ids to warehouse ids for lineage tracing."""
    extract = read_extract(spark, data_dir)
    warehouse = Warehouse.read(spark, data_dir)
    return union_all(
        build_crosswalk(extract, warehouse, dimension) for dimension in DIMENSIONS
    )
