"""Check the star schema's primary, natural and foreign keys, which file storage doesn't enforce."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.rows import all_not_null, explode_rows
from orderloom.operators.joins import union_all
from orderloom.quality.validation import TIMELINE_CHECKS
from orderloom.schema import DIMENSIONS, ORDER, Entity
from orderloom.sources.warehouse import Warehouse


def _sum_violations(
    df: DataFrame, checks: Mapping[tuple[Entity, str], Column]
) -> DataFrame:
    """Sum the violations in ``df``, returning one row per table and check name."""
    results = (
        {
            "table_name": entity.table.name,
            "check_name": name,
            "violations": F.zeroifnull(F.sum(violations)),
        }
        for (entity, name), violations in checks.items()
    )
    return df.select(explode_rows(*results))


def _merge_key_checks(warehouse: Warehouse, entity: Entity) -> DataFrame:
    key_not_null = all_not_null(entity.key)
    row_count = F.col("count")
    return _sum_violations(
        warehouse.rows(entity).groupBy(*entity.key).count(),
        {
            (entity, "null_key"): F.when(~key_not_null, row_count),
            (entity, "repeated_key"): F.when(key_not_null, row_count - 1),
        },
    )


def _foreign_key_checks(warehouse: Warehouse, dim: Entity) -> DataFrame:
    def count_by_id(entity: Entity, alias: str) -> DataFrame:
        return (
            warehouse.rows(entity).groupBy(dim.id_column).agg(F.count("*").alias(alias))
        )

    dim_row_count = F.col("stored")
    order_count = F.col("orders")
    return _sum_violations(
        count_by_id(dim, "stored").join(
            count_by_id(ORDER, "orders"), dim.id_column, "full"
        ),
        {
            (dim, "repeated_id"): dim_row_count - 1,
            (dim, "unused"): F.when(F.isnull(order_count), dim_row_count),
            (ORDER, f"missing_{dim.name}"): F.when(
                F.isnull(dim_row_count), order_count
            ),
        },
    )


def run_integrity_checks(warehouse: Warehouse) -> DataFrame:
    """Return the violation count for each of the 20 integrity checks, including zero counts."""
    order_id_counts_df = warehouse.orders.groupBy(ORDER.id_column).count()
    timeline_checks = {
        (ORDER, name): F.expr(condition).cast("int")
        for name, condition in TIMELINE_CHECKS.items()
    }
    return union_all(
        [
            *(_merge_key_checks(warehouse, entity) for entity in (*DIMENSIONS, ORDER)),
            *(_foreign_key_checks(warehouse, dim) for dim in DIMENSIONS),
            _sum_violations(
                order_id_counts_df, {(ORDER, "repeated_id"): F.col("count") - 1}
            ),
            _sum_violations(warehouse.orders, timeline_checks),
        ]
    )


def warehouse_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate ids and keys, dangling foreign keys, unused rows and inconsistent dates."""
    return run_integrity_checks(Warehouse.read(spark, data_dir))
