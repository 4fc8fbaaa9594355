"""Type, not-null and unique id constraints, which Parquet files do not enforce by themselves."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.rows import concat_matching_labels
from orderloom.schema import Table
from orderloom.session import create_small_dataframe


class ConstraintViolation(ValueError):
    """Raised when rows violate the target table's constraints; nothing was published."""


def _raise_error_sql(reason: str) -> str:
    """Build SQL that fails its task with a message that ``plain_violations`` recognises."""
    return f"raise_error('Constraint violated: <{reason}>')"


@contextmanager
def plain_violations() -> Iterator[None]:
    """Re-raise a Spark job failure caused by a constraint check as ``ConstraintViolation``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        violation = re.search(
            r"USER_RAISED_EXCEPTION\] Constraint violated: <(.+?)>", str(error)
        )
        if violation is None:
            raise
        raise ConstraintViolation(violation[1]) from error


def _violation_conditions(df: DataFrame, table: Table) -> dict[str, str]:
    """Map each column that could violate a constraint to the SQL condition that detects it."""
    conditions = {}
    for name, actual_type in sorted(df.dtypes):
        declared_type = table.columns.get(name, actual_type)
        null_after_cast = f"try_cast({name} AS {declared_type}) IS NULL"
        if name in table.not_null:
            conditions[name] = null_after_cast
        elif actual_type != declared_type:
            conditions[name] = f"{name} IS NOT NULL AND {null_after_cast}"
    return conditions


def with_violations(df: DataFrame, table: Table) -> DataFrame:
    """Add ``violations``: the sorted names of the columns that fail a not-null or type check."""
    return df.withColumn(
        "violations", concat_matching_labels(_violation_conditions(df, table))
    )


def conform(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns, cast to their declared types. An invalid row fails the job."""
    conditions = _violation_conditions(df, table)

    def build_cast_sql(name: str) -> str:
        if name not in conditions:
            return name
        error = _raise_error_sql(f"{table.name}.{name} is null or out of range")
        return f"if({conditions[name]}, {error}, CAST({name} AS {table.columns[name]})) AS {name}"

    return df.selectExpr(*map(build_cast_sql, table.columns))


def require(df: DataFrame, column: str, condition: str, message: str) -> DataFrame:
    """Fail any job that reads ``column`` from a row that does not satisfy the SQL ``condition``."""
    error = _raise_error_sql(f"{column} {message}")
    return df.withColumn(column, F.expr(f"if({condition}, {column}, {error})"))


def validate_unique_ids(
    written: DataFrame,
    replaced: DataFrame,
    retained: DataFrame | None,
    table: Table,
    last_id: int,
) -> int:
    """Raise if a ``written`` id is duplicated in the table; else return the highest one, or 0.

    An id above ``last_id``, or that of a ``replaced`` row, cannot occur in ``retained``, so
    ``retained`` is scanned only if some written id is neither.
    """

    def count_ids(existing: DataFrame) -> DataFrame:
        ids = written.select(table.id_column, F.lit(True).alias("written")).unionByName(
            existing.select(table.id_column), allowMissingColumns=True
        )
        counts = (F.count("written").alias("written"), F.count("*").alias("in_all"))
        return ids.groupBy(table.id_column).agg(*counts).filter("written > 0")

    max_id, duplicate_count, unverified_count = (
        count_ids(replaced)
        .selectExpr(
            f"max({table.id_column})",
            "count_if(written > 1)",
            f"count_if({table.id_column} <= {last_id} AND written = in_all)",
        )
        .first()
    )
    if unverified_count and retained is not None:
        duplicate_count = count_ids(retained).filter("in_all > 1").count()
    if duplicate_count:
        raise ConstraintViolation(
            f"{duplicate_count} ids of {table.name} occur more than once"
        )
    return max_id or 0


def declared_columns(spark: SparkSession, *tables: Table) -> DataFrame:
    """Return the declared schemas of ``tables``, one row per column."""
    return create_small_dataframe(
        spark,
        [
            (table.name, position, name, data_type, name not in table.not_null)
            for table in tables
            for position, (name, data_type) in enumerate(table.columns.items(), start=1)
        ],
        "table_name string, position int, column_name string, data_type string, nullable boolean",
    )


def profile_columns(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per declared column, with its actual row and null counts."""
    declared = declared_columns(df.sparkSession, table)
    counts = df.agg(
        F.count("*").alias("row_count"),
        *(F.count(name).alias(name) for name in table.columns),
    ).unpivot("row_count", None, "column_name", "filled")
    return declared.join(counts, "column_name").select(
        *declared.columns,
        "row_count",
        (F.col("row_count") - F.col("filled")).alias("null_count"),
    )
