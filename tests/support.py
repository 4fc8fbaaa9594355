"""Helpers for building test tables and comparing results with expected rows or reference SQL."""

import math
import re
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from orderloom.schema import WAREHOUSE_TABLES
from orderloom.sources.feeds import SOURCE_TABLES

TABLES = {table.name: table for table in (*SOURCE_TABLES, *WAREHOUSE_TABLES)}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "decimal(12,2)": pa.decimal128(12, 2),
    "timestamp_ntz": pa.timestamp("us"),
}
SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}
OLD_TIMESTAMP = datetime(2024, 1, 1, 5)


def person(role, number, **changes):
    defaults = {
        "id": number,
        "name": f"{role} {number}",
        "address": f"{number} Kiln Lane",
        "birthday": date(1990, 1, 1),
        "email": f"{role}{number}@example.com",
    }
    load_timestamp = changes.pop("stamp", OLD_TIMESTAMP)
    return {f"{role}_{key}": value for key, value in (defaults | changes).items()} | {
        "load_dttm": load_timestamp
    }


def customer(number=1, **changes):
    return person("customer", number, **changes)


def craftsman(number=1, **changes):
    return person("craftsman", number, **changes)


def product(number=1, price="10", category="toys", stamp=OLD_TIMESTAMP):
    return {
        "product_id": number,
        "product_name": f"product {number}",
        "product_description": "by hand",
        "product_type": category,
        "product_price": None if price is None else Decimal(price),
        "load_dttm": stamp,
    }


def order(
    number,
    created="2024-01-10",
    completed=None,
    status="created",
    stamp=OLD_TIMESTAMP,
    **ids,
):
    return {
        "order_id": number,
        **{
            f"{name}_id": ids.get(name, 1)
            for name in ("product", "craftsman", "customer")
        },
        "order_created_date": created and date.fromisoformat(created),
        "order_completion_date": completed and date.fromisoformat(completed),
        "order_status": status,
        "load_dttm": stamp,
    }


def make_unified_row(*overrides):
    """Build a unified row for order 1 and customer 1, then apply ``overrides`` in order."""
    row = order(1) | craftsman() | product() | customer()
    for override in overrides:
        row |= override
    return row


def write_file(path, table, rows):
    schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in table.columns.items()
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder, **rows_by_table):
    """Write all twelve tables as Parquet; tables missing from ``rows_by_table`` are empty."""
    for name, table in TABLES.items():
        write_file(Path(folder) / f"{name}.parquet", table, rows_by_table.pop(name, []))
    assert not rows_by_table
    return str(folder)


def connect_duckdb(folder=None, **dataframes):
    """Return a DuckDB connection with the tables in ``folder``, overridden by ``dataframes``."""
    connection = duckdb.connect()
    for name in TABLES:
        if name in dataframes:
            connection.from_arrow(dataframes[name].toArrow()).create(name)
        elif folder:
            path = Path(folder, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(name)
    return connection


def values(df, *columns):
    """Collect the rows as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows):
    def sort_key(row):
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""
    actual, expected = Counter(map(tuple, actual)), Counter(map(tuple, expected))
    unexpected, missing = (
        sort_rows(rows.elements()) for rows in (actual - expected, expected - actual)
    )
    assert len(unexpected) == len(
        missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(unexpected, missing):
        for a, b in zip(actual_row, expected_row):
            is_close = (
                isinstance(a, float) and isinstance(b, float) and math.isclose(a, b)
            )
            assert a == b or is_close, f"got {actual_row}, wanted {expected_row}"


def assert_matches_sql(df, connection, sql, max_input_ids=None):
    """Assert that ``df`` has the same columns, types and rows as the result of ``sql``.

    ``max_input_ids`` maps id columns to their highest input id; all ids above it compare equal.
    A leading ``id`` column missing from the SQL result only has to be unique and non-null.
    """
    relation = connection.sql(sql)
    columns, rows = df.dtypes, [tuple(row) for row in df.collect()]
    if columns[0] == ("id", "bigint") and "id" not in relation.columns:
        assert len({row[0] for row in rows} - {None}) == len(rows)
        columns, rows = columns[1:], [row[1:] for row in rows]
    sql_types = (str(dtype).lower() for dtype in relation.types)
    assert columns == [
        (name, SPARK_TYPES.get(t, t)) for name, t in zip(relation.columns, sql_types)
    ]

    id_limits = [(max_input_ids or {}).get(name) for name in relation.columns]

    def mask_generated_ids(row):
        return [
            value if max_id is None else min(value, max_id + 1)
            for value, max_id in zip(row, id_limits)
        ]

    assert_same_rows(
        map(mask_generated_ids, rows), map(mask_generated_ids, relation.fetchall())
    )


def max_input_id(connection, entity):
    """Map the entity's id column to its highest input id, for ``assert_matches_sql``."""
    query = f"SELECT coalesce(max({entity.id_column}), 0) FROM {entity.table.name}"
    return {entity.id_column: connection.sql(query).fetchall()[0][0]}


def get_physical_plan(df):
    """Return the physical plan as text; after an action on ``df``, the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_plan_scales(df_or_plan):
    """Assert the plan has no Cartesian or nested-loop join, Python UDF or unpartitioned window."""
    plan = df_or_plan if isinstance(df_or_plan, str) else get_physical_plan(df_or_plan)
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan)
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]+ (ASC|DESC) )", plan
    )


@contextmanager
def settings(spark, changes):
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
