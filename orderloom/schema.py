"""Schemas and merge keys of the source, warehouse and report tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and the constraints enforced on every write.

    Attributes:
        name: The table's name in a store, and the stem of its Parquet file in a plain folder.
        columns: Ordered mapping of column name to Spark SQL type.
        not_null: Non-nullable columns.
        id_column: The surrogate key column, if the table has one.
        primary_key: Whether every write validates id uniqueness, which shuffles the written ids.
        referrers: Tables with a foreign key to this one. They may still reference deleted rows.
        partition_column: The string column that the table is partitioned by.
        partition_sql: SQL expression that derives the partition column if it is not in ``columns``.
    """

    name: str
    columns: Mapping[str, str]
    not_null: tuple[str, ...] = ()
    id_column: str | None = None
    primary_key: bool = False
    referrers: tuple[Table, ...] = ()
    partition_column: str | None = None
    partition_sql: str | None = None

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


@dataclass(frozen=True, eq=False)
class Entity:
    """A warehouse table with its natural key and the attributes that an upsert overwrites."""

    name: str
    table: Table
    key: tuple[str, ...]
    attributes: tuple[str, ...]

    @property
    def id_column(self) -> str:
        """The surrogate key column. Foreign keys that reference it use the same name."""
        return f"{self.name}_id"

    @property
    def details(self) -> tuple[str, ...]:
        """The columns provided by a source: the natural key and the attributes."""
        return (*self.key, *self.attributes)

    @property
    def stamp_column(self) -> str:
        """The alias of this table's ``load_dttm`` column when joined to the orders."""
        return f"{self.name}_load_dttm"


def _id_columns(*entities: str) -> dict[str, str]:
    return {f"{entity}_id": "bigint" for entity in entities}


def _person_columns(role: str) -> dict[str, str]:
    return {
        f"{role}_id": "bigint",
        f"{role}_name": "string",
        f"{role}_address": "string",
        f"{role}_birthday": "date",
        f"{role}_email": "string",
    }


ORDER_STATE = {
    "order_created_date": "date",
    "order_completion_date": "date",
    "order_status": "string",
}
ORDER_COLUMNS = _id_columns("order") | ORDER_STATE
CRAFTSMAN_COLUMNS = _person_columns("craftsman")
CUSTOMER_COLUMNS = _person_columns("customer")
PRODUCT_COLUMNS = {
    "product_id": "bigint",
    "product_name": "string",
    "product_description": "string",
    "product_type": "string",
    "product_price": "decimal(12,2)",
}
UNIFIED_COLUMNS = ORDER_COLUMNS | CRAFTSMAN_COLUMNS | PRODUCT_COLUMNS | CUSTOMER_COLUMNS
LOAD_TIMESTAMP = {"load_dttm": "timestamp_ntz"}

# Partition value for rows with a null period.
UNKNOWN_PERIOD = "unknown"

# The eight tables of an extract, from four order systems.
SRC1_ORDERS = Table("src1_orders_wide", UNIFIED_COLUMNS)
SRC2_ORDERS = Table(
    "src2_orders_customers",
    ORDER_COLUMNS | _id_columns("craftsman", "product") | CUSTOMER_COLUMNS,
)
SRC2_CATALOGUE = Table("src2_masters_products", CRAFTSMAN_COLUMNS | PRODUCT_COLUMNS)
SRC3_ORDERS = Table(
    "src3_orders",
    ORDER_COLUMNS
    | _id_columns("craftsman")
    | PRODUCT_COLUMNS
    | _id_columns("customer"),
)
SRC3_CRAFTSMEN = Table("src3_craftsmen", CRAFTSMAN_COLUMNS)
SRC3_CUSTOMERS = Table("src3_customers", CUSTOMER_COLUMNS)
EXT_ORDERS = Table(
    "ext_orders",
    ORDER_COLUMNS | CRAFTSMAN_COLUMNS | PRODUCT_COLUMNS | _id_columns("customer"),
)
EXT_CUSTOMERS = Table("ext_customers", CUSTOMER_COLUMNS)

STAGED_ORDERS = Table("staged_orders", UNIFIED_COLUMNS)

# The creation date is part of the merge key, so an order never moves to another monthly partition.
ORDER = Entity(
    "order",
    Table(
        "f_order",
        _id_columns("order", "product", "craftsman", "customer")
        | ORDER_STATE
        | LOAD_TIMESTAMP,
        not_null=("order_id", "product_id", "craftsman_id", "customer_id", "load_dttm"),
        id_column="order_id",
        partition_column="created_period",
        partition_sql=f"coalesce(date_format(order_created_date, 'yyyy-MM'), '{UNKNOWN_PERIOD}')",
    ),
    key=("product_id", "craftsman_id", "customer_id", "order_created_date"),
    attributes=("order_completion_date", "order_status"),
)


def _dimension(name: str, columns: Mapping[str, str], key: tuple[str, ...]) -> Entity:
    id_column = f"{name}_id"
    table = Table(
        f"d_{name}",
        {**columns, **LOAD_TIMESTAMP},
        not_null=(id_column, "load_dttm"),
        id_column=id_column,
        referrers=(ORDER.table,),
    )
    attributes = tuple(column for column in columns if column not in (id_column, *key))
    return Entity(name, table, key, attributes)


CRAFTSMAN = _dimension(
    "craftsman", CRAFTSMAN_COLUMNS, ("craftsman_name", "craftsman_email")
)
CUSTOMER = _dimension("customer", CUSTOMER_COLUMNS, ("customer_name", "customer_email"))
PRODUCT = _dimension(
    "product", PRODUCT_COLUMNS, ("product_name", "product_description", "product_price")
)
DIMENSIONS = (CRAFTSMAN, PRODUCT, CUSTOMER)
WAREHOUSE_TABLES = tuple(entity.table for entity in (*DIMENSIONS, ORDER))

# The columns that identify an order before surrogate keys are assigned.
NATURAL_ORDER_KEY = (*CRAFTSMAN.key, *CUSTOMER.key, *PRODUCT.key, "order_created_date")

REPORT_KEY = ("customer_id", "report_period")
REPORT_VALUES = CUSTOMER_COLUMNS | {
    "customer_paid_money": "bigint",
    "platform_received_money": "decimal(15,2)",
    "count_order": "bigint",
    "avg_price_order": "decimal(10,2)",
    "median_time_order_completed": "decimal(10,1)",
    "top_product_category": "string",
    "top_craftsman_id": "bigint",
    "count_order_created": "bigint",
    "count_order_in_progress": "bigint",
    "count_order_delivery": "bigint",
    "count_order_done": "bigint",
    "count_order_not_done": "bigint",
    "report_period": "string",
}
# Types wide enough for any amount, for rows not subject to the report's precision limits.
MAX_PRECISION_MONEY_COLUMNS = {
    "customer_paid_money": "decimal(38,0)",
    "platform_received_money": "decimal(38,2)",
    "avg_price_order": "decimal(12,2)",
}

REPORT = Table(
    "report",
    {"id": "bigint"} | REPORT_VALUES,
    not_null=(
        "id",
        *(name for name in REPORT_VALUES if name != "median_time_order_completed"),
    ),
    id_column="id",
    primary_key=True,
    partition_column="report_period",
)
REPORT_REJECTS = Table(
    "report_rejects",
    REPORT_VALUES
    | MAX_PRECISION_MONEY_COLUMNS
    | {"median_time_order_completed": "decimal(11,1)", "violations": "string"},
    partition_column="rejected_period",
    partition_sql=f"coalesce(report_period, '{UNKNOWN_PERIOD}')",
)
LOAD_LOG = Table(
    "load_log",
    {"id": "bigint"} | LOAD_TIMESTAMP,
    ("id", "load_dttm"),
    id_column="id",
    primary_key=True,
)
