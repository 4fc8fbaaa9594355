"""The warehouse star schema, represented as four DataFrames."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import stamp
from orderloom.operators.joins import IdSet
from orderloom.schema import (
    CRAFTSMAN,
    CUSTOMER,
    ORDER,
    PRODUCT,
    WAREHOUSE_TABLES,
    Entity,
)
from orderloom.sources.store import TableStore


@dataclass(frozen=True)
class Warehouse:
    """A consistent snapshot of the order fact table and its three dimensions."""

    orders: DataFrame
    craftsmen: DataFrame
    products: DataFrame
    customers: DataFrame

    @classmethod
    def of(cls, store: TableStore) -> Warehouse:
        """Return the warehouse snapshot published in ``store``."""
        return cls(
            *(
                store.read(entity.table)
                for entity in (ORDER, CRAFTSMAN, PRODUCT, CUSTOMER)
            )
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Warehouse:
        """Read the warehouse from a store or a plain folder of Parquet tables."""
        return cls.of(TableStore(spark, folder))

    def rows(self, entity: Entity) -> DataFrame:
        """Return the DataFrame for ``entity``."""
        tables = {
            CRAFTSMAN: self.craftsmen,
            PRODUCT: self.products,
            CUSTOMER: self.customers,
        }
        return self.orders if entity is ORDER else tables[entity]

    def with_orders(self, orders: DataFrame) -> Warehouse:
        """Return a copy with the fact table replaced by ``orders``."""
        return replace(self, orders=orders)

    def as_of(self, cutoff: datetime) -> Warehouse:
        """Filter all four tables to rows last loaded at or before ``cutoff``."""
        is_visible = F.col("load_dttm") <= stamp(cutoff)
        tables = (self.orders, self.craftsmen, self.products, self.customers)
        return Warehouse(*(table.filter(is_visible) for table in tables))

    def joined(self, *dimensions: Entity) -> DataFrame:
        """Inner-join the orders to each of ``dimensions``.

        Joins run in the order given. When aggregating the result, the last dimension should be one
        that is not a grouping key. Otherwise Spark reuses the join's partitioning and processes a
        hot key in a single task, instead of splitting the skewed join and pre-aggregating.
        """
        orders = self.orders
        for dimension in dimensions:
            orders = join_dimension(orders, self.rows(dimension), dimension)
        return orders

    def sales(self) -> DataFrame:
        """Return orders with a matching craftsman and product, including the product columns."""
        orders = IdSet.of(self.craftsmen, CRAFTSMAN.id_column).join(
            self.orders, "inner"
        )
        return join_dimension(orders, self.products, PRODUCT)

    def detailed(self, how: str = "inner") -> DataFrame:
        """Enrich the orders with attributes from all three dimensions, using an inner or left join.

        Craftsman and product attributes are looked up once per distinct id pair and joined last,
        so their long text columns are never shuffled with each order.
        """

        def join_attributes(df: DataFrame, dimension: Entity) -> DataFrame:
            return df.join(
                self.rows(dimension).drop("load_dttm"), dimension.id_column, how
            )

        pair_columns = [CRAFTSMAN.id_column, PRODUCT.id_column]
        pairs = reduce(
            join_attributes,
            (CRAFTSMAN, PRODUCT),
            self.orders.select(pair_columns).distinct(),
        )
        # A struct join key is null-safe: a pair still matches when one of its ids is null.
        join_key = F.struct(*pair_columns).alias("_pair")
        orders = join_attributes(self.orders, CUSTOMER).select("*", join_key)
        return orders.join(
            pairs.select("*", join_key).drop(*pair_columns), "_pair", how
        ).drop("_pair")


def join_dimension(
    orders: DataFrame, dimension_df: DataFrame, dimension: Entity
) -> DataFrame:
    """Inner-join a dimension on its id, giving its load timestamp a dimension-specific name."""
    return orders.join(
        dimension_df.withColumnRenamed("load_dttm", dimension.stamp_column),
        dimension.id_column,
    )


def read_entity(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """Read one warehouse table from a store or a plain folder."""
    return TableStore(spark, folder).read(entity.table)


def read_sales(
    spark: SparkSession, folder: str, *extra_dimensions: Entity
) -> DataFrame:
    """Read the orders and join them to ``extra_dimensions``, then to the product dimension."""
    store = TableStore(spark, folder)
    sales = store.read(ORDER.table)
    for dimension in (*extra_dimensions, PRODUCT):
        sales = join_dimension(sales, store.read(dimension.table), dimension)
    return sales


def create_shallow_clone(
    spark: SparkSession, folder: str, store_dir: str | None = None, *entities: Entity
) -> TableStore:
    """Shallow-clone the warehouse in ``folder`` into a store, limited to ``entities`` if given.

    No data is copied, and writes to the clone do not modify ``folder``.
    """
    store = TableStore.at(spark, store_dir)
    tables = [entity.table for entity in entities] or WAREHOUSE_TABLES
    store.adopt_missing(TableStore(spark, folder), *tables)
    return store
