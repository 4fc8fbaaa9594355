"""Tests that every deterministic job matches its SQL spec."""

import pytest

from orderloom.catalog import discover_queries
from orderloom.schema import CRAFTSMAN, CUSTOMER, DIMENSIONS, ORDER, PRODUCT
from orderloom.specs import PACKAGE, load_sql
from tests.support import (
    assert_matches_sql,
    assert_plan_scales,
    connect_duckdb,
    max_input_id,
)

QUERIES = discover_queries()
SQL_FILES = {
    path.stem: path.stem for path in PACKAGE.rglob("*.sql") if path.stem in QUERIES
} | {
    "stream_source_union": "source_union",
}
# Jobs whose output contains newly generated surrogate keys.
ID_GENERATING_QUERIES = {
    "merge_craftsman_dim": CRAFTSMAN,
    "merge_customer_dim": CUSTOMER,
    "merge_product_dim": PRODUCT,
    "merge_order_fact": ORDER,
    "warehouse_load": ORDER,
    "warehouse_initial_load": ORDER,
    "stream_customer_upsert": CUSTOMER,
    "stream_order_upsert": ORDER,
}


@pytest.mark.parametrize("name", sorted(SQL_FILES))
def test_job_matches_sql_spec(spark, folder, name, inner_plans):
    result_df = QUERIES[name](spark, folder)
    connection = connect_duckdb(folder)
    max_existing_ids = {}
    if name in ID_GENERATING_QUERIES:
        ids = [
            row[0]
            for row in result_df.select(ID_GENERATING_QUERIES[name].id_column).collect()
        ]
        assert len(set(ids)) == len(ids)
        max_existing_ids = max_input_id(connection, ID_GENERATING_QUERIES[name])
    if name == "warehouse_initial_load":
        max_existing_ids = {entity.id_column: 0 for entity in (ORDER, *DIMENSIONS)}
    assert_matches_sql(
        result_df, connection, load_sql(SQL_FILES[name]), max_existing_ids
    )
    assert_plan_scales(result_df)


@pytest.mark.parametrize(
    "name",
    [
        "warehouse_load_restart",
        "source_profile",
        "source_overlap",
        "warehouse_integrity_check",
        "delta_causes",
        "category_pairs",
        "craftsman_revenue_classes",
        "customer_rfm_scores",
        "daily_order_backlog",
        "customer_golden_records",
    ],
)
def test_job_handles_empty_tables(spark, vacant, name):
    assert_matches_sql(
        QUERIES[name](spark, vacant), connect_duckdb(vacant), load_sql(name)
    )
