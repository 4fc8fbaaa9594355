"""Shared fixtures: a local Spark session and the test datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from orderloom.session import build_session
from orderloom.sources.feeds import read_extract
from orderloom.sources.store import TableStore
from orderloom.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_plan_scales,
    craftsman,
    customer,
    get_physical_plan,
    product,
    write_tables,
)

# Jobs on tiny tables finish before the JVM's optimising JIT compiler pays off.
SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": SHORT_JOB_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Return the path to a realistic dataset of about thirty thousand orders."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return the path to a small dataset of mostly nulls, ties, duplicates and edge-case values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def vacant(tmp_path_factory):
    """Return the path to a dataset in which all twelve tables are empty."""
    return write_tables(tmp_path_factory.mktemp("vacant"))


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def inner_plans(monkeypatch):
    """Capture and validate the physical plan of every DataFrame a job checkpoints or writes."""
    plans = []
    original_checkpoint = DataFrame.checkpoint
    original_write = DataFrame.write.fget

    def check_plan(df):
        plans.append(plan := get_physical_plan(df))
        assert_plan_scales(plan)
        return df

    monkeypatch.setattr(
        DataFrame, "checkpoint", lambda df: original_checkpoint(check_plan(df))
    )
    monkeypatch.setattr(
        DataFrame, "write", property(lambda df: original_write(check_plan(df)))
    )
    return plans


@pytest.fixture
def store(spark, tmp_path):
    """Return an empty store."""
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes tables to a folder. Dimensions default to one row with id 1."""
    default_rows = {
        "d_craftsman": [craftsman()],
        "d_product": [product()],
        "d_customer": [customer()],
    }
    return lambda **rows: write_tables(
        tmp_path_factory.mktemp("tables"), **(default_rows | rows)
    )


@pytest.fixture
def warehouse_of(spark, tables):
    """Return a factory that builds a warehouse from the given orders and dimension rows."""
    return lambda *orders, **rows: Warehouse.read(spark, tables(f_order=orders, **rows))


@pytest.fixture
def extract_of(spark, tables):
    """Return a factory that builds an extract with the given unified rows in its first feed."""
    return lambda *wide_rows, **rows: read_extract(
        spark, tables(src1_orders_wide=wide_rows, **rows)
    )
