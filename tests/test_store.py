"""Tests for writing, validating and publishing tables."""

from decimal import Decimal
from pathlib import Path

import pytest

from orderloom.operators.constraints import ConstraintViolation
from orderloom.schema import ORDER, Table
from orderloom.session import create_small_dataframe
from orderloom.sources import store as store_module
from orderloom.sources.manifest import ConcurrentPublish
from orderloom.sources.store import MissingTable, TableStore, empty
from orderloom.sources.warehouse import create_shallow_clone
from tests.support import order, values

FEES = Table(
    "fees",
    {"id": "bigint", "period": "string", "fee": "decimal(4,2)"},
    not_null=("id", "period"),
    id_column="id",
    primary_key=True,
    partition_column="period",
)
NOTES = Table("notes", {"note": "string"})


def fees(store, *rows):
    decimal_rows = [
        (fee_id, period, fee and Decimal(fee)) for fee_id, period, fee in rows
    ]
    return create_small_dataframe(
        store.spark, decimal_rows, "id bigint, period string, fee decimal(12,3)"
    )


def notes(store, *texts):
    return create_small_dataframe(store.spark, [(text,) for text in texts], NOTES.ddl)


def test_tables_become_visible_atomically_on_publish(store):
    staged_writes = [
        store.write(FEES, fees(store, (1, "2024-01", "0.125"))),
        store.write(NOTES, notes(store, "a")),
    ]
    with pytest.raises(MissingTable):
        store.reopened().read(FEES)
    store.publish(*staged_writes)
    assert values(store.reopened().read(FEES)) == [(1, "2024-01", Decimal("0.13"))]
    assert values(store.reopened().read(NOTES)) == [("a",)]


def test_publish_persists_schema_and_constraints(store):
    store.create_missing(FEES)
    assert vars(store.reopened().definition("fees")) == vars(FEES)


def test_old_snapshots_stay_readable_and_their_directories_are_reported_unused(store):
    store.publish(store.write(NOTES, notes(store, "old")))
    snapshot = store.reopened()
    store.publish(store.write(NOTES, notes(store, "new")))
    assert values(snapshot.read(NOTES)) == [("old",)]
    assert values(TableStore(store.spark, store.root, version=1).read(NOTES)) == [
        ("old",)
    ]
    assert store.unused_folders() == snapshot.locations()["notes"]


def test_concurrent_publish_is_rejected(store):
    concurrent_store = store.reopened()
    store.publish(empty(NOTES))
    with pytest.raises(ConcurrentPublish):
        concurrent_store.publish(empty(FEES))
    assert not store.reopened().has(FEES)


@pytest.mark.parametrize(
    ("row", "complaint"),
    [
        ((None, "2024-02", "1"), "fees.id is null"),
        ((2, "2024-02", "99.995"), "fees.fee is null or out of range"),
        ((1, "2024-02", "1"), "1 ids of fees occur more than once"),
        ((2, "2024-03", "1"), "outside the named partitions"),
    ],
)
def test_write_fails_on_constraint_violation(store, row, complaint):
    store.publish(store.write(FEES, fees(store, (1, "2024-01", None))))
    with pytest.raises(ConstraintViolation, match=complaint):
        store.write(FEES, fees(store, row).repartition(2), ["2024-02"])


def test_partition_overwrite_does_not_rewrite_other_partitions(store):
    initial_rows = [(1, "2024-01", None), (2, "2024-02", None), (9, "2024-03", None)]
    store.publish(store.write(FEES, fees(store, *initial_rows)))
    (initial_dir,) = store.locations()["fees"]
    store.publish(
        store.write(FEES, fees(store, (4, "2024-02", None)), ["2024-02", "2024-03"])
    )

    store = store.reopened()
    assert values(store.read(FEES), "id", "period") == [(1, "2024-01"), (4, "2024-02")]
    assert values(store.read(FEES, ["2024-02", "2024-09"]), "id") == [(4,)]
    assert initial_dir in store.locations()["fees"]
    assert store.last_id(FEES) == 9


def test_write_to_shallow_clone_partitions_by_month_and_preserves_source(spark, tables):
    source_dir = tables(
        f_order=[order(1, "2024-01-10"), order(2, "2024-02-10"), order(3, None)]
    )
    original_bytes = Path(source_dir, "f_order.parquet").read_bytes()
    store = create_shallow_clone(spark, source_dir)
    store.publish(store.write(ORDER.table, store.read(ORDER.table, []), ["2024-02"]))

    assert values(store.read(ORDER.table), "order_id") == [(1,), (3,)]
    (location,) = store.locations()["f_order"]
    partition_dirs = sorted(
        path.name for path in Path(location).glob("created_period=*")
    )
    assert partition_dirs == ["created_period=2024-01", "created_period=unknown"]
    assert Path(source_dir, "f_order.parquet").read_bytes() == original_bytes


def test_appends_are_compacted_when_directory_limit_is_exceeded(store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_APPENDED_FOLDERS", 2)
    store.create_missing(NOTES)
    dir_counts = []
    for text in "abc":
        store.publish(store.append(NOTES, notes(store, text)))
        dir_counts.append(len(store.locations()["notes"]))
    assert dir_counts == [1, 2, 1]
    assert values(store.read(NOTES)) == [("a",), ("b",), ("c",)]
