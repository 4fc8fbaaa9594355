"""Erase the PII of long-inactive customers while retaining their orders and monetary amounts.

A store never deletes published versions, so its history would retain the PII. Erasure therefore
creates a new store, rewriting the tables that contain customer PII and referencing the others in
place. Subsequent jobs run against the new store, after which the obsolete directories can be
deleted.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import UNKNOWN_BIRTHDAY, day, stamp
from orderloom.operators.joins import IdSet
from orderloom.plans.progress import (
    NEVER,
    RunOutOfOrder,
    PipelineStage,
    validate_run_time,
    read_consistent_warehouse,
)
from orderloom.plans.report import split_rows, with_stored_ids
from orderloom.plans.report_rows import build_report_rows
from orderloom.schema import (
    CRAFTSMAN,
    CUSTOMER,
    CUSTOMER_COLUMNS,
    LOAD_LOG,
    ORDER,
    PRODUCT,
    REPORT,
    Table,
)
from orderloom.session import checkpoint_frame, run_in_parallel
from orderloom.sources.manifest import TableVersion
from orderloom.sources.store import TableStore
from orderloom.sources.warehouse import Warehouse

LAST_ERASURE = "customers_erased"
NON_PII_TABLES = (ORDER.table, CRAFTSMAN.table, PRODUCT.table, LOAD_LOG)


def _anonymized_columns() -> dict[str, Column]:
    return {
        "customer_name": F.lit("erased"),
        "customer_address": F.lit("erased"),
        "customer_birthday": day(UNKNOWN_BIRTHDAY),
        "customer_email": F.concat(
            F.lit("erased-"), F.col("customer_id").cast("string")
        ),
    }


def mark_inactive(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Flag customers as ``erased`` if their last activity is strictly before ``cutoff``.

    Last activity is the latest order creation or completion date, falling back to the load date.
    """
    last_activity = F.max(
        F.greatest("order_created_date", "order_completion_date")
    ).alias("latest")
    activity_df = warehouse.orders.groupBy("customer_id").agg(last_activity)
    is_inactive = F.coalesce("latest", F.col("load_dttm").cast("date")) < day(cutoff)
    joined_df = warehouse.customers.join(activity_df, "customer_id", "left")
    return joined_df.select(*CUSTOMER.table.columns, is_inactive.alias("erased"))


def erase_inactive_customers(
    source: TableStore, target: TableStore, cutoff: date, run_time: datetime
) -> None:
    """Publish the warehouse and report to a new ``target`` store, anonymizing inactive customers.

    Their report rows are recomputed and keep their ids, so a month that was rejected only for a
    missing customer attribute now appears. Previously erased rows are unchanged, and resubmitting
    a run is a no-op.
    """
    if target.progress.get(LAST_ERASURE) == run_time.isoformat():
        return
    if target.has(CUSTOMER.table):
        raise RunOutOfOrder(
            f"Erasure needs a new store, but {target.root} holds customers"
        )
    validate_run_time(source, run_time)
    warehouse = read_consistent_warehouse(source)
    anonymized_columns = _anonymized_columns()

    last_erasure = datetime.fromisoformat(
        source.progress.get(LAST_ERASURE, NEVER.isoformat())
    )
    is_anonymized = F.struct(*anonymized_columns).eqNullSafe(
        F.struct(*anonymized_columns.values())
    )
    needs_erasure = F.col("erased") & ~(
        is_anonymized & (F.col("load_dttm") <= stamp(last_erasure))
    )
    updates = anonymized_columns | {"load_dttm": stamp(run_time)}
    exprs = {
        name: F.when(F.col("due"), updates[name]).otherwise(F.col(name))
        for name in updates
    }
    customers_df = checkpoint_frame(
        mark_inactive(warehouse, cutoff)
        .withColumn("due", needs_erasure)
        .withColumns(exprs)
    )
    erased_df = customers_df.filter("due").select("customer_id")
    erased_ids = IdSet.of(erased_df, "customer_id")
    report_df = build_report_rows(
        replace(warehouse, customers=customers_df), erased_df, stamps=False
    )
    replacements = split_rows(
        with_stored_ids(report_df, source.read(REPORT)), source.last_id(REPORT)
    )
    replacements[CUSTOMER.table] = customers_df.filter("due").select(
        *CUSTOMER.table.columns
    )

    def rewrite_table(table: Table) -> TableVersion:
        existing_df = source.read(table)
        merged_df = replacements[table].unionByName(
            erased_ids.join(existing_df, "anti")
        )
        version = target.write(table, merged_df, about_rows=existing_df.count())
        if table.id_column is None:
            return version
        return replace(version, last_id=max(version.last_id, source.last_id(table)))

    versions = run_in_parallel(
        target.spark, *(partial(rewrite_table, table) for table in replacements)
    )
    target.adopt_missing(source, *filter(source.has, NON_PII_TABLES))
    progress = {LAST_ERASURE: run_time.isoformat()}
    for stage in PipelineStage:
        progress |= stage.done(stage.last_run(source))
    target.publish(*versions, progress=progress)


def list_obsolete_folders(source: TableStore) -> list[str]:
    """List the old store's directories that may hold customer PII. The new store reads none."""
    non_pii_names = {table.name for table in NON_PII_TABLES}
    pii_paths = {
        name: paths
        for name, paths in source.locations().items()
        if name not in non_pii_names
    }
    managed_dirs = tuple(f"{source.root}/{name}/" for name in pii_paths)
    external_dirs = (
        path
        for paths in pii_paths.values()
        for path in paths
        if not path.startswith(managed_dirs)
    )
    return [*managed_dirs, *external_dirs]


def summarize_erasure(before: Warehouse, after: TableStore, cutoff: date) -> DataFrame:
    """Return customers with an ``erased`` flag and totals of report rows matching their details."""
    identity = F.struct(*CUSTOMER_COLUMNS).alias("identity")
    totals = {
        "report_rows": F.count("*"),
        "report_paid_money": F.sum("customer_paid_money"),
    }
    totals_df = (
        after.read(REPORT).groupBy(identity).agg(*(totals[n].alias(n) for n in totals))
    )
    return (
        after.read(CUSTOMER.table)
        .select("*", identity)
        .join(totals_df, "identity", "left")
        .join(
            mark_inactive(before, cutoff).select("customer_id", "erased"), "customer_id"
        )
        .select(
            *CUSTOMER.table.columns,
            "erased",
            *(F.zeroifnull(n).alias(n) for n in totals),
        )
    )
