"""Test the CLI end to end, from adopting a warehouse to refreshing the report."""

import json

import pytest

from orderloom.cli import main
from orderloom.plans.legacy_report import LEGACY_REPORT
from orderloom.schema import REPORT
from tests.support import order, values, make_unified_row


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a CLI command, asserts success and returns its stdout."""

    def run_command(*args):
        assert main(args) == 0
        return capsys.readouterr().out

    return run_command


def test_nightly_is_idempotent_and_rejects_out_of_order_runs(
    run, store, tables, capsys
):
    input_dir = tables(
        f_order=[order(1)], src1_orders_wide=[make_unified_row(order(7, "2024-01-20"))]
    )
    nightly_args = ["nightly", store.root, input_dir, "--run-time"]
    run("adopt", store.root, input_dir)

    assert run(*nightly_args, "2025-01-02 05:00").startswith(
        "incremental load success: 1 customers"
    )
    assert run(*nightly_args, "2025-01-02 05:00") == "this run was already made\n"
    assert main([*nightly_args, "2025-01-01 05:00"]) == 1
    assert "must lie after the last run" in capsys.readouterr().err

    assert values(store.reopened().read(REPORT), "count_order") == [(2,)]
    assert "2024-01|" in run("read", store.root, "report")
    progress = json.loads(run("status", store.root))["progress"]
    assert set(progress.values()) == {"2025-01-02T05:00:00"}


def test_each_stage_has_its_own_command(run, store, tables):
    input_dir = tables(src1_orders_wide=[make_unified_row()])
    run("load", store.root, input_dir, "--run-time", "2025-01-01", "--strict")
    run("repair", store.root, "--run-time", "2025-01-02")
    run("rebuild", store.root, "--run-time", "2025-01-03")
    run("refresh", store.root, "--run-time", "2025-01-04", "--order-stamps")
    run("legacy", store.root, "--run-time", "2025-01-05")
    assert store.reopened().read(LEGACY_REPORT).count() == 1
    run("reset", store.root)
    assert store.reopened().read(REPORT).count() == 0
    run("backfill", store.root, "2024-01", "2024-02")
    assert store.reopened().read(REPORT).count() == 1


def test_listed_query_writes_parquet_output(run, spark, tables, tmp_path):
    assert "late_order_changes" in run("list")
    output_dir = str(tmp_path / "result")
    run(
        "query",
        "late_order_changes",
        tables(f_order=[order(1)]),
        "--output",
        output_dir,
    )
    assert values(spark.read.parquet(output_dir), "orders") == [(1,)]


def test_query_uses_cli_watermark_or_falls_back_to_log(run, store, tables):
    run("adopt", store.root, tables(f_order=[order(4711)]))
    assert "4711" not in run("query", "mart_delta", store.root)
    assert "4711" in run("query", "mart_delta", store.root, "--watermark", "2023-12-31")
    run("reset", store.root)
    assert "4711" in run("query", "mart_delta", store.root)
    with pytest.raises(SystemExit, match="takes no --as-of"):
        main(["query", "mart_delta", store.root, "--as-of", "2024-01-01"])


def test_erase_writes_new_store_after_follow(run, store, tables, tmp_path):
    run("adopt", store.root, tables(f_order=[order(1)]))
    run("follow", store.root)
    run("follow", store.root, "--daily-revenue")
    assert "2024-01-" in run("read", store.root, "daily_revenue")
    new_root = str(tmp_path / "new")
    obsolete_paths = run(
        "erase", store.root, new_root, "2024-06-01", "--run-time", "2025-01-01"
    )
    assert f"{store.root}/report/" in obsolete_paths and "f_order" not in obsolete_paths
    assert "erased-1" in run("read", new_root, "report")


def test_missing_table_error_includes_table_name(spark, tmp_path, capsys):
    assert main(["query", "late_order_changes", str(tmp_path)]) == 1
    assert "holds no table f_order" in capsys.readouterr().err
