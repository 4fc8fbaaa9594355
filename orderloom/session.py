"""Spark session configuration and helpers for checkpointing, partitioning and concurrency."""

from __future__ import annotations

import atexit
import math
import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# These settings do not affect results, but joins rely on adaptive query execution to handle skew.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}
MAX_TASKS_PER_SPLIT = 8
# The number of rows that one task can sort or aggregate in a few hundred MB of memory.
ROWS_PER_TASK = 500_000
PARQUET_CODEC = "zstd"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; ``settings`` take precedence."""
    builder = SparkSession.builder.appName("orderloom")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may do without one; it then gets a temporary folder, which lasts as long as
    the process.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="orderloom-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        checkpoint_dir = temp_dir.name
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def written_out(df: DataFrame) -> DataFrame:
    """Like ``checkpoint_frame``, but use Parquet, which is smaller and allows column pruning."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.parquet(path, compression=PARQUET_CODEC)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for ``df``, before adaptive coalescing."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses all cores, with at most ``ROWS_PER_TASK`` rows per task."""
    return max(
        math.ceil(row_count / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )


def fits_one_task(row_count: int) -> bool:
    """Return whether ``row_count`` rows fit in a single task, making any partitioning safe."""
    return row_count <= ROWS_PER_TASK


def repartition_small_scan(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition a scan with few input splits to parallelize expensive per-row work.

    A scan that already has enough splits to use most of the cluster is not shuffled.
    """
    num_splits = max(df.rdd.getNumPartitions(), 1)
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        num_splits * MAX_TASKS_PER_SPLIT,
    )
    return df.repartition(num_tasks, id_column) if num_tasks >= 2 * num_splits else df


def repartition_by_row_count(
    rows: DataFrame, row_count: int, *columns: str
) -> DataFrame:
    """Repartition by ``columns``, using the estimated ``row_count`` to bound the rows per task.

    Spark sizes join tasks by compressed bytes, so one task can receive millions of narrow rows. A
    downstream aggregation then holds nearly one group per row, on top of the join's own sort.
    """
    if fits_one_task(row_count):
        return rows
    return rows.repartition(estimate_task_count(rows.sparkSession, row_count), *columns)


def repartition_for_aggregation(rows: DataFrame, key: str) -> list[DataFrame]:
    """Split materialized ``rows`` into one or two DataFrames with disjoint ``key`` values.

    Intended for aggregations whose grouping columns include ``key``. Partial aggregation barely
    reduces small groups, so the first DataFrame is repartitioned by the key once, and later
    aggregations and joins on it need no further shuffle. Skewed keys with too many rows for one
    task, if any, go into a second, unshuffled DataFrame for Spark to partially aggregate.
    """
    exceeds_task_limit = F.col("count") > ROWS_PER_TASK
    skewed_keys_agg = F.collect_list(F.when(exceeds_task_limit, F.col(key)))
    row_count, skewed_keys = (
        rows.groupBy(key).count().agg(F.sum("count"), skewed_keys_agg).first()
    )
    num_tasks = estimate_task_count(rows.sparkSession, row_count or 0)
    if not skewed_keys:
        return [rows.repartition(num_tasks, key)]
    is_skewed = F.col(key).isin(skewed_keys).eqNullSafe(True)
    return [rows.filter(~is_skewed).repartition(num_tasks, key), rows.filter(is_skewed)]


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that one job's stragglers do not idle the cluster.

    All steps finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as a log entry, via Arrow so reads need no Python worker."""
    schema = StructType.fromDDL(ddl)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)
