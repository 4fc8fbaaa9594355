"""Streaming deduplication that handles arbitrarily late duplicates."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.functions.rows import fingerprint


def deduplicate_arrow_batches(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, without state or a shuffle.

    A stream cannot run ``distinct`` map-side, so without this step all duplicates of a row would
    be shuffled to a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, keeping only row hashes in state. Assumes few duplicates per batch."""
    hashed = df.withColumn("_digest", fingerprint(df.columns))
    return hashed.dropDuplicates(["_digest"]).drop("_digest")
