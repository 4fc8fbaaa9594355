"""Combining DataFrames: unions, size-aware broadcasts, and lookups on skewed keys."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from orderloom.functions.rows import all_not_null
from orderloom.session import checkpoint_frame

# Size in bytes of a row header, and of each fixed-width value, in a broadcast table.
FIELD_BYTES = 8
ID_ROW_BYTES = 2 * FIELD_BYTES
# Maximum number of 64-bit words in a broadcast bitmap: 8 MB including their indexes.
MOST_WORDS = 2**19
# At this size, two dates share bitmap words only if they are more than five years apart.
WORDS_PER_DAY = 2**8
KEY_BUCKETS = 2**12


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all ``dfs``, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def with_suffix(df: DataFrame, suffix: str) -> DataFrame:
    """Rename every column to ``<name>_<suffix>``, for joining a table to both sides of a pair."""
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))


def max_broadcast_ids(spark: SparkSession) -> int:
    """Return how many ids fit under the broadcast threshold; negative if it is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return (
        int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0) // ID_ROW_BYTES
    )


def broadcast_if_small(ids: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to ``ids`` if ``count`` fits the threshold; else the join shuffles."""
    return F.broadcast(ids) if count <= max_broadcast_ids(ids.sparkSession) else ids


def _word(column: str) -> Column:
    return F.shiftright(F.col(column).cast("bigint"), 6).alias("_word")


def _bit_mask(column: str) -> Column:
    return F.expr(f"shiftleft(1L, int({column} & 63))")


def build_id_bitmaps(
    df: DataFrame, column: str, count_name: str, **conditions: Column
) -> DataFrame:
    """Compute a row count and one bitmap per condition for each ``word`` of 64 consecutive ids."""
    bitmaps = (
        F.bit_or(F.when(cond, _bit_mask(column))).alias(name)
        for name, cond in conditions.items()
    )
    return df.groupBy(_word(column).alias("word")).agg(
        F.count("*").alias(count_name), *bitmaps
    )


@dataclass(frozen=True)
class IdSet:
    """An exact set of ids for filtering or flagging rows, without shuffling them if possible.

    Sets too large to broadcast directly are packed into a bitmap of 64 consecutive ids per word.
    Joins fall back to a shuffle if the bitmap exceeds ``MOST_WORDS`` or broadcasts are disabled.

    Attributes:
        column: The name of the id column, in this set and in the DataFrames joined to it.
        table: The ids, or their bitmap words if ``packed``.
    """

    column: str
    table: DataFrame
    packed: bool = False

    @classmethod
    def of(cls, df: DataFrame, column: str) -> IdSet:
        """Build a set from the integer ids in ``column``, choosing its representation by size."""
        ids = df.select(column)
        limit = max_broadcast_ids(df.sparkSession)
        count = ids.count()
        if 0 <= limit < count:
            bitmap = ids.groupBy(_word(column)).agg(
                F.bit_or(_bit_mask(column)).alias("_bits")
            )
            bitmap = checkpoint_frame(bitmap)
            word_count, distinct_count = bitmap.agg(
                F.count("*"), F.sum(F.bit_count("_bits"))
            ).first()
            # Duplicate ids fan out rows in a join, which a bitmap cannot reproduce.
            if word_count <= MOST_WORDS and distinct_count == count:
                return cls(column, F.broadcast(bitmap), packed=True)
        return cls(column, broadcast_if_small(ids, count))

    def mark(self, df: DataFrame, name: str) -> DataFrame:
        """Add the flag column ``name``: true if the row's id is in the set, else null."""
        if not self.packed:
            return df.join(
                self.table.withColumn(name, F.lit(True)), self.column, "left"
            )
        is_set = F.col("_bits").bitwiseAND(_bit_mask(self.column)) != 0
        joined = df.select("*", _word(self.column)).join(self.table, "_word", "left")
        return joined.select(*df.columns, F.when(is_set, True).alias(name))

    def join(self, df: DataFrame, how: str) -> DataFrame:
        """Return the ``inner``, ``semi`` or ``anti`` join of ``df`` with the ids."""
        if not self.packed:
            return df.join(self.table, self.column, how).select(df.columns)
        condition = F.isnull("_found") if how == "anti" else F.col("_found")
        return self.mark(df, "_found").filter(condition).drop("_found")


def prepare_skewed_lookup(df: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined back to rows whose join key may be skewed.

    Spark would reuse the aggregate's partitioning, which prevents it from splitting a skewed
    partition. Rebalancing the small side removes that dependency, so Spark can either broadcast
    it based on its actual size or split the hot key.
    """
    return df.hint("rebalance")


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint a lookup table for a join on low-cardinality or skewed keys.

    It is broadcast if its measured size is under the session's threshold, so the other side is not
    shuffled at all. A larger lookup has many keys, and Spark splits the skewed ones.
    """
    lookup = checkpoint_frame(df)
    row_bytes = F.lit(FIELD_BYTES * (1 + len(lookup.columns)))
    for field in lookup.schema:
        if not isinstance(field.dataType, NumericType):
            row_bytes += F.coalesce(
                F.octet_length(lookup[field.name].cast("string")), F.lit(0)
            )
    total_bytes = lookup.agg(F.sum(row_bytes)).first()[0] or 0
    can_broadcast = total_bytes // ID_ROW_BYTES <= max_broadcast_ids(
        lookup.sparkSession
    )
    return F.broadcast(lookup) if can_broadcast else prepare_skewed_lookup(lookup)


def _split_by_bitmap(
    df: DataFrame, key_hash: Column, hashes: DataFrame, word_index: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose bit is set in a broadcast bitmap of ``hashes``, and the rest."""
    word_index = word_index.alias("_word")
    mask = _bit_mask("_hash")
    bitmap = hashes.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    joined = (
        df.select("*", key_hash)
        .select("*", word_index)
        .join(F.broadcast(bitmap), "_word", "left")
    )
    is_set = F.zeroifnull(F.col("_bits").bitwiseAND(mask)) != 0
    return joined.filter(is_set).select(df.columns), joined.filter(~is_set).select(
        df.columns
    )


def _split_duplicate_candidates(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key hash may be duplicated in ``keys``, and the rest."""
    key_hash = F.xxhash64(*keys.columns).alias("_hash")
    duplicate_hashes = keys.groupBy(key_hash).count().filter(F.col("count") > 1)
    return _split_by_bitmap(
        df, key_hash, duplicate_hashes, F.pmod(_word("_hash"), MOST_WORDS)
    )


def deduplicate_rows(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicate ``df``, shuffling only the rows that may be duplicates.

    ``keys`` has a subset of its columns, and must repeat any key whose rows can be duplicates.
    Each repeated key sets one bit in a broadcast bitmap of at most ``MOST_WORDS`` words. Rows whose
    bit is set are compared in full, so false positives affect only performance.
    """
    if max_broadcast_ids(df.sparkSession) < 0:
        return df.distinct()
    candidates, unique_rows = _split_duplicate_candidates(df, keys)
    return unique_rows.union(candidates.distinct())


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys`` and rows that cannot.

    Each key sets one bit in a broadcast bitmap of at most ``MOST_WORDS`` words. If the key includes
    a date, each day gets its own words, so high-volume days do not add false positives to others.
    """
    has_key = all_not_null(keys.columns)
    if max_broadcast_ids(df.sparkSession) < 0:
        return df.filter(has_key), df.filter(~has_key)
    types = dict(df.dtypes)
    # Equal values have equal hashes only if they have the same type.
    keys = keys.select(
        *(F.col(name).try_cast(types[name]).alias(name) for name in keys.columns)
    )
    word_index = F.pmod(_word("_hash"), MOST_WORDS)
    if date_cols := [name for name in keys.columns if types[name] == "date"]:
        day_offset = F.unix_date(date_cols[0]).cast("bigint") * WORDS_PER_DAY
        word_index = F.pmod(
            day_offset + F.pmod(_word("_hash"), WORDS_PER_DAY), MOST_WORDS
        )
    key_hash = F.when(has_key, F.xxhash64(*keys.columns)).alias("_hash")
    return _split_by_bitmap(df, key_hash, keys.select("*", key_hash), word_index)


def has_no_hash_collisions(keys: DataFrame) -> bool:
    """Return whether all distinct rows of ``keys`` have distinct ``xxhash64`` values."""
    if max_broadcast_ids(keys.sparkSession) >= 0:
        keys, _ = _split_duplicate_candidates(keys, keys)
    hash_counts = keys.distinct().groupBy(F.xxhash64(*keys.columns)).count()
    return hash_counts.filter(F.col("count") > 1).isEmpty()


def estimate_key_skew(df: DataFrame, key: Sequence[str]) -> tuple[int, int]:
    """Return the row count and an upper bound on the number of rows per non-null ``key``."""
    bucket = F.pmod(F.xxhash64(*key), KEY_BUCKETS)
    counts = (F.count("*").alias("rows"), F.count_if(all_not_null(key)).alias("keyed"))
    row_count, max_per_key = (
        df.groupBy(bucket).agg(*counts).agg(F.sum("rows"), F.max("keyed")).first()
    )
    return row_count or 0, max_per_key or 0
