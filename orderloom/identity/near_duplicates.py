"""Find accounts with the same birthday and names within edit distance 1."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.rows import all_not_null
from orderloom.functions.text import one_edit_signatures
from orderloom.identity.clusters import normalised_accounts
from orderloom.operators.joins import with_suffix
from orderloom.schema import CUSTOMER
from orderloom.session import checkpoint_frame
from orderloom.sources.warehouse import read_entity

ACCOUNTS_PER_TILE = 1000


def _similar_spellings(spellings: DataFrame) -> DataFrame:
    """Return spelling pairs at edit distance 1, plus self-pairs for multi-account spellings."""
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast.
    signatures = spellings.select(
        F.explode(one_edit_signatures("name", "birthday")).alias("signature"),
        "spelling",
    ).hint("merge")
    fuzzy_pairs = (
        signatures.toDF("signature", "spelling_a")
        .join(signatures.toDF("signature", "spelling_b"), "signature")
        .filter(F.col("spelling_a") < F.col("spelling_b"))
        .select("spelling_a", "spelling_b")
        .distinct()
        .join(with_suffix(spellings, "a"), "spelling_a")
        .join(with_suffix(spellings, "b"), "spelling_b")
        .filter(F.col("birthday_a") == F.col("birthday_b"))
        .filter(F.levenshtein("name_a", "name_b", 1) == 1)
        .select("spelling_a", "spelling_b", "tiles_b", F.lit(1).alias("name_distance"))
    )
    shared_spellings = spellings.filter(F.col("accounts") > 1)
    return fuzzy_pairs.union(
        shared_spellings.select("spelling", "spelling", "tiles", F.lit(0))
    )


def near_duplicates(
    customers: DataFrame, tile_size: int = ACCOUNTS_PER_TILE
) -> DataFrame:
    """Return each near-duplicate account pair once, flagging whether the emails also match.

    Distinct spellings are joined only on one-edit signatures, so a common birthday alone causes no
    comparisons and the cost scales with the output size. Very common spellings are salted into
    tiles to avoid skew, so no single task generates all of their pairs.
    """
    join_keys = ["birthday", "name"]
    accounts = normalised_accounts(customers).filter(all_not_null(join_keys))
    spellings = checkpoint_frame(
        accounts.groupBy(join_keys)
        .agg(F.min("customer_id").alias("spelling"), F.count("*").alias("accounts"))
        .withColumn("tiles", F.ceil(F.col("accounts") / tile_size))
    )
    salt = F.pmod(F.xxhash64("customer_id"), "tiles").alias("tile")
    salted_accounts = accounts.join(spellings, join_keys).select(
        "spelling", salt, "customer_id", "email"
    )
    id_a = F.col("customer_id_a")
    id_b = F.col("customer_id_b")
    return (
        _similar_spellings(spellings)
        .join(with_suffix(salted_accounts, "a"), "spelling_a")
        .withColumn("tile_b", F.explode(F.sequence(F.lit(0), F.col("tiles_b") - 1)))
        .join(with_suffix(salted_accounts, "b"), ["spelling_b", "tile_b"])
        .filter((F.col("name_distance") == 1) | (id_a < id_b))
        .select(
            F.least(id_a, id_b).alias("customer_id_a"),
            F.greatest(id_a, id_b).alias("customer_id_b"),
            "name_distance",
            F.coalesce(F.col("email_a") == F.col("email_b"), F.lit(False)).alias(
                "same_email"
            ),
        )
    )


def customer_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of likely duplicate customer accounts for manual review."""
    return near_duplicates(read_entity(spark, data_dir, CUSTOMER))
