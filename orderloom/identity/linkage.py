"""Probabilistic record linkage of customer accounts across the order systems and the warehouse.

Accounts with identical normalised match fields are deduplicated into one profile. Two profiles form
a candidate pair if they meet either blocking rule:

- They share a birthday, email or address, and their names are within edit distance 1 or differ only
  in word order.
- They share a birthday and either an email or an address.

Every candidate pair is compared. A shared email or address alone is not enough, since that is
common in households and offices.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import known_birthday
from orderloom.functions.rows import all_not_null, explode_rows
from orderloom.functions.text import (
    normalise_text,
    one_edit_signatures,
    normalise_words,
)
from orderloom.identity.match_model import (
    COMPARISONS,
    UNKNOWN,
    ComparisonPattern,
    OutcomeFrequencies,
    match_probabilities,
)
from orderloom.operators.ids import assign_surrogate_ids
from orderloom.operators.joins import prepare_skewed_lookup, union_all, with_suffix
from orderloom.operators.merge import max_per_group
from orderloom.operators.pairs import generate_candidate_pairs
from orderloom.schema import CUSTOMER, CUSTOMER_COLUMNS
from orderloom.session import checkpoint_frame, run_in_parallel, create_small_dataframe
from orderloom.sources.feeds import FEEDS, Extract, read_extract
from orderloom.sources.warehouse import read_entity

ACCOUNT_KEY = ("system", "customer_id")
MATCH_FIELDS = ("name", "birthday", "email", "address")
# Levels for each comparison of records a and b. The first matching level is the outcome.
COMPARISON_LEVELS = {
    "name_match": {
        "same": "name_a = name_b",
        "similar": "levenshtein(name_a, name_b, 2) > 0 OR name_words_a = name_words_b",
        "different": "name_a != name_b",
    },
    "birthday_match": {
        "same": "birthday_a = birthday_b",
        "different": "birthday_a != birthday_b",
    },
    "contact_match": {
        "both": "email_a = email_b AND address_a = address_b",
        "email": "email_a = email_b",
        "address": "address_a = address_b",
        "neither": "email_a != email_b OR address_a != address_b",
    },
}
# Random pairs sampled per profile, from its neighbours in a hash bucket of about BUCKET_SIZE rows.
RANDOM_PAIRS_PER_PROFILE = 8
BUCKET_SIZE = 1000


def union_accounts(extract: Extract, customers: DataFrame) -> DataFrame:
    """Union the customer columns of the warehouse and each feed, tagged by source ``system``."""
    systems = {"dwh": customers}
    for feed in FEEDS:
        tables = (feed.orders, *(link.master for link in feed.links))
        systems[feed.name] = next(
            extract[t.name] for t in tables if "customer_name" in t.columns
        )
    return union_all(
        df.select(F.lit(system).alias("system"), *CUSTOMER_COLUMNS)
        for system, df in systems.items()
    )


def _normalised_records(accounts: DataFrame) -> DataFrame:
    """Return the distinct normalised versions of each ``account`` as ``details`` structs."""
    normalised_fields = F.struct(
        normalise_words("customer_name").alias("name"),
        known_birthday("customer_birthday").alias("birthday"),
        normalise_text("customer_email").alias("email"),
        normalise_words("customer_address").alias("address"),
    )
    versions = accounts.filter(F.isnotnull("customer_id")).distinct()
    return versions.select(
        F.struct(*ACCOUNT_KEY).alias("account"), normalised_fields.alias("details")
    ).distinct()


def _distinct_profiles(records: DataFrame) -> DataFrame:
    """Deduplicate on ``details``, keeping the lowest ``account``, and assign ``profile`` IDs."""
    deduplicated = records.groupBy("details").agg(F.min("account").alias("account"))
    profiles = assign_surrogate_ids(deduplicated, "profile", ["details"], last_id=0)
    name_words = F.sort_array(F.split("details.name", " ")).alias("name_words")
    return profiles.select("profile", "account", "details.*", name_words)


def _fuzzy_name_blocks(profiles: DataFrame) -> DataFrame:
    """Build blocking keys for profiles whose names are one edit apart and that share another field.

    Only field values that occur with multiple names are used, which excludes most emails and
    addresses.
    """
    field_hashes = (
        F.when(F.isnotnull(field), F.xxhash64(F.lit(field), field))
        for field in MATCH_FIELDS[1:]
    )
    profile_keys = profiles.filter(F.isnotnull("name")).select(
        "profile",
        "name",
        F.explode(F.array_compact(F.array(*field_hashes))).alias("detail"),
    )
    has_multiple_names = F.min(F.xxhash64("name")) != F.max(F.xxhash64("name"))
    multi_name_keys = (
        profile_keys.groupBy("detail")
        .agg(has_multiple_names.alias("differs"))
        .filter("differs")
    )
    signatures = F.array_distinct(one_edit_signatures("name", "detail"))
    return (
        profile_keys.hint("merge")
        .join(prepare_skewed_lookup(multi_name_keys), "detail")
        .select("profile", F.explode(signatures).alias("block"))
    )


def _candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Generate candidate profile pairs from exact and fuzzy blocking keys."""
    keys = [("name_words", field) for field in MATCH_FIELDS[1:]]
    keys += [("birthday", "email"), ("birthday", "address")]
    block_hashes = (
        F.when(all_not_null(key), F.xxhash64(F.lit(i), *key))
        for i, key in enumerate(keys)
    )
    exact_blocks = profiles.select(
        "profile", F.explode(F.array_compact(F.array(*block_hashes))).alias("block")
    )
    return generate_candidate_pairs(
        exact_blocks.union(_fuzzy_name_blocks(profiles)), "profile"
    )


def _first_matching_level(levels: Mapping[str, str]) -> Column:
    cases = (F.when(F.expr(condition), level) for level, condition in levels.items())
    return F.coalesce(*cases, F.lit(UNKNOWN))


def _compare_pairs(records: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute comparison outcomes per pair, with the lower account in ``a`` and higher in ``b``.

    Each profile is represented by its lowest account. Its other accounts are paired with that
    representative if the profile has at least two non-null match fields.
    """
    pairs = _candidate_pairs(profiles)
    for side in "ab":
        pairs = pairs.join(with_suffix(profiles, side), f"profile_{side}")
    eligible_profiles = profiles.dropna(thresh=2, subset=MATCH_FIELDS).withColumn(
        "details", F.struct(*MATCH_FIELDS)
    )
    duplicate_pairs = (
        records.withColumnRenamed("account", "copy")
        .join(prepare_skewed_lookup(eligible_profiles), "details")
        .filter(F.col("copy") != F.col("account"))
        .withColumns(
            {
                f"{name}_{side}": F.col(name)
                for name in profiles.columns
                for side in "ab"
            }
        )
        .withColumn("account_b", F.col("copy"))
    )
    return pairs.union(duplicate_pairs.select(pairs.columns)).select(
        F.least("account_a", "account_b").alias("a"),
        F.greatest("account_a", "account_b").alias("b"),
        *(
            _first_matching_level(COMPARISON_LEVELS[name]).alias(name)
            for name in COMPARISONS
        ),
    )


def _count_agreeing_pairs(profiles: DataFrame) -> dict[str, tuple[float, float]]:
    """Return exact profile pair counts per field as (both non-null, values equal)."""
    keys = {field: [field] for field in MATCH_FIELDS} | {"both": ["email", "address"]}
    hashes = {
        field: F.when(all_not_null(key), F.xxhash64(*key))
        for field, key in keys.items()
    }
    values = ({"detail": field, "value": value} for field, value in hashes.items())
    counts = (
        profiles.select(explode_rows(*values))
        .dropna()
        .groupBy("detail", "value")
        .count()
    )
    totals = counts.groupBy("detail").agg(
        F.sum("count"), F.sum(_num_pairs(F.col("count")))
    )
    pair_counts = {
        field: (_num_pairs(non_null_count), equal_pairs)
        for field, non_null_count, equal_pairs in totals.collect()
    }
    return dict.fromkeys(keys, (0.0, 0.0)) | pair_counts


def _num_pairs(count: Column | int) -> Column | float:
    return count / 2 * (count - 1)


def _similar_name_share(profiles: DataFrame, profile_count: int) -> float:
    """Estimate the similar-name rate from random pairs, as exact-match counts cannot provide it."""
    profile_hash = F.xxhash64("profile")
    window = Window.partitionBy(
        F.pmod(profile_hash, profile_count // BUCKET_SIZE + 1)
    ).orderBy(profile_hash)
    name_b = F.struct(
        F.col("name").alias("name_b"), F.col("name_words").alias("name_words_b")
    )
    similar_count, sample_size = (
        profiles.filter(F.isnotnull("name"))
        .withColumn(
            "others",
            F.collect_list(name_b).over(
                window.rowsBetween(-RANDOM_PAIRS_PER_PROFILE, -1)
            ),
        )
        .selectExpr("name AS name_a", "name_words AS name_words_a", "inline(others)")
        .agg(
            F.count_if(
                _first_matching_level(COMPARISON_LEVELS["name_match"]) == "similar"
            ),
            F.count("*"),
        )
        .first()
    )
    return (similar_count + 0.5) / (sample_size + 1)


def _baseline_outcome_counts(
    profiles: DataFrame, profile_count: int
) -> OutcomeFrequencies:
    """Estimate the count of each comparison outcome across all profile pairs."""
    pair_counts = _count_agreeing_pairs(profiles)
    (name_pairs, same_name), (birthday_pairs, same_birthday) = (
        pair_counts["name"],
        pair_counts["birthday"],
    )
    (email_pairs, same_email), (address_pairs, same_address) = (
        pair_counts["email"],
        pair_counts["address"],
    )
    full_contact_pairs, same_both = pair_counts["both"]
    similar_name = (name_pairs - same_name) * _similar_name_share(
        profiles, profile_count
    )
    neither = (email_pairs + address_pairs - full_contact_pairs) - (
        same_email + same_address - same_both
    )
    counts = (
        (same_name, similar_name, name_pairs - same_name - similar_name),
        (same_birthday, birthday_pairs - same_birthday),
        (same_both, same_email - same_both, same_address - same_both, neither),
    )
    return {
        name: dict(zip(COMPARISON_LEVELS[name], level_counts))
        for name, level_counts in zip(COMPARISONS, counts)
    }


def _pattern_counts(compared_pairs: DataFrame) -> dict[ComparisonPattern, float]:
    """Count pairs per comparison pattern, collecting at most 60 rows to the driver."""
    counts = compared_pairs.groupBy(*COMPARISONS).count().collect()
    return {tuple(pattern): count for *pattern, count in sorted(counts)}


def link_accounts(accounts: DataFrame) -> DataFrame:
    """Return each compared account pair with its highest-scoring outcomes and match probability."""
    spark = accounts.sparkSession
    records = checkpoint_frame(_normalised_records(accounts))
    profiles = checkpoint_frame(_distinct_profiles(records))
    profile_count = profiles.count()
    compared_pairs, baseline_counts = run_in_parallel(
        spark,
        lambda: checkpoint_frame(_compare_pairs(records, profiles)),
        lambda: _baseline_outcome_counts(profiles, profile_count),
    )
    probabilities = match_probabilities(
        _pattern_counts(compared_pairs), baseline_counts, records.count()
    )
    model = create_small_dataframe(
        spark,
        [(*pattern, probability) for pattern, probability in probabilities.items()],
        ", ".join(
            [*(f"{name} string" for name in COMPARISONS), "match_probability double"]
        ),
    )
    scored = compared_pairs.filter(F.col("a") != F.col("b")).join(
        F.broadcast(model), list(COMPARISONS)
    )
    return max_per_group(
        scored, ["a", "b"], ["match_probability", *COMPARISONS]
    ).select(
        *(
            F.col(side)[name].alias(f"{name}_{side}")
            for side in "ab"
            for name in ACCOUNT_KEY
        ),
        *COMPARISONS,
        "match_probability",
    )


def customer_probabilistic_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link accounts across systems despite email or address changes, typos and different scripts."""
    customers = read_entity(spark, data_dir, CUSTOMER)
    return link_accounts(union_accounts(read_extract(spark, data_dir), customers))
