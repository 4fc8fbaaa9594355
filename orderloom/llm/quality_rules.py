"""Quality rules with adaptive thresholds per language and source, using only built-in functions.

A single scan reduces each text to a few counts. Quantile sketches over these yield limits for each
language and source, which are joined back to the counts. The text itself is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import quantiles
from orderloom.llm.expressions import WORD_CHARACTER, bind, words
from orderloom.llm.tables import read_documents
from orderloom.operators.joins import prepare_skewed_lookup, materialize_lookup
from orderloom.session import checkpoint_frame

SYMBOL = "[#*$%&|<>]"
WINDOW_WORDS = 3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A ratio of two counts that must not be an outlier within a document's group.

    Attributes:
        name: The name reported in ``failed_rules``.
        count: The numerator column.
        per: The denominator column.
        least_spread: Lower bound on the interquartile range (IQR), so that a group with nearly
            constant values does not reject documents for negligible deviations.
        two_sided: Whether unusually low values fail too.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio, or null for a text without words."""
        return F.try_divide(self.count, self.per)


RULES = (
    Rule("word_length", "word_chars", "n_words", least_spread=0.5, two_sided=True),
    Rule("symbols", "n_symbols", "n_words", least_spread=0.03),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", least_spread=0.12),
    Rule("repeated_words", "n_repeat_words", "n_words", least_spread=0.12),
)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    Sorting numbers is far cheaper than sorting strings, so n-grams are first sorted as a hash
    packed with their position. Only those that share a hash are then compared word by word.
    """

    def get_ngram(pos: Column) -> list[Column]:
        return [tokens[pos + offset] for offset in range(WINDOW_WORDS)]

    def pack_ngram(_: Column, pos: Column) -> Column:
        return F.shiftleft(F.hash(*get_ngram(pos)).cast("bigint"), 32) + pos

    def unpack_ngram(key: Column) -> Column:
        pos = key.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(pos)).alias("window"), pos.alias("at")
        )

    def find_duplicates(items: Column, key) -> Column:
        def filter_adjacent_matches(ordered: Column) -> Column:
            return F.filter(
                ordered,
                lambda item, i: (key(item) == key(F.get(ordered, i - 1)))
                | (key(item) == key(F.get(ordered, i + 1))),
            )

        return bind(F.sort_array(items), filter_adjacent_matches)

    starts = F.slice(
        tokens, 1, F.greatest(F.size(tokens) - (WINDOW_WORDS - 1), F.lit(0))
    )
    candidates = find_duplicates(
        F.transform(starts, pack_ngram), lambda key: F.shiftright(key, 32)
    )
    repeated = find_duplicates(
        F.transform(candidates, unpack_ngram), lambda item: item["window"]
    )
    covered = F.transform(
        repeated["at"], lambda pos: F.sequence(pos, pos + (WINDOW_WORDS - 1))
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def text_counts(documents: DataFrame) -> DataFrame:
    """Compute each document's ``group``, ``COUNT_COLUMNS`` and ``n_lines`` (lines with a word)."""
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    tokenised = documents.select(
        "doc_id",
        F.array("lang", "source").cast("array<string>").alias("group"),
        words("text").alias("words"),
        F.filter(lines, lambda line: line.rlike(WORD_CHARACTER)).alias("lines"),
        F.coalesce(F.regexp_count("text", F.lit(SYMBOL)), F.lit(0)).alias("symbols"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("symbols"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": bind(F.col("words"), _count_repeated_words),
        "n_lines": F.size("lines"),
    }
    bigint_counts = (count.cast("bigint").alias(name) for name, count in counts.items())
    return tokenised.select("doc_id", "group", *bigint_counts)


def _fails_base_rules() -> Column:
    """Check whether a text is too short or too repetitive, regardless of the corpus."""
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return (F.col("n_words") < MIN_WORDS) | is_repetitive


def _rule_values() -> Column:
    return F.create_map(
        *(col for rule in RULES for col in (F.lit(rule.name), rule.value()))
    )


def rule_sketches(counts: DataFrame) -> DataFrame:
    """Build a quantile sketch per ``group`` and ``rule`` over the texts that pass the base rules.

    Sketches from several corpora can be stored, unioned and passed to ``adaptive_limits``.
    """
    values = counts.filter(~_fails_base_rules()).select(
        "group", F.explode(_rule_values()).alias("rule", "value")
    )
    return quantiles.sketch(values, ["group", "rule"], "value")


def adaptive_limits(
    sketches: DataFrame, iqr_factor: float, min_documents: int
) -> DataFrame:
    """Compute each rule's ``limits`` per ``group``, at ``iqr_factor`` IQRs beyond the quartiles.

    Unlike a fixed quantile cutoff, this drops nothing from a group without outliers. A group with
    fewer than ``min_documents`` falls back to its language's merged sketch, then to the global one.
    """
    rollup_scopes = F.explode(
        F.array(*(F.slice("group", 1, depth) for depth in range(3)))
    )
    scoped = checkpoint_frame(sketches).withColumn("scope", rollup_scopes)
    keys = ["scope", "rule"]
    quartiles = quantiles.quantiles(
        quantiles.merge(scoped, keys), keys, lower=0.25, upper=0.75
    )

    min_iqr = F.coalesce(
        *(F.when(F.col("rule") == r.name, r.least_spread) for r in RULES)
    )
    margin = iqr_factor * F.greatest(F.col("upper") - F.col("lower"), min_iqr)
    is_two_sided = F.col("rule").isin([rule.name for rule in RULES if rule.two_sided])
    limit = F.struct(
        "rule",
        F.when(is_two_sided, F.col("lower") - margin).otherwise(0.0).alias("lowest"),
        (F.col("upper") + margin).alias("highest"),
    )
    eligible_scopes = quartiles.filter(
        (F.col("count") >= min_documents) | (F.size("scope") == 0)
    )
    return (
        scoped.select("group", *keys)
        .distinct()
        .join(prepare_skewed_lookup(eligible_scopes), keys)
        .groupBy("group", "rule")
        .agg(F.max_by(limit, F.size("scope")).alias("limit"))
        .groupBy("group")
        .agg(F.sort_array(F.collect_list("limit")).alias("limits"))
    )


def apply_quality_rules(
    documents: DataFrame, iqr_factor: float = 3.0, min_documents: int = 50
) -> DataFrame:
    """Return the counts, ``kept`` flag and ``failed_rules`` for each row of ``documents``.

    Null or empty texts have no words and fail the base rules. A null language or source forms its
    own group, and limits are inclusive. Duplicate rows get the same result and each counts in the
    sketches. Empty input returns no rows.
    """
    counts = checkpoint_frame(text_counts(documents))
    limits = materialize_lookup(
        adaptive_limits(rule_sketches(counts), iqr_factor, min_documents)
    )
    violations = F.filter(
        "limits",
        lambda limit: ~_rule_values()[limit["rule"]].between(
            limit["lowest"], limit["highest"]
        ),
    )
    failed_rules = F.coalesce(violations["rule"], F.array().cast("array<string>"))
    return counts.join(limits, "group", "left").select(
        "doc_id",
        *COUNT_COLUMNS,
        _fails_base_rules().alias("base_failed"),
        (~_fails_base_rules() & (F.size(failed_rules) == 0)).alias("kept"),
        F.array_join(failed_rules, ",").alias("failed_rules"),
    )


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document against limits learned from its own language and source."""
    return apply_quality_rules(read_documents(spark, data_dir))
