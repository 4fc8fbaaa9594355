"""Tests for exact deduplication against reference SQL, including hash collisions and skew."""

from pyspark.sql import functions as F

from orderloom.llm.exact_dedup import (
    document_exact_duplicates,
    drop_exact_duplicates,
    exact_duplicates,
)
from orderloom.llm.tables import read_documents
from orderloom.specs import load_sql
from tests.llm.corpus import connect_corpus_duckdb
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    settings,
    values,
)


def test_duplicate_groups_match_reference_sql(spark, corpus):
    groups = document_exact_duplicates(spark, corpus)
    assert_matches_sql(
        groups, connect_corpus_duckdb(corpus), load_sql("exact_duplicate_groups")
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, odd):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        groups = exact_duplicates(
            read_documents(spark, odd), 2, lambda text: F.length(text) % 2
        )
    expected = (
        connect_corpus_duckdb(odd).sql(load_sql("exact_duplicate_groups")).fetchall()
    )
    assert_same_rows(groups.drop("digest").collect(), [row[:4] for row in expected])


def test_skewed_group_keeps_longest_duplicate(spark):
    text_expr = "if(id % 3 > 0, 'text ' || id, if(id = 2997, ' hot  text', 'hot text'))"
    documents = spark.range(0, 6000, 1, 12).selectExpr(
        "id AS doc_id", f"{text_expr} AS text"
    )
    duplicates = exact_duplicates(documents, salts=5).filter("group_size > 1")
    summary = duplicates.groupBy("keep_id", "group_size", "kept").count()
    assert values(summary) == [(2997, 2000, False, 1999), (2997, 2000, True, 1)]


def test_dedup_keeps_one_row_per_text(documents_of):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "ab"),
        (3, "c"),
        (None, " c "),
        (4, None),
        (5, ""),
    ]
    deduplicated = drop_exact_duplicates(documents_of(rows))
    expected = [(1, "a b"), (None, " c "), (4, None)]
    assert_same_rows(deduplicated.select("doc_id", "text").collect(), expected)


def test_dedup_keeps_one_row_per_text_with_null_and_duplicate_ids(documents_of):
    rows = [
        (1, "long text"),
        (2, "long text"),
        (2, "own"),
        (None, "own"),
        (None, "x"),
        (None, "y"),
    ]
    rows += [(3, "twice", "en", "wiki"), (3, "twice", "en", "books")]
    deduplicated = drop_exact_duplicates(documents_of(rows).repartition(3))
    expected = [(1, "long text"), (2, "own"), (None, "x"), (None, "y")]
    expected = [*((*row, "web") for row in expected), (3, "twice", "books")]
    assert_same_rows(
        deduplicated.select("doc_id", "text", "source").collect(), expected
    )


def test_dedup_does_not_shuffle_after_semi_join(spark, odd):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(drop_exact_duplicates(read_documents(spark, odd)))
    after_join, join, _ = plan.partition("LeftSemi")
    assert join and "Window" in after_join and "Exchange" not in after_join
