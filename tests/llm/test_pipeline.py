"""Test the corpus pipeline stages in sequence, each on the previous stage's output."""

from collections import Counter

import corpus_pipeline
from orderloom.llm.tables import read_documents
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES


def test_stages_return_expected_rows_and_pass_columns_through(spark, odd, tmp_path):
    documents_df, ids_by_stage = read_documents(spark, odd), {}
    input_dtypes = documents_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert (
            documents_df.dtypes == input_dtypes
            and documents_df.select(CONFLICTING_COLUMN_NAMES).distinct().count() == 1
        )
        stage(spark, documents_df, odd).write.parquet(str(tmp_path / name))
        documents_df = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = Counter(
            row.doc_id for row in documents_df.select("doc_id").collect()
        )

    filtered, exact_deduped, near_deduped, mixed, encoded = ids_by_stage.values()
    assert set(range(60)) <= set(filtered) and not {100, 101, 102, 105, 300} & set(
        filtered
    )
    assert filtered - exact_deduped == Counter([None, 1, 2, 2, 202, 203])
    assert exact_deduped - near_deduped == Counter([2**62]) and near_deduped[None] == 1
    assert set(mixed) < set(near_deduped) or max(mixed.values()) > 1
    assert (
        set(mixed) <= set(near_deduped)
        and max(mixed.values()) <= 3
        and encoded == mixed
    )


def test_empty_corpus_produces_empty_output(spark, empty):
    result_df = corpus_pipeline.run(spark, empty)
    assert result_df.columns[:4] == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    ]
    assert result_df.isEmpty()
