"""Shuffle-free BPE token counting, using vectorised merges over a batch's distinct pre-tokens."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.batches import flatten_lists, map_texts, lengths_to_offsets
from orderloom.llm.tables import read_documents
from orderloom.llm.vocabulary import Vocabulary

CONTEXT_TOKENS = 2048


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Drop overlapping matches (as in ``aaaa``), keeping every other one from each run's start."""
    run_starts = np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    return positions[(positions - np.maximum.accumulate(run_starts)) % 2 == 0]


def count_merged_symbols(sequences: pa.ListArray, merges: np.ndarray) -> np.ndarray:
    """Return the length of each sequence after all BPE merges. Sequences must be non-empty.

    The sequences share one flat array, and a parallel array holds the rank of the pair starting at
    each position. Each iteration merges all occurrences of every sequence's lowest-ranked pair.
    Only ranks adjacent to a merge are recomputed, and finished sequences are removed.
    """
    no_merge_rank = len(merges)
    keys = np.append(_pair_keys(merges[:, 0], merges[:, 1]), np.iinfo(np.int64).max)
    rank_by_key = np.argsort(keys).astype(np.int32)
    keys = keys[rank_by_key]

    symbols, offsets = flatten_lists(sequences)
    symbols = symbols.copy()
    lengths = np.diff(offsets)
    active_ids = np.arange(len(lengths))
    ranks = np.empty(len(symbols), np.int32)
    is_stale = np.ones(len(symbols), bool)
    while len(active_ids):
        sizes = lengths[active_ids]
        offsets = lengths_to_offsets(sizes)
        indices = np.flatnonzero(is_stale[:-1] | is_stale[1:])
        pairs = _pair_keys(symbols[indices], symbols[indices + 1])
        key_idx = np.searchsorted(keys, pairs)
        ranks[indices] = np.where(
            keys[key_idx] == pairs, rank_by_key[key_idx], no_merge_rank
        )
        ranks[offsets[1:] - 1] = no_merge_rank

        min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
        keep_mask = np.repeat(min_ranks < no_merge_rank, sizes)
        indices = _drop_overlaps(
            np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, sizes)))
        )
        symbols[indices] = merges[ranks[indices], 2]
        keep_mask[indices + 1] = False
        is_stale = np.zeros(len(symbols), bool)
        is_stale[indices] = True

        lengths[active_ids] -= np.add.reduceat(
            is_stale, offsets[:-1], dtype=lengths.dtype
        )
        active_ids = active_ids[min_ranks < no_merge_rank]
        symbols = symbols[keep_mask]
        ranks = ranks[keep_mask]
        is_stale = is_stale[keep_mask]
    return lengths


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the UTF-8 size (``n_bytes``) and token count (``n_tokens``) of each document.

    No tokens are added or truncated, and a special token in the text counts as one. Null or empty
    texts have zero tokens. Duplicate rows are preserved; empty input gives an empty result.
    """

    def count_batch(texts: pa.Array) -> pa.Array:
        pre_tokens = vocabulary.pre_tokenize(texts)
        word_indices, offsets = flatten_lists(pre_tokens.of_text)
        tokens_per_word = count_merged_symbols(pre_tokens.symbols, vocabulary.merges)
        return pa.array(
            np.diff(lengths_to_offsets(tokens_per_word[word_indices])[offsets])
        )

    return documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        map_texts("text", count_batch, "bigint").alias("n_tokens"),
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    limit: int = CONTEXT_TOKENS,
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length ``limit``."""
    counts = count_tokens(read_documents(spark, data_dir), Vocabulary(tokenizer))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
