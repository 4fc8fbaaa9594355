"""Shuffle-free BPE encoding and decoding. Encoding uses a trie of distinct words.

Removing the last token from an encoding gives the encoding of the remaining prefix. Storing the
last token of each prefix therefore describes all encodings, and shared prefixes are encoded once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.batches import (
    unflatten_bytes,
    unflatten_lists,
    flatten_lists,
    map_texts,
    lengths_to_offsets,
    gather_lists,
)
from orderloom.llm.tables import read_documents
from orderloom.llm.vocabulary import Vocabulary

ROOT = -1
PAIR_CACHE_SIZE = 2**18
# Token ids and decoded text together are three times the size of the input text.
SLICE_BYTES = 8 * 2**20


@dataclass(frozen=True)
class Trie:
    """A trie whose nodes are numbered in depth-first order.

    Attributes:
        symbols: The symbol on each node's incoming edge.
        depths: The length of each node's prefix. Its parent is the nearest preceding node whose
            depth is one less.
        word_nodes: The terminal node of each word.
    """

    symbols: np.ndarray
    depths: np.ndarray
    word_nodes: np.ndarray

    @classmethod
    def of_sorted(cls, words: pa.ListArray) -> Trie:
        """Build a trie from distinct, sorted words, sharing prefixes between consecutive words."""
        symbols, offsets = flatten_lists(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        positions = np.arange(len(symbols), dtype=np.int32)
        depths = positions - np.repeat(starts, lengths) + 1
        prev_length = np.repeat(np.diff(starts, prepend=starts[:1]), lengths)
        is_mismatch = (depths > prev_length) | (
            symbols != symbols[positions - prev_length]
        )
        is_new = (
            np.maximum.accumulate(np.where(is_mismatch, positions, ROOT))
            > positions - depths
        )
        nodes = np.cumsum(is_new, dtype=np.int32) - 1
        return cls(symbols[is_new], depths[is_new], nodes[offsets[1:] - 1])


def _leftward_merge(merges: np.ndarray) -> Callable[[int, int], tuple[int, int] | None]:
    """Build a cached function that finds the merge for a token appended to an encoded prefix.

    While the prefix was being merged, it ended in each successive right-hand part of its last
    token, starting from a single byte. The new token merges with the first such part whose merge
    ranks before the one that consumes that part. The function returns the merged token and its
    length, or None if no merge applies.
    """
    merge_by_pair, right_parts, lengths = {}, {}, {}
    for rank, (left, right, merged) in enumerate(merges.tolist()):
        lengths[merged] = lengths.get(left, 1) + lengths.get(right, 1)
        merge_by_pair[left, right] = rank, merged
        right_parts[merged] = rank, right

    @lru_cache(PAIR_CACHE_SIZE)
    def find_merge(prev_token: int, token: int) -> tuple[int, int] | None:
        best_merge = None
        rank_limit = len(merges)
        suffix = prev_token
        while suffix is not None:
            rank, merged = merge_by_pair.get((suffix, token), (rank_limit, None))
            if rank < rank_limit:
                best_merge = merged, lengths[merged]
            rank_limit, suffix = right_parts.get(suffix, (0, None))
        return best_merge

    return find_merge


def _last_tokens(trie: Trie, merges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute each node's last token and a backpointer to that token's start, depth first."""
    find_merge = _leftward_merge(merges)
    path = [ROOT] * (trie.depths.max(initial=0) + 1)
    tokens, backpointers = [], []
    for token, depth in zip(trie.symbols.tolist(), trie.depths.tolist()):
        start_node = path[depth - 1]
        while start_node != ROOT and (merged := find_merge(tokens[start_node], token)):
            token, length = merged
            start_node = path[depth - length]
        path[depth] = len(tokens)
        tokens.append(token)
        backpointers.append(start_node)
    return np.array(tokens, np.int32), np.array(backpointers, np.int32)


def encode_words(trie: Trie, merges: np.ndarray) -> pa.ListArray:
    """Return each word's token ids by backtracking from its terminal node to the root."""
    tokens, backpointers = _last_tokens(trie, merges)
    steps = [(np.arange(len(trie.word_nodes)), trie.word_nodes)]
    while len(steps[-1][0]):
        word_idx, nodes = steps[-1]
        has_prev = backpointers[nodes] != ROOT
        steps.append((word_idx[has_prev], backpointers[nodes[has_prev]]))
    word_idx, nodes = map(np.concatenate, zip(*reversed(steps)))
    sorted_nodes = nodes[np.argsort(word_idx, kind="stable")]
    return unflatten_lists(
        tokens[sorted_nodes], lengths_to_offsets(np.bincount(word_idx))
    )


def _encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    pre_tokens = vocabulary.pre_tokenize(texts)
    order = pc.sort_indices(pre_tokens.words).to_numpy()
    encoded = encode_words(
        Trie.of_sorted(pre_tokens.symbols.take(order)), vocabulary.merges
    )
    return gather_lists(pre_tokens.of_text, encoded.take(np.argsort(order)))


def _decode(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    tokens, offsets = flatten_lists(ids)
    token_bytes = unflatten_lists(vocabulary.spellings.take(tokens), offsets)
    joined = pc.binary_join(token_bytes, vocabulary.separator)
    try:
        return joined.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(text.decode(errors="replace") for text in joined.to_pylist())


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each document's full text as token ``ids``, returning one row per input row.

    No tokens are added or truncated, and special tokens in the text map to their own ids. Null or
    empty text has no ids. Duplicate rows are preserved, and empty input returns no rows.
    """
    ids = map_texts(
        "text", lambda texts: _encode(texts, vocabulary), "array<int>", SLICE_BYTES
    )
    return documents.select("doc_id", ids.alias("ids"))


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token ``ids`` to ``text``, returning one row per input row.

    Special tokens are preserved, null and unknown ids are skipped, and invalid UTF-8 is replaced
    with U+FFFD. If the tokenizer has no decoder, tokens are joined with spaces.
    """

    @F.arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return _decode(id_lists, vocabulary)

    ids = F.coalesce(
        F.col("ids").cast("array<bigint>"), F.array().cast("array<bigint>")
    )
    valid_ids = F.filter(
        ids, lambda token: token.between(0, len(vocabulary.spellings) - 1)
    )
    return encoded_df.select("doc_id", decode_ids(valid_ids).alias("text"))


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode each row in one pass, returning ``packed_ids`` and ``decoded`` text.

    Ids are packed as little-endian uint32, the layout that a training data loader memory-maps.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _encode(texts, vocabulary)
        tokens, offsets = flatten_lists(ids)
        packed = unflatten_bytes(tokens.astype("<u4"), offsets * 4, pa.binary())
        return pa.StructArray.from_arrays(
            [packed, _decode(ids, vocabulary)], ["packed_ids", "decoded"]
        )

    result_type = "struct<packed_ids: binary, decoded: string>"
    result = map_texts("text", encode_and_decode, result_type, SLICE_BYTES)
    return documents.select("doc_id", result.alias("result")).select(
        "doc_id", "result.*"
    )


def with_digests(round_trip_df: DataFrame) -> DataFrame:
    """Return ``packed_ids`` with a token count and SHA-256 digests for comparing runs."""
    return round_trip_df.select(
        "doc_id",
        (F.octet_length("packed_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
    )


def document_encodings(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return the digests of both results."""
    round_trip_df = round_trip(read_documents(spark, data_dir), Vocabulary(tokenizer))
    return with_digests(round_trip_df).drop("packed_ids")
