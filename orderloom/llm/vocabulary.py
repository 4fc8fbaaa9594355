"""Load a byte-level BPE vocabulary from a ``tokenizers`` file and pre-tokenize texts with it.

The library is used only to normalise and split. Merges are applied by the calling operators.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from orderloom.llm.batches import (
    unflatten_bytes,
    unflatten_lists,
    flatten_utf8,
    gather_lists,
)

DEFAULT_FILE = "word_bpe_49k.json"

# Byte-level vocabularies map printable bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
UNICODE_TO_BYTE = dict(zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES)) | dict(
    enumerate(_NON_PRINTABLE_BYTES, 0x100)
)

# Normaliser and split config for tokenizers that lowercase text and drop whitespace.
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LOWERCASE_CONFIG = (
    {"type": "Sequence", "normalizers": NORMALIZERS},
    [
        {
            "type": "Split",
            "pattern": {"Regex": WORD_SPLIT},
            "behavior": "Removed",
            "invert": True,
        }
    ],
    False,
)
# Latin and Cyrillic without combining marks, which behave the same in all Unicode versions.
FAST_PATH_PATTERN = r"^[\t-\r -~\x{A1}-\x{24F}\x{400}-\x{481}]*$"
# Chunk delimiter: a whitespace character that never occurs in fast-path text.
CHUNK_END = "\x85"
# The possible second-to-last UTF-8 bytes of a non-ASCII whitespace character.
WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


@dataclass(frozen=True)
class PreTokens:
    """A batch of texts split into pre-tokens. BPE merges never cross pre-token boundaries.

    Attributes:
        words: The distinct pre-tokens.
        symbols: The byte-level token ids of each pre-token, or a single id for a special token.
        of_text: Each text's pre-tokens in order, as indices into ``words``.
    """

    words: pa.Array
    symbols: pa.ListArray
    of_text: pa.ListArray


def _token_to_bytes(spelling: str) -> bytes:
    return spelling.translate(UNICODE_TO_BYTE).encode("latin-1")


def _pretokenize_by_regex(chunks: pa.Array) -> pa.ListArray:
    """Lowercase and pre-tokenize all fast-path chunks in a single regex pass."""
    joined = CHUNK_END.join([*chunks.to_numpy(zero_copy_only=False), ""]).lower()
    matches = pa.array(regex.findall(f"{CHUNK_END}|{WORD_SPLIT}", joined), pa.string())
    is_word = pc.not_equal(matches, CHUNK_END)
    ends = np.flatnonzero(pc.invert(is_word))
    return unflatten_lists(
        matches.filter(is_word), np.append(0, ends - np.arange(len(ends)))
    )


def _lower_cases(config: dict) -> bool:
    """Validate a tokenizer config and return True if it lowercases, False if plain byte-level."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    *splits, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    steps = (config["normalizer"], splits, last_step.get("use_regex", True))
    types = (
        model["type"],
        last_step.get("type"),
        (config["decoder"] or last_step).get("type"),
    )
    unsupported_options = [last_step.get("add_prefix_space")]
    unsupported_options += map(
        model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
    )
    for token in config["added_tokens"]:
        unsupported_options += map(
            token.get, ("single_word", "lstrip", "rstrip", "normalized")
        )
    steps_valid = steps in (LOWERCASE_CONFIG, (None, [], True))
    if (
        types != ("BPE", "ByteLevel", "ByteLevel")
        or not steps_valid
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only plain and lower-casing byte-level BPE tokenizers are supported"
        )
    return steps == LOWERCASE_CONFIG


class Vocabulary:
    """A tokenizer's tokens and merge rules, serialised with each task (about 2 MB).

    Attributes:
        merges: The (left, right, merged) token ids of each merge, ordered by rank.
        spellings: The decoded bytes of each token, indexed by id.
        separator: The bytes inserted between tokens when decoding.
    """

    def __init__(self, path: str | os.PathLike | None = None) -> None:
        """Load the tokenizer at ``path``, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
        text = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
            "utf-8"
        )
        config = json.loads(text)
        tokenizer = Tokenizer.from_str(text)
        self._lower_cases = _lower_cases(config)
        self._normalizer = tokenizer.normalizer
        self._cutter = tokenizer.pre_tokenizer
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        if any(
            " " in special or len(self._cut(special)) < 2 for special in self._specials
        ):
            raise ValueError(
                "A special token must hold no space and must not be an ordinary word"
            )

        ids = config["model"]["vocab"]
        word_suffix = config["model"]["end_of_word_suffix"] or ""
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        self.merges = np.array(merges, np.int32).reshape(-1, 3)
        ranks = np.arange(len(merges))
        rank_by_token = np.full(tokenizer.get_vocab_size(), -1)
        rank_by_token[self.merges[:, 2]] = ranks
        left_ranks, right_ranks, merged_ranks = rank_by_token[self.merges.T]
        if np.any(
            (left_ranks >= ranks) | (right_ranks >= ranks) | (merged_ranks != ranks)
        ):
            raise ValueError(
                "Each token must come from one merge, ranked after those of its parts"
            )

        byte_chars = [
            chr(code) for code in sorted(UNICODE_TO_BYTE, key=UNICODE_TO_BYTE.get)
        ]
        self._inner_ids = np.array([ids[char] for char in byte_chars], np.int32)
        self._final_ids = np.array(
            [ids[char + word_suffix] for char in byte_chars], np.int32
        )
        to_bytes, self.separator = (
            (_token_to_bytes, b"") if config["decoder"] else (str.encode, b" ")
        )
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self.spellings = pa.array(
            t.encode() if t in self._specials else to_bytes(t) for t in tokens
        )

    def _cut(self, text: str) -> list[str]:
        """Pre-tokenize text that has no special tokens, using the ``tokenizers`` library."""
        normalized = self._normalizer.normalize_str(text) if self._lower_cases else text
        return [
            _token_to_bytes(word).decode()
            for word, _ in self._cutter.pre_tokenize_str(normalized)
        ]

    def _cut_by_library(self, chunks: pa.Array) -> pa.ListArray:
        special_pattern = regex.compile(r"(\L<tokens>)", tokens=list(self._specials))

        def split_chunk(chunk: str) -> list[str]:
            parts = enumerate(
                special_pattern.split(chunk) if self._specials else [chunk]
            )
            return [
                word
                for i, part in parts
                for word in ([part] if i % 2 else self._cut(part))
            ]

        return pa.array(
            list(map(split_chunk, chunks.to_pylist())), pa.list_(pa.string())
        )

    def _words_of_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Pre-tokenize chunks by regex, falling back to the library where results could differ."""
        use_regex = pc.and_(
            pc.match_substring_regex(chunks, FAST_PATH_PATTERN), self._lower_cases
        )
        for special in self._specials:
            use_regex = pc.and_not(use_regex, pc.match_substring(chunks, special))
        fallback = self._cut_by_library(chunks.filter(pc.invert(use_regex)))
        combined = pa.concat_arrays(
            [fallback, _pretokenize_by_regex(chunks.filter(use_regex))]
        )
        return combined.take(pc.sort_indices(pc.sort_indices(use_regex)))

    def _symbols(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_utf8(words)
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        special_ids = pa.array(
            [[token] for token in self._specials.values()], pa.list_(pa.int32())
        )
        matches = pc.index_in(words, pa.array(list(self._specials), pa.string()))
        indices = pc.coalesce(
            matches, pa.array(len(special_ids) + np.arange(len(words), dtype=np.int32))
        )
        return pa.concat_arrays([special_ids, unflatten_lists(symbols, offsets)]).take(
            indices
        )

    def pre_tokenize(self, texts: pa.Array) -> PreTokens:
        """Split a batch of texts into pre-tokens.

        No pre-token crosses the start of a whitespace run, so texts are first split into chunks at
        those boundaries. Each distinct chunk is then normalised and pre-tokenized only once.
        """
        data, offsets = flatten_utf8(texts)
        is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        space_starts = np.flatnonzero(is_space[1:] > is_space[:-1]) + 1
        after_multibyte = space_starts[data[space_starts - 1] >= 0x80]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_starts] = True
        is_boundary[
            after_multibyte[np.isin(data[after_multibyte - 2], WIDE_SPACE_BYTES)]
        ] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        chunks = unflatten_bytes(data, boundaries, pa.string()).dictionary_encode()
        words_by_chunk = self._words_of_chunks(chunks.dictionary)
        words = words_by_chunk.values.dictionary_encode()
        word_indices_by_text = gather_lists(
            unflatten_lists(chunks.indices, np.searchsorted(boundaries, offsets)),
            unflatten_lists(words.indices, words_by_chunk.offsets),
        )
        return PreTokens(
            words.dictionary, self._symbols(words.dictionary), word_indices_by_text
        )
