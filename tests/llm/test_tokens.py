"""Test token counting, encoding and decoding against the tokenizers library."""

import hashlib
import json
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderloom.llm.batches import iter_slices
from orderloom.llm.bpe import Trie, decode, document_encodings, encode
from orderloom.llm.token_counts import count_tokens, document_token_counts
from orderloom.llm.vocabulary import DEFAULT_FILE, Vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, read_table_rows
from tests.support import assert_same_rows, get_physical_plan, values

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
BYTE_LEVEL_FILE = "byte_bpe_50k.json"


def load_reference_tokenizer(name=DEFAULT_FILE):
    return Tokenizer.from_file(str(TOKENIZER_DIR / name))


def reference_token_ids(tokenizer, texts):
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def test_counts_match_reference_tokenizer(spark, corpus):
    rows = read_table_rows(corpus)
    counts_df = document_token_counts(spark, corpus)
    expected = [
        (row["doc_id"], len((row["text"] or "").encode()), len(ids), len(ids) > 2048)
        for row, ids in zip(
            rows,
            reference_token_ids(
                load_reference_tokenizer(), [row["text"] for row in rows]
            ),
        )
    ]
    assert_same_rows(counts_df.collect(), expected)
    assert "Exchange" not in get_physical_plan(counts_df)


def test_digests_match_reference_tokenizer(spark, corpus):
    rows = read_table_rows(corpus)
    tokenizer = load_reference_tokenizer()
    expected = [
        (
            row["doc_id"],
            len(ids),
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            hashlib.sha256(
                tokenizer.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for row, ids in zip(
            rows, reference_token_ids(tokenizer, [row["text"] for row in rows])
        )
    ]
    assert_same_rows(document_encodings(spark, corpus).collect(), expected)


@pytest.mark.parametrize("name", [DEFAULT_FILE, BYTE_LEVEL_FILE])
def test_random_unicode_texts_match_reference_tokenizer(documents_of, name):
    rng = random.Random(3)
    unicode_chars = [chr(c) for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    alphabets = [
        "ab",
        "aeht ",
        "a'stdl1!. \n",
        " \n\u00a0\u2028é",
        unicode_chars[:0x500],
        unicode_chars,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(f"A{c}b{c} {c}1" for c in unicode_chars[:0x3100]),
    ]
    texts += [
        "".join(rng.choices(alphabet, k=n % 80))
        for alphabet in alphabets
        for n in range(400)
    ]
    documents_df = documents_of(enumerate(texts))
    tokenizer = load_reference_tokenizer(name)
    vocabulary = Vocabulary(TOKENIZER_DIR / name)
    expected_ids = reference_token_ids(tokenizer, texts)

    encoded_df = encode(documents_df, vocabulary)
    assert values(encoded_df) == list(enumerate(expected_ids))
    counts = values(count_tokens(documents_df, vocabulary), "doc_id", "n_tokens")
    assert counts == list(enumerate(map(len, expected_ids)))
    decoded = [text for _, text in values(decode(encoded_df, vocabulary))]
    assert decoded == tokenizer.decode_batch(expected_ids, skip_special_tokens=False)
    assert name == DEFAULT_FILE or decoded == [text or "" for text in texts]


def test_batch_of_blank_texts_has_no_tokens(documents_of):
    documents_df = documents_of([(1, None), (2, " \n")])
    vocabulary = Vocabulary()
    assert values(encode(documents_df, vocabulary)) == [(1, []), (2, [])]
    assert values(count_tokens(documents_df, vocabulary)) == [(1, 0, 0), (2, 2, 0)]


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    tokenizer = load_reference_tokenizer(BYTE_LEVEL_FILE)
    partial_char_ids = reference_token_ids(tokenizer, ["😀"])[0][:1]
    encoded_df = spark.createDataFrame(
        pa.table(
            {
                "doc_id": [1, 2, 3],
                "ids": [None, [64, None, -1, 2**40, 65], partial_char_ids],
            }
        )
    )
    decoded = values(decode(encoded_df, Vocabulary(TOKENIZER_DIR / BYTE_LEVEL_FILE)))
    assert decoded == [(1, ""), (2, "ab"), (3, tokenizer.decode(partial_char_ids))]


def test_trie_stores_shared_prefixes_once():
    trie = Trie.of_sorted(pa.array([[1], [1, 2], [1, 2, 3], [1, 4, 3], [2, 4]]))
    assert trie.symbols.tolist() == [1, 2, 3, 4, 3, 2, 4]
    assert trie.depths.tolist() == [1, 2, 3, 2, 3, 1, 2]
    assert trie.word_nodes.tolist() == [0, 1, 2, 4, 6]


def test_slices_cover_all_texts_within_byte_limit():
    texts = ["x" * length for length in (0, 4, 4, 4, 50, 0, 1, 9, 9)]
    batches = [
        texts[row_slice] for row_slice in iter_slices(pa.array(texts), most_bytes=10)
    ]
    assert sum(batches, []) == texts and all(
        len("".join(batch[1:])) <= 10 for batch in batches
    )


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads((TOKENIZER_DIR / DEFAULT_FILE).read_text("utf-8")) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="supported"):
        Vocabulary(tmp_path / "other.json")
