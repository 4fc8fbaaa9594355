"""Small test corpora. All texts and URLs are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}
# Names that collide with columns the operators create.
CONFLICTING_COLUMN_NAMES = "kept score size key row group words lot found result shard content verdict host".split()
SYLLABLES = {
    "en": "the an ing er st ly wh ou ed tion".split(),
    "de": "sch ung ein keit ü ß zu ver pf ch".split(),
    "ru": "при вет ско го на ль щи ть ю да".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "two words",
    "1234 5678 !!!",
    "a a a a a a a",
    "line\nline\r\nline\n\n \n \nline",
    "nul\x00byte and\x1cseparators\x1f \x7f",
    "no\u00a0break\u2003em\u0085next\u2028line\u3000 wide \u00a0 gap",
    "İstanbul ΟΔΟΣ Straße ǅ ẞ \u212a e\u0301 \u0301a 한글 \u1112\u1161\u11ab",
    "日本語のテキスト 😀👩‍👩‍👧 ½ ² ٣",
    "it's they'RE we'll '' 's'd don't",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <|endoftext| <|endoftext|><|endoftext|>",
    "MIT License; mit-license, submit license. Apache\nLICENSE é general_public license",
    "#*$%&|<> aaaaaaaaaaaaaaaaa ................ ababababab",
]


def generate_text(seed, length=80, lang="en"):
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)
    ]
    sentences = (" ".join(words[start : start + 10]) for start in range(0, length, 10))
    return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)


def document_table(rows):
    """Build an Arrow table of documents from ``(id, text[, lang[, source]])`` tuples."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    records = [dict(zip(DOCUMENT_TYPES, row)) for row in padded_rows]
    return pa.Table.from_pylist(records, pa.schema(DOCUMENT_TYPES))


def edge_case_documents():
    """Build documents with nulls in every column, empty and very long texts, ties and duplicates."""
    langs = [*SYLLABLES]
    sources = ["web", "Zed", "ärchive", "", None]
    rows = [
        (n, generate_text(n, 60 + n, langs[n % 3]), langs[n % 3], sources[n % 5])
        for n in range(60)
    ]
    rows += [
        (100 + n, text, None, sources[n % 5]) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (200, generate_text("long", 60_000) + " MIT license"),
        (201, generate_text("one word", 1500).replace(" ", "").replace(".\n", "")),
        (202, rows[0][1]),
        (203, rows[0][1].replace(" ", "\t")),
        (-204, rows[1][1].replace(" ", "  "), "de", None),
        (2**62, rows[3][1].upper()),
        (None, generate_text("nameless")),
        (None, rows[4][1]),
        (None, None, None, None),
        (300, "", "en", "silent"),
    ]
    return document_table([*rows, rows[2], rows[2], rows[61]])


def edge_case_pages():
    """Build pages with boundary cases for the URL rules, malformed URLs and a duplicate row."""
    urls = [
        None,
        "",
        "example.net/en/1",
        "://",
        "http://net",
        "http://net/",
        "HTTP://WWW.Example.NET/en/",
        "http://example.net/EN/",
        "http://example.net/en",
        "http://badexample.net/en/1",
        "http://example.net:80/en/",
        "http://example.net?next=/en/",
        "http://a.example.com/de/x?u=http://b.org/fr/#top",
        "http://example.com#/de/",
        "http://İÖ.org/fr/é\nline",
        "x?y=z://inner.org/fr/",
        "http://example.net./en/",
        "http://long.org/" + "a/" * 50_000,
    ]
    return pa.table(
        {"page_id": [*range(len(urls)), 5, None], "url": [*urls, urls[5], urls[6]]}
    )


def write_corpus(folder, **tables):
    """Write each table as three Parquet files, with extra columns to test for name collisions."""
    for name, table in tables.items():
        for column in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(
                column, pa.array(["extra"] * len(table), pa.string())
            )
        Path(folder, f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                table[part::3], Path(folder, f"{name}.parquet", f"{part}.parquet")
            )
    return str(folder)


def read_table_rows(folder, table="documents"):
    """Read a table's rows as dictionaries."""
    return pq.read_table(Path(folder, f"{table}.parquet")).to_pylist()


def connect_corpus_duckdb(folder):
    """Return a DuckDB connection loaded with the documents and pages in ``folder``."""
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.from_arrow(pq.read_table(Path(folder, f"{name}.parquet"))).create(
            name
        )
    return connection
