"""Tests for unifying source feeds and ingesting CSV dumps."""

import gzip
import random
from datetime import date
from decimal import Decimal

import pytest

from orderloom.schema import STAGED_ORDERS, Table
from orderloom.session import create_small_dataframe
from orderloom.sources.dump import (
    DUMP_FORMAT,
    HeaderMismatch,
    ingest_dump,
    get_quarantine_table,
)
from orderloom.sources.feeds import (
    read_catalog_extract,
    read_extract,
    source_union,
    unify_feeds,
)
from tests.support import (
    assert_same_rows,
    craftsman,
    customer,
    order,
    values,
    make_unified_row,
)

PRICES = Table("prices", {"name": "string", "day": "date", "price": "decimal(12,2)"})


def test_unify_feeds_removes_duplicates_and_orphans(extract_of):
    row = make_unified_row({"order_status": None})
    orphan = make_unified_row(order(2), craftsman(9))
    extract = extract_of(
        row,
        row,
        ext_orders=[row],
        ext_customers=[customer(), customer()],
        src3_orders=[orphan],
        src3_craftsmen=[craftsman()],
        src3_customers=[customer()],
    )
    assert values(unify_feeds(extract), "order_id") == [(1,)]


def test_staging_overwrites_previous_run(spark, store, tables):
    source_union(
        spark, tables(src1_orders_wide=[make_unified_row(order(1))]), store.root
    )
    source_union(
        spark, tables(src1_orders_wide=[make_unified_row(order(2))]), store.root
    )
    assert values(store.reopened().read(STAGED_ORDERS), "order_id") == [(2,)]


def test_catalog_extract_matches_file_extract(spark, awkward):
    extract = read_extract(spark, awkward)
    view_names = {name: f"live_{name}" for name in extract}
    for name, df in extract.items():
        df.select(sorted(df.columns)).createOrReplaceTempView(view_names[name])
    assert values(unify_feeds(read_catalog_extract(spark, view_names))) == values(
        unify_feeds(extract)
    )


def test_arbitrary_text_round_trips_through_csv_dump(spark, store, tmp_path):
    # Generate random strings from characters that CSV parsers often mishandle.
    rng, special_chars = random.Random(1), "\"',\\\n\r \t#a🎁\x00\ufeff\u2028"
    texts = [
        "".join(rng.choices(special_chars, k=rng.randrange(5))) for _ in range(5000)
    ]
    table = Table("texts", {"first": "string", "last": "string"})
    source_df = create_small_dataframe(
        spark, [(text, text) for text in (*texts, None, "x" * 10**6)], table.ddl
    )

    source_df.write.options(**DUMP_FORMAT).csv(str(tmp_path / "dump"))
    ingest_dump(store, str(tmp_path / "dump"), table)
    assert_same_rows(store.read(table).collect(), source_df.collect())
    assert store.read(get_quarantine_table(table)).isEmpty()


def test_malformed_records_are_quarantined_with_raw_values(store, tmp_path):
    # Synthetic data: the first two records are valid and the rest are deliberately malformed.
    lines = [
        "name,day,price",
        '"",2024-01-05,1.50',
        ",,",
        "mug,2024-01-05,n/a",
        "bowl,2024,1e20",
        "vase,2024-01-05",
        "jug,2024-01-05,1,extra",
    ]
    (tmp_path / "prices.csv").write_text("\n".join(lines) + "\n")
    ingest_dump(store, str(tmp_path / "prices.csv"), PRICES)

    assert values(store.read(PRICES)) == [
        (None,) * 3,
        ("", date(2024, 1, 5), Decimal("1.50")),
    ]
    assert values(
        store.read(get_quarantine_table(PRICES)),
        "name",
        "price",
        "faults",
        "raw_record",
    ) == [
        ("bowl", "1e20", "day,price", None),
        ("jug", "1", "field_count", lines[6]),
        ("mug", "n/a", "price", None),
        ("vase", None, "field_count", lines[5]),
    ]


def test_ingest_handles_lf_and_crlf_line_endings(store, tmp_path):
    table = Table("contacts", {"note": "string", "email": "string"})
    lines = ["note,email", '"one\rtwo\r\nthree\n",a@example.org', ',"b\r"', "last,"]
    dump_dir = tmp_path / "night 1"
    dump_dir.mkdir()
    (dump_dir / "unix[1].csv").write_bytes("\n".join(lines).encode())
    (dump_dir / "dos 100%.csv").write_bytes(
        "\r\n".join([*lines, ""]).encode("utf-8-sig")
    )
    (dump_dir / "dos.csv.gz").write_bytes(gzip.compress("\r\n".join(lines).encode()))
    (dump_dir / "empty.csv").touch()
    ingest_dump(store, str(dump_dir), table)

    expected_rows = [
        ("one\rtwo\r\nthree\n", "a@example.org"),
        (None, "b\r"),
        ("last", None),
    ]
    assert_same_rows(store.read(table).collect(), expected_rows * 3)
    assert store.read(get_quarantine_table(table)).isEmpty()


@pytest.mark.parametrize("header", ["day,name,price", "name,day", "mug,2024-01-05,1"])
def test_ingest_rejects_mismatched_header(store, tmp_path, header):
    (tmp_path / "prices.csv").write_text(f"{header}\nmug,2024-01-05,1\n")
    with pytest.raises(HeaderMismatch, match="prices.csv"):
        ingest_dump(store, str(tmp_path / "prices.csv"), PRICES)
    assert not store.has(PRICES)
