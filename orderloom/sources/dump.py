"""Ingestion of sources that are delivered as delimited text files."""

from __future__ import annotations

import csv
import re
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.rows import concat_matching_labels
from orderloom.operators.joins import union_all
from orderloom.schema import Table
from orderloom.session import checkpoint_frame, run_in_parallel
from orderloom.sources import files
from orderloom.sources.store import TableStore

# RFC 4180 with a header: quotes are doubled; a backslash, space or NUL is an ordinary character.
# An explicit line separator preserves line breaks inside values. On read, each file's separator
# is detected from its header line.
DUMP_FORMAT = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
FULL_DATE_PATTERN = r"^[+-]?\d+-\d+-\d+$"
MAX_HEADER_BYTES = 2**14
HEADER_READERS = 16


class HeaderMismatch(ValueError):
    """A file's header does not match the table's column names and order; nothing was published."""


def get_quarantine_table(table: Table) -> Table:
    """Return the quarantine table that stores a source's malformed records as raw strings."""
    columns = dict.fromkeys((*table.columns, "raw_record", "faults"), "string")
    return Table(f"{table.name}_quarantine", columns)


def _parse_column(name: str, data_type: str) -> Column:
    value = F.col(name).try_cast(data_type)
    # A cast alone would also accept a partial date (yyyy or yyyy-MM).
    return (
        F.when(F.col(name).rlike(FULL_DATE_PATTERN), value)
        if data_type == "date"
        else value
    )


def cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast string columns to the table's types. Values that fail to parse become null."""
    return df.select(
        *(
            _parse_column(name, data_type).alias(name)
            for name, data_type in table.columns.items()
        )
    )


def _detect_line_separator(
    spark: SparkSession, table: Table, dialect: Mapping[str, str], uri: str
) -> str:
    """Validate a file's header against the table's columns and return its line separator."""
    head = files.read_first_bytes(spark, uri, MAX_HEADER_BYTES).decode(
        dialect["encoding"], "replace"
    )
    header_line, separator = re.match(r"\ufeff?([^\r\n]*)(\r\n|\r|\n|$)", head).groups()
    (column_names,) = csv.reader(
        [header_line], delimiter=dialect["sep"], quotechar=dialect["quote"]
    )
    if head and dialect["header"] == "true" and column_names != list(table.columns):
        raise HeaderMismatch(
            f"{uri} has the columns {column_names}, not those of {table.name}"
        )
    return separator or dialect["lineSep"]


def read_records(
    spark: SparkSession, folder: str, table: Table, **options: str
) -> DataFrame:
    """Read a dump as strings, listing each record's schema violations in ``faults``.

    An empty field is null, and ``""`` is an empty string. A record with the wrong number of fields
    is also preserved in ``raw_record``. Since values may span lines, files are not splittable, so
    deliver a large table as many files. Both LF and CRLF line endings are supported. ``options``
    override ``DUMP_FORMAT``.
    """
    raw_schema = ", ".join(f"{name} string" for name in (*table.columns, "raw_record"))
    dialect = DUMP_FORMAT | options

    def read_csv(paths: list[str], separator: str) -> DataFrame:
        return spark.read.options(**dialect).csv(
            paths,
            schema=raw_schema,
            multiLine=True,
            lineSep=separator,
            columnNameOfCorruptRecord="raw_record",
            # Spark reads empty strings as null by default; a unique sentinel keeps them distinct.
            nullValue=uuid.uuid4().hex,
        )

    uris = read_csv([folder], dialect["lineSep"]).inputFiles()
    paths_by_separator = {dialect["lineSep"]: []}
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        separators = pool.map(
            partial(_detect_line_separator, spark, table, dialect), uris
        )
    for uri, separator in zip(uris, separators):
        paths_by_separator.setdefault(separator, []).append(
            re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))
        )
    raw_df = union_all(
        read_csv(paths, separator) for separator, paths in paths_by_separator.items()
    )
    fault_conditions = {"field_count": F.isnotnull("raw_record")} | {
        name: F.isnotnull(name) & F.isnull(_parse_column(name, data_type))
        for name, data_type in table.columns.items()
        if data_type != "string"
    }
    return raw_df.withColumn("faults", concat_matching_labels(fault_conditions))


def ingest_dump(store: TableStore, folder: str, table: Table, **options: str) -> None:
    """Publish a dump's valid records to ``table`` and malformed ones to its quarantine table."""
    raw_df = checkpoint_frame(read_records(store.spark, folder, table, **options))
    is_valid = F.col("faults") == ""
    versions = run_in_parallel(
        store.spark,
        partial(store.write, table, cast_to_schema(raw_df.filter(is_valid), table)),
        partial(store.write, get_quarantine_table(table), raw_df.filter(~is_valid)),
    )
    store.publish(*versions)
