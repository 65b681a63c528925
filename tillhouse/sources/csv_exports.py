"""Read an export from CSV. ``<name>.csv`` is a single file or a directory of files, each with its own header."""

import codecs
import csv
from collections import defaultdict
from collections.abc import Iterable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.csv_fields import parse_field
from tillhouse.functions.reuse import built_once
from tillhouse.operators.ordering import with_row_number
from tillhouse.parallel import run_concurrently
from tillhouse.schemas import METADATA_COLUMNS, CLEANING, INGEST, ROW_NO, Layout
from tillhouse.sources.csv_splits import Header, Records, read_records
from tillhouse.sources.files import Files
from tillhouse.sources.scratch import scratch_folder


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


class ExportReadResult(NamedTuple):
    """An export's typed rows and its rejected records (``file``, line number in ``position``, text and ``reason``)."""

    rows: DataFrame
    rejected: DataFrame


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise an error naming the source and all missing columns, if any. Matching is case- and whitespace-sensitive."""
    available = set(available)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks the required columns {', '.join(missing)}"
        )


def _read_header(files: Files, path: str, limit: int = 4096) -> Header | None:
    """Read the first non-blank record, if any, as the header. If it ends in a bare CR, CR is the line separator."""
    prefix = files.read(path, limit)
    lines = prefix.removeprefix(codecs.BOM_UTF8).splitlines(keepends=True)
    reader = csv.reader(line.decode(errors="replace") for line in lines)
    names = next((fields for fields in reader if ",".join(fields).strip(" \t")), None)
    if len(prefix) == limit and reader.line_num == len(lines):
        return _read_header(files, path, 16 * limit)
    if names is None:
        return None
    header_bytes = b"".join(lines[: reader.line_num])
    separator = b"\r" if header_bytes.endswith(b"\r") else b"\n"
    lines = header_bytes.removesuffix(separator).split(separator)
    return Header(tuple(names), len(lines), lines[-1], separator.decode())


def _extra_columns(headers: Iterable[Header], layout: Layout) -> dict[str, str]:
    """Map undeclared header names to column names, appending ``_extra`` to resolve case-insensitive collisions."""
    reserved_names = {*layout.columns, *layout.derived, *METADATA_COLUMNS, ""}
    aliases = {}
    for name in dict.fromkeys(
        name
        for header in headers
        for name in header.names
        if name not in layout.columns
    ):
        aliases[name] = name
        while aliases[name].lower() in reserved_names:
            aliases[name] += "_extra"
        reserved_names.add(aliases[name].lower())
    return aliases


@built_once
def _bind_columns(
    names: tuple[str, ...], columns: tuple[tuple[str, str, str], ...]
) -> list[Column]:
    """Build a typed column for each (header name, alias, type), using the first field with that header name."""
    fields = (
        F.get("fields", names.index(name)) if name in names else F.lit("")
        for name, _, _ in columns
    )
    return [
        parse_field(field, dtype).alias(alias)
        for field, (_, alias, dtype) in zip(fields, columns)
    ]


class CsvExport:
    """The files of one export, validated on construction without triggering a Spark job.

    Raises ``FileNotFoundError`` if no file has a header, and ``MissingColumnsError`` if a header is missing a column
    required for ingestion or cleaning.
    """

    def __init__(self, spark: SparkSession, input_dir: str, layout: Layout):
        self.spark = spark
        self.layout = layout
        self.path = f"{input_dir}/{layout.file_name}"
        files = Files(spark)
        paths = [file.path for file in files.list(self.path)]
        self.paths_by_header: dict[Header, list[str]] = defaultdict(list)
        for path, header in zip(
            paths,
            run_concurrently(
                spark, (partial(_read_header, files, path) for path in paths)
            ),
        ):
            if header:
                require_columns(header.names, layout.needed_by(INGEST, CLEANING), path)
                self.paths_by_header[header].append(path)
        if not self.paths_by_header:
            raise FileNotFoundError(f"The export {self.path} is absent or empty")

    def read(self, scratch: str | None = None) -> ExportReadResult:
        """Read typed rows, mapping columns by header name. ``row_no`` sorts by file name, then position in the file.

        Undeclared columns are appended as strings, and declared columns missing from every file are omitted. Blank
        records are skipped, short ones are padded with nulls, and those with more fields than their header are
        rejected. This call scans the files eagerly and raises ``UnclosedQuoteError`` for a malformed one; each
        action on the rows scans them again.
        """
        header_names = {
            name for header in self.paths_by_header for name in header.names
        }
        columns = [
            (field.name, field.name, field.type)
            for field in self.layout.fields
            if field.name in header_names
        ]
        extra_aliases = _extra_columns(self.paths_by_header, self.layout)
        columns += [(name, alias, "string") for name, alias in extra_aliases.items()]

        def read_file_group(header: Header) -> Records:
            valid_df, rejected_df = read_records(
                self.spark, self.path, self.paths_by_header[header], header, scratch
            )
            return Records(
                valid_df.select(ROW_NO, *_bind_columns(header.names, tuple(columns))),
                rejected_df,
            )

        results = run_concurrently(
            self.spark,
            (partial(read_file_group, header) for header in self.paths_by_header),
        )
        return ExportReadResult(
            *(reduce(DataFrame.union, dfs) for dfs in zip(*results))
        )


def load_csv(spark: SparkSession, input_dir: str, layout: Layout) -> DataFrame:
    """Validate and read one export."""
    return CsvExport(spark, input_dir, layout).read().rows


def load_numbered_csv(spark: SparkSession, input_dir: str, layout: Layout) -> DataFrame:
    """Read an export's declared columns, preceded by a consecutive, 1-based ``position`` for each accepted record."""
    with scratch_folder(spark) as scratch:
        df = CsvExport(spark, input_dir, layout).read(scratch).rows
        schema_cols = [name for name in df.columns if name in layout.columns]
        return with_row_number(
            df.select(ROW_NO, *schema_cols), [ROW_NO], "position"
        ).select("position", *schema_cols)
