"""Parse CSV files supplied as a table of records: ``record_no``, ``folder``, ``file_name``, ``record_text``.

Any number of files, each with its own header, are parsed in one pass. The headers form a small lookup table of column
positions that is joined to the records, so no file has to be collected or sorted.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.csv_fields import (
    is_blank,
    is_null_token,
    parse_field,
    split_fields,
    strip_bom,
)
from tillhouse.functions.reuse import built_once
from tillhouse.operators.lookup import lookup
from tillhouse.schemas import LAYOUTS, Layout
from tillhouse.sources.scratch import materialize

FILE_KEY_COLUMNS = ["folder", "file_name"]


def per_layout(build_expr: Callable[[Layout], Column]) -> Column:
    """Select the expression for the layout that matches each row's ``file_name``."""
    return F.coalesce(
        *(
            F.when(F.col("file_name") == layout.file_name, build_expr(layout))
            for layout in LAYOUTS
        )
    )


@built_once
def _header_positions() -> Column:
    """Return the 0-based index of each declared column's first occurrence in the header, or -1 if it is missing."""
    schema_cols = per_layout(lambda layout: F.lit(layout.columns))
    return F.transform(
        schema_cols, lambda name: (F.array_position("names", name) - 1).cast("int")
    )


def _extract_headers(df: DataFrame) -> DataFrame:
    """Return one header row per folder and expected file. ``names`` is null if the file is missing or all blank."""
    non_blank = F.when(
        ~is_blank(F.col("record_text")), F.struct("record_no", "record_text")
    )
    first_records_df = df.groupBy("folder", F.col("file_name").alias("found")).agg(
        F.min(non_blank).alias("first")
    )
    names = split_fields(strip_bom(F.col("first.record_text")))
    return (
        first_records_df.withColumn(
            "file_name", F.explode(F.lit([layout.file_name for layout in LAYOUTS]))
        )
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(F.expr("min(IF(found = file_name, first, NULL)) AS first"))
        .select(
            *FILE_KEY_COLUMNS,
            F.col("first.record_no").alias("header_no"),
            names.alias("names"),
        )
        .withColumn("positions", _header_positions())
    )


def _get_field(layout: Layout, name: str) -> Column:
    return F.expr(f"get(fields, get(positions, {layout.columns.index(name)}))")


@built_once
def _typed_columns(layout: Layout) -> list[Column]:
    def parse_extra(name: Column) -> Column:
        return parse_field(
            F.try_element_at("fields", F.array_position("names", name).cast("int")),
            "string",
        )

    columns = [
        parse_field(_get_field(layout, field.name), field.type).alias(field.name)
        for field in layout.fields
    ]
    extra_names = F.array_except("names", F.lit(layout.columns))
    return [
        *columns,
        F.map_from_arrays(extra_names, F.transform(extra_names, parse_extra)).alias(
            "extra_columns"
        ),
    ]


@built_once
def _fields() -> Column:
    return split_fields(F.col("record_text"))


@built_once
def _rejection_reason() -> Column:
    def has_invalid_number(layout: Layout) -> Column:
        numerics = (
            (_get_field(layout, field.name), field.type)
            for field in layout.fields
            if field.type != "string"
        )
        return reduce(
            or_,
            (
                ~is_null_token(text) & parse_field(text, dtype).isNull()
                for text, dtype in numerics
            ),
        )

    return (
        F.when(F.expr("size(fields) > size(names)"), "too_many_fields")
        .when(F.expr("size(fields) < size(names)"), "too_few_fields")
        .when(per_layout(has_invalid_number), "bad_number")
    )


class Deliveries:
    """Parser for the customer, product and order files in every folder. Files with other names are ignored."""

    def __init__(self, records_df: DataFrame):
        self.records = records_df
        self.headers = materialize(_extract_headers(records_df))

    def data_records(
        self, layouts: Sequence[Layout] = LAYOUTS, headers_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the non-blank records after each header, with their ``fields`` and the header's ``names``."""
        matches_layout = F.col("file_name").isin(
            [layout.file_name for layout in layouts]
        )
        records_df = self.records.filter(
            matches_layout & ~is_blank(F.col("record_text"))
        )
        headers_df = self.headers if headers_df is None else headers_df
        parsed_df = records_df.withColumn("fields", _fields())
        return lookup(
            parsed_df, headers_df, FILE_KEY_COLUMNS, spread_by="record_no", how="inner"
        ).filter("record_no > header_no")

    def read(self, layout: Layout, headers_df: DataFrame | None = None) -> DataFrame:
        """Read one export's typed rows from all folders, or only from those in ``headers_df`` if given.

        Columns are mapped by exact header name, using the first of any duplicates; missing columns are null. Undeclared
        columns are kept as strings in the ``extra_columns`` map. Records with too many fields are rejected.
        """
        valid_df = self.data_records([layout], headers_df).filter(
            "size(fields) <= size(names)"
        )
        return valid_df.select("record_no", "folder", *_typed_columns(layout))

    def missing_columns(self) -> DataFrame:
        """Return the required columns missing from each file, with the stage that requires them."""

        def build_required_column_map(layout: Layout) -> Column:
            pairs = (
                f"'{field.name}', '{field.needed_by}'"
                for field in layout.fields
                if field.needed_by
            )
            return F.expr(f"map({', '.join(pairs)})")

        required_cols = F.explode(per_layout(build_required_column_map))
        return (
            self.headers.select(
                *FILE_KEY_COLUMNS,
                "names",
                required_cols.alias("column_name", "needed_by"),
            )
            .filter("names IS NULL OR NOT array_contains(names, column_name)")
            .select(
                *FILE_KEY_COLUMNS,
                "column_name",
                "needed_by",
                F.isnotnull("names").alias("file_present"),
            )
        )

    def contents(self) -> DataFrame:
        """Count rows and null cells (empty, null token or missing) for each file that has accepted records."""
        non_null_count = F.size(F.filter("fields", lambda field: ~is_null_token(field)))
        return (
            self.data_records()
            .filter("size(fields) <= size(names)")
            .select(
                *FILE_KEY_COLUMNS, (F.size("names") - non_null_count).alias("nulls")
            )
            .groupBy(*FILE_KEY_COLUMNS)
            .agg(F.count("*").alias("row_count"), F.sum("nulls").alias("null_cells"))
        )

    def damaged_records(self) -> DataFrame:
        """Return records with the wrong field count or an unparseable number, with the first matching ``reason``."""
        flagged_df = self.data_records().select(
            "record_no",
            *FILE_KEY_COLUMNS,
            "record_text",
            _rejection_reason().alias("reason"),
        )
        return flagged_df.filter("reason IS NOT NULL")
