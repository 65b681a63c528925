"""Parse raw CSV records into typed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.reuse import built_once

# CSV values treated as null. Matching is exact and case-sensitive, so "Na" is not null.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A decimal number with optional sign, exponent and surrounding spaces.
NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_NUMBER_PARTS = r"\A *+[+-]?(\d*+)\.?(\d*+)[eE]?([+-]?\d*+)"

# Quotes are escaped by doubling, so a quoted field can be matched as consecutive quoted segments. Possessive
# quantifiers prevent recursion in the regex engine, so long fields cannot overflow the stack.
QUOTED_FIELD = r'(?:"[^"]*+")++'


def is_blank(record: Column) -> Column:
    """Check whether a record is empty or contains only spaces, tabs and line breaks."""
    return record.rlike(r"\A[ \t\r\n]*+\z")


def strip_bom(record: Column) -> Column:
    return F.regexp_replace(record, "\\A\ufeff", "")


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(record: Column) -> Column:
    """Split a record into a variable-length array of unquoted fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({QUOTED_FIELD}|[^,]*+),"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",", -1)
    )


@built_once
def _null_token_literals() -> list[Column]:
    return [F.lit(token) for token in NULL_TOKENS]


def is_null_token(field: Column) -> Column:
    return field.isin(_null_token_literals())


def _is_whole_number(text: Column) -> Column:
    """Check whether a numeric string is an integer once its exponent is applied. A double is too imprecise for this."""
    int_part, frac_part, exponent = (
        F.regexp_extract(text, _NUMBER_PARTS, group) for group in (1, 2, 3)
    )
    num_digits = F.length(F.rtrim(F.concat(int_part, frac_part), F.lit("0")))
    return (num_digits == 0) | (
        num_digits
        <= F.length(int_part) + F.coalesce(exponent.try_cast("double"), F.lit(0))
    )


def parse_field(field: Column, data_type: str) -> Column:
    """Parse a field as a string, double or bigint. Null tokens and values invalid for the type become null."""
    if data_type == "string":
        return F.when(~is_null_token(field), field)
    is_number = field.rlike(NUMBER_PATTERN)
    if data_type == "double":
        return F.when(is_number, field.try_cast("double"))
    if data_type == "bigint":
        # Cast values such as 3.0 and 1e1 via decimal, since a double cannot represent every bigint exactly.
        parsed = F.when(field.rlike(r"\A\d++\z"), field.try_cast("bigint"))
        return parsed.when(
            is_number & _is_whole_number(field),
            field.try_cast("decimal(20,0)").try_cast("bigint"),
        )
    raise ValueError(f"CSV fields cannot be read as {data_type}")
