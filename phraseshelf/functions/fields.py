"""Strict parsing and formatting of delimited text fields.

Spark's CSV reader and casts are too permissive for a load that must detect malformed records:
they trim spaces, accept signs and exponents, and repair stray quotes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"
# Enough decimal places for any floating-point number.
_MAX_DECIMALS = 339


def plain_decimal(text: Column) -> Column:
    """Parse ASCII digits with an optional fractional part as a double, or return null."""
    return F.when(text.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def plain_integer(text: Column) -> Column:
    """Parse ASCII digits as a 32-bit integer, returning null on other input or overflow."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("int"))


def plain_year(text: Column) -> Column:
    """Parse one to four ASCII digits as a year, or return null."""
    return F.when(F.length(text) <= 4, plain_integer(text))


def format_decimal(number: Column) -> Column:
    """Format a number as a decimal string, without scientific notation or negative zero."""
    text = (number + 0.0).cast("string")
    fixed_point = F.call_function(
        "format_number", number, F.lit("0.0" + "#" * _MAX_DECIMALS)
    )
    return F.when(text.contains("E"), fixed_point).otherwise(text)


def quote_if_needed(text: Column, separator: str) -> Column:
    """Quote text containing a quote, line break, separator or BOM, doubling embedded quotes."""
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    return F.when(
        text.rlike(rf'["\r\n\Q{separator}\E{BYTE_ORDER_MARK}]'), quoted
    ).otherwise(text)


def unquoted(field: Column) -> Column:
    """If the field is quoted, strip the enclosing quotes and unescape doubled quotes."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return F.when(
        is_quoted, F.replace(_strip_quotes(field), F.lit('""'), F.lit('"'))
    ).otherwise(field)


def is_csv_record(line: Column, field_count: int, separator: str = ",") -> Column:
    """Return whether the line consists of exactly `field_count` well-formed fields."""
    pattern = _csv_field_pattern(separator)
    return line.rlike(
        rf"(?s)\A(?:{pattern})(?:\Q{separator}\E(?:{pattern})){{{field_count - 1}}}\z"
    )


def split_csv_fields(line: Column, separator: str = ",") -> Column:
    """Split a well-formed line into fields, preserving their quotes."""
    pattern = rf"(?s)({_csv_field_pattern(separator)})\Q{separator}\E"
    return F.regexp_extract_all(F.concat(line, F.lit(separator)), F.lit(pattern), 1)


def csv_text(field: Column) -> Column:
    """Unquote and unescape a field from `split_csv_fields`. Unquoted fields are unchanged."""
    unescaped = F.regexp_replace(_strip_quotes(field), r'(?s)[\\"](.)', "$1")
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def _csv_field_pattern(separator: str) -> str:
    """Build a regex for an unquoted field, or a quoted one with backslash/doubled-quote escapes."""
    return rf'"(?:[^"\\]++|\\.|"")*+"|[^\Q{separator}\E"]*+'


def _strip_quotes(field: Column) -> Column:
    return F.substring(field, 2, F.length(field) - 2)
