"""File layouts, validation and parsing for the tab-separated volume exports."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraseshelf.functions.dates import real_date, real_datetime
from phraseshelf.functions.fields import plain_decimal, plain_year, unquoted
from phraseshelf.functions.text import matches_wildcard
from phraseshelf.operators.placement import with_column_evaluated_once


@dataclass(frozen=True)
class FieldSpec:
    """A file column. `read` parses it, returning null if invalid; `fault` is the error reason."""

    name: str
    read: Callable[[Column], Column]
    fault: str


@dataclass(frozen=True)
class FileLayout:
    """The schema of files whose name matches `pattern`, and whether fields may be `quoted`."""

    pattern: str
    fields: tuple[FieldSpec, ...]
    quoted: bool = True


def _text_field(name: str, max_length: int) -> FieldSpec:
    return FieldSpec(
        name, lambda raw: F.when(F.length(raw) <= max_length, raw), "length"
    )


RATED = FileLayout(
    "*.rated.tsv",
    (
        _text_field("isbn13", 50),
        _text_field("category", 255),
        FieldSpec("pub_date", real_date, "date"),
        FieldSpec("rating", plain_decimal, "number"),
        _text_field("title", 255),
        FieldSpec("pub_year", plain_year, "number"),
        FieldSpec("decade", plain_year, "number"),
    ),
)

DATED_LAYOUT = FileLayout(
    "*.dated.tsv",
    (
        _text_field("isbn", 25),
        _text_field("category", 50),
        FieldSpec("pub_date", real_date, "date"),
        _text_field("title", 255),
        FieldSpec("pub_year", plain_year, "number"),
        FieldSpec("decade", plain_year, "number"),
        FieldSpec("pub_datetime", real_datetime, "date"),
    ),
)


def bad_lines(lines_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Return invalid lines from the layout's files, with the first failed check as `reason`."""
    raw_fields = [
        (field, _get_raw_field(index)) for index, field in enumerate(layout.fields)
    ]
    reason = F.when(F.array_size("_fields") != len(raw_fields), "fields")
    reason = reason.when(reduce(or_, (raw == "" for _, raw in raw_fields)), "empty")
    for fault in ("length", "date", "number"):
        failures = (
            field.read(raw).isNull()
            for field, raw in raw_fields
            if field.fault == fault
        )
        reason = reason.when(reduce(or_, failures), fault)
    validated_df = with_column_evaluated_once(
        _split(lines_df, layout), "reason", reason
    )
    return validated_df.filter(F.col("reason").isNotNull()).drop("_fields")


def parse_lines(lines_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse lines from the layout's files into typed columns, keeping the file name."""
    typed_columns = [
        field.read(_get_raw_field(index)).alias(field.name)
        for index, field in enumerate(layout.fields)
    ]
    return _split(lines_df, layout).select("file_name", *typed_columns)


def _split(lines_df: DataFrame, layout: FileLayout) -> DataFrame:
    matched_df = lines_df.filter(matches_wildcard(F.col("file_name"), layout.pattern))
    fields = F.split("line", "\t")
    return with_column_evaluated_once(
        matched_df,
        "_fields",
        F.transform(fields, unquoted) if layout.quoted else fields,
    )


def _get_raw_field(index: int) -> Column:
    return F.get("_fields", index)
