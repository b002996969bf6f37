"""Parsing of the reader rating CSV files produced by the crawler."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phraseshelf.functions.fields import (
    split_csv_fields,
    csv_text,
    is_csv_record,
    plain_decimal,
)

PATTERN = "reviews*.csv"
FIELDS = ("title", "isbn10", "isbn13", "rating")


def bad_lines(lines: DataFrame, separator: str) -> DataFrame:
    """Return the lines that are not a single well-formed CSV record."""
    return lines.filter(~is_csv_record(F.col("line"), len(FIELDS), separator))


def parse_rating_lines(lines: DataFrame, separator: str) -> DataFrame:
    """Parse each well-formed line into a row; ratings that are not plain decimals become null."""
    valid_lines = lines.filter(is_csv_record(F.col("line"), len(FIELDS), separator))
    split_lines = valid_lines.select(
        split_csv_fields(F.col("line"), separator).alias("fields")
    )
    columns = [
        csv_text(F.get("fields", index)).alias(name)
        for index, name in enumerate(FIELDS)
    ]
    return split_lines.select(columns).withColumn(
        "rating", plain_decimal(F.col("rating"))
    )
