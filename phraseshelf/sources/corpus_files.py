"""Parsing of corpus delivery files: one per shard, tab-separated and unquoted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraseshelf.functions.fields import plain_integer
from phraseshelf.functions.links import anchor_targets
from phraseshelf.operators.placement import with_column_evaluated_once

# The corpus edition in use, the file name pattern of its two-letter shards, and their base URL.
EDITION = "eng-all-2gram-20120701"
SHARD_FILE_PATTERN = "(?s)[a-z]{2}.gz"
BASE_URL = "http://files.example.org/corpus/"
# Matches file names of any edition: collection, n-gram size and version, then the shard code.
EDITION_FILE_PATTERN = r"\Acorpus-([a-z-]+-(?:1gram-[0-9]{8}|[2-5]gram-[0-9]{8}(?=-[a-z]{2})))-[a-z]+\.gz\z"

# The integer fields that follow the phrase on each line.
NUMERIC_FIELDS = ("pub_year", "match_count", "volume_count")


def is_shard_file(name: Column) -> Column:
    """Return whether a file name or link refers to a two-letter shard of `EDITION`."""
    return name.contains(EDITION) & name.rlike(SHARD_FILE_PATTERN)


def extract_edition(name: Column) -> Column:
    """The edition that a file belongs to, such as 'fre-all-2gram-20120701', or null."""
    return F.nullif(F.regexp_extract(name, EDITION_FILE_PATTERN, 1), F.lit(""))


def shard_code(name: Column) -> Column:
    """Extract the shard code from a file name, e.g. 'ab' from '...-ab.gz'."""
    return F.regexp_extract(name, r"-([^-]+).gz[^-]*\z", 1)


def extract_listed_files(index_pages: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Return the shard files linked from the index pages, with their link counts in `links`."""
    links = index_pages.select(F.explode(anchor_targets(F.col("html"))).alias("href"))
    return (
        links.filter(is_shard_file(F.col("href")))
        .groupBy(F.replace("href", F.lit(base_url)).alias("file_name"))
        .agg(F.count("*").alias("links"))
    )


def parse_shard_lines(lines: DataFrame) -> DataFrame:
    """Filter to lines from the edition's shard files and parse them using `with_parsed_fields`."""
    return with_parsed_fields(lines.filter(is_shard_file(F.col("file_name"))))


def with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Add a column for each field of `line`; unparseable numbers become null."""
    numeric_cols = [
        plain_integer(F.get("_fields", index)).alias(name)
        for index, name in enumerate(NUMERIC_FIELDS, start=1)
    ]
    record = F.struct(F.get("_fields", 0).alias("phrase"), *numeric_cols)
    split_lines = lines.withColumn("_fields", F.split("line", "\t"))
    return with_column_evaluated_once(split_lines, "_record", record).select(
        *lines.columns, "_record.*"
    )
