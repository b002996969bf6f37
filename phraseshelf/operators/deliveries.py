"""Upserts and audits for corpus file deliveries, which revise stored years and add new ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phraseshelf.functions.text import shard_of
from phraseshelf.operators.corpus import COLUMNS, sum_counts, aggregate_for_phrases
from phraseshelf.operators.joins import lookup_join
from phraseshelf.operators.placement import repartition_by_range
from phraseshelf.operators.series import explode_years, build_year_blocks, yearly_counts
from phraseshelf.scratch import materialize

KEY = ["phrase", "pub_year"]
_COUNTS = ("match_count", "volume_count")
_LINE_ORDER = ("delivery_id", "file_name", "line_no")


def is_valid_count(last_year: int | None = None) -> Column:
    """Check that a parsed line has a phrase, both counts and a year (up to `last_year`, if set)."""
    has_numeric_fields = (
        F.isnotnull("pub_year")
        & F.isnotnull("match_count")
        & F.isnotnull("volume_count")
    )
    is_complete = (F.col("phrase") != "") & has_numeric_fields
    return (
        is_complete
        if last_year is None
        else is_complete & (F.col("pub_year") <= last_year)
    )


def get_latest_counts(counts: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by phrase, year and `extra_keys`, keeping the most recently delivered line."""
    latest = F.max(
        F.struct(*(name for name in _LINE_ORDER if name not in extra_keys), *_COUNTS)
    )
    return (
        counts.groupBy(*KEY, *extra_keys)
        .agg(latest.alias("last"))
        .select(*KEY, *extra_keys, "last.*")
    )


def with_shard(df: DataFrame) -> DataFrame:
    """Add the `shard` of each row's phrase."""
    return df.withColumn("shard", shard_of(F.col("phrase")))


def to_stored_rows(bigrams: DataFrame) -> DataFrame:
    """Convert a legacy table to the schema and sort order of `get_latest_per_year`.

    All rows are flagged as `original`.
    """
    blocks = with_shard(build_year_blocks(bigrams, ranged=True))
    lineage_exprs = ["bigint(NULL) AS delivery_id", "string(NULL) AS file_name"]
    yearly_rows = explode_years(blocks).selectExpr(
        "shard", *KEY, *lineage_exprs, *_COUNTS, "true AS original"
    )
    return yearly_rows.sortWithinPartitions("shard", *KEY)


def to_update_rows(counts: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Deduplicate delivered lines and convert them to the stored schema."""
    latest = (
        get_latest_counts(counts, partition_by)
        .drop("line_no")
        .withColumn("original", F.lit(False))
    )
    return latest.withColumns({name: F.col(name).cast("bigint") for name in _COUNTS})


def get_latest_per_year(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Merge stored rows and updates, keeping the latest delivery's row for each phrase and year.

    A single shuffle serves both the grouping and the sort. A key's `original` flag is preserved.
    """
    key_cols = [*partition_by, *KEY]
    latest = F.max(F.struct("delivery_id", "file_name", *_COUNTS)).alias("last")
    grouped = repartition_by_range(df, key_cols).groupBy(key_cols)
    merged = grouped.agg(latest, F.bool_or("original").alias("original"))
    return merged.select(*key_cols, "last.*", "original").sortWithinPartitions(key_cols)


def summarize_upserts(stored: DataFrame) -> DataFrame:
    """Return each phrase's totals and the number of years updated or inserted by deliveries."""
    return stored.groupBy("phrase").agg(
        F.count("*").alias("year_count"),
        *sum_counts(),
        F.count_if(F.col("original") & F.isnotnull("delivery_id")).alias(
            "updated_years"
        ),
        F.count_if(~F.col("original")).alias("inserted_years"),
    )


def per_million(stored: DataFrame) -> DataFrame:
    """Return all counts with their frequency per million matches in the same edition and year."""
    group_cols = ["edition", "pub_year"]
    totals = stored.groupBy(group_cols).agg(F.sum("match_count").alias("total"))
    frequency = F.try_divide(1e6 * F.col("match_count"), "total").alias("per_million")
    return lookup_join(stored, materialize(totals), group_cols).select(
        "edition", *COLUMNS, frequency
    )


def summarize_revisions(bigrams: DataFrame, counts: DataFrame) -> DataFrame:
    """Summarize, by delivery and year, how each phrase's latest line would change the corpus.

    `overruled` counts the lines superseded by a later delivery. `revised_share` is the sum of
    absolute changes divided by the stored match counts for the same keys.
    """
    latest_per_delivery = get_latest_counts(counts, ["delivery_id"]).select(
        "delivery_id", *KEY, "match_count"
    )
    updates = materialize(latest_per_delivery)
    stored = aggregate_for_phrases(
        bigrams.filter(~_predates_updates(updates)), updates, yearly_counts
    )
    joined = updates.join(
        stored.select(*KEY, F.col("match_count").alias("old")), KEY, "left"
    )
    # Window partitions stay small: each phrase and year has at most one row per delivery.
    is_superseded = F.col("delivery_id") < F.max("delivery_id").over(
        Window.partitionBy(KEY)
    )
    flagged = joined.withColumn("is_overruled", is_superseded)
    change = F.col("match_count") - F.col("old")
    return flagged.groupBy("delivery_id", "pub_year").agg(
        F.count_if(F.isnull("old")).alias("added"),
        F.count_if(change == 0).alias("confirmed"),
        F.count_if(change > 0).alias("raised"),
        F.count_if(change < 0).alias("lowered"),
        F.count_if("is_overruled").alias("overruled"),
        (F.sum(F.abs(change)) / F.sum("old")).alias("revised_share"),
    )


def audit_files(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile delivered files against the manifest.

    Each file is marked 'delivered', 'missing' or 'unlisted', with details of its latest delivery.
    """
    line_counts = lines.groupBy("file_name", "delivery_id").agg(
        F.count("*").alias("lines")
    )
    delivered = line_counts.groupBy("file_name").agg(
        F.count("*").alias("deliveries"),
        F.max("delivery_id").alias("last_delivery_id"),
        F.max_by("lines", "delivery_id").alias("last_lines"),
    )
    status = (
        F.when(F.isnull("last_delivery_id"), "missing")
        .when(F.isnull("links"), "unlisted")
        .otherwise("delivered")
    )
    files = manifest.join(delivered, "file_name", "full").fillna(
        0, ["deliveries", "last_lines"]
    )
    return files.select(
        "file_name",
        status.alias("file_status"),
        "deliveries",
        "last_delivery_id",
        "last_lines",
    )


def _predates_updates(updates: DataFrame) -> Column:
    """Check whether a row predates all updates. The year is a literal for predicate pushdown."""
    return F.col("pub_year") < (updates.agg(F.min("pub_year")).first()[0] or 0)
