"""Volume counts by category and decade."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phraseshelf.operators.joins import lookup_join
from phraseshelf.operators.ranking import top_n_per_group, top_n


def spellings(hits: DataFrame) -> DataFrame:
    """Return each category's `hits` and its most common variant by case and surrounding spaces."""
    categorized = hits.filter(F.col("category").isNotNull())
    hit_counts = categorized.groupBy("category").agg(F.count("*").alias("hits"))
    variants = hit_counts.withColumn("variant_key", F.lower(F.trim("category")))
    most_common = F.min_by("category", F.struct(-F.col("hits"), "category"))
    canonical = variants.groupBy("variant_key").agg(most_common.alias("usual_spelling"))
    return lookup_join(variants, canonical, "variant_key").drop("variant_key")


def compute_decade_shares(dated_volumes: DataFrame) -> DataFrame:
    """Count volumes by phrase, decade and category, with their `share` of the phrase's decade."""
    counts = _count_by_decade_and_category(dated_volumes)
    decade_totals = counts.groupBy("phrase", "decade").agg(
        F.sum("total").alias("decade_total")
    )
    share = F.col("total") / F.col("decade_total")
    joined = lookup_join(counts, decade_totals, ["phrase", "decade"])
    return joined.select(*counts.columns, share.alias("share"))


def get_top_decade_categories(dated_volumes: DataFrame, count: int) -> DataFrame:
    """Return each phrase's top `count` (decade, category) pairs by volume count."""
    order_by = [F.desc("total"), "category", "decade"]
    top_pairs = top_n_per_group(
        _count_by_decade_and_category(dated_volumes), ["phrase"], order_by, count
    )
    return top_pairs.select("phrase", "place", "decade", "category", "total")


def get_peak_decades(decade_shares: DataFrame) -> DataFrame:
    """Return the decade with the most volumes per category, taking the earliest on a tie.

    Expects the output of `compute_decade_shares` for a single phrase.
    """
    peak_decade = F.min_by("decade", F.struct(-F.col("total"), "decade"))
    return decade_shares.groupBy("category").agg(
        peak_decade.alias("top_decade"), F.max("total").alias("top_decade_total")
    )


def largest(volumes: DataFrame, count: int) -> DataFrame:
    """Return the top `count` categories by volume count, with distinct book and phrase counts."""
    category_counts = volumes.groupBy("category").agg(
        F.count("*").alias("total"),
        F.count_distinct("isbn13").alias("books"),
        F.count_distinct("phrase").alias("phrases"),
    )
    return top_n(category_counts, [F.desc("total"), "category"], count)


def get_top_categories_per_group(
    volumes: DataFrame, group_col: str, count: int
) -> DataFrame:
    """Return the top `count` categories per `group_col`, with their volume count as `total`."""
    category_counts = volumes.groupBy(group_col, "category").agg(
        F.count("*").alias("total")
    )
    return top_n_per_group(
        category_counts, [group_col], [F.desc("total"), "category"], count
    ).drop("place")


def rollup_by_category_and_decade(dated_volumes: DataFrame) -> DataFrame:
    """Compute counts and mean rating by category and decade, with subtotals and a grand total."""
    # Pre-aggregate by book, because the cube expands each input row into four.
    book_stats = dated_volumes.groupBy("category", "decade", "isbn13").agg(
        F.count("*").alias("hits"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rated"),
    )
    grain = F.get(
        F.lit(["cell", "category", "decade", "all"]), F.grouping_id().cast("int")
    )
    cube = book_stats.cube("category", "decade").agg(
        grain.alias("grain"),
        F.sum("hits").alias("hits"),
        F.count_distinct("isbn13").alias("books"),
        F.try_divide(F.sum("rating_sum"), F.sum("rated")).alias("volume_rating"),
    )
    return cube.select("grain", "category", "decade", "hits", "books", "volume_rating")


def _count_by_decade_and_category(dated_volumes: DataFrame) -> DataFrame:
    return dated_volumes.groupBy("phrase", "decade", "category").agg(
        F.count("*").alias("total")
    )
