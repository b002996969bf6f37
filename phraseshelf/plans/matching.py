"""Record linkage for books, and phrase similarity based on shared search results."""

from pyspark.sql import DataFrame, SparkSession

from phraseshelf.operators import groups, linking, matching, pages
from phraseshelf.sources.pages import read_pages
from phraseshelf.sources.tables import read_table, read_tables


def identifier_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many volumes match a reader rating, per identifier scheme.

    One row per `scheme`. `matched` counts the identifiers matched by the standard merge, and
    `matched_by_isbn10` those that would match on the reader ratings' ISBN-10.
    """
    return matching.compute_coverage_by_scheme(*_read_hits_and_ratings(spark, data_dir))


def isbn_normalized_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both rating sources on normalized ISBN-13, so ISBN-10 and hyphenated values match too.

    One row per rated book across all phrases, with its `normal_isbn` and merged `rating`.
    """
    return matching.merge_on_normalized_isbn(*_read_hits_and_ratings(spark, data_dir))


def title_match_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reader ratings by title for volumes with no identifier match.

    One row per unmatched title and identifier that has `candidates`: rated reader rows with the
    same `title_key`, which ignores case, punctuation and a bracketed suffix.
    """
    return matching.match_ratings_by_title(*_read_hits_and_ratings(spark, data_dir))


def link_books_across_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each volume to its reader book, tolerating incorrect identifiers and title variations.

    One row per title and identifier, with its `reader_book`, if any, and that book's title and
    rating. `evidence` records the basis for the decision; see `operators.linking` for its values.
    """
    return linking.link_books(*_read_hits_and_ratings(spark, data_dir))


def rating_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two rating sources per category, to check whether averaging them is justified.

    For books rated by both sources, returns both mean ratings, their `mean_gap`, and their
    `correlation` where there are at least five books and both ratings have nonzero variance.
    """
    return matching.compute_source_agreement(*_read_hits_and_ratings(spark, data_dir))


def edition_groups(
    spark: SparkSession, data_dir: str, *, files: str | None = None
) -> DataFrame:
    """Group identifiers by work, so that editions of the same work can share ratings.

    Groups are connected components, where two identifiers are linked if a volume or a reader row
    lists both. One row per `identifier`; `group_id` is the minimum identifier in its group.
    """
    items = pages.items(read_pages(spark, data_dir, files))
    return groups.group_editions(items, read_table(spark, data_dir, "reader_ratings"))


def edition_rating_merge(
    spark: SparkSession, data_dir: str, *, files: str | None = None
) -> DataFrame:
    """Merge both rating sources by work, so that reader ratings also apply to reprints.

    One row per rated book across all phrases, with its `work` from `edition_groups`.
    """
    editions = edition_groups(spark, data_dir, files=files)
    return matching.merge_on_work(*_read_hits_and_ratings(spark, data_dir), editions)


def related_phrases(
    spark: SparkSession,
    data_dir: str,
    *,
    min_shared: int = 3,
    min_similarity: float = 0.5
) -> DataFrame:
    """Find all pairs of phrases whose searches return largely the same books.

    A pair has at least `min_shared` books in common and a Jaccard similarity of at least
    `min_similarity`. The result is exact.
    """
    hits = read_table(spark, data_dir, "volume_hits")
    return groups.find_related_phrases(hits, min_shared, min_similarity)


def phrase_topic_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    min_shared: int = 3,
    min_similarity: float = 0.5
) -> DataFrame:
    """Group searched phrases into topics, the connected components of related phrases.

    One row per phrase. Each `topic` is labeled with its first phrase in sort order, and a phrase
    with no related phrases forms its own topic. The options are the same as for `related_phrases`.
    """
    return groups.assign_topics(
        read_table(spark, data_dir, "volume_hits"), min_shared, min_similarity
    )


def _read_hits_and_ratings(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "volume_hits", "reader_ratings")
