"""Clustering of phrases by shared books, and of identifiers that refer to the same work."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phraseshelf.operators.components import connected_components
from phraseshelf.operators.joins import lookup_join
from phraseshelf.operators.overlap import build_overlap_index
from phraseshelf.scratch import materialize


def find_related_phrases(
    hits: DataFrame, min_shared: int, min_similarity: float
) -> DataFrame:
    """Return phrase pairs whose book overlap meets `min_shared` and `min_similarity`."""
    pairs = build_overlap_index(
        _build_book_memberships(hits), min_shared, min_similarity
    ).pairs()
    return pairs.toDF("phrase_a", "phrase_b", "shared_books", "similarity")


def assign_topics(hits: DataFrame, min_shared: int, min_similarity: float) -> DataFrame:
    """Assign each phrase a topic: its connected component in the graph of related phrases."""
    memberships = _build_book_memberships(hits)
    components = connected_components(
        build_overlap_index(memberships, min_shared, min_similarity).links()
    )
    phrases = (
        hits.select(F.col("phrase").alias("node"))
        .distinct()
        .join(components, "node", "left")
    )
    phrase_topics = materialize(
        phrases.select(
            F.col("node").alias("phrase"),
            F.coalesce("component", "node").alias("topic"),
            F.coalesce("component_size", F.lit(1)).alias("topic_phrases"),
        )
    )
    topic_books = lookup_join(
        memberships.withColumnRenamed("owner", "phrase"), phrase_topics, "phrase"
    )
    book_counts = topic_books.groupBy("topic").agg(
        F.count_distinct("member").alias("topic_books")
    )
    return lookup_join(phrase_topics, book_counts, "topic", "left").fillna(
        {"topic_books": 0}
    )


def group_editions(items: DataFrame, reader_ratings: DataFrame) -> DataFrame:
    """Group identifiers that are transitively linked by sharing a volume or reader rating row."""
    volume_ids = items.select(
        F.col("volume.industryIdentifiers.identifier").alias("identifiers")
    )
    id_lists = volume_ids.union(reader_ratings.select(F.array("isbn10", "isbn13")))
    links = id_lists.select(
        F.filter("identifiers", lambda identifier: identifier != "").alias("nodes")
    )
    return connected_components(links).toDF("identifier", "group_id", "group_size")


def _build_book_memberships(hits: DataFrame) -> DataFrame:
    phrase_books = (
        hits.filter(F.col("isbn13") != "").select("phrase", "isbn13").distinct()
    )
    return materialize(phrase_books.toDF("owner", "member"))
