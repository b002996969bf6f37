"""Parse raw volume service pages into volumes, and plan and track page fetches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraseshelf.operators.joins import lookup_join
from phraseshelf.operators.placement import repartition_by_key
from phraseshelf.scratch import materialize
from phraseshelf.sources.pages import COUNT_ONLY_ITEM_SCHEMA, parse_pages

# Maximum number of volumes the service returns per response.
PAGE_SIZE = 40
FAILED_STATUSES = ("missing", "malformed", "error")

_OFFSETS_PER_BLOCK = 10_000


def flatten(pages: DataFrame) -> DataFrame:
    """Flatten parseable pages to one row per item, with nulls for missing fields."""
    volume = F.col("volume")
    return items(pages).select(
        "page_id",
        "item_no",
        "search_id",
        volume.title.alias("title"),
        F.get(volume.industryIdentifiers, 0).identifier.alias("isbn13"),
        F.get(volume.categories, 0).alias("category"),
        volume.averageRating.alias("rating"),
        volume.publishedDate.alias("published_date"),
    )


def items(pages: DataFrame) -> DataFrame:
    """Explode parseable pages to one row per item, keeping `volume` as a nested struct."""
    indexed_items = F.posexplode("page.items").alias("item_no", "item")
    exploded = parse_pages(pages).select("page_id", "search_id", indexed_items)
    return exploded.withColumn("volume", F.col("item.volumeInfo")).drop("item")


def filter_successful_pages(pages: DataFrame) -> DataFrame:
    """Keep pages whose response reports a total, adding `total_items` and `item_count`."""
    with_counts = parse_pages(pages, COUNT_ONLY_ITEM_SCHEMA).withColumns(
        {"total_items": F.col("page.totalItems"), "item_count": _item_count()}
    )
    return with_counts.filter(F.col("total_items").isNotNull()).drop("body", "page")


def classify_pages(pages: DataFrame) -> DataFrame:
    """Add `page_status` and item counts to each page. `body` is retained only for failed pages."""
    status = (
        F.when(F.col("body").isNull() | (F.col("body") == ""), "missing")
        .when(F.col("page").isNull(), "malformed")
        .when(F.col("page.error").isNotNull(), "error")
        .when(_item_count() == 0, "end")
        .otherwise("ok")
    )
    is_failed = F.col("page_status").isin(*FAILED_STATUSES)
    derived_cols = {
        "item_count": F.when(is_failed, 0).otherwise(_item_count()),
        "total_items": F.when(~is_failed, F.col("page.totalItems")),
        "body": F.when(is_failed, F.col("body")),
    }
    parsed = parse_pages(pages, COUNT_ONLY_ITEM_SCHEMA)
    return (
        parsed.withColumn("page_status", status).withColumns(derived_cols).drop("page")
    )


def flag_refetches(pages: DataFrame) -> DataFrame:
    """Add `refetched`, which is true if an earlier page has the same search and offset."""
    request_key = ["search_id", "start_index"]
    first_pages = pages.groupBy(request_key).agg(
        F.min("page_id").alias("first_page_id")
    )
    is_refetched = F.col("page_id") > F.col("first_page_id")
    return lookup_join(pages, first_pages, request_key).select(
        *pages.columns, is_refetched.alias("refetched")
    )


def compute_daily_usage(pages: DataFrame) -> DataFrame:
    """Count daily requests by outcome: `failed`, `empty`, `repeated` or `useful`.

    Only the first non-empty page received for each search and offset counts as useful.
    """
    status = F.col("page_status")
    has_items = status == "ok"
    classified = materialize(classify_pages(pages).drop("body", "total_items"))
    by_request = classified.filter(has_items).groupBy("search_id", "start_index")
    first_page_ids = by_request.agg(
        F.min("page_id").alias("page_id"), F.lit(True).alias("first")
    )
    flagged = classified.join(
        first_page_ids.select("page_id", "first"), "page_id", "left"
    )
    return flagged.groupBy(F.col("fetched_at").cast("date").alias("fetch_day")).agg(
        F.count("*").alias("requests"),
        F.count_if(status.isin(*FAILED_STATUSES)).alias("failed"),
        F.count_if(status == "end").alias("empty"),
        F.count_if(has_items & F.isnull("first")).alias("repeated"),
        F.count("first").alias("useful"),
        F.sum(F.when(F.col("first"), F.col("item_count")).otherwise(0)).alias(
            "volumes"
        ),
    )


def build_fetch_plan(
    searches: DataFrame, pages: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """List each search's page offsets from its first reported total, flagging those that `landed`.

    A search with no successful response has no total yet, so only its first page is planned.
    """
    responses = materialize(
        filter_successful_pages(pages).select(
            "search_id", "start_index", "page_id", "total_items"
        )
    )
    first_total = F.min_by("total_items", F.struct("start_index", "page_id"))
    totals = responses.groupBy("search_id").agg(first_total.alias("total_items"))
    planned = _with_offsets(searches.join(totals, "search_id", "left"), page_size)
    landed = responses.select(
        "search_id", "start_index", F.lit(True).alias("landed")
    ).distinct()
    return planned.join(landed, ["search_id", "start_index"], "left").select(
        "search_id",
        "start_index",
        "phrase",
        "total_items",
        F.isnotnull("landed").alias("landed"),
    )


def _with_offsets(searches: DataFrame, page_size: int) -> DataFrame:
    """Explode offsets in blocks so an extreme total cannot cause a huge array or straggler task."""
    last_index = F.coalesce("total_items", F.lit(1)).cast("bigint") - 1
    block_size = page_size * _OFFSETS_PER_BLOCK
    block_starts = F.explode(F.sequence(F.lit(0), last_index, F.lit(block_size)))
    blocks = searches.filter(last_index >= 0).withColumn("block", block_starts)
    offsets = F.sequence(
        "block", F.least(F.col("block") + block_size - 1, last_index), F.lit(page_size)
    )
    start_indexes = F.explode(offsets.cast("array<int>"))
    return repartition_by_key(blocks, "search_id", "block").withColumn(
        "start_index", start_indexes
    )


def _item_count() -> Column:
    return F.coalesce(F.array_size("page.items"), F.lit(0))
