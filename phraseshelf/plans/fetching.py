"""Validation, completeness reports and fetch planning for pages from the volume service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phraseshelf.operators import pages, volumes
from phraseshelf.scratch import materialize
from phraseshelf.sinks.warehouse import Warehouse
from phraseshelf.sources.pages import read_pages
from phraseshelf.sources.tables import read_table


def flatten_volumes(
    spark: SparkSession, data_dir: str, *, files: str | None = None
) -> DataFrame:
    """Flatten all parseable pages into volumes, including incomplete volumes.

    One row per page and `item_no`, with the volume's first identifier and first category, and nulls
    for missing fields. A malformed page does not affect the other pages.
    """
    return pages.flatten(read_pages(spark, data_dir, files))


def volume_completeness(
    spark: SparkSession, data_dir: str, *, files: str | None = None
) -> DataFrame:
    """Count, per search, the volumes missing each field and those eligible for each export.

    A volume counts under every `no_*` that applies. `rated`, `dated` and `rated_dated` count the
    volumes with a title, identifier and category that also have a rating, a year or both.
    """
    return volumes.compute_completeness(
        flatten_volumes(spark, data_dir, files=files), "search_id"
    )


def page_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Classify every page, so that a failed response is not mistaken for the end of the results.

    Failed pages are written with their response bodies to the table `quarantined_pages`.
    """
    warehouse = warehouse or Warehouse(spark)
    classified = materialize(pages.classify_pages(read_pages(spark, data_dir, files)))
    failed = classified.filter(F.col("page_status").isin(*pages.FAILED_STATUSES))
    warehouse.replace("quarantined_pages", failed.drop("item_count", "total_items"))
    return pages.flag_refetches(classified).select(
        "page_id", "search_id", "page_status", "item_count", "total_items", "refetched"
    )


def daily_request_usage(
    spark: SparkSession, data_dir: str, *, files: str | None = None
) -> DataFrame:
    """Report how much of the service's daily quota went to failed, empty and repeated requests.

    One row per day, with `requests` broken down into `failed`, `empty`, `repeated` and `useful`.
    """
    return pages.compute_daily_usage(read_pages(spark, data_dir, files))


def page_fetch_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    page_size: int = pages.PAGE_SIZE,
    files: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Compute each search's page offsets from its reported total, and flag those already fetched.

    Replaces the table `pages_to_fetch` with the remaining offsets, so a restart can resume from it.
    """
    warehouse = warehouse or Warehouse(spark)
    searches = read_table(spark, data_dir, "searches")
    raw_pages = read_pages(spark, data_dir, files)
    plan = materialize(pages.build_fetch_plan(searches, raw_pages, page_size))
    warehouse.replace("pages_to_fetch", plan.filter(~F.col("landed")).drop("landed"))
    return plan
