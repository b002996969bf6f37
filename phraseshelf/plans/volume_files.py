"""Export, validation and loading of tab-separated volume files."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phraseshelf.functions.dates import at_noon
from phraseshelf.functions.fields import format_decimal, quote_if_needed
from phraseshelf.operators import categories, pages, ratings, volumes
from phraseshelf.operators.joins import lookup_join
from phraseshelf.operators.volumes import BOOK_KEY
from phraseshelf.scratch import materialize, new_scratch_path
from phraseshelf.sinks.exports import write_delimited, write_named_files
from phraseshelf.sinks.warehouse import Warehouse
from phraseshelf.sources.lines import read_lines
from phraseshelf.sources.pages import read_pages
from phraseshelf.sources.tables import read_table
from phraseshelf.sources.volume_files import (
    DATED_LAYOUT,
    RATED,
    FileLayout,
    bad_lines,
    parse_lines,
)


def export_rated_volumes(
    spark: SparkSession,
    data_dir: str,
    *,
    search_id: int | None = None,
    complete_dates: bool = True,
    files: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export the rated, dated volumes of one search or all, and return the rows read back.

    A single-search export omits `search_id`, matching the layout that the loader expects.
    """
    raw_volumes = pages.flatten(read_pages(spark, data_dir, files, search_id))
    dated_volumes = volumes.dated(
        volumes.rated(raw_volumes), complete_dates=complete_dates
    )
    columns = [
        "isbn13",
        "category",
        "date_text",
        "rating",
        "title",
        "pub_year",
        "decade",
    ]
    return _export_volumes(dated_volumes, columns, search_id, output)


def export_dated_volumes(
    spark: SparkSession,
    data_dir: str,
    *,
    search_id: int | None = None,
    complete_dates: bool = True,
    files: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export the dated volumes of one search or all, rated or not, and return the rows read back.

    A single-search export omits `search_id`, matching the layout that the loader expects.
    """
    raw_volumes = pages.flatten(read_pages(spark, data_dir, files, search_id))
    dated_volumes = volumes.dated(
        volumes.filter_with_metadata(raw_volumes), complete_dates=complete_dates
    ).withColumns(
        {"isbn": F.col("isbn13"), "datetime_text": at_noon(F.col("date_text"))}
    )
    columns = [
        "isbn",
        "category",
        "date_text",
        "title",
        "pub_year",
        "decade",
        "datetime_text",
    ]
    return _export_volumes(dated_volumes, columns, search_id, output)


def export_search_files(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    output: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Export every search as files for the typed loaders, and validate them by loading them back.

    Writes `search-<id>.dated.tsv` per search and, for its rated volumes, `search-<id>.rated.tsv`.
    Lines that would fail to load go to the table `quarantined_export_lines` instead. Returns the
    quarantined (`set_aside`) and `loaded` line counts per search and `layout`.
    """
    warehouse = warehouse or Warehouse(spark)
    raw_volumes = pages.flatten(read_pages(spark, data_dir, files))
    lines = materialize(
        _build_search_file_lines(
            volumes.dated(volumes.filter_with_metadata(raw_volumes))
        )
    )
    has_line_break = F.col("line").rlike(r"[\r\n]")
    invalid_lines = lines.filter(has_line_break).withColumn(
        "reason", F.lit("line break")
    )
    for layout in (RATED, DATED_LAYOUT):
        invalid_lines = invalid_lines.unionByName(
            bad_lines(lines.filter(~has_line_break), layout)
        )
    quarantined = warehouse.replace("quarantined_export_lines", invalid_lines)
    valid_lines = lines.join(
        quarantined, ["file_name", "page_id", "item_no"], "left_anti"
    )
    folder = write_named_files(valid_lines, output or new_scratch_path(spark, "export"))

    written = materialize(
        read_lines(
            spark,
            data_dir,
            "volume_lines",
            files=folder,
            named=valid_lines,
            numbered=False,
        )
    )
    if (
        rejected := bad_lines(written, RATED)
        .unionByName(bad_lines(written, DATED_LAYOUT))
        .first()
    ):
        raise RuntimeError(
            f"A load would reject {rejected.file_name} ({rejected.reason})."
        )
    outcomes = quarantined.select("file_name", "reason")
    for layout in (RATED, DATED_LAYOUT):
        loaded = parse_lines(written, layout).select("file_name", "title", "pub_date")
        outcomes = outcomes.unionByName(loaded, allowMissingColumns=True)
    search_id, layout_name = (
        F.regexp_extract("file_name", r"search-(.+)\.(.+)\.tsv", n) for n in (1, 2)
    )
    return outcomes.groupBy(
        search_id.cast("bigint").alias("search_id"), layout_name.alias("layout")
    ).agg(
        F.count("reason").alias("set_aside"),
        F.count("title").alias("loaded"),
        F.ifnull(F.sum(F.length("title")), F.lit(0)).alias("title_chars"),
        F.min("pub_date").alias("first_date"),
    )


def volume_file_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Find every exported line that would fail to load, with its failure reason.

    The raw lines are written to the table `quarantined_volume_lines`.
    """
    warehouse = warehouse or Warehouse(spark)
    lines = read_lines(spark, data_dir, "volume_lines", "*.tsv", files=files)
    invalid_lines = bad_lines(lines, RATED).unionByName(bad_lines(lines, DATED_LAYOUT))
    return warehouse.replace("quarantined_volume_lines", invalid_lines).drop("line")


def load_and_merge_volume_files(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str = RATED.pattern,
    quoted: bool = True,
    files: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the valid files of rated volumes, and append their merged ratings to a table.

    Each file matching `pattern` is loaded all-or-nothing. Unless `quoted`, quotes are literal
    characters, as in a database bulk load. Replaces the tables `rated_export`,
    `rated_export_rejects` and `rated_export_readers`. Appends to `merged_ratings` each book and
    date that is new or whose rating has changed; `current_merged_ratings` shows the latest rows.
    """
    warehouse = warehouse or Warehouse(spark)
    layout = replace(RATED, pattern=pattern, quoted=quoted)
    loaded = _load_files(warehouse, "rated_export", data_dir, files, layout)
    reader_ratings = read_table(spark, data_dir, "reader_ratings")
    edition_cols = [*BOOK_KEY, "pub_date", "pub_year", "decade"]
    merged = ratings.merge(
        loaded, warehouse.replace("rated_export_readers", reader_ratings), edition_cols
    )
    output_df = merged.select(*BOOK_KEY, "rating", "pub_date", "pub_year", "decade")
    return warehouse.append_changed("merged_ratings", output_df, "rating")


def top_category_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 10,
    pattern: str = DATED_LAYOUT.pattern,
    quoted: bool = True,
    files: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the valid files of dated volumes, and store the volumes in each file's top categories.

    Replaces the tables `dated_export` and `dated_export_rejects`, and creates `top_categories` and
    `top_category_volumes`. Fails before writing anything if an earlier run has published those two.
    `pattern` and `quoted` are as in `load_and_merge_volume_files`.
    """
    warehouse = warehouse or Warehouse(spark)
    warehouse.require_absent("top_category_volumes")
    layout = replace(DATED_LAYOUT, pattern=pattern, quoted=quoted)
    loaded = _load_files(warehouse, "dated_export", data_dir, files, layout)
    top_categories = categories.get_top_categories_per_group(loaded, "file_name", count)
    categories_draft = warehouse.draft("top_categories", top_categories)
    top_category_volumes = loaded.join(categories_draft.rows, ["file_name", "category"])
    volumes_draft = warehouse.draft("top_category_volumes", top_category_volumes)
    warehouse.publish(categories_draft, volumes_draft)
    return volumes_draft.rows


def _build_search_file_lines(dated_volumes: DataFrame) -> DataFrame:
    """Serialize each volume to one `line` per applicable layout, with its target `file_name`."""

    def build_entry(layout: str, *fields: Column) -> Column:
        file_name = F.concat(F.lit("search-"), "search_id", F.lit(f".{layout}.tsv"))
        escaped_fields = [
            quote_if_needed(field.cast("string"), "\t") for field in fields
        ]
        return F.struct(
            file_name.alias("file_name"),
            F.concat_ws("\t", *escaped_fields).alias("line"),
        )

    leading_cols = [F.col("isbn13"), F.col("category"), F.col("date_text")]
    trailing_cols = [F.col("title"), F.col("pub_year"), F.col("decade")]
    entries = F.array(
        build_entry(
            "dated", *leading_cols, *trailing_cols, at_noon(F.col("date_text"))
        ),
        F.when(
            F.isnotnull("rating"),
            build_entry(
                "rated", *leading_cols, format_decimal(F.col("rating")), *trailing_cols
            ),
        ),
    )
    return dated_volumes.select("page_id", "item_no", F.inline(entries)).dropna(
        subset="line"
    )


def _export_volumes(
    df: DataFrame, columns: list[str], search_id: int | None, output: str | None
) -> DataFrame:
    export_df = (
        df.select("search_id", *columns) if search_id is None else df.select(columns)
    )
    return write_delimited(
        export_df, output or new_scratch_path(df.sparkSession, "export"), "\t"
    )


def _load_files(
    warehouse: Warehouse,
    table: str,
    data_dir: str,
    files: str | None,
    layout: FileLayout,
) -> DataFrame:
    """Load each file all-or-nothing; `<table>_rejects` lists the files with an invalid line."""
    lines = read_lines(
        warehouse.spark,
        data_dir,
        "volume_lines",
        layout.pattern,
        files=files,
        numbered=False,
    )
    invalid_by_file = bad_lines(lines, layout).groupBy("file_name")
    reject_summary = invalid_by_file.agg(
        F.count("*").alias("bad_lines"),
        F.array_sort(F.collect_set("reason")).alias("reasons"),
    )
    rejected_files = warehouse.replace(f"{table}_rejects", reject_summary).select(
        "file_name"
    )
    valid_lines = lookup_join(lines, rejected_files, "file_name", "left_anti")
    return warehouse.replace(table, parse_lines(valid_lines, layout))
