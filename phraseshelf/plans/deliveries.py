"""Corpus ingestion: list the files to download, load them and audit the stored data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phraseshelf.models import smoothing
from phraseshelf.operators import corpus, deliveries, series
from phraseshelf.scratch import materialize, new_scratch_path
from phraseshelf.sinks.corpus_store import DELIVERED_FILE_KEY, CorpusStore
from phraseshelf.sinks.exports import write_lines
from phraseshelf.sinks.warehouse import Warehouse
from phraseshelf.sources import corpus_files
from phraseshelf.sources.lines import list_files, read_lines
from phraseshelf.sources.tables import read_or_empty, read_table, get_table_path

_LINES_TABLE = "bigram_lines"


def shard_manifest(
    spark: SparkSession,
    data_dir: str,
    *,
    base_url: str = corpus_files.BASE_URL,
    output: str | None = None,
) -> DataFrame:
    """List the corpus files linked from the index pages and export their names for download.

    Returns one row per `file_name`, with the number of `links` to it. The `base_url` prefix is
    stripped from the links.
    """
    index_pages_df = read_table(spark, data_dir, "index_pages")
    listed_df = materialize(corpus_files.extract_listed_files(index_pages_df, base_url))
    file_names_df = listed_df.select(F.col("file_name").alias("line"))
    write_lines(file_names_df, output or new_scratch_path(spark, "export"))
    return listed_df


def load_bigram_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    shards: list[str] | None = None,
    first_delivery_id: int | None = None,
    files: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load delivered corpus files into the `delivered_bigrams` table, partitioned by shard.

    Optionally filters to `shards` and to deliveries from `first_delivery_id` onward. `files` is a
    directory of gzip files laid out as `delivery_id=<id>/<name>.gz`. Already loaded files are
    skipped. Records are kept as delivered; `upsert_bigram_deliveries` merges them into a corpus.
    """
    warehouse = warehouse or Warehouse(spark)
    table_name = "delivered_bigrams"
    delivered_df = _list_shard_files(spark, data_dir, files, first_delivery_id)
    if shards is not None:
        delivered_df = delivered_df.filter(
            corpus_files.shard_code(F.col("file_name")).isin(shards)
        )
    new_files_df = materialize(
        warehouse.partitioned(table_name).not_loaded(delivered_df)
    )
    if warehouse.exists(table_name) and new_files_df.isEmpty():
        return warehouse.read(table_name).drop(*DELIVERED_FILE_KEY)
    lines_df = read_lines(
        spark, data_dir, _LINES_TABLE, files=files, among=new_files_df, numbered=False
    )
    parsed_df = corpus_files.with_parsed_fields(lines_df.filter(F.col("line") != ""))
    sharded_df = deliveries.with_shard(
        parsed_df.select(*DELIVERED_FILE_KEY, *corpus.COLUMNS)
    )
    # Each raw file contains a single shard, so raw files are loaded without a shuffle.
    output_df = sharded_df.hint("rebalance", "shard") if files is None else sharded_df
    warehouse.write_partitions(
        table_name, output_df, ["shard"], loaded=new_files_df.select(DELIVERED_FILE_KEY)
    )
    return warehouse.partitioned(table_name).read().drop(*DELIVERED_FILE_KEY)


def upsert_bigram_deliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    first_delivery_id: int | None = None,
    last_year: int | None = None,
    files: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Upsert deliveries into the `bigrams` table and summarize the result per phrase.

    The table is seeded from the input table, if any, with one row per phrase and year. Each row is
    overwritten by its latest delivery. Only new files from `first_delivery_id` onward are read, and
    only the affected shards are rewritten. Malformed lines and lines for years after `last_year`
    are appended to the `quarantined_bigram_lines` table.
    """
    store = CorpusStore(warehouse or Warehouse(spark))
    store.start_from(read_or_empty(spark, data_dir, "bigrams"))
    delivered_df = _list_shard_files(spark, data_dir, files, first_delivery_id)
    return deliveries.summarize_upserts(
        _merge_new_files(store, delivered_df, data_dir, files, last_year)
    )


def shards_to_trends(
    spark: SparkSession,
    data_dir: str,
    *,
    last_year: int = 2012,
    phrase: str | None = None,
    files: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the corpus from delivered files only, then compute phrase time series and forecasts.

    Upserts new files into the `bigrams` table as in `upsert_bigram_deliveries`, then overwrites the
    `forecasts` table with each phrase's yearly counts, forecast and backtest. If `phrase` is given,
    the forecast covers only that phrase and reads only its shard.
    """
    store = CorpusStore(warehouse or Warehouse(spark))
    bigrams = _merge_new_files(
        store, _list_shard_files(spark, data_dir, files), data_dir, files, last_year
    )
    selected_df = bigrams if phrase is None else corpus.lookup_phrase(bigrams, phrase)
    forecasts_df = smoothing.chart(
        series.phrase_series(selected_df, zeros=True), store.last_year() or 0
    )
    return store.warehouse.replace("forecasts", forecasts_df)


def load_corpus_editions(
    spark: SparkSession,
    data_dir: str,
    *,
    editions: list[str] | None = None,
    files: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the corpora for all languages, n-gram sizes and versions into one table.

    Upserts new files for `editions` (default: all) into `corpus_editions`, partitioned by edition
    and shard. Returns the table with `per_million`, which is comparable across editions. Skipped
    files are listed in `unloaded_corpus_files` and invalid lines in `quarantined_edition_lines`.
    """
    warehouse = warehouse or Warehouse(spark)
    partition_cols = ("edition", "shard")
    store = CorpusStore(
        warehouse, "corpus_editions", "quarantined_edition_lines", partition_cols
    )
    edition = corpus_files.extract_edition(F.col("file_name"))
    pending_df = materialize(
        store.table.not_loaded(list_files(spark, data_dir, _LINES_TABLE, files))
    )
    skip_reason = F.when(edition.isNull(), "unknown name")
    if editions is not None:
        skip_reason = skip_reason.when(~edition.isin(editions), "not asked for")
    skipped_df = pending_df.select(
        *DELIVERED_FILE_KEY, skip_reason.alias("reason")
    ).dropna(subset="reason")
    warehouse.replace("unloaded_corpus_files", skipped_df)
    merged_df = _merge_new_files(
        store, pending_df.filter(skip_reason.isNull()), data_dir, files
    )
    return deliveries.per_million(merged_df)


def delivery_revisions(
    spark: SparkSession,
    data_dir: str,
    *,
    first_delivery_id: int | None = None,
    files: str | None = None,
) -> DataFrame:
    """Preview how each delivery would change the stored counts, without merging it (dry run).

    Returns one row per delivery and year, with counts of phrases `added`, `confirmed`, `raised` and
    `lowered`. `overruled` counts those superseded by a later delivery.
    """
    delivered_df = materialize(
        _list_shard_files(spark, data_dir, files, first_delivery_id)
    )
    lines_df = read_lines(
        spark, data_dir, _LINES_TABLE, files=files, among=delivered_df
    )
    parsed_df = corpus_files.with_parsed_fields(lines_df)
    bigrams = read_table(spark, data_dir, "bigrams")
    return deliveries.summarize_revisions(
        bigrams, parsed_df.filter(deliveries.is_valid_count())
    )


def partition_corpus(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Rewrite the corpus partitioned by shard and sorted by phrase, so lookups skip most data.

    `output` can be used as the `data_dir` for corpus reports and must not already contain a corpus.
    Returns the row count of each shard, read back from the output.
    """
    output = output or new_scratch_path(spark, "corpus")
    # Range partition by year too, to avoid skew from a large shard or a heavily repeated phrase.
    sort_cols = ["shard", "phrase", "pub_year"]
    repartitioned_df = read_table(spark, data_dir, "bigrams").repartitionByRange(
        *sort_cols
    )
    writer = repartitioned_df.sortWithinPartitions(*sort_cols).write.partitionBy(
        "shard"
    )
    writer.parquet(get_table_path(output, "bigrams"))
    return corpus.count_rows_per_shard(read_table(spark, output, "bigrams"))


def shard_delivery_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    base_url: str = corpus_files.BASE_URL,
    files: str | None = None,
) -> DataFrame:
    """Reconcile listed and delivered corpus files to find missing and unexpected ones.

    Returns one row per file, with a `file_status` of 'delivered', 'missing' or 'unlisted'. Use the
    missing files to resume an interrupted download.
    """
    listed_df = corpus_files.extract_listed_files(
        read_table(spark, data_dir, "index_pages"), base_url
    )
    lines_df = read_lines(spark, data_dir, _LINES_TABLE, files=files, numbered=False)
    return deliveries.audit_files(listed_df, lines_df)


def bigram_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the malformed, invalid and duplicate rows stored in each shard.

    `repeated_keys` counts the (phrase, year) keys with multiple rows, and `conflicting_keys` counts
    those whose rows have different values.
    """
    return corpus.check_quality_by_shard(read_table(spark, data_dir, "bigrams"))


def _list_shard_files(
    spark: SparkSession,
    data_dir: str,
    files: str | None,
    first_delivery_id: int | None = None,
) -> DataFrame:
    delivered_df = list_files(spark, data_dir, _LINES_TABLE, files)
    shard_files_df = delivered_df.filter(corpus_files.is_shard_file(F.col("file_name")))
    return (
        shard_files_df
        if first_delivery_id is None
        else shard_files_df.filter(F.col("delivery_id") >= first_delivery_id)
    )


def _merge_new_files(
    store: CorpusStore,
    delivered_df: DataFrame,
    data_dir: str,
    files: str | None,
    last_year: int | None = None,
) -> DataFrame:
    new_files_df = materialize(store.table.not_loaded(delivered_df))
    lines_df = read_lines(
        delivered_df.sparkSession,
        data_dir,
        _LINES_TABLE,
        files=files,
        among=new_files_df,
    )
    edition = corpus_files.extract_edition(F.col("file_name"))
    parsed_df = corpus_files.with_parsed_fields(lines_df).withColumn("edition", edition)
    return store.merge(new_files_df, parsed_df, deliveries.is_valid_count(last_year))
