"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the previous stage's full output. All but the
last preserve the columns of `docs`, including extra ones. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phraseshelf.llm import jaccard, jobs, language, rules, secret_scan
from phraseshelf.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the weighted quality rules, including null, empty and short texts."""
    return rules.drop_low_quality(docs)


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that have no letters or are not confidently identified as a corpus language.

    The model is fitted on rows with a language label. If no row has one, nothing is dropped.
    """
    model = language.fit_language_model(docs, jobs.load_language_vocabulary())
    return (
        language.filter_identified_languages(docs, model) if model.languages else docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return jaccard.drop_similar_documents(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each text and recompute `n_chars` if present. No rows are dropped."""
    redacted_df = secret_scan.redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a 1,024-token sequence. Null text is treated as empty."""
    return jobs.build_packing_plan(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("language_id", filter_by_language),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = jobs.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
