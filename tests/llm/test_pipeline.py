"""Tests for the pipeline from documents to packed sequences."""

from pyspark.sql import functions as F

import corpus_pipeline
from phraseshelf.llm import jobs
from phraseshelf.scratch import materialize
from tests.compare import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def test_each_stage_removes_targeted_content_and_keeps_clean_documents(
    spark, documents
):
    clean_texts = [generate_text(200, seed) for seed in range(40)]
    # The secret and the corrupted text are synthetic test data.
    injected_texts = {
        40: f'{generate_text(150, 40)} token = "0123456789abcdef0123"',
        41: generate_text(6000, 41),
        50: clean_texts[1],
        51: replace_random_words(clean_texts[2], 1, 0),
        60: clean_texts[3].replace(" ", "### "),
    }
    rows = [
        *enumerate(clean_texts),
        *injected_texts.items(),
        (0, clean_texts[0]),
        *enumerate(EDGE_CASE_TEXTS, 70),
    ]
    columns = {
        "lang": F.when(F.col("doc_id") % 7 > 0, "xx"),
        "n_chars": F.length("text"),
    }
    df, ids_by_stage = (
        with_conflicting_columns(documents(rows).withColumns(columns)),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, df = df, materialize(stage(spark, df, "unused"))
        assert df.dtypes == input_df.dtypes
        ids_by_stage[name] = sorted(row.doc_id for row in df.collect())
    assert (
        ids_by_stage["quality_rules"]
        == ids_by_stage["language_id"]
        == [0, *range(42), 50, 51]
    )
    assert (
        ids_by_stage["near_duplicates"]
        == ids_by_stage["secret_scans"]
        == list(range(42))
    )
    texts = [
        *clean_texts,
        f'{generate_text(150, 40)} token = "[SECRET]"',
        injected_texts[41],
    ]
    expected = [(doc_id, text, len(text)) for doc_id, text in enumerate(texts)]
    assert collect_sorted_rows(df.select("doc_id", "text", "n_chars")) == expected


def test_language_stage_drops_texts_without_letters(spark, documents):
    df = documents([generate_text(50), "12 34 !", None])
    labelled_df = df.withColumn("lang", F.lit("xx"))
    assert corpus_pipeline.filter_by_language(spark, labelled_df, "unused").count() == 1
    unlabelled_df = df.withColumn("lang", F.lit(None).cast("string"))
    assert (
        corpus_pipeline.filter_by_language(spark, unlabelled_df, "unused").count() == 3
    )


def test_language_stage_drops_languages_missing_from_labels(spark, documents):
    df = documents(
        [generate_text(2000), generate_text(100, 1), "Это текст на другом языке. " * 20]
    )
    labelled_df = df.withColumn("lang", F.when(F.col("doc_id") == 0, "xx"))
    filtered_df = corpus_pipeline.filter_by_language(spark, labelled_df, "unused")
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [(0,), (1,)]


def test_pipeline_packs_deduplicated_high_quality_samples(spark, sample_dir):
    packed_ids_df = corpus_pipeline.run(spark, sample_dir).select("doc_id").distinct()
    docs_df = jobs.read(spark, sample_dir, "documents").join(packed_ids_df, "doc_id")
    results = docs_df.join(
        jobs.read(spark, sample_dir, "labels"), "doc_id", "left"
    ).toPandas()
    assert (
        len(results) > 600 and results.text.is_unique and results.quality.mean() > 0.99
    )


def test_empty_input_returns_no_rows(spark, sample_dir, tmp_path):
    empty_df = jobs.read(spark, sample_dir, "documents").limit(0)
    empty_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
