"""Jobs that run each operator over its full table with production parameters.

`data_dir` contains `documents` (doc_id, text, lang), `labels` (doc_id, quality) and `embeddings`
(vec_id, embedding) as `<table>.parquet`. When an operator's output is as large as the corpus, its
job returns digests instead. Vocabularies are loaded from `tokenizer_dir` (default: TOKENIZER_DIR).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phraseshelf.llm import bpe, packing, sharding, spans, token_files
from phraseshelf.llm.classifier import TrainingConfig, fit_quality_model, score_quality
from phraseshelf.llm.forest import find_similar_vectors
from phraseshelf.llm.jaccard import find_similar_documents
from phraseshelf.llm.language import fit_language_model, identify_languages
from phraseshelf.llm.lattice import Vocabulary
from phraseshelf.llm.rules import evaluate_quality
from phraseshelf.llm.secret_scan import find_secrets
from phraseshelf.llm.tokens import resolve_tokenizer_path
from phraseshelf.operators.joins import broadcast_if_few_rows
from phraseshelf.scratch import materialize, new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
LANGUAGE_VOCABULARY = "piece_bpe_32k.model"
PACKING_EOS_ID = 2
STREAM_EOS_ID = 0


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    tokens: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack all document pieces into as few training sequences as possible."""
    return build_packing_plan(read(spark, data_dir, "documents"), tokens, tokenizer_dir)


def classify_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    min_score: float = 0.7,
    max_examples: int = 20_000,
) -> DataFrame:
    """Train a quality classifier on up to `max_examples` labels and score every document.

    A quarter of the documents is held out from training for evaluation.
    """
    documents = read(spark, data_dir, "documents")
    is_held_out = _assign_fold(4) == 2
    labels = read(spark, data_dir, "labels").filter(
        ~is_held_out & F.col("quality").isin(0, 1)
    )
    labels = labels.select("doc_id", F.col("quality").alias("label"))
    # Sample the labels first so that only the sampled texts are joined.
    sampled_labels = materialize(
        labels.orderBy(F.xxhash64("doc_id"), "label").limit(max_examples)
    )
    examples = documents.select("doc_id", "text").join(
        broadcast_if_few_rows(sampled_labels), "doc_id"
    )
    model = fit_quality_model(examples, TrainingConfig(max_examples=max_examples))
    predicted = (F.col("score") >= min_score).cast("int")
    return score_quality(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 75%."""
    return find_similar_documents(read(spark, data_dir, "documents"))


def predict_languages(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Train a language identifier on 80% of the documents and predict every document's language."""
    documents = read(spark, data_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    model = fit_language_model(
        documents.filter(~is_held_out), load_language_vocabulary(tokenizer_dir)
    )
    predictions = identify_languages(documents, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "familiar"
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a digest of the pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    pattern_kinds = ("assign", "access", "hex")
    return find_secrets(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(spans.format_spans(filter_by_kind(*pattern_kinds)), 256).alias(
            "base_sha256"
        ),
        spans.format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind("random")).cast("long").alias("n_random"),
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip every document through a BPE tokenizer and hash the token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return bpe.round_trip(read(spark, data_dir, "documents"), tokenizer_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def group_similar_vectors(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.9
) -> DataFrame:
    """Group embeddings by cosine similarity and flag one representative per group as `kept`."""
    return find_similar_vectors(
        read(spark, data_dir, "embeddings"), threshold=threshold
    )


def shard_documents(
    spark: SparkSession, data_dir: str, *, shards: int = 64, output: str | None = None
) -> DataFrame:
    """Write the documents to balanced shards by id and return each document's location."""
    sharded = sharding.assign_shards(read(spark, data_dir, "documents"), range(shards))
    stored = sharding.write_shards(sharded, output or new_scratch_path(spark, "shards"))
    return stored.select("doc_id", "slot", "shard", F.crc32("text").alias("text_crc32"))


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to random-access files, then read them back and return checksums."""
    output_dir = output or new_scratch_path(spark, "tokens")
    documents = read(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(
        documents, output_dir, tokenizer_path, end_id=STREAM_EOS_ID
    )
    stored = token_files.read_token_files(spark, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to every document and combine their weighted votes into a decision."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    decision_cols = ("base_failed", "kept", "quality_probability", "objections")
    return evaluate_quality(read(spark, data_dir, "documents")).select(
        "doc_id", *count_cols, *decision_cols
    )


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from `data_dir` with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_language_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary used for language identification."""
    return Vocabulary.from_sentencepiece(
        resolve_tokenizer_path(LANGUAGE_VOCABULARY, tokenizer_dir)
    )


def build_packing_plan(
    documents: DataFrame, tokens: int = 1024, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed document pieces, with a checksum in place of their token ids."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    pieces = packing.tokenize_and_split(
        documents, tokenizer_path, tokens=tokens, end_id=PACKING_EOS_ID
    )
    with_checksums = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(with_checksums, packing.SequenceCapacity(tokens))


def _assign_fold(num_folds: int) -> Column:
    """Assign a fold from the CRC32 of the document id, so other tools can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
