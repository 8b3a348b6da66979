"""Corpus jobs. Each applies one operator, with its production settings, to full tables in a source directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.decontamination import mark_contamination
from scorebook.llm.embedding_dedup import find_embedding_components
from scorebook.llm.encoding import resolve_tokenizer_path
from scorebook.llm.language_id import fit_language_model, identify_languages
from scorebook.llm.packing import DEFAULT_PACKING_CONFIG, chunk_documents, pack_chunks
from scorebook.llm.quality import QualityModel, fit_quality_model, score_quality
from scorebook.llm.simhash import find_simhash_components
from scorebook.llm.substring_dedup import remove_repeated_spans
from scorebook.llm.token_counts import count_by_line
from scorebook.llm.token_store import read_token_store, write_token_store
from scorebook.llm.toxicity import fit_toxicity_model, score_toxicity
from scorebook.sinks.folders import scratch_folder
from scorebook.sources.tables import source_path

# Tokenizer files and their end-of-document token ids.
TRAINING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_END_ID = 0
STORE_TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 2

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5


def read_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read a source table: ``documents``, ``labels``, ``benchmark`` or ``embeddings``."""
    return spark.read.parquet(source_path(source_dir, table_name))


def line_token_counts(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document line. A token spanning two lines counts toward the one with most of its characters."""
    docs_df = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return count_by_line(
        docs_df, resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    ).drop("text")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's toxicity and count its significant passages, holding out 20% of the labels."""
    docs_df = read_table(spark, source_dir, "documents")
    train_labels_df = read_table(spark, source_dir, "labels").where(~_in_fold(0, of=5))
    scored_df = score_toxicity(docs_df, fit_toxicity_model(docs_df, train_labels_df))
    return scored_df.select(
        *_prediction_columns(MIN_TOXICITY), F.size("passages").alias("n_passages")
    )


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each vector's link count, component id and ``kept`` flag at a cosine similarity threshold of 0.9."""
    return find_embedding_components(read_table(spark, source_dir, "embeddings"))


def packing_plan(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in packed 2,048-token sequences, with a checksum instead of token ids."""
    docs_df = read_table(spark, source_dir, "documents")
    return pack_chunks(
        build_training_chunks(docs_df, tokenizer_dir).drop("ids"), docs_df.count()
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's primary language, its proportion, and all detected languages.

    25% of the documents are held out from training.
    """
    docs_df = read_table(spark, source_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    predictions_df = identify_languages(
        docs_df, fit_language_model(docs_df.where(~is_held_out))
    )
    languages = F.array_join("languages.lang", ",").alias("languages")
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", languages
    )


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the ids of the matching benchmark items."""
    marked_df = mark_contamination(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "benchmark"),
    )
    return marked_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def simhash_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate component."""
    components_df = find_simhash_components(read_table(spark, source_dir, "documents"))
    return components_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's words in 50-word spans duplicated from an earlier one, and hash the remaining words."""
    deduped_df = remove_repeated_spans(
        read_table(spark, source_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[\t-\r]\s*| \s+", " ")
    )
    return deduped_df.select(
        "doc_id",
        "repeats.n_words",
        "repeats.n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_store_contents(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store and return its contents, with a checksum instead of token ids.

    If ``target`` is omitted, the files go to a session-scoped scratch directory.
    """
    output_dir = target or scratch_folder(spark)
    docs_df = read_table(spark, source_dir, "documents")
    write_token_store(
        docs_df,
        output_dir,
        resolve_tokenizer_path(STORE_TOKENIZER, tokenizer_dir),
        STORE_END_ID,
    )
    return (
        read_token_store(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels."""
    docs_df = read_table(spark, source_dir, "documents")
    return score_quality(docs_df, train_quality_model(docs_df, source_dir)).select(
        *_prediction_columns(MIN_QUALITY)
    )


def train_quality_model(docs_df: DataFrame, source_dir: str) -> QualityModel:
    """Train the classifier with documents labeled high quality as the trusted set, excluding the 20% holdout."""
    labels_df = read_table(docs_df.sparkSession, source_dir, "labels")
    return fit_quality_model(
        docs_df, trusted=labels_df.where((F.col("quality") == 1) & ~_in_fold(0, of=5))
    )


def build_training_chunks(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into chunks that fit a training sequence, each with its token ids and their checksum."""
    tokenizer_file = resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    chunks_df = chunk_documents(
        docs_df, tokenizer_file, TRAINING_END_ID, DEFAULT_PACKING_CONFIG.max_tokens
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``of`` folds. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        F.col("doc_id"),
        _in_fold(0, of=5).alias("held_out"),
        F.col("score"),
        predicted.alias("predicted"),
    ]
