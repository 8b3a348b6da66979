"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the source directory. All but the last preserve
their input columns. See each operator for how it handles null, empty and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.decontamination import decontaminate
from scorebook.llm.jobs import (
    MIN_QUALITY,
    train_quality_model,
    read_table,
    build_training_chunks,
)
from scorebook.llm.packing import pack_chunks
from scorebook.llm.quality import score_quality
from scorebook.llm.simhash import drop_near_duplicates
from scorebook.llm.steps import materialize_shared
from scorebook.llm.substring_dedup import remove_repeated_spans
from scorebook.llm.tasks import temp_column_name
from scorebook.sinks.folders import short_lived_scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those without text."""
    score_col = temp_column_name()
    return (
        score_quality(docs, train_quality_model(docs, sf_dir), score_col)
        .where(F.col(score_col) >= MIN_QUALITY)
        .drop(score_col)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the lowest id in each SimHash group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans seen in earlier documents, update ``n_chars`` where text changed, and drop emptied documents."""
    report_col = temp_column_name()
    deduplicated = remove_repeated_spans(docs, report=report_col)
    is_unchanged = F.col(report_col).n_removed == 0
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduplicated = deduplicated.withColumn(
            "n_chars", F.when(is_unchanged, F.col("n_chars")).otherwise(text_length)
        )
    return deduplicated.where(
        is_unchanged | (F.col(report_col).n_removed < F.col(report_col).n_words)
    ).drop(report_col)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share an n-gram with the benchmark."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a packed sequence."""
    return pack_chunks(build_training_chunks(docs), docs.count()).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is written to Parquet and read by the next."""
    return _run_stages(len(STAGES), spark, sf_dir)


def _run_stages(num_stages: int, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the first ``num_stages`` stages and return the result.

    Once a stage is materialized, its scratch data and that of the previous stage are deleted.
    """
    if num_stages == 0:
        return read_table(spark, sf_dir, "documents")
    _, stage = STAGES[num_stages - 1]
    with short_lived_scratch(spark):
        return materialize_shared(
            stage(spark, _run_stages(num_stages - 1, spark, sf_dir), sf_dir),
            lasting=True,
        )
