"""Test the corpus jobs and pipeline on the sample tables."""

import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scorebook.llm import jobs
from scorebook.llm.__main__ import JOBS, main
from scorebook.llm.steps import materialize_shared
from scorebook.plain_sql import load_named_sql
from scorebook.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    encode,
    generate_prose,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


def checksum(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("job", [jobs.benchmark_overlap, jobs.repeated_spans])
@pytest.mark.parametrize("rows", ["sample", "odd"])
def test_jobs_match_reference_sql(spark, small_league, tmp_path, job, rows):
    source_dir, glob_suffix = small_league, ""
    if rows == "odd":
        source_dir = write_corpus(
            spark, tmp_path, enumerate(EDGE_CASE_TEXTS * 2), [], EDGE_CASE_TEXTS[::2]
        )
        glob_suffix = "/*.parquet"
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(
            f"{source_dir}/{table}.parquet{glob_suffix}"
        ).create_view(table)
    expected = connection.sql(load_named_sql(job.__name__))
    result_df = job(spark, source_dir)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())


def test_token_store_contains_every_document(spark, small_league, word_tokenizer):
    expected, start = [], 0
    for doc_id, text in collect_sorted_rows(
        jobs.read_table(spark, small_league, "documents"), "doc_id", "text"
    ):
        ids = [*encode(word_tokenizer, text).ids, 2]
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert (
        collect_sorted_rows(jobs.token_store_contents(spark, small_league)) == expected
    )


@pytest.mark.parametrize(
    ("job", "table", "is_right", "least"),
    [
        (jobs.toxicity_scores, "labels", "predicted = toxic", 0.9),
        (jobs.quality_scores, "labels", "predicted = quality", 0.97),
        (jobs.document_languages, "documents", "lang_pred = lang", 0.98),
    ],
)
def test_accuracy_on_held_out_documents(
    spark, medium_league, job, table, is_right, least
):
    result_df = job(spark, medium_league)
    plan = get_physical_plan(result_df.where("score > 0"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    holdout_df = result_df.where("held_out").join(
        jobs.read_table(spark, medium_league, table), "doc_id"
    )
    assert holdout_df.agg(F.avg(F.expr(is_right).cast("int"))).first()[0] >= least


def write_corpus(spark, output_dir, rows, high_quality_ids, benchmark_texts) -> str:
    docs_df = create_documents_df(spark, rows, "lang", "score", "repeats").withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    labels_df = create_local_df(
        spark,
        [(n, 1, 0) for n in high_quality_ids],
        "doc_id bigint, quality int, toxic int",
    )
    labels_df.write.parquet(f"{output_dir}/labels.parquet")
    create_local_df(
        spark, enumerate(benchmark_texts), "item_id bigint, text string"
    ).write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


def test_each_stage_removes_its_target_documents_and_preserves_clean_ones(
    spark, tmp_path, chance, byte_tokenizer
):
    clean_texts = [generate_prose(chance, 150) for _ in range(200)]
    benchmark_text = generate_prose(chance, 24)
    prefix = generate_prose(chance, 96)
    passage = " ".join(clean_texts[1].split()[:60])
    injected_texts = [
        clean_texts[0].replace(". ", ".  "),
        f"{prefix} {passage}",
        passage,
        f"{generate_prose(chance, 120)} {benchmark_text}",
    ]
    low_quality_texts = [
        " | ".join(generate_prose(chance, 80).split()) for _ in range(40)
    ]
    source_dir = write_corpus(
        spark,
        tmp_path,
        with_edge_case_rows(clean_texts + injected_texts + low_quality_texts),
        range(2, 200),
        [benchmark_text],
    )

    docs_df, remaining_ids_by_stage = (
        jobs.read_table(spark, source_dir, "documents"),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize_shared(
            stage(spark, docs_df, source_dir)
        )
        assert docs_df.dtypes == input_df.dtypes
        retained_rows = {
            row[:2]
            for row in docs_df.where(
                "n_chars = length(text) AND score = repeats"
            ).collect()
        }
        assert retained_rows >= set(enumerate(clean_texts))
        remaining_ids_by_stage.append(
            sorted(doc_id for doc_id, _ in retained_rows if doc_id in range(200, 244))
        )
    assert remaining_ids_by_stage == [
        [200, 201, 202, 203],
        [201, 202, 203],
        [201, 203],
        [201],
    ]
    assert (201, prefix) in retained_rows

    chunks_df = corpus_pipeline.pack_into_sequences(spark, docs_df, source_dir).where(
        "doc_id < 244"
    )
    texts = collect_sorted_rows(docs_df.where("doc_id < 244"), "doc_id", "text")
    expected = [
        (doc_id, checksum([*encode(byte_tokenizer, text).ids, 0]))
        for doc_id, text in texts
    ]
    assert_same_rows(chunks_df.select("doc_id", "ids_crc32").collect(), expected)


@pytest.mark.parametrize(
    "stage",
    [corpus_pipeline.cut_repeated_passages, corpus_pipeline.drop_benchmark_leaks],
)
def test_later_stages_preserve_edge_case_rows(spark, tmp_path, stage):
    source_dir = write_corpus(
        spark, tmp_path, with_edge_case_rows([]), [], ["an item that no text holds"]
    )
    docs_df = jobs.read_table(spark, source_dir, "documents")
    assert collect_sorted_rows(
        stage(spark, docs_df, source_dir)
    ) == collect_sorted_rows(docs_df)


@pytest.mark.parametrize("name", sorted(JOBS.keys() - {"embedding_duplicates"}))
def test_null_and_empty_texts_produce_non_null_results(spark, tmp_path, name):
    source_dir = write_corpus(
        spark, tmp_path, [(1, None), (2, "")], [1, 2], [None, "an item"]
    )
    assert main([name, "--source", source_dir, "--output", f"{source_dir}/result"]) == 0
    rows = collect_sorted_rows(spark.read.parquet(f"{source_dir}/result"))
    assert [row[0] for row in rows] == [1, 2] and not any(None in row for row in rows)


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
