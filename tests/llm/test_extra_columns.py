"""Test that operators preserve pass-through columns regardless of their names or data types."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.decontamination import decontaminate
from scorebook.llm.packing import chunk_documents, pack_chunks
from scorebook.llm.simhash import drop_near_duplicates
from scorebook.llm.substring_dedup import remove_repeated_spans
from scorebook.llm.token_counts import count_tokens_by_field, count_by_line
from scorebook.session import create_local_df
from tests.llm.corpus import create_documents_df, generate_prose

EDGE_CASE_COLUMN_NAMES = ("page.url", "two words", "back`tick", "KEY", "Root", "rank")


def with_edge_case_columns(df: DataFrame) -> DataFrame:
    tags = F.create_map(F.lit("kind"), F.lit("news")).alias("tags")
    return df.select(
        "*", tags, *(F.lit(name).alias(name) for name in EDGE_CASE_COLUMN_NAMES)
    )


def create_benchmark_df(docs_df: DataFrame) -> DataFrame:
    return create_local_df(
        docs_df.sparkSession, [(1, "an item")], "item_id bigint, text string"
    )


OPERATORS = {
    "near_duplicates": lambda df, _: drop_near_duplicates(df),
    "repeated_spans": lambda df, _: remove_repeated_spans(df),
    "decontamination": lambda df, _: decontaminate(
        df, create_benchmark_df(df), remove="spans"
    ),
    "line_counts": count_by_line,
    "field_counts": lambda df, tokenizer: count_tokens_by_field(
        df, ["page.url"], tokenizer
    ),
    "packing": lambda df, tokenizer: pack_chunks(
        with_edge_case_columns(chunk_documents(df, tokenizer, 0, 2048)), 2
    ),
}


@pytest.mark.parametrize("operator", OPERATORS)
def test_edge_case_columns_pass_through_unchanged(
    spark, chance, byte_tokenizer, operator
):
    docs_df = with_edge_case_columns(
        create_documents_df(spark, [(1, generate_prose(chance, 60)), (2, None)])
    )
    rows = OPERATORS[operator](docs_df, byte_tokenizer).collect()
    assert sorted(row.doc_id for row in rows) == [1, 2]
    assert all(
        row.tags == {"kind": "news"} and row[name] == name
        for row in rows
        for name in EDGE_CASE_COLUMN_NAMES
    )
