"""Token counts by section or field.

Encoding sections separately gives incorrect counts because tokenization differs at their boundaries. Instead, each
document is encoded once, token character spans are joined to section intervals, and an attribution rule assigns tokens
that cross a boundary. Section counts therefore always sum to the document's total.
"""

from collections.abc import Sequence
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.encoding import TokenBatch, broadcast_encoder
from scorebook.llm.ragged import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    to_struct_lists,
)
from scorebook.llm.tasks import Columns, temp_column_name, with_text_columns

# Assigns a boundary-crossing token to the section containing its first character, its last character, or the most
# characters (ties go to the earliest section).
AttributionRule = Literal["first", "last", "majority"]

_SECTION_SCHEMA = """
    section int, start bigint, end bigint, n_tokens bigint, n_crossing bigint, prorated double, doc_tokens bigint
"""


def count_tokens_by_section(
    df: DataFrame,
    text: Column,
    section_lengths: Column,
    tokenizer_file: str,
    rule: AttributionRule = "majority",
) -> DataFrame:
    """Count tokens in consecutive sections of a text, given their lengths in characters. Does not shuffle.

    The last section always extends to the end of the text, and sections past the end are empty. Null or negative
    lengths are treated as 0, a null or empty list as one section, and null text as empty. Rows are not deduplicated.

    Returns:
        One row per section with the input columns plus the following, which replace columns of the same name:
        ``section`` (zero-based index); ``start`` and ``end`` (character offsets); ``n_tokens`` (count under ``rule``);
        ``n_crossing`` (tokens shared with another section); ``prorated`` (count with shared tokens weighted by
        character overlap); and ``doc_tokens`` (count for the whole text).
    """
    if rule not in get_args(AttributionRule):
        raise ValueError(
            f"The rule must be one of {get_args(AttributionRule)}, not {rule!r}."
        )
    encoder = broadcast_encoder(df.sparkSession, tokenizer_file, with_spans=True)

    def count_tokens(texts: pa.Array, lengths: pa.Array) -> Columns:
        return [
            _assign_tokens_to_sections(
                encoder.value.encode(texts),
                pc.utf8_length(texts).fill_null(0).to_numpy(),
                lengths,
                rule,
            )
        ]

    lengths = (
        F.when(F.size(section_lengths) > 0, section_lengths)
        .otherwise(F.array(F.lit(0)))
        .cast("array<bigint>")
    )
    sections_col = temp_column_name()
    counts_df = with_text_columns(
        df,
        count_tokens,
        f"{sections_col} array<struct<{_SECTION_SCHEMA}>>",
        text,
        [lengths],
    )
    output_columns = counts_df.schema[sections_col].dataType.elementType.names
    return (
        counts_df.drop(*output_columns)
        .select("*", F.inline(sections_col))
        .drop(sections_col)
    )


def count_by_line(
    docs: DataFrame, tokenizer_file: str, rule: AttributionRule = "majority"
) -> DataFrame:
    """Count tokens per line of ``text`` using ``count_tokens_by_section``. Each line includes its trailing newline."""
    lengths = F.transform(F.split("text", "\n"), lambda line: F.length(line) + 1)
    return count_tokens_by_section(docs, F.col("text"), lengths, tokenizer_file, rule)


def count_tokens_by_field(
    df: DataFrame,
    fields: Sequence[str],
    tokenizer_file: str,
    rule: AttributionRule = "majority",
    separator: str = "\n\n",
) -> DataFrame:
    """Concatenate ``fields`` and count tokens per field using ``count_tokens_by_section``.

    Each field is a column name or, failing that, a nested struct path, and is reported in the ``field`` column.
    Separators count towards the preceding field, and null fields are treated as empty.
    """
    paths = [
        f"`{name.replace('`', '``')}`" if name in df.columns else name
        for name in fields
    ]
    values = [F.coalesce(F.col(path).cast("string"), F.lit("")) for path in paths]
    lengths = F.array(*(F.length(value) + len(separator) for value in values))
    counts_df = count_tokens_by_section(
        df, F.concat_ws(separator, *values), lengths, tokenizer_file, rule
    )
    return counts_df.withColumn("field", F.lit(list(fields))[F.col("section")])


def _assign_tokens_to_sections(
    tokens: TokenBatch,
    text_lengths: np.ndarray,
    section_lengths: pa.Array,
    rule: AttributionRule,
) -> pa.Array:
    """Convert token and section spans to batch-wide character offsets, then join tokens to sections."""
    section_counts = section_lengths.value_lengths().to_numpy()
    doc_indices = lengths_to_parent_indices(section_counts)
    section_offsets = lengths_to_offsets(section_counts)
    cumulative_lengths = lengths_to_offsets(
        np.maximum(section_lengths.flatten().fill_null(0).to_numpy(), 0)
    )
    starts, ends = (
        np.minimum(
            boundaries - cumulative_lengths[section_offsets[doc_indices]],
            text_lengths[doc_indices],
        )
        for boundaries in (cumulative_lengths[:-1], cumulative_lengths[1:])
    )
    ends[section_offsets[1:] - 1] = text_lengths

    text_offsets = lengths_to_offsets(text_lengths)
    token_counts = np.diff(tokens.offsets)
    base_offsets = np.repeat(text_offsets[:-1], token_counts)
    max_ends = np.repeat(text_lengths, token_counts)
    # Assign zero-width tokens to the following character.
    token_starts = np.minimum(tokens.spans[:, 0], max_ends - 1)
    token_ends = np.clip(tokens.spans[:, 1], token_starts + 1, max_ends)
    counts = _join_intervals(
        token_starts + base_offsets,
        token_ends + base_offsets,
        ends + text_offsets[doc_indices],
        rule,
    )
    section_indices = np.arange(len(doc_indices)) - section_offsets[doc_indices]
    return to_struct_lists(
        doc_indices,
        len(text_lengths),
        section=section_indices,
        start=starts,
        end=ends,
        **counts,
        doc_tokens=token_counts[doc_indices],
    )


def _join_intervals(
    starts: np.ndarray,
    ends: np.ndarray,
    section_ends: np.ndarray,
    rule: AttributionRule,
) -> dict[str, np.ndarray]:
    """Join non-empty token intervals to the contiguous sections they overlap and return per-section counts."""
    n_sections = len(section_ends)
    first_sections = np.searchsorted(section_ends, starts, side="right")
    is_crossing = ends > section_ends[first_sections]
    contained_counts = np.bincount(first_sections[~is_crossing], minlength=n_sections)

    starts = starts[is_crossing]
    ends = ends[is_crossing]
    first_sections = first_sections[is_crossing]
    sections_per_token = np.searchsorted(section_ends, ends) - first_sections + 1
    token_idx = lengths_to_parent_indices(sections_per_token)
    section_idx = concat_ranges(first_sections, sections_per_token)
    section_starts = np.append(0, section_ends[:-1])
    overlap = np.minimum(ends[token_idx], section_ends[section_idx]) - np.maximum(
        starts[token_idx], section_starts[section_idx]
    )
    sort_key = {"first": section_idx, "last": -section_idx, "majority": -overlap}[rule]
    assigned_sections = section_idx[
        np.lexsort((section_idx, sort_key, token_idx))[
            lengths_to_offsets(sections_per_token)[:-1]
        ]
    ]
    return {
        "n_tokens": contained_counts
        + np.bincount(assigned_sections, minlength=n_sections),
        "n_crossing": np.bincount(section_idx[overlap > 0], minlength=n_sections),
        "prorated": contained_counts
        + np.bincount(
            section_idx, overlap / (ends - starts)[token_idx], n_sections
        ).astype(float),
    }
