"""Test token counts, sequence packing and token files against the tokenizer library."""

import io
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from math import ceil
from pathlib import Path

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from scorebook.llm.packing import (
    DOCUMENTS_PER_GROUP,
    OpenSequences,
    PackingConfig,
    assemble_sequences,
    pack_documents,
    pack_chunks,
)
from scorebook.llm.token_counts import (
    count_tokens_by_field,
    count_by_line,
    count_tokens_by_section,
)
from scorebook.llm.token_file import CorruptTokenFile, TokenFileReader, TokenFileWriter
from scorebook.llm.token_store import read_manifest, read_token_store, write_token_store
from scorebook.session import create_local_df
from tests.llm.corpus import (
    create_documents_df,
    encode,
    generate_prose,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, collect_sorted_rows


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def reference_token_attribution(tokenizer_file, text, lengths, rule):
    """Compute per-section token counts by checking every token against every section."""
    boundaries = [
        0,
        *(min(end, len(text or "")) for end in accumulate(lengths[:-1])),
        len(text or ""),
    ]
    spans = encode(tokenizer_file, text).offsets
    assigned = Counter()
    crossing = Counter()
    prorated = Counter()
    for start, end in spans:
        overlaps = {
            n: min(end, high) - max(start, low)
            for n, (low, high) in enumerate(pairwise(boundaries))
        }
        overlaps = {n: size for n, size in overlaps.items() if size > 0}
        assigned[
            {
                "first": min(overlaps),
                "last": max(overlaps),
                "majority": max(overlaps, key=overlaps.get),
            }[rule]
        ] += 1
        crossing.update(list(overlaps) if len(overlaps) > 1 else [])
        prorated.update({n: size / (end - start) for n, size in overlaps.items()})
    return [
        (n, *bounds, assigned[n], crossing[n], float(prorated[n]), len(spans))
        for n, bounds in enumerate(pairwise(boundaries))
    ]


@pytest.mark.parametrize("rule", ["first", "last", "majority"])
def test_section_token_counts_follow_attribution_rule(
    spark, byte_tokenizer, chance, rule
):
    rows = with_edge_case_rows(generate_prose(chance, 30) for _ in range(5))
    lengths = [2, 0, 1, 1, 7, 3, 40, 1]
    docs_df = create_documents_df(spark, rows, "start", "section", "kept")
    counts_df = count_tokens_by_section(
        docs_df, F.col("text"), F.lit(lengths), byte_tokenizer, rule
    )
    expected = [
        (*row, "theirs", *counts)
        for row in rows
        for counts in reference_token_attribution(byte_tokenizer, row[1], lengths, rule)
    ]
    assert_same_rows(counts_df.collect(), expected)


def test_line_token_counts_sum_to_document_total(spark, word_tokenizer, chance):
    rows = with_edge_case_rows(
        "\n".join(generate_prose(chance, 20) for _ in range(n_lines))
        for n_lines in (1, 3, 200)
    )
    expected = [
        (*row, *counts)
        for row in rows
        for counts in reference_token_attribution(
            word_tokenizer,
            row[1],
            [len(line) + 1 for line in (row[1] or "").split("\n")],
            "majority",
        )
    ]
    assert_same_rows(
        count_by_line(create_documents_df(spark, rows), word_tokenizer).collect(),
        expected,
    )
    assert count_by_line(create_documents_df(spark, []), word_tokenizer).collect() == []


def test_fields_are_tokenized_together_with_null_treated_as_empty(
    spark, byte_tokenizer
):
    df = create_local_df(
        spark,
        [(1, "hel", "lo world"), (2, None, "hello")],
        "id int, title string, body string",
    )
    counts_df = count_tokens_by_field(
        df, ["title", "body"], byte_tokenizer, separator=""
    )
    assert collect_sorted_rows(counts_df, "id", "field", "n_tokens", "n_crossing") == [
        (1, "body", 1, 1),
        (1, "title", 1, 1),
        (2, "body", 1, 0),
        (2, "title", 0, 0),
    ]


@pytest.mark.parametrize(
    "rules",
    [
        PackingConfig(64, 3, 0.5),
        PackingConfig(64, 4, 0.3, (1, 1, 1), "dot_product"),
        PackingConfig(2048),
    ],
)
def test_packing_preserves_all_tokens_and_respects_capacities(
    spark, byte_tokenizer, chance, rules
):
    rows = with_edge_case_rows(
        [
            *(generate_prose(chance, chance.randint(1, 60)) for _ in range(150)),
            " a" * 127,
        ]
    )
    packed_df = pack_documents(
        create_documents_df(spark, rows, "piece", "offset"), byte_tokenizer, 0, rules
    )
    chunks = packed_df.collect()

    expected = []
    for doc_id, text in rows:
        ids = [*encode(byte_tokenizer, text).ids, 0]
        boundaries = [0, *reversed(range(len(ids), 0, -rules.max_tokens))]
        expected += [
            (doc_id, n, low, high - low, ids[low:high])
            for n, (low, high) in enumerate(pairwise(boundaries))
        ]
    assert_same_rows(
        [(*chunk[:4], unpack_token_ids(chunk.ids)) for chunk in chunks], expected
    )

    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    max_tokens, max_documents, max_attention = rules.capacities
    for sequence_chunks in sequences.values():
        lengths = [chunk.length for chunk in sequence_chunks]
        assert [chunk.offset for chunk in sequence_chunks] == [
            0,
            *accumulate(lengths[:-1]),
        ]
        assert sum(lengths) <= max_tokens and len(lengths) <= max_documents
        assert (
            len(lengths) == 1 or sum(length**2 for length in lengths) <= max_attention
        )
    assembled = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert assembled == {
        key: b"".join(chunk.ids for chunk in sequence_chunks)
        for key, sequence_chunks in sequences.items()
    }


def test_multi_group_packing_is_near_optimal_and_independent_of_partitioning(spark):
    lengths = np.random.default_rng(0).lognormal(6, 1, 6000).astype(int) % 2048 + 1
    rows = [(n, 0, length) for n, length in enumerate(lengths.tolist())]
    chunks_df = create_local_df(spark, rows, "doc_id bigint, piece int, length bigint")
    single_partition_rows, multi_partition_rows = (
        collect_sorted_rows(
            pack_chunks(chunks_df.repartition(count), 3 * DOCUMENTS_PER_GROUP)
        )
        for count in (1, 5)
    )
    assert single_partition_rows == multi_partition_rows
    assert len({row[3] for row in single_partition_rows}) <= 1.005 * ceil(
        lengths.sum() / 2048
    )


def test_capacity_weights_affect_chunk_placement():
    def get_last_placement(weights):
        sequences = OpenSequences(PackingConfig(10, 4, weights=weights))
        return [sequences.place(length) for length in (8, 3, 3, 1)][-1]

    assert get_last_placement((1, 0, 0)) == (0, 8)
    assert get_last_placement((0, 1, 0)) == (1, 6)


def test_packing_empty_input_returns_no_rows(spark, byte_tokenizer):
    assert (
        pack_documents(create_documents_df(spark, []), byte_tokenizer, 0).collect()
        == []
    )


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_token_store_round_trips_in_doc_id_order(
    spark, word_tokenizer, chance, tmp_path, end_id
):
    rows = with_edge_case_rows(
        generate_prose(chance, chance.choice([1, 50, 3000])) for _ in range(40)
    )
    chance.shuffle(rows)
    store_dir = str(tmp_path / "the store")
    write_token_store(
        create_documents_df(spark, rows, "start", "ids"),
        store_dir,
        word_tokenizer,
        end_id,
        documents_per_file=3,
    )
    actual = sorted(
        read_token_store(spark, store_dir).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, [*encode(word_tokenizer, text).ids, end_id]) for doc_id, text in rows
    ]
    assert_same_rows(
        [(row.doc_id, unpack_token_ids(row.ids)) for row in actual], expected
    )
    assert [row.doc_id for row in actual] == [
        *sorted(n for n, _ in rows if n is not None),
        None,
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]

    compressed = b"".join(
        path.read_bytes() for path in sorted(Path(store_dir).glob("*.zst"))
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .readall()
    )
    assert np.frombuffer(decompressed, "<u2" if end_id == 2 else "<u4").tolist() == [
        n for r in actual for n in unpack_token_ids(r.ids)
    ]


def test_only_requested_frames_are_read_and_unlisted_files_are_ignored(
    spark, word_tokenizer, chance, tmp_path
):
    write_token_store(
        create_documents_df(
            spark, [(n, generate_prose(chance, 50)) for n in range(40)]
        ),
        str(tmp_path),
        word_tokenizer,
        2,
    )
    all_rows = collect_sorted_rows(read_token_store(spark, str(tmp_path)))
    # Corrupt the first document's frame and simulate an orphan file left by a failed write attempt.
    first_file = (
        tmp_path / read_manifest(spark, str(tmp_path)).where("start = 0").first().file
    )
    first_file.write_bytes(
        first_file.read_bytes()[:20] + b"????" + first_file.read_bytes()[24:]
    )
    (tmp_path / "part-00000000-00000-abandoned.zst").write_bytes(b"half a file")
    assert collect_sorted_rows(
        read_token_store(spark, str(tmp_path), [1, 2, 39, 99])
    ) == [all_rows[n] for n in (1, 2, 39)]
    with pytest.raises(Exception, match="CorruptTokenFile"):
        read_token_store(spark, str(tmp_path), [0]).collect()


def test_empty_store_is_readable_and_cannot_be_overwritten(
    spark, word_tokenizer, tmp_path
):
    write_token_store(create_documents_df(spark, []), str(tmp_path), word_tokenizer, 2)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_store(
            create_documents_df(spark, [(1, "text")]), str(tmp_path), word_tokenizer, 2
        )
    assert read_token_store(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("kept", [slice(0, 4), slice(0, -1), slice(3, None)])
def test_truncated_token_file_is_rejected(kept):
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, id_bytes=2)
    writer.add(5, np.arange(10))
    writer.finish()
    assert TokenFileReader(stream).read(0).tolist() == list(range(10))
    with pytest.raises(CorruptTokenFile):
        TokenFileReader(io.BytesIO(stream.getvalue()[kept]))
