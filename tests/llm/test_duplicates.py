"""Test deduplication and decontamination against brute-force reference implementations."""

import re
from itertools import combinations, pairwise
from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from scorebook.llm import decontamination
from scorebook.llm.cap_filters import unit
from scorebook.llm.components import with_connected_components
from scorebook.llm.decontamination import NgramSet, decontaminate, mark_contamination
from scorebook.llm.embedding_dedup import find_embedding_components
from scorebook.llm.simhash import drop_near_duplicates, find_simhash_components
from scorebook.llm.substring_dedup import remove_repeated_spans
from scorebook.llm.words import Words
from scorebook.session import configured, create_local_df
from tests.llm.corpus import (
    create_documents_df,
    connected_components,
    min_id,
    lower_ascii,
    generate_prose,
    split_words,
    with_edge_case_rows,
)
from tests.support import NO_BROADCAST, assert_same_rows, collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def test_connected_components_handle_long_paths_hubs_and_isolated_nodes(spark, chance):
    shuffled = chance.sample(range(100, 160), 60)
    edges = [
        *pairwise(range(60)),
        *pairwise(shuffled),
        *((299, n) for n in range(200, 299)),
        (70, 70),
        (1, 0),
    ]
    nodes_df = create_local_df(
        spark,
        [(n, None if n % 7 == 0 else -n) for n in range(300)],
        "node bigint, first_id bigint",
    )
    result_df = with_connected_components(
        nodes_df, create_local_df(spark, edges, "node bigint, other bigint")
    )
    expected = [
        (n, min(members), min_id(-m for m in members if m % 7))
        for n, members in enumerate(connected_components(300, edges))
    ]
    assert collect_sorted_rows(result_df, "node", "root", "component_id") == expected


def reference_simhash(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


@pytest.fixture
def near_copies(chance):
    """Return rows and each row's connected component. Edits accumulate, so some near-duplicates link only transitively."""
    texts = []
    for _ in range(4):
        words = generate_prose(chance, 400).split()
        for _ in range(25):
            words[chance.randrange(400)] = "edited"
            texts.append(" ".join(words))
    rows = with_edge_case_rows(chance.sample(texts, len(texts)))
    fingerprints = [reference_simhash(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    return rows, connected_components(len(rows), edges)


def test_simhash_components_are_exact_with_split_shards_and_shuffle_joins(
    spark, near_copies
):
    rows, components = near_copies
    with configured(spark, NO_BROADCAST):
        result = find_simhash_components(
            create_documents_df(spark, rows, "fingerprint", "key"), shard_nodes=4
        ).collect()
    expected = [
        (row[0], reference_simhash(row[1]), min_id(rows[n][0] for n in members))
        for row, members in zip(rows, components)
    ]
    assert_same_rows(
        [
            (doc_id, signed_hash % 2**64, component_id)
            for doc_id, signed_hash, component_id in result
        ],
        expected,
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark, near_copies):
    rows, components = near_copies
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, rows, "root", "fingerprint")
    )
    expected = [
        (min_id(rows[n][0] for n in members), "theirs", "theirs")
        for members in set(map(frozenset, components))
    ]
    assert_same_rows(deduplicated_df.drop("text").collect(), expected)


def reference_remove_repeated_spans(rows, size):
    first_seen = {}
    for doc_id, text in sorted(rows, key=lambda row: inf if row[0] is None else row[0]):
        rank, words = inf if doc_id is None else doc_id, split_words(text)
        starts = [
            n
            for n in range(len(words) - size + 1)
            if first_seen.setdefault(tuple(words[n : n + size]), rank) < rank
        ]
        removed = {index for start in starts for index in range(start, start + size)}
        yield doc_id, len(words), len(removed), [
            word for index, word in enumerate(words) if index not in removed
        ]


@pytest.mark.parametrize(
    ("size", "options"),
    [
        (50, {}),
        (50, {"broadcast_bytes": 0}),
        (7, {"broadcast_bytes": 0, "shard_passages": 3}),
    ],
)
def test_removes_only_spans_seen_in_earlier_documents(spark, chance, size, options):
    shared_passages = [generate_prose(chance, 3 * size).split() for _ in range(3)]

    def sample_excerpt():
        start = chance.randrange(size)
        return " \n"[chance.random() < 0.2].join(
            chance.choice(shared_passages)[start:][: chance.randint(size - 2, 2 * size)]
        )

    texts = [
        " ".join(
            [
                generate_prose(chance, 9),
                sample_excerpt(),
                generate_prose(chance, chance.randint(0, 2)),
                sample_excerpt(),
            ]
        )
        for _ in range(40)
    ]
    self_repeating_text = f"{generate_prose(chance, size)} " * 3
    rows = with_edge_case_rows(
        [
            *texts,
            texts[3],
            self_repeating_text,
            "again " * (size + 1),
            "ab ba " * 200,
            "ba ab " * 90,
        ]
    )
    deduplicated = remove_repeated_spans(
        create_documents_df(spark, rows, "rank", "repeats"), size, **options
    ).collect()
    actual = [
        (row.doc_id, row.repeats.n_words, row.repeats.n_removed, split_words(row.text))
        for row in deduplicated
    ]
    assert_same_rows(actual, reference_remove_repeated_spans(rows, size))
    assert all(
        row.rank == "theirs" and (row.repeats.n_removed or row[:2] in rows)
        for row in deduplicated
    )
    assert all(
        sum(end - start for start, end in row.repeats.spans) == row.repeats.n_removed
        for row in deduplicated
    )


def normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_contamination(text, items):
    words = normalized_words(text)
    hit_indices = set()
    item_ids = set()
    for item_id, item in items:
        item_words = normalized_words(item)
        size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[n : n + size])
            for n in range(len(item_words) - size + 1)
            if size
        }
        for start in (
            n
            for n in range(len(words) - size + 1)
            if tuple(words[n : n + size]) in ngrams
        ):
            hit_indices.update(range(start, start + size))
            item_ids.add(item_id)
    remaining_words = [
        word for index, word in enumerate(words) if index not in hit_indices
    ]
    return (
        len(words),
        len(hit_indices),
        sorted(map(str, item_ids - {None})),
        remaining_words,
    )


@pytest.mark.parametrize("shard_bytes", [10**6, 400])
def test_benchmark_ngrams_are_marked_and_removed(spark, chance, shard_bytes):
    long_item, other_item, null_id_item = (generate_prose(chance, 30) for _ in range(3))
    items = [
        (9, long_item),
        (10, long_item),
        (10, other_item),
        (None, null_id_item),
        (3, "two WORDS!"),
        (4, None),
        (5, "?!"),
        (6, "École"),
    ]
    reformatted = long_item.upper().replace(" ", " -\n")
    fragments = " ".join(other_item.split()[:9]), " ".join(other_item.split()[9:18])
    rows = with_edge_case_rows(
        [
            f"{generate_prose(chance, 20)} {reformatted} the end",
            *fragments,
            f"{other_item} {null_id_item}",
            "école two",
        ]
    )
    docs_df = create_documents_df(spark, rows, "n_hit")
    benchmark_df = create_local_df(spark, items, "item_id bigint, text string")
    expected = [
        (doc_id, *reference_contamination(text, items)) for doc_id, text in rows
    ]

    marked_df = mark_contamination(docs_df, benchmark_df, shard_bytes=shard_bytes)
    assert_same_rows(
        marked_df.select("doc_id", "n_words", "n_hit", "item_ids").collect(),
        [row[:4] for row in expected],
    )
    clean_rows = [
        (*row, "theirs")
        for row, contamination in zip(rows, expected)
        if not contamination[2]
    ]
    assert_same_rows(decontaminate(docs_df, benchmark_df).collect(), clean_rows)
    decontaminated = decontaminate(docs_df, benchmark_df, "spans").collect()
    assert_same_rows(
        [(row.doc_id, normalized_words(row.text)) for row in decontaminated],
        [(row[0], row[4]) for row in expected],
    )


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda hashes, length: np.zeros_like(hashes[length - 1 :]),
    )
    ngrams = NgramSet(pa.array(["1", "2"]), pa.array(["a b", "c d"]), window_words=2)
    match_starts, _ = ngrams.find(Words(pa.array(["b a c d a"])), 2)
    assert match_starts.tolist() == [2]


def find_similar_pairs(vectors):
    cosines = unit(vectors) @ unit(vectors).T
    return [(a, b) for a, b in np.argwhere(cosines >= 0.9).tolist() if a != b]


def test_embedding_links_are_counted_once_in_split_filters_and_exclude_invalid_vectors(
    spark,
):
    rng = np.random.default_rng(5)
    centres = unit(rng.standard_normal((120, 32)))
    arc = [
        np.cos(angle) * centres[1] + np.sin(angle) * centres[2]
        for angle in np.arange(1, 6) * 0.28
    ]
    vectors = np.vstack(
        [
            centres,
            centres[0] + rng.normal(0, 0.02, (60, 32)),
            arc,
            [centres[3]] * 5,
            -centres[:3],
        ]
    )
    ids = [*range(len(vectors) - 6), 7, None, *range(500, 504)]
    edges = find_similar_pairs(vectors)
    expected = [
        (ids[n], sum(a == n for a, _ in edges), min_id(ids[m] for m in members))
        for n, members in enumerate(connected_components(len(vectors), edges))
    ]
    invalid_vectors = [None, [], [0.0] * 32, [1.0, None], [1.0, nan], [1.0, inf]]
    edge_case_vectors = [
        *invalid_vectors,
        *invalid_vectors,
        [1.0],
        [1e300, 1e300],
        [1e-300, 1e-300],
    ]
    expected += [*((n, 0, n) for n in range(600, 613)), (613, 1, 613), (614, 1, 613)]
    embeddings_df = create_local_df(
        spark,
        [*zip(ids, vectors.tolist()), *enumerate(edge_case_vectors, 600)],
        EMBEDDINGS_SCHEMA,
    )
    result_df = find_embedding_components(
        embeddings_df.selectExpr("*", "1 AS node", "2 AS kept"), block_vectors=16
    )
    assert_same_rows(
        result_df.collect(), [(*row, row[0] == row[2]) for row in expected]
    )


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(6)
    vectors, orthogonal = unit(rng.standard_normal((1000, 64))), rng.standard_normal(
        (1000, 64)
    )
    orthogonal = unit(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    cosines = np.repeat([0.9 + 1e-9, 0.9 - 1e-9], 500)[:, None]
    vectors = np.vstack(
        [vectors, cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal]
    )
    linked_df = find_embedding_components(
        create_local_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    ).where("n_links > 0")
    linked_ids = {row.vec_id for row in linked_df.collect()}
    expected_ids = {a for a, _ in find_similar_pairs(vectors)}
    assert (
        linked_ids <= expected_ids
        and len(linked_ids) >= 0.97 * len(expected_ids) == 970
    )


def test_handles_empty_input_tables(spark):
    empty_df = create_documents_df(spark, [])
    single_doc_df = create_documents_df(spark, [(1, "some text")])
    empty_benchmark_df = create_local_df(spark, [], "item_id bigint, text string")
    assert find_simhash_components(empty_df).collect() == []
    assert remove_repeated_spans(empty_df, broadcast_bytes=-1).collect() == []
    assert (
        find_embedding_components(
            create_local_df(spark, [], EMBEDDINGS_SCHEMA)
        ).collect()
        == []
    )
    assert mark_contamination(empty_df, empty_benchmark_df).collect() == []
    assert collect_sorted_rows(decontaminate(single_doc_df, empty_benchmark_df)) == [
        (1, "some text")
    ]
