"""The structures that run inside tasks, each against a plain statement of what it computes."""

from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from scorebook.llm import encoding
from scorebook.llm.bk_trees import BKForest
from scorebook.llm.cap_filters import CapFilters, unit
from scorebook.llm.components import union_components
from scorebook.llm.encoding import CachingEncoder
from scorebook.llm.segments import find_maximal_segments
from scorebook.llm.simhash import build_blocking_masks
from scorebook.llm.suffix_automaton import SuffixAutomaton
from scorebook.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    encode,
    connected_components,
    generate_prose,
    split_words,
)

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
edge_case_text = (
    st.none() | st.text("aB s'.7é\n\t\r ́漢", max_size=30) | st.text(max_size=10)
)


@deterministic_settings
@given(st.lists(edge_case_text, max_size=6))
def test_words_are_found_and_equal_words_hash_alike(texts):
    words = Words(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [word.encode() for text in texts for word in split_words(text)]
    assert words.strings.to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes.tolist())))
        == len(set(expected))
        == len(set(words.hashes.tolist()))
    )


def test_cutting_words_keeps_the_spacing_of_the_rest():
    words = Words(pa.array(["a  X\nX b\tc", " X a X\n", "X X", None, "a  b"]))
    cut = words.without(np.array([word == b"X" for word in words.strings.to_pylist()]))
    assert cut.to_pylist() == ["a  b\tc", " a\n", "", None, "a  b"]


@pytest.mark.parametrize("with_spans", [False, True])
@pytest.mark.parametrize("kind", ["byte_tokenizer", "word_tokenizer"])
def test_the_encoder_gives_what_the_library_gives_for_whole_texts(
    request, monkeypatch, kind, with_spans
):
    monkeypatch.setattr(encoding, "MAX_REMEMBERED_PIECES", 50)
    file = request.getfixturevalue(kind)
    encoder = CachingEncoder(Path(file).read_text(encoding="utf-8"), with_spans)
    assert encoder.works_piecewise

    def check(texts):
        tokens = encoder.encode(pa.array(texts, pa.string()))
        expected = [encode(file, text) for text in texts]
        assert np.diff(tokens.offsets).tolist() == [len(one.ids) for one in expected]
        assert tokens.ids.tolist() == [token for one in expected for token in one.ids]
        if with_spans:
            assert tokens.spans.tolist() == [
                list(span) for one in expected for span in one.offsets
            ]

    check(EDGE_CASE_TEXTS)
    deterministic_settings(given(st.lists(edge_case_text, max_size=6))(check))()


def test_a_tokenizer_that_cannot_work_piecewise_is_given_whole_texts(
    byte_tokenizer, chance
):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    tokenizer.normalizer = normalizers.Prepend("_")
    encoder = CachingEncoder(tokenizer.to_str())
    text = generate_prose(chance, 40)
    assert not encoder.works_piecewise
    expected = tokenizer.encode(text).ids + tokenizer.encode("word").ids
    assert encoder.encode(pa.array([text, "word"])).ids.tolist() == expected


@deterministic_settings
@given(st.lists(st.integers(-4, 4), max_size=14))
def test_maximal_segments_are_the_best_ones_taken_in_turn(scores):
    def best_within(low, high):
        spans = [
            (sum(scores[a:b]), a - b, a, b)
            for a, b in combinations(range(low, high + 1), 2)
        ]
        total, _, start, end = max(spans, default=(0, 0, 0, 0))
        return (
            []
            if total <= 0
            else [
                *best_within(low, start),
                (start, end, total),
                *best_within(end, high),
            ]
        )

    assert find_maximal_segments(scores) == best_within(0, len(scores))


@deterministic_settings
@given(
    st.lists(st.text("ab", max_size=12), max_size=4),
    st.text("abc", max_size=20),
    st.integers(1, 4),
)
def test_the_automaton_knows_the_first_document_of_every_window(passages, text, size):
    found = SuffixAutomaton(reversed(list(enumerate(passages)))).matches(text, size)
    firsts = {
        place: document
        for start, end, document in found
        for place in range(start, end - size + 1)
    }
    windows = {
        place: text[place : place + size] for place in range(len(text) - size + 1)
    }
    holders = {
        place: [n for n, own in enumerate(passages) if window in own]
        for place, window in windows.items()
    }
    assert firsts == {
        place: documents[0] for place, documents in holders.items() if documents
    }


@pytest.mark.parametrize("radius", [0, 3, 7])
def test_a_search_of_bk_trees_finds_exactly_what_lies_within_the_radius(radius):
    random = np.random.default_rng(0)
    prints, probes = random.integers(0, 2**64, (2, 400), np.uint64) & np.uint64(
        0xF0F0_0000_0000_FF0F
    )
    trees = random.integers(0, 3, 400)
    asked = random.integers(0, 4, 400)
    forest = BKForest.build(trees, prints)
    found = [
        pair for level in forest.search(asked, probes, radius) for pair in zip(*level)
    ]
    near = (np.bitwise_count(probes[:, None] ^ forest.fingerprints) <= radius) & (
        asked[:, None] == forest.trees
    )
    assert sorted(zip(trees, prints)) == list(zip(forest.trees, forest.fingerprints))
    assert sorted(found) == list(zip(*np.nonzero(near)))


@pytest.mark.parametrize(
    ("fingerprints", "tables"), [(10, 4), (10**8, 10), (10**11, 20)]
)
def test_any_three_differing_bits_leave_one_tree_key_equal(fingerprints, tables):
    masks = build_blocking_masks(3, fingerprints)
    assert len(masks) == tables
    assert all(
        any(not mask & sum(1 << bit for bit in bits) for mask in masks)
        for bits in combinations(range(64), 3)
    )


@deterministic_settings
@given(
    st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1, max_size=25)
)
def test_local_merging_finds_the_least_node_of_each_component(links):
    roots = np.arange(20)
    union_components(roots, *np.array(links).T)
    assert roots.tolist() == list(map(min, connected_components(20, links)))


def test_list_decoding_finds_exactly_the_directions_above_the_level():
    random = np.random.default_rng(3)
    code = CapFilters(
        random.standard_normal((3, 9, 12)).astype(np.float32) / 6, depth=0.3
    )
    vectors = unit(random.standard_normal((300, 12)))
    first, second, third = code.codewords
    directions = (first[:, None, None] + second[:, None] + third).reshape(-1, 12)
    products = vectors @ directions.T
    assert np.array_equal(
        code.decode(vectors),
        np.nonzero(products >= products.max(axis=1, keepdims=True) - 0.3),
    )


@pytest.mark.parametrize("filters", [1000, 10**7])
def test_filters_grow_selective_with_the_code_while_a_vector_passes_few(filters):
    code = CapFilters.design(64, filters, min_cosine=0.9, recall=0.95)
    places, _ = code.decode(unit(np.random.default_rng(4).standard_normal((200, 64))))
    assert len(places) / 200 < min(filters / 20, 500)
