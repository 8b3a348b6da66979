"""Vectorized tokenization of text batches, without creating a Python object per word."""

import string
from collections.abc import Iterable
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from scorebook.llm.ragged import (
    to_binary_array,
    interval_mask,
    flatten_to_bytes,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_starts,
    to_struct_lists,
    segment_sums,
)

# Word spans within a text, as zero-based, half-open [start, end) word indices.
WORD_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def byte_class(members: Iterable[int]) -> bytes:
    """Build a lookup table for ``translate_bytes`` that maps the given bytes to 1 and all others to 0."""
    members = set(members)
    return bytes(value in members for value in range(256))


# Byte classes that define word characters. Each class includes all non-ASCII bytes.
NON_SPACE = byte_class(set(range(256)) - set(string.whitespace.encode()))
ALPHANUMERIC = byte_class(
    [*(string.ascii_letters + string.digits).encode(), *range(128, 256)]
)
ALPHABETIC = byte_class([*string.ascii_letters.encode(), *range(128, 256)])

_LOWER_CASE = bytes(range(256)).lower()

# Two odd multipliers from the SplitMix64 generator.
_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class Words:
    """A tokenized batch of texts, where a word is a maximal run of bytes from a byte class.

    Words are indexed across the whole batch. A null text has no words.

    Attributes:
        data: Concatenated text bytes, with one space after each text. A-Z is lowercased if ``fold_case`` is set.
        text_offsets: Byte offsets of the texts in ``data``.
        starts, ends: Start and end byte offsets of each word in ``data``.
        offsets, counts: First word index and word count of each text.
    """

    def __init__(
        self, texts: pa.Array, word_bytes: bytes = NON_SPACE, *, fold_case: bool = False
    ):
        self.texts = texts
        self._original, self.text_offsets = flatten_to_bytes(texts, suffix=b" ")
        self.data = (
            translate_bytes(self._original, _LOWER_CASE)
            if fold_case
            else self._original
        )
        self._borders = np.flatnonzero(
            np.diff(translate_bytes(self.data, word_bytes).view(bool), prepend=False)
        )
        self.starts, self.ends = self._borders[0::2], self._borders[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return lengths_to_parent_indices(self.counts)

    @cached_property
    def strings(self) -> pa.Array:
        """The bytes of each word."""
        words_and_separators = to_binary_array(
            self.data, np.append(self._borders, len(self.data))
        )
        return words_and_separators.take(np.arange(0, len(self._borders), 2))

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.strings.dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The index of each word in ``vocabulary``."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, deterministic across tasks: the sum of the hashes of its 8-byte chunks."""
        chunk_counts = (self.ends - self.starts + 7) >> 3
        offsets_in_word = concat_ranges(np.zeros_like(self.starts), chunk_counts) << 3
        chunk_starts = np.repeat(self.starts, chunk_counts) + offsets_in_word
        remaining = np.repeat(self.ends, chunk_counts) - chunk_starts
        chunk_hashes = _mix_bits(
            self._chunks(chunk_starts, remaining)
            + remaining.view(np.uint64) * _HASH_STEP
        )
        return segment_sums(chunk_hashes, lengths_to_offsets(chunk_counts))

    def stem_hashes(self, length: int) -> np.ndarray:
        """Hash the first ``length`` bytes of each word. ``length`` must be at most 8."""
        return self._chunks(self.starts, np.minimum(self.ends - self.starts, length))

    def bags(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's bag of words as (text indices, word codes, term frequencies), ordered by text."""
        pairs = np.sort(self.owners << 32 | self.codes)
        run_starts = find_run_starts(pairs)
        return (
            pairs[run_starts] >> 32,
            pairs[run_starts] & 0xFFFFFFFF,
            np.diff(run_starts, append=len(pairs)),
        )

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words that does not cross a text boundary."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - length + 1, 0))

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words of each span with single spaces."""
        spans = pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths),
            self.strings.take(concat_ranges(starts, lengths)),
        )
        return pc.binary_join(spans, pa.scalar(b" ", pa.large_binary()))

    def spans(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's maximal spans of words selected by ``mask`` as (text indices, starts, exclusive ends)."""
        word_indices = np.flatnonzero(mask)
        run_starts = find_run_starts(
            word_indices - np.arange(len(word_indices)), self.owners[word_indices]
        )
        starts = word_indices[run_starts]
        return (
            self.owners[starts],
            starts,
            starts + np.diff(run_starts, append=len(word_indices)),
        )

    def span_lists(self, mask: np.ndarray) -> pa.Array:
        """Convert a word mask to a ``WORD_SPANS_TYPE`` column with one list of spans per text."""
        text_indices, starts, ends = self.spans(mask)
        base_offsets = self.offsets[text_indices]
        return to_struct_lists(
            text_indices,
            len(self.texts),
            start=starts - base_offsets,
            end=ends - base_offsets,
        )

    def inside(self, span_lists: pa.Array) -> np.ndarray:
        """Return a mask of the words covered by any span in a ``WORD_SPANS_TYPE`` column. A null list has no spans."""
        spans = span_lists.flatten()
        base_offsets = np.repeat(
            self.offsets[:-1], span_lists.value_lengths().fill_null(0).to_numpy()
        )
        return interval_mask(
            base_offsets + spans.field("start").to_numpy(),
            base_offsets + spans.field("end").to_numpy(),
            len(self),
        )

    def without(self, mask: np.ndarray) -> pa.Array:
        """Remove the words selected by ``mask`` from the original texts. Nulls and unaffected texts are unchanged.

        Each span is removed with its trailing separator, or its leading one if it ends the text, so words never merge.
        """
        text_indices, starts, ends = self.spans(mask)
        if not len(text_indices):
            return self.texts
        at_text_start = starts == self.offsets[text_indices]
        at_text_end = ends == self.offsets[text_indices + 1]
        drop_starts = np.where(
            at_text_end & ~at_text_start, self.ends[starts - 1], self.starts[starts]
        )
        drop_ends = np.where(
            at_text_end,
            self.ends[ends - 1],
            self.starts[np.minimum(ends, len(self) - 1)],
        )
        keep_mask = np.ones(len(self.data), bool)
        keep_mask[concat_ranges(drop_starts, drop_ends - drop_starts)] = False
        keep_mask[self.text_offsets[1:] - 1] = False
        dropped_bytes = np.bincount(
            text_indices, drop_ends - drop_starts, len(self.texts)
        ).astype(np.int64)
        result = to_binary_array(
            self._original[keep_mask],
            lengths_to_offsets(np.diff(self.text_offsets) - 1 - dropped_bytes),
        )
        return pc.if_else(self.texts.is_valid(), result.view(pa.large_string()), None)

    def _chunks(self, byte_offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read ``min(length, 8)`` bytes at each offset as a uint64 and mix its bits."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        chunks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))[byte_offsets]
        return _mix_bits(chunks << (np.maximum(8 - lengths, 0) << 3).view(np.uint64))


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def character_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets in UTF-8 ``data`` to character offsets."""
    return byte_offsets - np.searchsorted(
        np.flatnonzero(data & 0xC0 == 0x80), byte_offsets
    )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each byte string."""
    digests = map(xxh64_intdigest, strings.to_numpy(zero_copy_only=False), repeat(seed))
    return np.fromiter(digests, np.uint64, len(strings))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` hashes, in O(log length) passes that each combine two subwindows."""
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        hashes = _mix_bits(hashes[:-step] * _HASH_STEP + hashes[step:])
        window_size += step
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to each value in place."""
    values ^= values >> np.uint64(32)
    values *= _MIX_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values
