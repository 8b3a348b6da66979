"""Surface features that distinguish prose from menus, markup, all-caps text and repetition in any alphabetic language."""

import string

import numpy as np
import pyarrow as pa

from scorebook.llm.ragged import find_run_starts, segment_sums
from scorebook.llm.words import (
    ALPHABETIC,
    Words,
    byte_class,
    translate_bytes,
    window_hashes,
)

_UPPER_CASE = byte_class(string.ascii_uppercase.encode())
_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = {
    "upper_case": _UPPER_CASE,
    "digits": byte_class(string.digits.encode()),
    "prose_marks": byte_class(_PROSE_PUNCTUATION.encode()),
    "exclamations": byte_class(b"!?"),
    "symbols": byte_class(
        map(ord, set(string.punctuation) - set(f"{_PROSE_PUNCTUATION}!?"))
    ),
    "line_feeds": byte_class(b"\n"),
}
_WORD_ENDINGS = bytes(map(max, ALPHABETIC, _BYTE_CLASSES["prose_marks"]))
_LONG_WORD_BYTES = 30

FEATURES = (
    *_BYTE_CLASSES,
    "capitalised_words",
    "words_with_odd_starts",
    "words_with_odd_ends",
    "overlong_words",
    "stuttered_words",
    "repeated_pairs",
    "repeated_phrases",
)

# Smoothing terms added to the denominators so that very short texts do not produce extreme ratios.
_SMOOTHING_WORDS = 10
_SMOOTHING_BYTES = 60


def extract_quality_features(texts: pa.Array) -> np.ndarray:
    """Compute FEATURES for each full text as fractions of its bytes or words. Null or empty texts yield all zeros."""
    words = Words(texts)
    first_bytes = words.data[words.starts]
    last_bytes = words.data[words.ends - 1]
    repeats_previous = np.ones(len(words), bool)
    repeats_previous[find_run_starts(words.hashes, words.owners)] = False
    word_masks = (
        translate_bytes(first_bytes, _UPPER_CASE),
        1 - translate_bytes(first_bytes, ALPHABETIC),
        1 - translate_bytes(last_bytes, _WORD_ENDINGS),
        words.ends - words.starts > _LONG_WORD_BYTES,
        repeats_previous,
    )
    byte_masks = (
        translate_bytes(words.data, table) for table in _BYTE_CLASSES.values()
    )
    byte_counts = [
        segment_sums(mask, words.text_offsets, np.int32) for mask in byte_masks
    ]
    word_counts = [segment_sums(mask, words.offsets, np.int32) for mask in word_masks]
    byte_ratios = np.array(byte_counts) / (
        np.diff(words.text_offsets) + _SMOOTHING_BYTES
    )
    word_ratios = np.array(
        [
            *word_counts,
            _count_repeated_ngrams(words, 2),
            _count_repeated_ngrams(words, 8),
        ]
    ) / (words.counts + _SMOOTHING_WORDS)
    return np.vstack([byte_ratios, word_ratios]).T


def _count_repeated_ngrams(words: Words, ngram_size: int) -> np.ndarray:
    """Count the word n-grams in each text that already occurred earlier in that text."""
    window_starts = words.windows(ngram_size)
    doc_index_shift = np.uint64(63 - len(words.texts).bit_length())
    hashes = (
        window_hashes(words.hashes, ngram_size)[window_starts]
        >> np.uint64(64) - doc_index_shift
    )
    keys = np.sort(
        words.owners[window_starts].view(np.uint64) << doc_index_shift | hashes
    )
    return np.bincount(
        (keys[1:][keys[1:] == keys[:-1]] >> doc_index_shift).view(np.int64),
        minlength=len(words.texts),
    )
