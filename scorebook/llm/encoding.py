"""Cached text encoding with a ``tokenizers`` file.

Most tokenizers pre-tokenize text on whitespace and punctuation, and most of the resulting pieces repeat across a
corpus. The encoder therefore caches tokens per piece and calls the library only on cache misses. The ids and offsets
match those from encoding each full text. Each fast path is first validated against the library on probe texts designed
to expose mismatches, and a tokenizer that fails the check falls back to encoding full texts.
"""

import os
import re
import string
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, product
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from scorebook.llm.ragged import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    split_by_size,
    concat_ranges,
)
from scorebook.llm.words import byte_class, character_offsets, translate_bytes

# The cache uses about 150 bytes per piece in each Python worker.
MAX_REMEMBERED_PIECES = 600_000
MAX_CACHED_PIECE_BYTES = 40
_BYTES_PER_CALL = 4096

_WHITESPACE = byte_class(b" \t\n\r")
_LETTER = byte_class(string.ascii_letters.encode())
_PUNCTUATION = byte_class(string.punctuation.encode())
# Bytes that cannot start a whitespace character. In UTF-8, non-ASCII whitespace starts with C2, E1, E2 or E3.
_NEVER_WHITESPACE = byte_class(set(range(0x21, 0x100)) - {0xC2, 0xE1, 0xE2, 0xE3})

_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")

# The probes cover every length-4 sequence of the character classes that pre-tokenizers distinguish, and every letter
# in each word position.
_SPLIT_PROBE_TEXTS = [
    *map("".join, product("s7.' \n\N{NO-BREAK SPACE}", repeat=4)),
    "One of the\tbest, in a\r\nWay.",
]
_WORD_PROBE_TEXTS = [
    template.format(letter)
    for letter in _LATIN_LETTERS
    for template in ("{}", " {}at", "on{}e", " The{}")
]


@dataclass(frozen=True)
class TokenBatch:
    """Tokens for a batch of texts.

    Attributes:
        offsets: Boundaries of each text's tokens in ``ids``.
        ids: Token ids, as little-endian unsigned 32-bit integers.
        spans: If requested, each token's ``[start, end)`` character offsets within its text.
    """

    offsets: np.ndarray
    ids: np.ndarray
    spans: np.ndarray | None = None


class CachingEncoder:
    """A tokenizer with a bounded piece cache. It adds no special tokens and encodes any in the input as plain text.

    Each piece's tokens are cached as packed 32-bit integers: each id, followed by its span if spans are requested.
    """

    def __init__(self, definition: str, with_spans: bool = False):
        self.definition = definition
        self.with_spans = with_spans
        self._memory: dict[bytes, bytes] = {}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def greatest_id(self) -> int:
        """The maximum token id in the vocabulary."""
        return max(self.tokenizer.get_vocab().values())

    @cached_property
    def works_piecewise(self) -> bool:
        """Whether piecewise encoding matches full-text encoding on the probe texts."""
        data, offsets = flatten_to_bytes(pa.array(_SPLIT_PROBE_TEXTS))
        expected, piecewise = (
            self._encode_pieces(data, offsets, splits)
            for splits in (offsets, _find_safe_split_offsets(data, offsets))
        )
        return all(
            np.array_equal(vars(expected)[name], values)
            for name, values in vars(piecewise).items()
        )

    def encode(self, texts: pa.Array) -> TokenBatch:
        """Tokenize each text in full. Null texts produce no tokens."""
        data, offsets = flatten_to_bytes(texts)
        return self._encode_pieces(
            data,
            offsets,
            (
                _find_safe_split_offsets(data, offsets)
                if self.works_piecewise
                else offsets
            ),
        )

    def encode_with_end(self, texts: pa.Array, end_id: int) -> TokenBatch:
        """Tokenize each text in full and append ``end_id`` to its token ids."""
        tokens = self.encode(texts)
        return TokenBatch(
            tokens.offsets + np.arange(len(texts) + 1),
            np.insert(tokens.ids, tokens.offsets[1:], end_id),
        )

    def _encode_pieces(
        self, data: np.ndarray, text_offsets: np.ndarray, split_offsets: np.ndarray
    ) -> TokenBatch:
        pieces = to_binary_array(data, split_offsets).dictionary_encode()
        packed = self._recall(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        token_table = np.frombuffer(b"".join(packed), "<u4").reshape(
            -1, 3 if self.with_spans else 1
        )
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // (
            4 * token_table.shape[1]
        )
        codes = pieces.indices.to_numpy()
        token_counts = sizes[codes]
        tokens = token_table.take(
            concat_ranges(lengths_to_offsets(sizes)[codes], token_counts), axis=0
        )
        first_pieces = np.searchsorted(split_offsets, text_offsets, side="right") - 1
        offsets = lengths_to_offsets(token_counts)[first_pieces]
        if not self.with_spans:
            return TokenBatch(offsets, tokens[:, 0])
        char_offsets = character_offsets(data, split_offsets)
        shifts = np.repeat(char_offsets[:-1], token_counts) - np.repeat(
            char_offsets[first_pieces[:-1]], np.diff(offsets)
        )
        return TokenBatch(offsets, tokens[:, 0], tokens[:, 1:] + shifts[:, None])

    def _recall(self, pieces: list[bytes]) -> list[bytes]:
        """Return packed tokens for distinct pieces, tokenizing any cache misses.

        A full cache evicts its newer half, because frequent pieces tend to be inserted early.
        """
        packed = list(map(self._memory.get, pieces))
        misses = [index for index, tokens in enumerate(packed) if tokens is None]
        for index, tokens in zip(
            misses, self._look_up([pieces[index] for index in misses]), strict=True
        ):
            packed[index] = tokens
            if len(pieces[index]) <= MAX_CACHED_PIECE_BYTES:
                self._memory[pieces[index]] = tokens
        if len(self._memory) > MAX_REMEMBERED_PIECES:
            for _ in range(len(self._memory) - MAX_REMEMBERED_PIECES // 2):
                self._memory.popitem()
        return packed

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        texts = [piece.decode(errors="replace") for piece in pieces]
        char_map = self._spelling
        is_plain_word = _PLAIN_WORD.fullmatch
        packed = [
            self._by_model(text, char_map) if char_map and is_plain_word(text) else None
            for text in texts
        ]
        fallbacks = iter(
            self._by_tokenizer(
                [
                    text
                    for text, tokens in zip(texts, packed, strict=True)
                    if tokens is None
                ]
            )
        )
        return [next(fallbacks) if tokens is None else tokens for tokens in packed]

    @cached_property
    def _spelling(self) -> dict[int, str] | None:
        """Translation table from space and Latin letters to the model's alphabet, or None if the fast path is unusable.

        The fast path passes plain words directly to the tokenizer's model. It skips normalization and
        pre-tokenization, which take three quarters of the library's runtime, but provides no offsets.
        """
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        if self.with_spans or pre_tokenizer is None:
            return None
        char_map = {}
        for character in f" {_LATIN_LETTERS}":
            word = (
                f"{character}s"
                if normalizer is None
                else normalizer.normalize_str(f"{character}s")
            )
            char_map[ord(character)] = "".join(
                part for part, _ in pre_tokenizer.pre_tokenize_str(word)
            )[:-1]
        probes_match = [
            self._by_model(word, char_map) for word in _WORD_PROBE_TEXTS
        ] == self._by_tokenizer(_WORD_PROBE_TEXTS)
        return char_map if probes_match else None

    def _by_model(self, word: str, char_map: dict[int, str]) -> bytes:
        ids = [
            token.id
            for token in self.tokenizer.model.tokenize(word.translate(char_map))
        ]
        return pack(f"<{len(ids)}I", *ids)

    def _by_tokenizer(self, texts: list[str]) -> list[bytes]:
        packed = []
        for batch_slice in split_by_size(
            np.fromiter(map(len, texts), np.int64, len(texts)), _BYTES_PER_CALL
        ):
            encoding = self.tokenizer.encode(
                texts[batch_slice], is_pretokenized=True, add_special_tokens=False
            )
            token_table = np.array(encoding.ids, "<u4")[:, None]
            if self.with_spans:
                token_table = np.hstack(
                    [token_table, np.array(encoding.offsets, "<u4").reshape(-1, 2)]
                )
            token_offsets = np.searchsorted(
                encoding.word_ids, np.arange(batch_slice.stop - batch_slice.start + 1)
            )
            packed += [
                token_table[start:end].tobytes()
                for start, end in pairwise(token_offsets.tolist())
            ]
        return packed


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "Name the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    return os.path.join(folder, name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, with_spans: bool = False
) -> Broadcast:
    """Broadcast an encoder to the executors. Each Python worker reuses its copy, including the cache, across tasks."""
    return spark.sparkContext.broadcast(
        CachingEncoder(Path(tokenizer_file).read_text(encoding="utf-8"), with_spans)
    )


def _find_safe_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into pieces.

    Splits fall at text boundaries, before the last character of a whitespace run, after a line feed that ends a run,
    and between a letter and following punctuation.
    """
    is_split = np.zeros(len(data) + 1, np.uint8)
    next_is_non_whitespace = translate_bytes(data, _NEVER_WHITESPACE)[1:]
    is_split[:-2] = translate_bytes(data, _WHITESPACE)[:-1] & next_is_non_whitespace
    is_split[text_offsets[1:] - 1] = False
    is_split[1:-1] |= (data[:-1] == ord("\n")) & next_is_non_whitespace
    is_split[1:-1] |= (
        translate_bytes(data, _LETTER)[:-1] & translate_bytes(data, _PUNCTUATION)[1:]
    )
    is_split[text_offsets] = True
    return np.flatnonzero(is_split.view(bool))
