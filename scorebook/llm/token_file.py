"""Reader and writer for token id files in the Zstandard seekable format.

    frame 0 .. n-1   one independent Zstandard frame per document: token ids, little-endian, 2 or 4 bytes each
    frame n          skippable: bytes per token id, then each document's id and validity flag
    seek table       skippable: compressed size, decompressed size and checksum per frame, then the footer

Any Zstandard tool can decompress the file to a raw stream of token ids. The seek table lets a reader fetch and
decompress only the requested documents.
"""

import struct
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

from scorebook.llm.ragged import lengths_to_offsets

# Seekable format constants and layouts. The document list uses a separate skippable-frame magic number.
SEEK_TABLE_MAGIC = 0x184D2A5E
DOCUMENT_LIST_MAGIC = 0x184D2A50
FOOTER_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_SEEK_ENTRY_DTYPE = np.dtype(
    [("stored", "<u4"), ("content", "<u4"), ("checksum", "<u4")]
)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?")])


class CorruptTokenFile(ValueError):
    """Raised when a token file is truncated or corrupt."""


class TokenFileWriter:
    """Appends documents to a stream. The file is valid only after ``finish`` is called."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int = 3):
        self._stream = stream
        self._id_bytes = id_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Write a document as a single frame."""
        content = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write_frame(self._compressor.compress(content), content)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        """Write the document list and the seek table."""
        documents = np.array(
            [(doc_id or 0, doc_id is not None) for doc_id in self.doc_ids],
            _DOCUMENT_DTYPE,
        )
        metadata = zstandard.ZstdCompressor(write_checksum=True).compress(
            bytes([self._id_bytes]) + documents.tobytes()
        )
        self._write_frame(_pack_skippable_frame(DOCUMENT_LIST_MAGIC, metadata), b"")
        footer = _FOOTER.pack(len(self._entries), CHECKSUM_FLAG, FOOTER_MAGIC)
        self._stream.write(
            _pack_skippable_frame(
                SEEK_TABLE_MAGIC,
                np.array(self._entries, _SEEK_ENTRY_DTYPE).tobytes() + footer,
            )
        )

    def _write_frame(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))


class TokenFileReader:
    """Provides random access to the documents in a seekable stream.

    Attributes:
        doc_ids: Document ids, with nulls masked.
        token_offsets: Each document's starting token offset in the file, followed by the total token count.
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._entries = self._read_seek_table()
        self._frame_offsets = lengths_to_offsets(self._entries["stored"])
        metadata = _decompress(
            self._read(*self._frame_offsets[-2:])[_SKIPPABLE_HEADER.size :]
        )
        documents = np.frombuffer(metadata, _DOCUMENT_DTYPE, offset=1)
        self._id_bytes = metadata[0]
        self.doc_ids = np.ma.array(
            documents["doc_id"].copy(), mask=~documents["has_id"]
        )
        self.token_offsets = lengths_to_offsets(
            self._entries["content"][:-1] // self._id_bytes
        )

    def read(self, start: int, count: int = 1) -> np.ndarray:
        """Fetch the token ids of ``count`` consecutive documents in one read, verifying each frame's checksum."""
        offsets = self._frame_offsets[start : start + count + 1].tolist()
        frames = memoryview(self._read(offsets[0], offsets[-1]))
        decompressor = zstandard.ZstdDecompressor()
        contents = []
        for index, (_, size, checksum) in enumerate(
            self._entries[start : start + count].tolist()
        ):
            content = _decompress(
                frames[offsets[index] - offsets[0] : offsets[index + 1] - offsets[0]],
                decompressor,
            )
            if (len(content), _checksum(content)) != (size, checksum):
                raise CorruptTokenFile(
                    f"Frame {start + index} does not match its checksum."
                )
            contents.append(content)
        return np.frombuffer(b"".join(contents), f"<u{self._id_bytes}").astype("<u4")

    def _read_seek_table(self) -> np.ndarray:
        footer_start = self._stream.seek(0, 2) - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(
            self._read(footer_start, footer_start + _FOOTER.size)
        )
        if (flags, magic) != (CHECKSUM_FLAG, FOOTER_MAGIC):
            raise CorruptTokenFile(
                "The file does not end in a seek table with checksums."
            )
        table_start = footer_start - n_frames * _SEEK_ENTRY_DTYPE.itemsize
        entries = np.frombuffer(
            self._read(table_start, footer_start), _SEEK_ENTRY_DTYPE
        )
        if entries["stored"].sum() != table_start - _SKIPPABLE_HEADER.size:
            raise CorruptTokenFile(
                "The seek table does not match the size of the file."
            )
        return entries

    def _read(self, start: int, end: int) -> bytes:
        if start < 0:
            raise CorruptTokenFile("The file is too short for its seek table.")
        self._stream.seek(int(start))
        return self._stream.read(int(end - start))


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


def _decompress(
    frame: bytes, decompressor: zstandard.ZstdDecompressor | None = None
) -> bytes:
    try:
        return (decompressor or zstandard.ZstdDecompressor()).decompress(frame)
    except zstandard.ZstdError as error:
        raise CorruptTokenFile(f"A frame cannot be decompressed: {error}") from error
