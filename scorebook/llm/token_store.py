"""Tokenized corpus storage: executors write token files in ``doc_id`` order for full scans or lookups by id.

Each task attempt writes uniquely named files. Readers only use files listed in the manifest, which Spark commits last,
so partial output from a lost executor or an aborted job is never visible.
"""

from collections.abc import Collection, Iterator
from itertools import chain, islice, pairwise
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.llm.encoding import CachingEncoder, broadcast_encoder
from scorebook.llm.ragged import to_binary_array, find_run_starts
from scorebook.llm.tasks import Columns, map_batches, slice_text_batches
from scorebook.llm.token_file import TokenFileReader, TokenFileWriter
from scorebook.session import shuffle_partitions
from scorebook.sinks.folders import qualify_path, find, make_folder

DOCUMENTS_PER_FILE = 200_000
_TOKENS_PER_READ = 1 << 20
_WRITE_BUFFER_BYTES = 1 << 20

_FILE_STATS_SCHEMA = "file string, n_documents bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint"


def write_token_store(
    docs: DataFrame,
    store_path: str,
    tokenizer_file: str,
    end_id: int,
    documents_per_file: int = DOCUMENTS_PER_FILE,
) -> None:
    """Encode each ``text``, append ``end_id``, and write the token ids to a new store.

    Null or empty text is encoded as just ``end_id``. Each row is one document: null ids sort last, and duplicate ids
    are ordered by text hash. Other columns are ignored, and empty input produces an empty store. ``store_path`` must
    not already contain a store and must be accessible to both Spark and PyArrow from every executor.
    """
    spark = docs.sparkSession
    store_path = qualify_path(spark, store_path)
    make_folder(spark, store_path)
    encoder = broadcast_encoder(spark, tokenizer_file)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        documents = _encoded(batches, encoder.value, end_id)
        for file_index, first_document in enumerate(documents):
            file_name = f"part-{TaskContext.get().partitionId():08d}-{file_index:05d}-{uuid4().hex[:12]}.zst"
            file_system, path = _resolve_path(store_path, file_name)
            with file_system.open_output_stream(
                path, compression=None, buffer_size=_WRITE_BUFFER_BYTES
            ) as stream:
                writer = TokenFileWriter(
                    stream,
                    id_bytes=2 if max(encoder.value.greatest_id, end_id) < 2**16 else 4,
                )
                for document in chain(
                    [first_document], islice(documents, documents_per_file - 1)
                ):
                    writer.add(*document)
                writer.finish()
            non_null_ids = [
                doc_id for doc_id in writer.doc_ids if doc_id is not None
            ] or [None]
            yield [file_name], [len(writer.doc_ids)], [writer.n_tokens], non_null_ids[
                :1
            ], non_null_ids[-1:]

    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    texts_df = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    sorted_df = texts_df.repartitionByRange(
        shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    # This unpartitioned window has only one row per file. File names sort in document order.
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    manifest_df = map_batches(
        sorted_df, write_partition, _FILE_STATS_SCHEMA
    ).withColumn("start", start_offset)
    manifest_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    ).parquet(f"{store_path}/manifest")


def read_manifest(spark: SparkSession, store_path: str) -> DataFrame:
    """Read each file's name, document and token counts, ``doc_id`` range and global token offset (``start``)."""
    if not find(spark, store_path, "manifest/_SUCCESS"):
        raise FileNotFoundError(f"{store_path} holds no finished token store.")
    return spark.read.parquet(f"{store_path}/manifest")


def read_token_store(
    spark: SparkSession, store_path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read a token store, optionally filtered by ``doc_ids``. Only matching frames are read and decompressed.

    Returns:
        ``doc_id``; ``start``, the document's global token offset; ``n_tokens``; and ``ids``, as little-endian
        unsigned 32-bit integers. A corrupt frame fails the job with CorruptTokenFile.
    """
    store_path = qualify_path(spark, store_path)
    requested_ids = (
        None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            if requested_ids is None or _any_between(
                requested_ids, entry["first_doc_id"], entry["last_doc_id"]
            ):
                file_system, path = _resolve_path(store_path, entry["file"])
                with file_system.open_input_file(path) as stream:
                    yield from _read_documents(
                        TokenFileReader(stream), entry["start"], requested_ids
                    )

    manifest_df = read_manifest(spark, store_path).repartition(
        shuffle_partitions(spark)
    )
    return map_batches(
        manifest_df,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _encoded(
    batches: Iterator[pa.RecordBatch], encoder: CachingEncoder, end_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in slice_text_batches(batches):
        tokens = encoder.encode_with_end(batch["text"], end_id)
        yield from zip(
            batch["doc_id"].to_pylist(),
            np.split(tokens.ids, tokens.offsets[1:-1]),
            strict=True,
        )


def _read_documents(
    reader: TokenFileReader, file_start: int, requested_ids: np.ndarray | None
) -> Iterator[Columns]:
    """Read the requested documents, coalescing reads of adjacent frames."""
    doc_indices = np.arange(len(reader.doc_ids))
    if requested_ids is not None:
        doc_indices = doc_indices[
            np.isin(reader.doc_ids.data, requested_ids) & ~reader.doc_ids.mask
        ]
    run_starts = find_run_starts(
        doc_indices - np.arange(len(doc_indices)),
        reader.token_offsets[doc_indices] // _TOKENS_PER_READ,
    )
    for run_start, run_end in pairwise([*run_starts, len(doc_indices)]):
        start = doc_indices[run_start]
        count = run_end - run_start
        offsets = reader.token_offsets[start : start + count + 1]
        token_ids = to_binary_array(reader.read(start, count), offsets - offsets[0])
        yield reader.doc_ids[start : start + count], file_start + offsets[:-1], np.diff(
            offsets
        ), token_ids


def _any_between(sorted_ids: np.ndarray, low: int | None, high: int | None) -> bool:
    return low is not None and np.searchsorted(sorted_ids, low) < np.searchsorted(
        sorted_ids, high, side="right"
    )


def _resolve_path(store_path: str, file_name: str) -> tuple[FileSystem, str]:
    scheme, _, path = store_path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}/{file_name}"
    )
