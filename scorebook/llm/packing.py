"""Pack documents into training sequences using best-fit vector bin packing.

Each sequence has three capacity limits: tokens, documents and attention cost. With cross-document attention masked,
attention cost is the sum of the squared chunk lengths. Chunks are assigned longest first to the best open sequence
with enough capacity in all three dimensions (Panigrahy et al., 2011). Only documents longer than a sequence are split.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorebook.llm.encoding import broadcast_encoder
from scorebook.llm.ragged import (
    to_binary_array,
    lengths_to_parent_indices,
    concat_ranges,
)
from scorebook.llm.tasks import Columns, map_batches, map_texts, temp_column_name
from scorebook.session import shuffle_partitions

# Chunks are packed in random groups of about this many documents. Each group wastes less than one sequence at its end.
DOCUMENTS_PER_GROUP = 8192
_MAX_OPEN_SEQUENCES = 2 * DOCUMENTS_PER_GROUP

# "residual_norm" minimises the weighted capacity left after adding the chunk and packs more tightly. "dot_product"
# maximises the weighted dot product of the available capacity and the chunk's demand and packs more evenly.
PackingHeuristic = Literal["residual_norm", "dot_product"]


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacity limits and the heuristic used to select a sequence.

    Attributes:
        max_tokens: Sequence length in tokens.
        max_documents: Maximum number of chunks per sequence.
        attention_share: Maximum attention cost, as a fraction of the cost of one full-length chunk. A chunk that
            exceeds this limit by itself gets its own sequence.
        weights: Heuristic weights for tokens, documents and attention cost, each normalised by its capacity.
        choice: Sequence selection heuristic. See ``PackingHeuristic``.
    """

    max_tokens: int = 2048
    max_documents: int = 128
    attention_share: float = 1.0
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)
    choice: PackingHeuristic = "residual_norm"

    def __post_init__(self) -> None:
        if min(self.capacities) < 1 or self.choice not in get_args(PackingHeuristic):
            raise ValueError(
                f"Capacities must be positive, and the choice one of {get_args(PackingHeuristic)}."
            )

    @property
    def capacities(self) -> tuple[int, int, int]:
        """The per-sequence limits on tokens, documents and attention cost."""
        return (
            self.max_tokens,
            self.max_documents,
            int(self.attention_share * self.max_tokens**2),
        )


DEFAULT_PACKING_CONFIG = PackingConfig()


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    rules: PackingConfig = DEFAULT_PACKING_CONFIG,
) -> DataFrame:
    """Chunk and pack documents, returning one row per chunk with its token ids, sequence id and offset."""
    return pack_chunks(
        chunk_documents(docs, tokenizer_file, eos_id, rules.max_tokens),
        docs.count(),
        rules,
    )


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, eos_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split the result into chunks of ``max_tokens``.

    Only a document's first chunk may be shorter. A null or empty text produces just the EOS token. Each row is treated
    as a document, even if its ``doc_id`` is null or duplicated. Other columns are ignored.

    Returns:
        A DataFrame with ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
        ``length`` and ``ids`` (token ids as little-endian unsigned 32-bit integers).
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        tokens = encoder.value.encode_with_end(batch["text"], eos_id)
        doc_lengths = np.diff(tokens.offsets)
        chunk_counts = -(-doc_lengths // max_tokens)
        doc_indices = lengths_to_parent_indices(chunk_counts)
        chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        ends = (
            doc_lengths[doc_indices]
            - (chunk_counts[doc_indices] - 1 - chunk_indices) * max_tokens
        )
        starts = np.maximum(ends - max_tokens, 0)
        ids = to_binary_array(
            tokens.ids, np.append(0, tokens.offsets[doc_indices] + ends)
        )
        return (
            batch["doc_id"].take(doc_indices),
            chunk_indices,
            starts,
            ends - starts,
            ids,
        )

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return map_texts(
        texts,
        chunk_batch,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_chunks(
    chunks_df: DataFrame,
    num_documents: int,
    rules: PackingConfig = DEFAULT_PACKING_CONFIG,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row from ``chunk_documents`` in a single shuffle.

    All columns are preserved, so drop ``ids`` first if only the assignments are needed. ``num_documents`` determines
    the number of groups and may be an estimate. Equal-length chunks are ordered by ``doc_id``, and ties between
    sequences go to the oldest, so the result is independent of input partitioning.
    """
    chunks_df = chunks_df.drop("sequence_id", "offset")
    group_col = temp_column_name()
    length_index = chunks_df.columns.index("length")

    def assign_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        current_group = sequences = None
        for batch in batches:
            assignments = np.empty((2, len(batch)), np.int64)
            for row_index, (group_id, length) in enumerate(
                zip(batch[-1].to_pylist(), batch[length_index].to_pylist())
            ):
                if group_id != current_group:
                    current_group = group_id
                    sequences = OpenSequences(rules, first_id=group_id << 32)
                assignments[:, row_index] = sequences.place(length)
            yield *batch.columns[:-1], *assignments

    num_groups = max(ceil(num_documents / DOCUMENTS_PER_GROUP), 1)
    sorted_df = (
        chunks_df.withColumn(
            group_col,
            F.pmod(F.xxhash64("doc_id", "piece", "length"), num_groups).cast("int"),
        )
        .repartitionById(
            min(num_groups, shuffle_partitions(chunks_df.sparkSession)), group_col
        )
        .sortWithinPartitions(group_col, F.desc("length"), "doc_id", "piece")
    )
    # Use positional names because Spark cannot pass Python a column whose name contains a dot or backtick.
    renamed_df = sorted_df.toDF(*map(str, range(len(sorted_df.columns))))
    return map_batches(
        renamed_df,
        assign_sequences,
        StructType([*chunks_df.schema])
        .add("sequence_id", "long")
        .add("offset", "long"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids`` and ordered chunk ``doc_ids`` and ``lengths``."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


class OpenSequences:
    """Track a group's sequences with spare capacity, closing them all if ``_MAX_OPEN_SEQUENCES`` would be exceeded."""

    def __init__(self, rules: PackingConfig, first_id: int = 0):
        self._rules = rules
        self._capacities = np.array(rules.capacities)
        self._weights = np.array(rules.weights) / self._capacities.astype(float) ** 2
        self._room = np.empty((3, _MAX_OPEN_SEQUENCES), np.int64)
        self._ids: list[int] = []
        self._next_id = first_id

    def place(self, length: int) -> tuple[int, int]:
        """Add a chunk to the best-fitting sequence, or a new one, and return the sequence id and chunk offset."""
        if length > self._rules.max_tokens:
            raise ValueError(
                f"A piece of {length} tokens does not fit a sequence of {self._rules.max_tokens}."
            )
        demand = np.array([length, 1, length * length])
        best_index = self._best_fit(demand)
        if best_index is None:
            return self._open(self._capacities - demand), 0
        offset = self._rules.max_tokens - int(self._room[0, best_index])
        self._room[:, best_index] -= demand
        return self._ids[best_index], offset

    def _best_fit(self, demand: np.ndarray) -> int | None:
        candidates = np.flatnonzero(self._room[0, : len(self._ids)] >= demand[0])
        if not len(candidates):
            return None
        available = self._room.take(candidates, axis=1)
        residual = available - demand[:, None]
        if self._rules.choice == "residual_norm":
            costs = self._weights @ residual.astype(float) ** 2
        else:
            costs = -(self._weights * demand) @ available
        costs[(residual[1] < 0) | (residual[2] < 0)] = np.inf
        best_index = costs.argmin()
        return None if costs[best_index] == np.inf else candidates[best_index]

    def _open(self, remaining_capacity: np.ndarray) -> int:
        if remaining_capacity.min() > 0:
            if len(self._ids) == _MAX_OPEN_SEQUENCES:
                self._ids.clear()
            self._room[:, len(self._ids)] = remaining_capacity
            self._ids.append(self._next_id)
        self._next_id += 1
        return self._next_id - 1
