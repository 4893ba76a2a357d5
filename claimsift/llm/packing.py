"""Packing tokenised documents into training sequences by best-fit decreasing.

A document is split into chunks only if it exceeds the sequence length, and no tokens are dropped.
Chunks are assigned longest first to the fullest sequence that fits them, found with a segment tree
over the free capacities. See Ding et al., "Fewer truncations improve language modeling", 2024.

Each task packs pools of documents from its own partition, so no shuffle is needed. Pools of
thousands of sequences leave as little padding as packing the whole corpus at once would.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.llm.batches import (
    MAX_BATCH_SIZE,
    to_list_array,
    sizes_to_offsets,
    rebatch_by_size,
    concat_ranges,
    value_sizes,
)
from claimsift.llm.bpe import BpeTokenizer
from claimsift.llm.corpus import text_or_empty
from claimsift.tasks import arrow_schema, ship_library

SEQUENCE_LENGTH = 2048
POOL_TOKENS = 8 << 20
SEQUENCE_COLUMNS = (
    "shard int, sequence bigint, n_tokens int, input_ids binary, position_ids binary,"
    " cu_seqlens array<int>, doc_ids array<bigint>, doc_offsets array<bigint>"
)


class FreeCapacities:
    """Open sequences indexed by free capacity, with a max segment tree for best-fit lookups."""

    def __init__(self, length: int) -> None:
        self._leaves = 1 << length.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._sequences: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, sequence: int, capacity: int) -> None:
        """Register ``sequence`` as having ``capacity`` tokens free."""
        self._sequences[capacity].append(sequence)
        self._refresh(capacity)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fitting ``(sequence, capacity)`` for ``size``; return None if none fits."""
        if self._greatest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < size)
        capacity = node - self._leaves
        sequence = self._sequences[capacity].pop()
        self._refresh(capacity)
        return sequence, capacity

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        tree = self._greatest
        tree[node] = capacity if self._sequences[capacity] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def best_fit_decreasing(sizes: Sequence[int], length: int) -> list[int]:
    """Return the sequence index assigned to each chunk of 1 to ``length`` tokens.

    Chunks of equal size are assigned in input order.
    """
    capacities = FreeCapacities(length)
    assignments = [0] * len(sizes)
    n_sequences = 0
    for chunk in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        sequence, capacity = capacities.take(sizes[chunk]) or (n_sequences, length)
        n_sequences = max(n_sequences, sequence + 1)
        assignments[chunk] = sequence
        capacities.add(sequence, capacity - sizes[chunk])
    return assignments


@dataclass(frozen=True)
class Layout:
    """Row format of ``length`` little-endian integers; ``end_id`` ends documents and pads rows."""

    length: int
    end_id: int
    dtype: str

    @classmethod
    def of(
        cls,
        tokenizer: BpeTokenizer,
        length: int = SEQUENCE_LENGTH,
        end_token: str = "<|endoftext|>",
    ) -> Layout:
        """Create a layout with the smallest dtype that holds every token id and position."""
        dtype = "<u2" if max(tokenizer.n_ids, length) <= 1 << 16 else "<u4"
        return cls(length, tokenizer.special_ids[end_token], dtype)

    def matrix(self, rows: Sequence[bytes]) -> np.ndarray:
        """Decode ``input_ids`` or ``position_ids`` values into a matrix for training."""
        return np.frombuffer(b"".join(rows), self.dtype).reshape(-1, self.length)


def pack_documents(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    layout: Layout,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Tokenise and pack ``docs`` into one row per sequence, keyed by ``shard`` and ``sequence``.

    ``input_ids`` and ``position_ids`` are matrix rows encoded in ``layout``. Positions restart at
    0 for each segment, and are 0 in the padding after the first ``n_tokens``. Segment ``i`` spans
    ``cu_seqlens[i]`` to ``cu_seqlens[i + 1]`` and holds the tokens of ``doc_ids[i]`` starting at
    ``doc_offsets[i]``. Only documents from the same partition share a sequence; repartition first
    to mix sources.

    A null or empty text yields just the end token. Duplicate rows are packed each time, null ids
    stay null, and other columns are ignored. Empty input yields no sequences.
    """
    ship_library(docs.sparkSession)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    schema = arrow_schema(SEQUENCE_COLUMNS)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": broadcast_tokenizer.value.encode(batch["text"]),
                }
            )
            for batch in rebatch_by_size(batches, "text", MAX_BATCH_SIZE)
        )
        shard = TaskContext.get().partitionId()
        n_sequences = 0
        for pool in rebatch_by_size(encoded, "ids", pool_tokens):
            for columns in _pack_pool(pool, layout):
                sequence_ids = np.arange(
                    n_sequences, n_sequences := n_sequences + len(columns[0])
                )
                shards = np.full(len(sequence_ids), shard)
                yield pa.record_batch([shards, sequence_ids, *columns], schema=schema)

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(pack_partition, SEQUENCE_COLUMNS)


def write_packed(sequences: DataFrame, path: str) -> DataFrame:
    """Write the sequences to a new Parquet table and return a DataFrame that reads it.

    Spark commits each task's files, so a lost executor leaves no partial shard.
    """
    options = {
        "parquet.enable.dictionary": "false",
        "parquet.block.size": str(32 << 20),
    }
    sequences.write.options(**options).parquet(path, compression="zstd")
    return sequences.sparkSession.read.schema(SEQUENCE_COLUMNS).parquet(path)


def _pack_pool(pool: pa.RecordBatch, layout: Layout) -> Iterator[list]:
    """Pack a pool and yield the columns from ``n_tokens`` on, a few hundred sequences per batch."""
    length = layout.length
    token_counts = value_sizes(pool["ids"])
    tokens = pool["ids"].flatten().to_numpy().astype(layout.dtype)
    tokens = np.insert(tokens, sizes_to_offsets(token_counts)[1:], layout.end_id)
    token_counts += 1

    n_chunks = -(-token_counts // length)
    doc_indices = np.repeat(np.arange(len(token_counts)), n_chunks)
    doc_offsets = concat_ranges(np.zeros_like(n_chunks), n_chunks) * length
    chunk_sizes = np.minimum(token_counts[doc_indices] - doc_offsets, length)
    chunk_starts = sizes_to_offsets(token_counts)[doc_indices] + doc_offsets
    assignments = np.array(best_fit_decreasing(chunk_sizes.tolist(), length))
    order = np.lexsort((-chunk_sizes, assignments))
    sequence_bounds = sizes_to_offsets(np.bincount(assignments))

    batch_size = max(1, (1 << 19) // length)
    for batch_start in range(0, len(sequence_bounds) - 1, batch_size):
        bounds = sequence_bounds[batch_start : batch_start + batch_size + 1]
        chunks = order[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        sizes = chunk_sizes[chunks]
        row_indices = assignments[chunks] - batch_start
        ends = sizes_to_offsets(sizes)
        ends = ends[1:] - ends[bounds[row_indices]]
        flat_indices = concat_ranges(row_indices * length + ends - sizes, sizes)
        input_ids = np.full((len(bounds) - 1) * length, layout.end_id, layout.dtype)
        input_ids[flat_indices] = tokens[concat_ranges(chunk_starts[chunks], sizes)]
        position_ids = np.zeros_like(input_ids)
        position_ids[flat_indices] = concat_ranges(np.zeros_like(sizes), sizes)
        yield [
            ends[bounds[1:] - 1],
            [row.tobytes() for row in input_ids.reshape(-1, length)],
            [row.tobytes() for row in position_ids.reshape(-1, length)],
            to_list_array(
                np.insert(ends, bounds[:-1], 0), bounds + np.arange(len(bounds))
            ),
            to_list_array(pool["doc_id"].take(doc_indices[chunks]), bounds),
            to_list_array(doc_offsets[chunks], bounds),
        ]
