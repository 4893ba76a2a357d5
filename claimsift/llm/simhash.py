"""Near-duplicate detection with SimHash, using Golay-code blocking keys to find candidate pairs.

Each fingerprint is split into segments of 23, 23 and 18 bits. If two fingerprints are within
Hamming distance 4, then by the pigeonhole principle

- either no segment differs in more than two bits, so they share a key for every segment,
- or one segment is equal and another differs in at most one bit, so they share a key for that one.

Fingerprints are shuffled on the first part of each case: a pair of keys, or an exact segment. This
produces about 31 small rows per distinct fingerprint. Tasks join on the remaining key, verify the
distance, and emit a spanning forest rather than every edge.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from claimsift.functions.names import unique_column_name
from claimsift.llm.batches import add_batch_columns
from claimsift.llm.corpus import document_key, text_or_empty
from claimsift.llm.golay import KEY_BITS, WORD_BITS, nearby_codewords
from claimsift.operators.components import connected_components
from claimsift.operators.counting import first_per_group, count_by_keys
from claimsift.operators.lookup import LookupTable
from claimsift.scratch import checkpoint
from claimsift.tasks import ship_library

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_ROWS = 16_384

_SEED = 42
_PAIR_TABLE = 3


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text: the bitwise majority of its shingle hashes.

    Text is split on ASCII whitespace, only A-Z are lowercased, and shingles are hashed with XXH64.
    A text shorter than ``shingle_words`` forms a single shingle; a text with no words returns 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 15):
        bits = np.unpackbits(hashes[start : start + (1 << 15)].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add or replace the ``fingerprint`` column with the SimHash of the full ``text``."""

    def hash_batch(texts: pa.Array) -> list[list[int]]:
        return [[simhash(text, shingle_words) for text in texts.to_pylist()]]

    return add_batch_columns(
        docs, text_or_empty().cast("binary"), "fingerprint bigint", hash_batch
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Groups are connected components, with edges between fingerprints within Hamming distance
    ``max_distance``. Null and blank texts have fingerprint 0, which is matched like any other.
    Duplicate rows are preserved. Rows with a null id still connect other rows, but
    ``component_id`` is null only if every id in the group is null. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    fingerprints = _fingerprints(docs, shingle_words)
    groups = LookupTable(
        _group_representatives(fingerprints, max_distance), ["fingerprint"]
    )
    return groups.attach_to(fingerprints).selectExpr(
        "document.doc_id", "fingerprint", "first.document.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row, with the minimum id, per ``near_duplicate_groups`` group."""
    key_col = unique_column_name(docs, "_document")
    representatives = _group_representatives(
        _fingerprints(docs, shingle_words), max_distance
    )
    representative_keys = representatives.select(
        F.col("first.document").alias(key_col)
    ).distinct()
    deduplicated = first_per_group(
        docs.withColumn(key_col, document_key()), [key_col], [F.col(key_col)]
    )
    return deduplicated.join(representative_keys, key_col).drop(key_col)


def _fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    texts = docs.select(document_key().alias("document"), "text")
    return checkpoint(add_fingerprints(texts, shingle_words).drop("text"))


def _group_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return the row count ``n`` and group representative ``first`` per distinct fingerprint."""
    sort_key = F.struct(F.isnull("document.doc_id").alias("unnamed"), "document")
    distinct_fingerprints = checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            F.count("*").alias("n"), F.min(sort_key).alias("own")
        )
    )
    components = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance)
    )
    members = checkpoint(
        distinct_fingerprints.join(components, F.col("fingerprint") == F.col("node"))
    )
    groups = members.groupBy("component").agg(
        F.count("*").alias("size"), F.min("own").alias("first")
    )
    representatives = (
        LookupTable(groups, ["component"], "size")
        .attach_to(members)
        .select("fingerprint", "first")
    )
    return distinct_fingerprints.join(representatives, "fingerprint", "left").select(
        "fingerprint", "n", F.coalesce("first", "own").alias("first")
    )


def link_fingerprints(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return edges ``a, b`` with the same connectivity as all pairs within ``max_distance``.

    Buckets are hashed into cells of a few thousand rows. When many near-duplicates skew a cell
    beyond ``block_rows``, it is split into blocks and each pair of blocks is joined separately.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys find distances of 0 to {MAX_DISTANCE} bits")
    ship_library(distinct_fingerprints.sparkSession)
    n_cells = 1 + 4 * 31 * distinct_fingerprints.count() // block_rows
    entries = (
        distinct_fingerprints.select("fingerprint")
        .mapInArrow(_bucket_entries, "bucket int, fingerprint bigint")
        .withColumn("cell", F.pmod(F.xxhash64("bucket"), F.lit(n_cells)))
    )
    cell_sizes = count_by_keys(entries, "cell").withColumn(
        "n_blocks", F.ceil(F.col("n") / block_rows)
    )
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    tiles = (
        LookupTable(cell_sizes.filter(n_blocks > 1), ["cell"])
        .extend(entries)
        .withColumn("block", F.pmod(F.xxhash64("fingerprint"), n_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .filter((n_blocks == 1) | (F.col("block") != F.col("partner")))
        .withColumn(
            "tile",
            F.least("block", "partner") * n_blocks + F.greatest("block", "partner"),
        )
        .select("cell", "tile", "bucket", "fingerprint")
    )
    return tiles.groupBy("cell", "tile").applyInArrow(
        lambda tile: _spanning_forest(tile, max_distance), "a bigint, b bigint"
    )


def _segments(fingerprints: np.ndarray) -> list[np.ndarray]:
    bits = fingerprints.view(np.uint64)
    return [
        (bits >> (WORD_BITS * i) & ((1 << WORD_BITS) - 1)).view(np.int64)
        for i in range(3)
    ]


def _bucket_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket fingerprints by exact segment (tables 0-2) and by keys of segments 0 and 1 (table 3)."""
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        segments = _segments(fingerprints)
        rows, first_keys = nearby_codewords(segments[0])
        pairs, second_keys = nearby_codewords(segments[1][rows])
        tables = [(segment, fingerprints) for segment in segments]
        tables.append(
            (first_keys[pairs] << KEY_BITS | second_keys, fingerprints[rows[pairs]])
        )
        for table_id, (keys, values) in enumerate(tables):
            buckets = (table_id << 2 * KEY_BITS | keys).astype(np.int32)
            yield pa.record_batch({"bucket": buckets, "fingerprint": values})


def _spanning_forest(tile: pa.Table, max_distance: int) -> pa.Table:
    """Return edges linking each fingerprint to the minimum of its component within the tile."""
    buckets = tile["bucket"].to_numpy().astype(np.int64)
    fingerprints, nodes = np.unique(tile["fingerprint"].to_numpy(), return_inverse=True)
    table_ids = buckets >> 2 * KEY_BITS
    join_keys, key_nodes = [], []
    for i, segment in enumerate(_segments(fingerprints)):
        eligible_rows = np.flatnonzero(
            np.where(table_ids == _PAIR_TABLE, i == 2, table_ids != i)
        )
        rows, last_keys = nearby_codewords(segment[nodes[eligible_rows]])
        join_keys.append(
            (buckets[eligible_rows[rows]] << 2 | i) << KEY_BITS | last_keys
        )
        key_nodes.append(nodes[eligible_rows[rows]])
    roots = np.arange(len(fingerprints))
    bits = fingerprints.view(np.uint64)
    for left, right in _equal_key_pairs(
        np.concatenate(join_keys), np.concatenate(key_nodes)
    ):
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        roots = _union_components(roots, left[is_match], right[is_match])
    is_non_root = roots != np.arange(len(fingerprints))
    return pa.table(
        {"a": fingerprints[roots[is_non_root]], "b": fingerprints[is_non_root]}
    )


def _equal_key_pairs(
    keys: np.ndarray, nodes: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the pairs of a sort-merge self-join on ``keys``, in batches no larger than the input."""
    order = np.argsort(keys)
    keys = np.append(keys[order], -1)
    nodes = nodes[order]
    indices, offset = np.arange(len(nodes)), 1
    while len(indices := indices[keys[indices + offset] == keys[indices]]):
        yield nodes[indices], nodes[indices + offset]
        offset += 1


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each ``left[i]`` with ``right[i]`` and return each node's component minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
