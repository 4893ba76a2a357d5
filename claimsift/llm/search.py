"""Exact BM25 search over a sharded inverted index.

Each task indexes its own documents, so postings are never shuffled and a frequent word is no hot
key. The number of documents, their mean length and each word's document frequency are summed over
all shards. Every shard therefore scores as one whole index would, and the best ``k`` of the
shards' best ``k`` are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.llm.batches import (
    MAX_BATCH_SIZE,
    add_batch_columns,
    bounded_slices,
    to_list_array,
    sizes_to_offsets,
    rebatch_by_size,
    concat_ranges,
    value_sizes,
)
from claimsift.llm.corpus import text_or_empty
from claimsift.llm.wand import ScoredLists
from claimsift.operators.counting import count_by_keys
from claimsift.operators.lookup import LookupTable
from claimsift.scratch import checkpoint_with_metrics, new_scratch_path, materialise
from claimsift.tasks import arrow_schema, ship_library

SHARD_BYTES = 16 << 20
QUERY_BLOCK_WORDS = 1 << 20

# A shard is one row. Its postings are 32-bit positions in doc_ids, word after word; counts says
# how often the word occurs there.
_SHARD_COLUMNS = (
    "doc_ids array<bigint>, lengths array<int>, n_words bigint, words array<string>,"
    " n_docs array<int>, postings binary, counts binary"
)
# A block of queries is one row too. Its entries are 32-bit positions in words, query after query.
_BLOCK_COLUMNS = (
    "query_ids array<bigint>, n_entries array<int>, query_words array<string>,"
    " weights array<double>, entries binary"
)
_HIT_COLUMNS = "query_id bigint, hits array<struct<cost: double, doc_id: bigint>>"


@dataclass(frozen=True)
class Bm25:
    """The saturation ``k1`` of repeated words, and the weight ``b`` of a document's length."""

    k1: float = 1.2
    b: float = 0.75


def build_index(
    docs: DataFrame, path: str, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Index each whole ``text`` under its ``doc_id`` as a new Parquet table, and return that.

    Words are runs of letters and digits, in lower case. Rows without an id are left out. A null or
    empty text is a document without words, and a repeated row is indexed each time. Other columns
    are ignored. An empty table gives an index that finds nothing.
    """
    ship_library(docs.sparkSession)
    schema = arrow_schema(_SHARD_COLUMNS)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in rebatch_by_size(batches, "text", shard_bytes):
            words, word, doc, count = _count_words(pool["text"])
            order = np.argsort(word, kind="stable")
            lengths = np.bincount(doc, count, len(pool)).astype(np.int32)
            documents = (
                _to_single_row_list(pool["doc_id"]),
                _to_single_row_list(lengths),
                [count.sum()],
            )
            lists = (
                _to_single_row_list(np.bincount(word)),
                [doc[order].tobytes()],
                [count[order].tobytes()],
            )
            yield pa.record_batch(
                [*documents, _to_single_row_list(words), *lists], schema=schema
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return _store_rows(
        texts.dropna(subset="doc_id").mapInArrow(shards, _SHARD_COLUMNS), path
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    bm25: Bm25 = Bm25(),
    block_words: int = QUERY_BLOCK_WORDS,
) -> DataFrame:
    """Per ``query_id`` and ``text``, the best ``k`` documents: ``rank``, ``doc_id``, ``score``.

    Each distinct word of a query counts once, with the weight ``ln(1 + (N - n + 0.5) / (n + 0.5))``
    if ``n`` of ``N`` documents have it. Scores are rounded to six decimals, and ties go to the
    lower ``doc_id``. Only documents that share a word are found, so a null or empty query finds
    none. Rows with the same id are one query with all their words, rows without an id are left
    out, and other columns are ignored.

    Queries are dealt into blocks of at most ``block_words`` words, and every block meets every
    shard. Neither side is broadcast, collected or shuffled for that.
    """
    totals = index.agg(F.count("*"), F.sum(F.size("doc_ids")), F.sum("n_words")).first()
    n_shards, n_documents, n_words = (total or 1 for total in totals)
    blocks = _query_blocks(index, queries, n_documents, block_words)
    schema = arrow_schema(_HIT_COLUMNS)

    def best_in_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_struct_array():
                hits = _search_shard(pair, k, bm25, n_words / n_documents)
                yield pa.record_batch([pair["query_ids"].values, hits], schema=schema)

    # Merging in two steps keeps the lists of all shards from meeting in one group.
    best = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k).alias("hits")
    return (
        index.crossJoin(blocks.hint("shuffle_replicate_nl"))
        .mapInArrow(best_in_shards, _HIT_COLUMNS)
        .filter(F.size("hits") > 0)
        .groupBy("query_id", F.pmod(F.xxhash64("hits"), F.lit(math.isqrt(n_shards))))
        .agg(best)
        .groupBy("query_id")
        .agg(best)
        .select("query_id", F.posexplode("hits").alias("place", "hit"))
        .selectExpr("query_id", "place + 1 AS rank", "hit.doc_id", "-hit.cost AS score")
    )


def _query_blocks(
    index: DataFrame, queries: DataFrame, n_documents: int, block_words: int
) -> DataFrame:
    """The queries' words that occur in the index, with their weights, packed into blocks."""

    def distinct_words(texts: pa.Array) -> list[pa.Array]:
        words, word, doc, _ = _count_words(texts)
        return [
            to_list_array(
                words.take(word),
                sizes_to_offsets(np.bincount(doc, minlength=len(texts))),
            )
        ]

    texts = queries.select(F.col("query_id").cast("bigint"), "text").dropna(
        subset="query_id"
    )
    listed = add_batch_columns(
        texts, text_or_empty(), "words array<string>", distinct_words
    )
    folder = new_scratch_path(index.sparkSession, "queries")
    asked = materialise(
        listed.select("query_id", F.explode("words").alias("word")), f"{folder}/words"
    )

    # Once stored, the words have a known size; few enough are broadcast and spare the shuffle.
    wanted = materialise(count_by_keys(asked, "word"), f"{folder}/wanted")
    weights = (
        index.select(F.inline(F.arrays_zip("words", "n_docs")))
        .toDF("word", "n_docs")
        .join(wanted, "word")
        .groupBy("word", "n")
        .agg(F.sum("n_docs").alias("n_docs"))
    )
    weighted = LookupTable(
        weights.withColumn("weight", _weight(n_documents)), ["word"]
    ).attach_to(asked)
    per_query, size = checkpoint_with_metrics(
        weighted.groupBy("query_id").agg(
            F.collect_set(F.struct("word", "weight")).alias("terms")
        ),
        words=F.sum(F.size("terms")),
    )
    schema = arrow_schema(_BLOCK_COLUMNS)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in rebatch_by_size(batches, "terms", block_words):
            terms = pool["terms"].flatten()
            coded = terms.field("word").dictionary_encode()
            entries = coded.indices.to_numpy()
            weights = np.zeros(len(coded.dictionary))
            weights[entries] = terms.field("weight").to_numpy()
            cells = (
                pool["query_id"],
                value_sizes(pool["terms"]),
                coded.dictionary,
                weights,
            )
            yield pa.record_batch(
                [*map(_to_single_row_list, cells), [entries.tobytes()]], schema=schema
            )

    n_blocks = 1 + (size["words"] or 0) // block_words
    packed = per_query.repartition(n_blocks).mapInArrow(blocks, _BLOCK_COLUMNS)
    return _store_rows(packed, f"{folder}/blocks")


def _weight(n_documents: int) -> Column:
    return F.log1p((n_documents - F.col("n_docs") + 0.5) / (F.col("n_docs") + 0.5))


def _search_shard(
    pair: pa.StructScalar, k: int, bm25: Bm25, mean_length: float
) -> pa.ListArray:
    """The hits of each query of a block in a shard; the best has the lowest ``cost``."""

    def numbers(name: str) -> np.ndarray:
        cell = pair[name]
        if isinstance(cell, pa.ListScalar):
            return cell.values.to_numpy()
        return np.frombuffer(cell.as_buffer(), np.int32)

    # A word that the shard lacks gets the empty list after the shard's last.
    words = pair["words"].values
    n_docs = np.append(numbers("n_docs"), 0)
    found = (
        pc.index_in(pair["query_words"].values, words).fill_null(len(words)).to_numpy()
    )
    wanted = concat_ranges(sizes_to_offsets(n_docs)[found], n_docs[found])
    docs = numbers("postings")[wanted]
    counts = numbers("counts")[wanted]
    damping = bm25.k1 * (1 - bm25.b + bm25.b * numbers("lengths") / mean_length)
    scores = np.repeat(numbers("weights") * (bm25.k1 + 1), n_docs[found])
    scores *= counts / (counts + damping[docs])
    lists = ScoredLists(numbers("doc_ids"), n_docs[found], docs, scores)

    queries = np.split(numbers("entries"), sizes_to_offsets(numbers("n_entries"))[1:-1])
    ids, best = zip(*(lists.top(terms, k) for terms in queries))
    columns = [-np.concatenate(best), np.concatenate(ids)]
    hits = pa.StructArray.from_arrays(columns, ["cost", "doc_id"])
    return to_list_array(hits, sizes_to_offsets(list(map(len, ids))))


def _count_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words, and in order of text: which word is in which text, how often."""
    vocabularies, columns, n_entries = [], [], 0
    for rows in bounded_slices(value_sizes(texts), MAX_BATCH_SIZE):
        # The pattern is slow, so it sees only the distinct chunks between white space.
        chunks = pc.ascii_split_whitespace(texts[rows])
        coded = chunks.flatten().dictionary_encode()
        vocabulary, chunk_words = _split_words(coded.dictionary)
        found = chunk_words.take(coded.indices)
        doc = (
            np.arange(rows.start, rows.stop)
            .repeat(value_sizes(chunks))
            .repeat(value_sizes(found))
        )
        pairs, count = np.unique(
            doc << 32 | found.flatten().to_numpy(), return_counts=True
        )
        columns.append(
            np.array([(pairs & 0xFFFFFFFF) + n_entries, pairs >> 32, count], np.int32)
        )
        vocabularies.append(vocabulary)
        n_entries += len(vocabulary)
    united = pa.concat_arrays(vocabularies).dictionary_encode()
    entry, doc, count = np.hstack(columns)
    return united.dictionary, united.indices.to_numpy()[entry], doc, count


def _split_words(texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """The distinct words, and each text's words as positions among them."""
    split = pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\p{L}\p{N}]+")
    is_word = value_sizes(split.flatten()) > 0
    coded = split.flatten().filter(is_word).dictionary_encode()
    offsets = sizes_to_offsets(is_word)[sizes_to_offsets(value_sizes(split))]
    return coded.dictionary, to_list_array(coded.indices, offsets)


def _to_single_row_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    """A column whose one row lists all ``values``."""
    return to_list_array(values, np.array([0, len(values)]))


def _store_rows(rows: DataFrame, path: str) -> DataFrame:
    """Store rows of many megabytes in a file each, so that no reader holds a batch of them."""
    options = {"maxRecordsPerFile": "1", "parquet.enable.dictionary": "false"}
    rows.write.options(**options).parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
