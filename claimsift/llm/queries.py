"""Predefined corpus jobs that take ``(spark, data_dir)`` and process full tables.

``data_dir`` contains the ``documents``, ``labels``, ``benchmark`` and ``pages`` Parquet tables.
Tokenizer vocabularies are loaded from ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.llm import bpe, decontamination, extraction, packing, search, simhash
from claimsift.llm.corpus import read_corpus_table, in_fold
from claimsift.llm.language import LanguageModel, fit_language_model, identify_language
from claimsift.llm.quality import (
    MIN_QUALITY,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from claimsift.scratch import new_scratch_path
from claimsift.sources.tables import load_table

# Held-out folds excluded from training, as (fold, number of folds).
QUALITY_HELD_OUT = (0, 5)
LANGUAGE_HELD_OUT = (2, 4)


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on labelled documents outside the held-out fold."""
    labels = load_table(spark, data_dir, "labels").filter(~in_fold(*QUALITY_HELD_OUT))
    return fit_quality_model(read_corpus_table(spark, data_dir, "documents"), labels)


def language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Fit the language identifier on all documents outside the held-out fold."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return fit_language_model(documents.filter(~in_fold(*LANGUAGE_HELD_OUT)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and number of bad lines."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return score_quality(documents, quality_model(spark, data_dir)).select(
        "doc_id",
        in_fold(*QUALITY_HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
        F.size("line_scores").alias("n_lines"),
        F.size(F.filter("line_scores", lambda score: score < 0.5)).alias("n_bad_lines"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return identify_language(documents, language_model(spark, data_dir)).select(
        "doc_id", in_fold(*LANGUAGE_HELD_OUT).alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extraction.extract_main_text(
        read_corpus_table(spark, data_dir, "pages")
    ).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a hash of the matched item ids."""
    contamination = decontamination.find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        load_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), lengths AS (
    SELECT DISTINCT least(len(words), 13) AS n FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, n, unnest(range(1, len(words) - n + 2)) AS start,
           unnest([array_to_string(words[i:i + n - 1], ' ')
                   FOR i IN range(1, len(words) - n + 2)]) AS passage
    FROM texts JOIN lengths ON NOT is_item OR n = least(len(words), 13)
), hit_words AS (
    SELECT d.id, b.id::VARCHAR AS item_id, unnest(range(d.start, d.start + d.n)) AS word
    FROM windows d JOIN windows b ON d.passage = b.passage WHERE b.is_item AND NOT d.is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hit_words USING (id) WHERE NOT is_item GROUP BY id
"""


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    tokenizer = bpe.BpeTokenizer.load("word_bpe_49k.json")
    token_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return bpe.round_trip(
        read_corpus_table(spark, data_dir, "documents"), tokenizer
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(token_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token training sequences, written to shared scratch storage."""
    tokenizer = bpe.BpeTokenizer.load("byte_bpe_50k.json", match_special=False)
    documents = read_corpus_table(spark, data_dir, "documents")
    sequences = packing.pack_documents(
        documents, tokenizer, packing.Layout.of(tokenizer)
    )
    return packing.write_packed(sequences, new_scratch_path(spark, "sequences"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus-wide top 10 BM25 hits for each document whose id is a multiple of 100."""
    index = search.build_index(
        read_corpus_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "index"),
    )
    query_docs = load_table(spark, data_dir, "documents").filter(
        F.col("doc_id") % 100 == 0
    )
    return search.search(index, query_docs.selectExpr("doc_id AS query_id", "text"))


SIMILAR_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}]+') AS words
    FROM documents
), corpus AS (
    SELECT count(*) AS n, avg(len(words)) AS mean_length FROM texts
), postings AS (
    SELECT doc_id, length, word, count(*) AS tf, count(*) OVER (PARTITION BY word) AS df
    FROM (SELECT doc_id, len(words) AS length, unnest(words) AS word FROM texts)
    GROUP BY doc_id, length, word
), scores AS (
    SELECT q.doc_id AS query_id, d.doc_id, round(sum(
        ln(1 + (n - d.df + 0.5) / (d.df + 0.5))
        * d.tf * 2.2 / (d.tf + 1.2 * (0.25 + 0.75 * d.length / mean_length))), 6) AS score
    FROM postings q JOIN postings d USING (word), corpus
    WHERE q.doc_id % 100 = 0 GROUP BY ALL
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
       doc_id, score
FROM scores QUALIFY rank <= 10
"""
