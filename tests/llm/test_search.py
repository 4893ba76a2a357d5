import math
import random
from collections import Counter

import numpy as np
import pytest

from claimsift.llm import queries
from claimsift.llm.search import build_index, search
from claimsift.llm.wand import ScoredLists
from tests.support import assert_matches_sql, assert_rows

QUERY_SCHEMA = "query_id bigint, text string"


def brute_force_bm25(texts, query_rows, k):
    term_freqs = [Counter(text.split()) for text in texts]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    avg_doc_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)
    idf = {
        t: math.log(1 + (len(term_freqs) - n + 0.5) / (n + 0.5))
        for t, n in doc_freqs.items()
    }
    for query_id, query in query_rows:
        hits = []
        for doc_id, tf in enumerate(term_freqs):
            length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
            if matched_terms := tf.keys() & query.split():
                score = sum(
                    idf[t] * 2.2 * tf[t] / (tf[t] + length_norm) for t in matched_terms
                )
                hits.append((-round(score, 6), doc_id))
        for rank, (neg_score, doc_id) in enumerate(sorted(hits)[:k], 1):
            yield query_id, rank, doc_id, -neg_score


@pytest.mark.parametrize("n_docs, k", [(1, 3), (40, 100), (5_000, 1), (5_000, 10)])
def test_pruning_is_exact_and_skips_most_documents(n_docs, k):
    rng = np.random.default_rng(n_docs + k)
    term_probs = np.geomspace(0.9, 0.002, 60)[:, None]
    # Use few distinct scores to produce many ties.
    matrix = (rng.random((60, n_docs)) < term_probs) * rng.integers(1, 4, (60, n_docs))
    matrix = matrix * -np.log(term_probs)
    doc_ids, (terms, docs) = rng.permutation(n_docs), np.nonzero(matrix)
    postings = ScoredLists(
        doc_ids, np.bincount(terms, minlength=60), docs, matrix[terms, docs]
    )
    n_matches = 0
    for size in [1, 2, 3, 5, 20, 60] * 20:
        query = rng.choice(60, size, replace=False)
        scores = matrix[query].sum(axis=0).round(6)
        top_k = [n for n in np.lexsort((doc_ids, -scores))[:k] if scores[n]]
        actual_ids, actual_scores = postings.top(query, k)
        assert actual_ids.tolist() == doc_ids[top_k].tolist()
        assert actual_scores == pytest.approx(scores[top_k])
        n_matches += np.count_nonzero(scores)
    assert n_docs < 5_000 or postings.n_scored < n_matches / 10


def test_search_across_shards_and_blocks_matches_brute_force(
    table, docs_of, tmp_path, as_if_large
):
    rng = random.Random(5)
    words = [f"w{n}" for n in range(200)]
    weights = [1 / n for n in range(1, 201)]
    texts = [
        " ".join(rng.choices(words, weights, k=rng.randrange(60))) for _ in range(400)
    ]
    texts += texts[:5] * 8
    query_rows = [
        *enumerate(texts[:15]),
        (20, "w0"),
        (21, "w199 absent"),
        (22, "absent"),
    ]
    index_df = build_index(
        docs_of(texts).coalesce(2), str(tmp_path / "index"), shard_bytes=9_000
    )
    assert index_df.count() > 4
    result_df = search(index_df, table(QUERY_SCHEMA, query_rows), k=5, block_words=150)
    assert_rows(result_df, brute_force_bm25(texts, query_rows, 5))


def test_handles_edge_case_rows(odd_docs, table, tmp_path):
    query_rows = [
        (1, None),
        (2, ""),
        (None, "same"),
        (3, "SAME!"),
        (3, "same 12"),
        (4, "here word976"),
    ]
    queries_df = table(QUERY_SCHEMA, query_rows).selectExpr(
        "*", "1 AS words", "2 AS word"
    )
    index_df = build_index(odd_docs, str(tmp_path / "index"))
    result_df = search(index_df, queries_df).drop("score")
    assert_rows(result_df, [(3, 1, 4), (3, 2, 6), (3, 3, 6), (4, 1, 5)])
    assert search(index_df, queries_df.limit(0)).isEmpty()
    assert search(
        build_index(odd_docs.limit(0), str(tmp_path / "none")), queries_df
    ).isEmpty()


def test_similar_documents_matches_reference_sql(spark, data_dir, duck):
    result_df = queries.similar_documents(spark, data_dir)
    assert_matches_sql(result_df, duck, queries.SIMILAR_DOCUMENTS_SQL)
